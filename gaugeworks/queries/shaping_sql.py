"""DuckDB SQL equivalents of the queries in :mod:`gaugeworks.queries.shaping`."""

from gaugeworks.plans.training.matrix import INPUTS, SPARES, TARGETS
from gaugeworks.queries.measurements_sql import (
    FEATURE,
    IS_COMPOUND,
    NUMBER,
    READINGS_CTES,
)
from gaugeworks.queries.training_sql import unpivot_sql

CONFORMED_COLUMNS = """
SELECT row_id, target_1 AS label, input_03, input_02, CAST(0 AS DOUBLE) AS input_34,
       CAST(NULL AS DOUBLE) AS input_99, path AS source_path, 'V1' AS version
FROM training_matrix"""

TRAINING_CELLS = f"""
SELECT * REPLACE (nullif(value, 'NaN') AS value)
FROM ({unpivot_sql("training_matrix", [*INPUTS, *TARGETS, *SPARES])})"""

PATH_COMPONENTS = r"""
SELECT file_name, pieces, pieces[1] AS drive, pieces[2] AS top_folder, pieces[3] AS machine,
       CASE WHEN n > 3 THEN array_to_string(pieces[4:], '\') END AS rest,
       CASE WHEN n > 4 THEN [array_to_string(pieces[1:n - 3], '\')] || pieces[n - 2:]
            ELSE pieces END AS right_pieces,
       coalesce(array_to_string(pieces[1:n - 1], '\'), '') AS folder, pieces[-1] AS base_name
FROM (SELECT DISTINCT file_name, string_split(file_name, '\') AS pieces, len(pieces) AS n
      FROM measurements)"""

HEADER_LABELS = """
SELECT row_order, header_1 || ',' || header_2 || ',' || header_3 AS joined,
       substring(header_1, 2, 3) AS sliced
FROM measurements"""

SELECTED_MEASUREMENTS = f"""
SELECT row_order, header_1, header_2, header_3, header_4, header_5, value FROM measurements
WHERE (regexp_matches(header_1, 'Deck|Sweep') AND header_5 = 'y' AND NOT {IS_COMPOUND})
   OR (header_3 IN ('ScaleTrim', 'WarpTrim') AND starts_with(header_2, 'Nq') IS NOT TRUE)
   OR (ends_with(header_5, '/dV') AND {NUMBER} < 0.02)"""

COMPOUND_VALUES = f"""
SELECT row_order, {FEATURE} AS feature, value FROM measurements WHERE {IS_COMPOUND}"""

# Spark's cast also accepts a numeric type suffix, as in 1.5d.
VALUES_AS_DOUBLES = rf"""
SELECT row_order, TRY_CAST(regexp_replace(value, '(\d)[dDfF]$', '\1') AS DOUBLE) AS value
FROM (SELECT row_order, replace(value, '_', '?') AS value FROM measurements)
WHERE NOT {IS_COMPOUND}"""

HIGHEST_TARGETS = """
SELECT row_id, path, target_1 FROM training_matrix WHERE NOT isnan(target_1)
ORDER BY target_1 DESC, row_id LIMIT 5"""

_TERM_AGGREGATES = """
       coalesce(list(header_3 ORDER BY row_order) FILTER (header_3 IS NOT NULL), []) AS terms,
       coalesce(string_agg(header_3, '|' ORDER BY row_order), '') AS search_string"""

SEARCH_TERMS = f"SELECT file_name, last_write_time, {_TERM_AGGREGATES} FROM measurements GROUP BY ALL"

SEARCH_TERM_PAGES = f"""
SELECT file_name, last_write_time, CAST(floor(row_order / 1000) AS BIGINT) * 1000 AS page, {_TERM_AGGREGATES}
FROM measurements GROUP BY ALL"""

TEXT_FINGERPRINTS = "SELECT doc_id, md5(text) AS md5 FROM documents"

SORTED_NUMBERS = f"""
WITH {READINGS_CTES}
SELECT row_order, number, row_number() OVER (ORDER BY number DESC NULLS LAST, row_order) AS position
FROM numbers"""

HIGHEST_READINGS = f"""
WITH {READINGS_CTES}
SELECT feature,
       CAST(row_number() OVER (PARTITION BY feature ORDER BY number DESC, row_order) AS INT)
           AS position,
       row_order, file_name, number
FROM readings QUALIFY position <= 5"""
