"""DuckDB SQL equivalents of the :mod:`gaugeworks.queries.training` queries that SQL can express."""

from collections.abc import Sequence

from gaugeworks.plans.training.matrix import INPUTS, TARGETS

COMPLETE_ROWS = f"""
complete AS (
    SELECT * FROM training_matrix WHERE path IS NOT NULL
    AND {" AND ".join(f"NOT isnan({name})" for name in (*INPUTS, *TARGETS))})"""


def unpivot_sql(table: str, columns: Sequence[str]) -> str:
    """Build a query that unpivots ``columns`` to long format, keeping missing values."""
    return f"""
    SELECT row_id, unnest({list(columns)}) AS column_name, path,
           unnest([{", ".join(columns)}]) AS value
    FROM {table}"""


SCALED_INPUTS = f"""
WITH {COMPLETE_ROWS},
scaled AS (
    SELECT row_id, column_name, min(value) FILTER (isfinite(value)) OVER w AS low,
           max(value) FILTER (isfinite(value)) OVER w - low AS span,
           least(1, greatest(0, (value - low) / coalesce(nullif(span, 0), 1))) AS share
    FROM ({unpivot_sql("complete", INPUTS)}) WINDOW w AS (PARTITION BY column_name))
SELECT row_id, list(share ORDER BY column_name) AS features, target_1 AS label
FROM scaled JOIN complete USING (row_id) GROUP BY ALL"""

BLEND_AND_RADIUS = """
SELECT row_id, 1 + 0.5 * a + 0.25 * b AS blend, sqrt(a * a + b * b) AS radius
FROM (SELECT row_id, coalesce(nullif(input_02, 'NaN'), 0) AS a,
             coalesce(nullif(input_01, 'NaN'), 0) AS b FROM training_matrix)"""
