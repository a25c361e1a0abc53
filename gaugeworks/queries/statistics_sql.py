"""DuckDB SQL equivalents of the non-approximate queries in :mod:`gaugeworks.queries.statistics`."""

from gaugeworks.plans.training.matrix import INPUTS, SPARES, TARGETS
from gaugeworks.queries.measurements_sql import (
    ENTITY,
    IS_COMPOUND,
    MACHINE,
    READINGS_CTES,
)
from gaugeworks.queries.training_sql import COMPLETE_ROWS, unpivot_sql

_MODEL_COLUMNS = [*INPUTS, *TARGETS]
_COLUMN_TYPES = {"row_id": "bigint", "path": "string"} | dict.fromkeys(
    [*_MODEL_COLUMNS, *SPARES], "double"
)


def _describe_sql(value_col: str) -> str:
    return f"""count({value_col}) AS n, avg({value_col}) AS mean, stddev_samp({value_col}) AS std,
       min({value_col}) AS minimum, quantile_cont({value_col}, 0.25) AS q1,
       quantile_cont({value_col}, 0.5) AS median, quantile_cont({value_col}, 0.75) AS q3,
       max({value_col}) AS maximum"""


def _column_profile_sql(position: int, name: str) -> str:
    is_string = _COLUMN_TYPES[name] == "string"
    missing_condition = (
        f"{name} IS NULL" if is_string else f"isnan({name}) IS NOT FALSE"
    )
    zero_count_expr = "NULL" if is_string else f"count(*) FILTER ({name} = 0)"
    return f"""
SELECT '{name}' AS column_name, {position} AS position, '{_COLUMN_TYPES[name]}' AS data_type,
       count(*) AS row_count, {len(_COLUMN_TYPES)} AS column_count,
       count(*) FILTER ({missing_condition}) AS missing, {zero_count_expr} AS zeros
FROM training_matrix"""


_OUTLIER_FLAGS_CTES = f"""{READINGS_CTES},
features AS (
    SELECT feature, avg(number) AS mean, stddev_pop(number) AS std,
           min(number) < max(number) AS varies,
           quantile_cont(number, 0.25) AS q1, quantile_cont(number, 0.75) AS q3
    FROM readings GROUP BY feature),
judged AS (
    SELECT row_order, feature, number, mean, q1, (number - mean) / std AS z,
           CASE WHEN number IS NOT NULL THEN varies AND abs(z) > 3 + 3e-12 END AS by_zscore,
           number < q1 OR number > q3 AS by_quartiles,
           number < q1 - 1.5 * (q3 - q1) OR number > q3 + 1.5 * (q3 - q1) AS by_tukey,
           number < q1 - 3 * (q3 - q1) OR number > q3 + 3 * (q3 - q1) AS far_out
    FROM numbers LEFT JOIN features USING (feature))"""

DROPPED_ROW_COUNTS = f"""
WITH {READINGS_CTES}
SELECT {MACHINE} AS machine, count(*) AS rows_before,
       count(*) FILTER ({IS_COMPOUND}) AS rows_dropped, rows_before - rows_dropped AS rows_after,
       count(*) FILTER (value IS NULL) AS null_values,
       count(value) FILTER (number IS NULL AND NOT {IS_COMPOUND}) AS non_numbers
FROM numbers GROUP BY machine"""

TABLE_SHAPE = " UNION ALL ".join(
    _column_profile_sql(*column) for column in enumerate(_COLUMN_TYPES)
)

COLUMN_SUMMARIES = f"""
WITH {COMPLETE_ROWS}
SELECT column_name, {_describe_sql("value")}
FROM (SELECT unnest({_MODEL_COLUMNS}) AS column_name)
LEFT JOIN ({unpivot_sql("complete", _MODEL_COLUMNS)}) USING (column_name) GROUP BY column_name"""

FEATURE_SUMMARIES = f"""
WITH {READINGS_CTES} SELECT feature, {_describe_sql("number")} FROM readings GROUP BY feature"""

MACHINE_FEATURE_TOTALS = f"""
WITH {READINGS_CTES}
SELECT {MACHINE} AS machine, feature, count(*) AS n, sum(number) AS total, avg(number) AS mean,
       var_pop(number) AS variance, stddev_pop(number) AS std,
       min(number) AS minimum, max(number) AS maximum,
       first(row_order ORDER BY number, row_order) AS min_row,
       first(row_order ORDER BY number DESC, row_order) AS max_row
FROM readings GROUP BY machine, feature"""

FACTOR_PRODUCTS = f"""
WITH {READINGS_CTES}
SELECT entity, count(*) AS factors, product(number) AS product
FROM (SELECT {ENTITY} AS entity, arg_min(number, row_order) AS number
      FROM readings WHERE header_5 = 'Factor' GROUP BY entity, feature)
GROUP BY entity"""

ZSCORE_OUTLIERS = f"WITH {_OUTLIER_FLAGS_CTES} SELECT row_order, feature, number, z FROM judged WHERE by_zscore"

TUKEY_OUTLIERS = f"""
WITH {_OUTLIER_FLAGS_CTES}
SELECT row_order, feature, number, CASE WHEN number < q1 THEN 'low' ELSE 'high' END AS side,
       CASE WHEN far_out THEN 'outer' ELSE 'inner' END AS fence
FROM judged WHERE by_tukey"""

OUTLIER_FLAGS = f"""
WITH {_OUTLIER_FLAGS_CTES} SELECT row_order, feature, number, by_zscore, by_quartiles, by_tukey FROM judged"""

NUMBERS_WITHOUT_OUTLIERS = f"""
WITH {_OUTLIER_FLAGS_CTES} SELECT row_order, feature, number FROM judged WHERE by_tukey IS NOT TRUE"""

NUMBERS_WITH_OUTLIERS_REPLACED = f"""
WITH {_OUTLIER_FLAGS_CTES}
SELECT row_order, feature, CASE WHEN by_tukey THEN mean ELSE number END AS number,
       by_tukey IS TRUE AS replaced
FROM judged"""

ROWS_WITHOUT_OUTLIERS = f"""
WITH outlying AS (
    SELECT row_id FROM ({unpivot_sql("training_matrix", _MODEL_COLUMNS)}) WHERE isfinite(value)
    WINDOW w AS (PARTITION BY column_name)
    QUALIFY min(value) OVER w < max(value) OVER w
        AND abs(value - avg(value) OVER w) > (3 + 3e-12) * stddev_pop(value) OVER w)
SELECT row_id, path, target_1 FROM training_matrix ANTI JOIN outlying USING (row_id)"""
