"""DuckDB SQL equivalents of the queries in :mod:`gaugeworks.queries.scoring`."""

from gaugeworks.queries.measurements_sql import ENTITY, FEATURE, IS_COMPOUND, NUMBER
from gaugeworks.queries.scoring import LISTED_FEATURES

_PREPARED_CTES = f"""
classified AS (
    SELECT m.*, {FEATURE} AS feature, rule_no, coalesce(label, 'none') AS label,
           coalesce(list_contains(r.excluded, {FEATURE}), false) AS excluded
    FROM measurements m LEFT JOIN feature_rules r
      ON (header_1_in IS NULL OR list_contains(header_1_in, header_1))
     AND (header_3_in IS NULL OR list_contains(header_3_in, header_3))
     AND (header_2_prefixes IS NULL
          OR len(list_filter(header_2_prefixes, lambda p: starts_with(header_2, p))) > 0)
     AND (header_2_contains IS NULL OR contains(header_2, header_2_contains))
     AND (header_2_equals IS NULL OR header_2 = header_2_equals)
    QUALIFY row_number() OVER (PARTITION BY row_order ORDER BY rule_no) = 1),
wanted AS (
    SELECT {ENTITY} AS entity, feature || '_' || label AS feature_key, value AS text,
           {NUMBER} AS number, row_order
    FROM classified WHERE NOT excluded AND NOT {IS_COMPOUND}),
prepared AS (
    SELECT entity, feature_key, number AS value, row_order FROM wanted
    QUALIFY row_number() OVER (PARTITION BY entity, feature_key ORDER BY row_order) = 1),
entities AS (SELECT DISTINCT entity FROM prepared)"""

_MODELS_CTES = """
definitions AS (
    SELECT model_name, min(line_no) AS first_line,
           string_split(arg_max(inputs, line_no), ',') AS inputs,
           string_split(arg_max(outputs, line_no), ',') AS outputs
    FROM model_manifest
    WHERE model_name IS NOT NULL AND inputs IS NOT NULL AND outputs IS NOT NULL
    GROUP BY model_name),
models AS (SELECT *, row_number() OVER (ORDER BY first_line) AS position FROM definitions)"""

_INPUTS_CTES = f"""{_PREPARED_CTES}, {_MODELS_CTES},
listed_inputs AS (
    SELECT model_name, generate_subscripts(inputs, 1) AS i, unnest(inputs) AS feature_key
    FROM models),
input_cells AS (
    SELECT w.*, p.value, p.row_order
    FROM (SELECT * FROM entities, listed_inputs) w
    LEFT JOIN prepared p USING (entity, feature_key)),
vectors AS (
    SELECT entity, model_name, list(value ORDER BY i) AS input_values
    FROM input_cells GROUP BY ALL)"""

_FIRST_VERSIONS = "SELECT * FROM model_versions WHERE version = 1"
_PRODUCTION_VERSIONS = """
    SELECT * FROM model_versions WHERE stage = 'production'
    QUALIFY version = max(version) OVER (PARTITION BY model_name)"""


def _predictions_ctes(versions_sql: str) -> str:
    return f"""{_INPUTS_CTES},
fitting AS (
    SELECT * FROM models JOIN ({versions_sql}) USING (model_name)
    WHERE len(intercepts) = len(outputs) AND len(weights) = len(outputs)
      AND len(list_filter(weights, lambda w: len(w) = len(inputs))) = len(outputs)),
listed_outputs AS (
    SELECT model_name, version, position, len(inputs) AS input_count,
           CAST(generate_subscripts(outputs, 1) - 1 AS INT) AS output_index,
           unnest(outputs) AS feature_key, unnest(intercepts) AS intercept, unnest(weights) AS w
    FROM fitting),
predictions AS (
    SELECT entity, o.* EXCLUDE (intercept, w),
           intercept + list_dot_product(w, list_transform(input_values, lambda x: coalesce(x, 0)))
               AS prediction,
           row_number() OVER (PARTITION BY entity, feature_key
                              ORDER BY position DESC, output_index DESC) = 1 AS is_final
    FROM vectors JOIN listed_outputs o USING (model_name))"""


def _final_predictions_sql(versions_sql: str) -> str:
    return f"""
WITH {_predictions_ctes(versions_sql)}
SELECT entity, feature_key, model_name, version, prediction FROM predictions WHERE is_final"""


_REPORT_CTES = f"""{_predictions_ctes(_FIRST_VERSIONS)},
limits AS (
    SELECT * FROM spec_limits
    QUALIFY row_number() OVER (PARTITION BY feature_key ORDER BY line_no) = 1),
report AS (
    SELECT entity, feature_key,
           CASE WHEN row_order IS NULL THEN 'Not found' ELSE 'found' END AS status,
           CASE WHEN row_order IS NOT NULL THEN prediction END AS prediction,
           lower_limit, upper_limit, value AS observed
    FROM predictions LEFT JOIN prepared USING (entity, feature_key)
    LEFT JOIN limits USING (feature_key) WHERE is_final)"""

PREDICTION_REPORT = f"WITH {_REPORT_CTES} SELECT * EXCLUDE (observed) FROM report"

REPORT_LINES = f"""
WITH {_REPORT_CTES},
lines AS (
    SELECT feature_key, CAST(row_number() OVER (ORDER BY min([position, output_index])) AS INT) line
    FROM listed_outputs GROUP BY feature_key)
SELECT entity, feature_key,
       'prediction_' || replace(entity, '.alg', '')
           || CASE WHEN contains(replace(entity, '.alg', ''), 'csv') THEN '' ELSE '.csv' END
           AS report_file,
       line, status, prediction, lower_limit, upper_limit
FROM report JOIN lines USING (feature_key)"""

SCORING_PROBLEMS = f"""
WITH {_predictions_ctes(_FIRST_VERSIONS)}
SELECT 'non_number' AS problem, feature_key AS subject, text AS detail, entity, row_order
FROM wanted WHERE text IS NOT NULL AND number IS NULL
UNION ALL
SELECT 'skipped_model', model_name,
       CASE WHEN model_name IN (SELECT model_name FROM ({_FIRST_VERSIONS}))
            THEN 'Version 1 of ' || model_name || ' has other inputs or outputs than listed'
            ELSE 'Model ' || model_name || ' has no version 1' END, NULL, NULL
FROM models ANTI JOIN fitting USING (model_name)
UNION ALL
SELECT DISTINCT 'missing_limits', feature_key, NULL, NULL, NULL
FROM listed_outputs ANTI JOIN spec_limits USING (feature_key)"""

LIMIT_BREACHES = f"""
WITH {_REPORT_CTES}
SELECT entity, count(*) AS outputs, count(*) FILTER (status = 'Not found') AS not_found,
       count(*) FILTER (prediction < low OR prediction > high) AS predicted_outside,
       count(*) FILTER (observed < low OR observed > high) AS observed_outside
FROM (SELECT *, nullif(lower_limit, 'NaN') AS low, nullif(upper_limit, 'NaN') AS high FROM report)
GROUP BY entity"""

FEATURE_CLASSES = f"WITH {_PREPARED_CTES} SELECT row_order, feature, rule_no, label, excluded FROM classified"

PREPARED_VALUES = f"WITH {_PREPARED_CTES} SELECT * FROM prepared"

FEATURE_MATRIX = f"""
WITH {_PREPARED_CTES}
SELECT entity, list(value ORDER BY feature_key) AS cells, count(row_order) AS present
FROM (SELECT * FROM entities, (SELECT DISTINCT feature_key FROM prepared))
LEFT JOIN prepared USING (entity, feature_key) GROUP BY entity"""

_PIVOT_EXPRESSIONS = ", ".join(
    f"max(value) FILTER (feature_key = '{key}') AS {name}"
    for name, key in LISTED_FEATURES.items()
)
LISTED_FEATURE_COLUMNS = f"""
WITH {_PREPARED_CTES} SELECT entity, {_PIVOT_EXPRESSIONS} FROM prepared GROUP BY entity"""

MANIFEST_MODELS = f"""
WITH {_MODELS_CTES}
SELECT model_name, CAST(position AS INT) AS position, inputs, outputs,
       CAST(len(inputs) AS INT) AS input_count, CAST(len(outputs) AS INT) AS output_count
FROM models"""

INPUT_VECTORS = f"WITH {_INPUTS_CTES} SELECT * FROM vectors"

INPUT_COVERAGE = f"""
WITH {_INPUTS_CTES}
SELECT model_name, CAST(i - 1 AS INT) AS input_index, feature_key, count(value) AS with_value,
       count(row_order) - count(value) AS with_null, count(entity) - count(row_order) AS absent
FROM listed_inputs LEFT JOIN input_cells USING (model_name, i, feature_key) GROUP BY ALL"""

MODEL_PREDICTIONS = f"""
WITH {_predictions_ctes(_FIRST_VERSIONS)}
SELECT entity, model_name, output_index, feature_key, prediction, is_final FROM predictions"""

PRODUCTION_PREDICTIONS = _final_predictions_sql(_PRODUCTION_VERSIONS)

PREDICTIONS_WITH_FALLBACK = f"""
WITH preferred AS ({PRODUCTION_PREDICTIONS}), fallback AS ({_final_predictions_sql(_FIRST_VERSIONS)})
SELECT * FROM preferred
UNION ALL SELECT * FROM fallback ANTI JOIN preferred USING (entity, feature_key)"""

PREDICTION_ERRORS = f"""
WITH {_predictions_ctes(_FIRST_VERSIONS)}
SELECT model_name, output_index, feature_key, count(*) AS n,
       avg((value - prediction) ^ 2) AS mse, sqrt(mse) AS rmse,
       avg(abs(value - prediction) / greatest(abs(value), pow(2, -52))) AS mape,
       CASE WHEN min(value) < max(value) THEN 1 - mse / var_pop(value) END AS r2,
       CASE WHEN n > input_count + 1 THEN 1 - (1 - r2) * (n - 1) / (n - input_count - 1) END
           AS adjusted_r2,
       100 * mse / nullif(min(value), 0) AS relative_error
FROM predictions JOIN prepared USING (entity, feature_key) WHERE value IS NOT NULL
GROUP BY model_name, output_index, feature_key, input_count"""
