"""Compare each SQL-expressible query with its reference SQL on edge-case data."""

import pytest

from gaugeworks.queries import (
    arrays,
    arrays_sql,
    exports,
    exports_sql,
    feeds,
    feeds_sql,
    scoring,
    scoring_sql,
    shaping,
    shaping_sql,
    statistics,
    statistics_sql,
    training,
    training_sql,
)
from tests.helpers import assert_matches_sql
from tests.rough_tables import write_empty_tables

QUERIES = [
    (scoring.score_measurement_files, scoring_sql.PREDICTION_REPORT),
    (scoring.write_prediction_reports, scoring_sql.REPORT_LINES),
    (scoring.list_scoring_problems, scoring_sql.SCORING_PROBLEMS),
    (scoring.limit_breaches_by_entity, scoring_sql.LIMIT_BREACHES),
    (scoring.classify_measurements, scoring_sql.FEATURE_CLASSES),
    (scoring.prepare_measurements, scoring_sql.PREPARED_VALUES),
    (scoring.pivot_feature_matrix, scoring_sql.FEATURE_MATRIX),
    (scoring.pivot_listed_features, scoring_sql.LISTED_FEATURE_COLUMNS),
    (scoring.parse_model_manifest, scoring_sql.MANIFEST_MODELS),
    (scoring.gather_model_inputs, scoring_sql.INPUT_VECTORS),
    (scoring.model_input_coverage, scoring_sql.INPUT_COVERAGE),
    (scoring.score_manifest_models, scoring_sql.MODEL_PREDICTIONS),
    (scoring.score_production_versions, scoring_sql.PRODUCTION_PREDICTIONS),
    (scoring.score_production_with_fallback, scoring_sql.PREDICTIONS_WITH_FALLBACK),
    (scoring.prediction_error_metrics, scoring_sql.PREDICTION_ERRORS),
    (feeds.load_validated_feeds, feeds_sql.LOAD_RESULTS),
    (feeds.stage_feed_tables, feeds_sql.STAGING_CONTENTS),
    (feeds.publish_live_tables, feeds_sql.LIVE_CONTENTS),
    (feeds.parse_upload_parameters, feeds_sql.UPLOAD_PARAMETERS),
    (feeds.route_and_gate_uploads, feeds_sql.ROUTES),
    (feeds.read_upload_rows, feeds_sql.UPLOAD_ROWS),
    (feeds.list_unreadable_uploads, feeds_sql.UNREADABLE_FILES),
    (feeds.inspect_upload_files, feeds_sql.FILE_PROFILES),
    (feeds.type_feed_rows, feeds_sql.TYPED_ROWS),
    (feeds.validate_uploads, feeds_sql.FILE_VALIDATION_RESULTS),
    (feeds.validate_table_rules, feeds_sql.ORDER_LINE_VALIDATION_RESULTS),
    (feeds.database_replace_staging, feeds_sql.UPLOAD_ROWS),
    (training.scale_inputs_min_max, training_sql.SCALED_INPUTS),
    (training.score_with_custom_model, training_sql.BLEND_AND_RADIUS),
    (exports.prepare_machine_features, exports_sql.MACHINE_FEATURES),
    (exports.archive_measurements_parquet, exports_sql.MEASUREMENTS_BY_MONTH),
    (exports.export_training_csv, exports_sql.EXPORTED_TRAINING_ROWS),
    (shaping.conform_training_columns, shaping_sql.CONFORMED_COLUMNS),
    (shaping.melt_training_matrix, shaping_sql.TRAINING_CELLS),
    (shaping.split_file_paths, shaping_sql.PATH_COMPONENTS),
    (shaping.concat_and_slice_headers, shaping_sql.HEADER_LABELS),
    (shaping.filter_measurements, shaping_sql.SELECTED_MEASUREMENTS),
    (shaping.list_compound_values, shaping_sql.COMPOUND_VALUES),
    (shaping.cast_measurement_values, shaping_sql.VALUES_AS_DOUBLES),
    (shaping.top_training_rows, shaping_sql.HIGHEST_TARGETS),
    (shaping.collect_search_terms, shaping_sql.SEARCH_TERMS),
    (shaping.collect_search_term_pages, shaping_sql.SEARCH_TERM_PAGES),
    (shaping.fingerprint_texts, shaping_sql.TEXT_FINGERPRINTS),
    (shaping.sort_readings, shaping_sql.SORTED_NUMBERS),
    (shaping.top_readings, shaping_sql.HIGHEST_READINGS),
    (statistics.count_dropped_rows, statistics_sql.DROPPED_ROW_COUNTS),
    (statistics.profile_table_shape, statistics_sql.TABLE_SHAPE),
    (statistics.describe_training_matrix, statistics_sql.COLUMN_SUMMARIES),
    (statistics.describe_features, statistics_sql.FEATURE_SUMMARIES),
    (statistics.reduce_machine_features, statistics_sql.MACHINE_FEATURE_TOTALS),
    (statistics.product_of_factors, statistics_sql.FACTOR_PRODUCTS),
    (statistics.outliers_by_zscore, statistics_sql.ZSCORE_OUTLIERS),
    (statistics.outliers_by_tukey, statistics_sql.TUKEY_OUTLIERS),
    (statistics.flag_outliers, statistics_sql.OUTLIER_FLAGS),
    (statistics.remove_outlier_readings, statistics_sql.NUMBERS_WITHOUT_OUTLIERS),
    (
        statistics.replace_outliers_with_mean,
        statistics_sql.NUMBERS_WITH_OUTLIERS_REPLACED,
    ),
    (statistics.remove_outlier_rows, statistics_sql.ROWS_WITHOUT_OUTLIERS),
    (arrays.make_arrays, arrays_sql.BUILT_ARRAYS),
    (arrays.reshape_vectors, arrays_sql.RESHAPED_VECTORS),
    (arrays.slice_matrices, arrays_sql.MATRIX_SLICES),
    (arrays.vector_math, arrays_sql.SINES_AND_ROOTS),
    (arrays.reduce_vectors, arrays_sql.VECTOR_STATISTICS),
    (arrays.multiply_matrix_vector, arrays_sql.MATRIX_VECTOR_PRODUCTS),
    (arrays.compare_repeated_rows, arrays_sql.DIFFERENCES_FROM_FIRST_EXPORT),
]


@pytest.mark.parametrize(
    ("query", "sql"), QUERIES, ids=[query.__name__ for query, _ in QUERIES]
)
def test_query_matches_sql(spark, rough_data, query, sql):
    assert_matches_sql(query(spark, rough_data), sql, rough_data)


@pytest.mark.parametrize(
    "query",
    [
        scoring.pivot_feature_matrix,
        scoring.model_input_coverage,
        feeds.publish_live_tables,
        feeds.validate_table_rules,
        exports.archive_measurements_parquet,
        exports.export_training_csv,
        statistics.flag_outliers,
        statistics.profile_table_shape,
        statistics.remove_outlier_rows,
        training.scale_inputs_min_max,
    ],
)
def test_query_handles_empty_tables(spark, small_data, tmp_path, query):
    empty_data = write_empty_tables(small_data, tmp_path)
    assert_matches_sql(query(spark, empty_data), dict(QUERIES)[query], empty_data)


def test_audit_matches_sql_and_has_failure_messages(spark, rough_data):
    audit_df = feeds.append_upload_audit(spark, rough_data)
    assert_matches_sql(
        audit_df.drop("message"), feeds_sql.AUDIT_WITHOUT_MESSAGES, rough_data
    )
    assert all(bool(row.message) == (row.status == "F") for row in audit_df.collect())


def test_outbox_matches_sql_and_has_message_bodies(spark, rough_data):
    outbox_df = feeds.build_notification_outbox(spark, rough_data)
    assert_matches_sql(
        outbox_df.drop("body"), feeds_sql.OUTBOX_WITHOUT_BODIES, rough_data
    )
    assert all(row.body for row in outbox_df.collect())
