"""Profiling, summary statistics and outlier detection for measurements and the training matrix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from gaugeworks.operators import outliers, profile
from gaugeworks.operators.ordering import deduplicate_keep_first
from gaugeworks.operators.quartiles import describe, describe_numeric
from gaugeworks.operators.trimming import trim_until_stable
from gaugeworks.plans import measurements
from gaugeworks.plans.measurements import entity, feature, machine, number
from gaugeworks.plans.screening import screen_outliers
from gaugeworks.plans.training.matrix import INPUTS, TARGETS, TrainingSpec
from gaugeworks.sources.tables import read_table
from gaugeworks.sources.versioned import save_table
from gaugeworks.workspace import materialize, scratch_path

_BY_FEATURE = ["feature"]


def count_dropped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows dropped by the value filter and remaining null or non-numeric rows per machine."""
    return measurements.count_filtered_values(
        read_table(spark, data_dir, "measurements")
    )


def profile_table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the training matrix: shape, schema, and missing and zero counts per column."""
    return profile.profile_shape(read_table(spark, data_dir, "training_matrix"))


def describe_training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles for each input and target.

    Only complete rows are included.
    """
    complete_df = TrainingSpec().complete_rows(
        read_table(spark, data_dir, "training_matrix")
    )
    return describe_numeric(complete_df, [*INPUTS, *TARGETS])


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles for each feature."""
    return describe(_read_feature_values(spark, data_dir), "number", _BY_FEATURE)


def describe_features_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`describe_features`, but in a single pass with approximate quartiles."""
    return describe(
        _read_feature_values(spark, data_dir), "number", _BY_FEATURE, exact=False
    )


def reduce_machine_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings by machine and feature.

    Returns count, sum, mean, variance, stddev, and the min and max with their ``row_order``.
    """
    raw_df = read_table(spark, data_dir, "measurements")
    values_df = raw_df.select(machine(), feature(), number(), "row_order")
    return profile.aggregate_column(
        values_df, "number", "row_order", ["machine", "feature"]
    ).select(
        *[
            "machine",
            "feature",
            "n",
            "total",
            "mean",
            "variance",
            "std",
            "minimum",
            "maximum",
        ],
        col("min_at").alias("min_row"),
        col("max_at").alias("max_row"),
    )


def product_of_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the product of each file's scale factors, using the first reading of each factor."""
    factors_df = read_table(spark, data_dir, "measurements").filter(
        col("header_5") == "Factor"
    )
    values_df = factors_df.select(entity(), feature(), number(), "row_order")
    readings_df = values_df.filter(col("number").isNotNull())
    grouped_by_entity = deduplicate_keep_first(
        readings_df, ["entity", "feature"], "row_order"
    ).groupBy("entity")
    return grouped_by_entity.agg(
        count("*").alias("factors"), profile.product("number").alias("product")
    )


def outliers_by_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings more than three standard deviations from their feature's mean."""
    return outliers.find_zscore_outliers(
        _read_feature_values(spark, data_dir), "number", _BY_FEATURE
    )


def outliers_by_tukey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings outside their feature's inner or outer Tukey fences."""
    return outliers.find_tukey_outliers(
        _materialize_feature_values(spark, data_dir), "number", _BY_FEATURE
    )


def outliers_by_tukey_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Tukey outliers based on approximate quartiles and return their counts per feature."""
    values_df = _read_feature_values(spark, data_dir)
    return screen_outliers(
        values_df, "number", _BY_FEATURE, scratch_path(spark, "outliers")
    )


def flag_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add z-score, quartile and Tukey outlier flags to every measurement."""
    methods = {
        "by_zscore": outliers.zscore(),
        "by_quartiles": outliers.outside_quartiles(),
        "by_tukey": outliers.tukey(),
    }
    return outliers.outlier_flag(
        _materialize_feature_values(spark, data_dir), "number", methods, _BY_FEATURE
    )


def remove_outlier_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop readings outside their feature's inner Tukey fences, keeping all other measurements."""
    values_df = _materialize_feature_values(spark, data_dir)
    return outliers.drop_outliers(values_df, "number", outliers.tukey(), _BY_FEATURE)


def replace_outliers_with_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace readings outside the inner Tukey fences with their feature's mean."""
    values_df = _materialize_feature_values(spark, data_dir)
    return outliers.replace_outliers_with_group_mean(
        values_df, "number", outliers.tukey(), _BY_FEATURE
    )


def trim_outliers_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a baseline per feature by iteratively removing z-score outliers until none remain."""
    values_df = materialize(_read_feature_values(spark, data_dir).drop("row_order"))
    return trim_until_stable(values_df, "number", _BY_FEATURE)


def remove_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the training rows that have no outlier in any input or target."""
    matrix_df = read_table(spark, data_dir, "training_matrix")
    inliers_df = outliers.remove_rows_with_outliers(matrix_df, [*INPUTS, *TARGETS])
    return save_table(inliers_df, scratch_path(spark, "kept")).select(
        "row_id", "path", "target_1"
    )


def _read_feature_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return measurements.parse_feature_values(
        read_table(spark, data_dir, "measurements")
    )


def _materialize_feature_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the parsed values for queries that make three or more passes.

    Parsing is far more expensive than rereading the materialized result.
    """
    return materialize(_read_feature_values(spark, data_dir))
