"""Queries that export measurements and training rows to files and read them back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gaugeworks.plans.measurements import archive_by_month, build_machine_features
from gaugeworks.plans.training.matrix import TrainingSpec, export_rows
from gaugeworks.sources.csv_files import read_csv_inferred
from gaugeworks.sources.tables import read_table
from gaugeworks.workspace import scratch_path


def prepare_machine_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the long-format training table of machine, feature and value.

    For CSV input, use :func:`gaugeworks.plans.measurements.build_machine_features_from_folder`.
    """
    raw_df = read_table(spark, data_dir, "measurements")
    features_df, _ = build_machine_features(
        raw_df, scratch_path(spark, "machine-features")
    )
    return features_df


def archive_measurements_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw measurements as Parquet, partitioned by month."""
    raw_df = read_table(spark, data_dir, "measurements")
    return archive_by_month(raw_df, scratch_path(spark, "archive"))


def export_training_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the complete training rows as CSV and read them back with schema inference."""
    complete_df = TrainingSpec().complete_rows(
        read_table(spark, data_dir, "training_matrix")
    )
    export = export_rows(complete_df, scratch_path(spark, "training-rows"))
    inferred_df = read_csv_inferred(spark, export.folders())
    return inferred_df.select(
        *[col(field.name).cast(field.dataType) for field in complete_df.schema]
    )
