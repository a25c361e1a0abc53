"""Parquet table reader, and schemas for the tables that are also read as streams."""

from pyspark.sql import DataFrame, SparkSession

MEASUREMENTS_SCHEMA = (
    "row_order bigint, file_name string, last_write_time string, header_1 string, "
    "header_2 string, header_3 string, header_4 string, header_5 string, value string"
)
UPLOADS_SCHEMA = (
    "upload_id bigint, env string, feed string, bucket string, object_key string, "
    "archive_path string, archive_time string, content binary"
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
