"""Streaming ingestion and monitoring of measurements.

Late data is always accepted, so there is no watermark; the state is one small row per grouping key.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from gaugeworks.functions.times import parse_timestamp
from gaugeworks.operators.profile import moments
from gaugeworks.plans.measurements import (
    entity,
    parse_feature_values,
    is_compound,
    machine,
)
from gaugeworks.streaming.core import Schedule, UpsertTable


def start_landing(
    measurements: DataFrame, table: str, schedule: Schedule
) -> StreamingQuery:
    """Append every row, with its ``entity``, to a Parquet table exactly once."""
    writer = measurements.select("*", entity()).writeStream.format("parquet")
    return schedule.start(writer.option("path", table))


def feature_statistics_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of count, mean, population standard deviation and range per feature."""
    return UpsertTable(spark, path, ["feature"], revision="n")


def start_feature_statistics(
    measurements: DataFrame, path: str, schedule: Schedule
) -> StreamingQuery:
    """Start a query that keeps the :func:`feature_statistics_table` at ``path`` up to date."""
    statistics = (
        parse_feature_values(measurements).groupBy("feature").agg(*moments("number"))
    )
    table = feature_statistics_table(measurements.sparkSession, path)
    return table.follow(statistics.filter(col("n") > 0), schedule)


def daily_counts_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of row counts per machine and write date.

    It counts all rows, rows dropped by the value filter, and null values.
    """
    return UpsertTable(spark, path, ["machine", "day"], revision="rows_seen")


def start_daily_counts(
    measurements: DataFrame, path: str, schedule: Schedule
) -> StreamingQuery:
    """Start a query that keeps the :func:`daily_counts_table` at ``path`` up to date."""
    day = parse_timestamp("last_write_time").cast("date").alias("day")
    counts = measurements.groupBy(machine(), day).agg(
        count("*").alias("rows_seen"),
        count_if(is_compound()).alias("rows_dropped"),
        count_if(col("value").isNull()).alias("null_values"),
    )
    return daily_counts_table(measurements.sparkSession, path).follow(counts, schedule)
