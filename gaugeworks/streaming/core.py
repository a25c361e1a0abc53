"""File stream sources, checkpointed query scheduling and upsert tables."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gaugeworks.operators.ordering import deduplicate_keep_last
from gaugeworks.sources.files import is_marker_file, is_visible_to_spark, list_folder
from gaugeworks.sources.versioned import CSV_OPTIONS, VersionedTable

log = logging.getLogger(__name__)


def read_file_stream(
    spark: SparkSession,
    source_dir: str,
    schema: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Return a streaming DataFrame that reads each file arriving in a directory once.

    Files must arrive complete. A name that starts with ``_`` or ``.`` means that the file is still
    being written; :func:`report_pending_files` reports those files.
    """
    options = dict(CSV_OPTIONS) if file_format == "csv" else {}
    if files_per_batch:
        options["maxFilesPerTrigger"] = str(files_per_batch)
    # By default Spark would skip a file that is a week older than the newest one it has seen.
    reader = (
        spark.readStream.format(file_format)
        .schema(schema)
        .option("maxFileAge", "36500d")
    )
    return reader.options(**options).load(source_dir)


def report_pending_files(spark: SparkSession, source_dir: str, path: str) -> int:
    """Write a CSV report of the hidden files a stream skips until renamed, and return the count."""
    name = col("path")
    is_pending = ~col("is_folder") & ~is_visible_to_spark(name) & ~is_marker_file(name)
    pending_files = list_folder(spark, source_dir).filter(is_pending).select(name)
    count = VersionedTable(spark, path).replace(pending_files, "csv")
    if count:
        log.warning(
            "%d files of %s have hidden names; they are listed in %s",
            count,
            source_dir,
            path,
        )
    return count


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger interval for a streaming query.

    Without an ``interval`` (e.g. ``"1 minute"``), the query processes all available data and stops.
    """

    checkpoint: str
    interval: str | None = None

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )


class UpsertTable:
    """A merge-on-read table that resolves each key to the row with the highest ``revision``.

    Each batch appends only its changed rows, and older revisions are periodically compacted, so
    the cost of a batch does not grow with the table. Writes are idempotent.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], revision: str
    ):
        self._table = VersionedTable(spark, path)
        self._keys = keys
        self._revision = revision

    def upsert(self, updates_df: DataFrame) -> None:
        self._table.append(updates_df)
        self._table.compact(self._latest)

    def read(self) -> DataFrame:
        return self._latest(self._table.read())

    def follow(self, aggregated_df: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start a query that keeps the table in sync with a streaming aggregation."""
        writer = aggregated_df.writeStream.outputMode("update")
        return schedule.start(
            writer.foreachBatch(lambda batch_df, _: self.upsert(batch_df))
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        return deduplicate_keep_last(df, self._keys, self._revision)
