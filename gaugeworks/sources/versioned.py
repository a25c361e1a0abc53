"""Versioned tables with atomic writes.

Plain Parquet tables do not support updates and cannot overwrite their own input, and an interrupted
overwrite loses the existing data. Here every change is a regular Spark write to a new segment
directory, followed by a single commit that lists the segments of the new table version.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from gaugeworks.functions.basic import column
from gaugeworks.operators.ordering import union_all
from gaugeworks.sources.commits import CommitLog, new_folder_name
from gaugeworks.workspace import create_local_df, observe

# By default Spark escapes quotes with a backslash and trims whitespace when writing.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

MAX_SEGMENTS = 24


class VersionedTable:
    """A directory-backed table whose readers always see a complete, consistent snapshot.

    Writes accept an optional ``progress`` record that is committed atomically with the rows, so
    that a restarted job can resume exactly where it stopped.

    Args:
        key: integer key column for :meth:`without_known`. Commits record its min/max per segment.
    """

    def __init__(self, spark: SparkSession, path: str, key: str | None = None):
        self.spark = spark
        self.path = path
        self.key = key
        self._log = CommitLog(spark, f"{path}/_commits")

    def exists(self) -> bool:
        return self._log.latest_number() > 0

    def create(self, schema: str | StructType) -> bool:
        """Create an empty table if none exists, and return whether it was created."""
        if self.exists():
            return False
        struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._log.write(1, _build_table_metadata(struct))
        return True

    def read(self) -> DataFrame:
        """Return the current snapshot. Later commits do not affect the returned DataFrame."""
        metadata = self._state()
        return self._read(metadata, metadata["segments"])

    def folders(self) -> list[str]:
        """Return the directories that contain the current snapshot's data files."""
        return [f"{self.path}/{name}" for name in self._state()["segments"]]

    def superseded_folders(self) -> list[str]:
        """Return directories used only by earlier versions, for a retention policy to expire."""
        commits = self._log.history()
        referenced_dirs = {
            f"{self.path}/{name}" for commit in commits for name in commit["segments"]
        }
        return sorted(referenced_dirs - set(self.folders()))

    def progress(self) -> dict | None:
        """Return the last committed progress record, if any."""
        return (self._log.latest()[1] or {}).get("progress")

    def replace(
        self,
        rows: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        progress: dict | None = None,
    ) -> int:
        """Overwrite the table and return the row count. ``rows`` may derive from this table."""
        metadata = _build_table_metadata(rows.schema, file_format, partition_by)
        return self._add_segment(self._log.latest_number(), metadata, rows, progress)

    def append(self, rows: DataFrame, progress: dict | None = None) -> int:
        """Append rows, creating the table if needed, and return the number written."""
        version, metadata = self._log.latest()
        return self._add_segment(
            version, metadata or _build_table_metadata(rows.schema), rows, progress
        )

    def without_known(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not already in the table.

        Only segments whose key range overlaps the input's are scanned, so the cost of a batch does
        not grow with the table as long as keys increase monotonically.
        """
        _, metadata = self._log.latest()
        if metadata is None:
            return rows
        key = column(self.key)
        min_key, max_key = rows.agg(F.min(key), F.max(key)).first()
        if min_key is None:
            return rows
        key_ranges = dict.fromkeys(
            metadata["segments"], (min_key, max_key)
        ) | metadata.get("ranges", {})
        overlapping_segments = [
            name
            for name, (segment_min, segment_max) in key_ranges.items()
            if segment_min is not None
            and segment_min <= max_key
            and segment_max >= min_key
        ]
        existing_keys = (
            self._read(metadata, overlapping_segments)
            .filter(key.between(min_key, max_key))
            .select(key)
        )
        return rows.join(
            existing_keys.join(rows.select(key), self.key, "left_semi"),
            self.key,
            "left_anti",
        )

    def compact(self, reduce: Callable[[DataFrame], DataFrame] | None = None) -> None:
        """Merge the smaller half of the segments once their count exceeds ``MAX_SEGMENTS``.

        Large segments are skipped, so a row is rewritten only a few times in the table's lifetime.
        """
        version, metadata = self._log.latest()
        sizes = metadata["segments"] if metadata else {}
        if len(sizes) <= MAX_SEGMENTS:
            return
        small_segments = sorted(sizes, key=sizes.get)[: len(sizes) // 2 + 1]
        rows = self._read(metadata, small_segments)
        retained_segments = {
            name: size for name, size in sizes.items() if name not in small_segments
        }
        compacted_df = reduce(rows) if reduce else rows.hint("rebalance")
        self._add_segment(
            version, metadata | {"segments": retained_segments}, compacted_df, None
        )

    def _state(self) -> dict:
        _, metadata = self._log.latest()
        if metadata is None:
            raise FileNotFoundError(f"No table at {self.path}")
        return metadata

    def _read(self, metadata: dict, segments: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(metadata["schema"])
        if not segments:
            return create_local_df(self.spark, [], schema)
        segment_paths = [f"{self.path}/{name}" for name in segments]
        reader = (
            self.spark.read.format(metadata["format"])
            .options(**_options(metadata))
            .schema(schema)
        )
        if not metadata["partition_by"]:
            return reader.load(segment_paths)
        return union_all([reader.load(path) for path in segment_paths]).select(
            *map(column, schema.names)
        )

    def _add_segment(
        self, version: int, metadata: dict, rows: DataFrame, progress: dict | None
    ) -> int:
        schema = StructType.fromJson(metadata["schema"])
        if _column_types(rows.schema) != _column_types(schema):
            raise ValueError(
                f"{self.path} holds {_column_types(schema)}, not {_column_types(rows.schema)}"
            )
        new_segment = new_folder_name(version + 1)
        stat_funcs = {"low": F.min, "high": F.max} if self.key else {}
        key_stats = {
            stat: agg_func(column(self.key)) for stat, agg_func in stat_funcs.items()
        }
        aligned_df = rows.select(*map(column, schema.names))
        observed_df, observation = observe(aligned_df, rows=count("*"), **key_stats)
        writer = observed_df.write.format(metadata["format"]).options(
            **_options(metadata)
        )
        writer.partitionBy(*metadata["partition_by"]).save(f"{self.path}/{new_segment}")
        row_count = observation.get["rows"]
        updates = {"segments": metadata["segments"] | {new_segment: row_count}}
        if self.key:
            key_ranges = metadata.get("ranges", {}) | {
                new_segment: [observation.get[stat] for stat in key_stats]
            }
            updates["ranges"] = {
                name: key_ranges[name]
                for name in updates["segments"]
                if name in key_ranges
            }
        if progress is not None:
            updates["progress"] = progress
        self._log.write(version + 1, metadata | updates)
        return row_count


def save_table(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the table at ``path`` and return the new snapshot."""
    table = VersionedTable(rows.sparkSession, path)
    table.replace(rows, file_format, partition_by)
    return table.read()


def _build_table_metadata(
    schema: StructType, file_format: str = "parquet", partition_by: Sequence[str] = ()
) -> dict:
    return {
        "segments": {},
        "format": file_format,
        "partition_by": list(partition_by),
        "schema": schema.toNullable().jsonValue(),
    }


def _column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}


def _options(metadata: dict) -> dict[str, str]:
    return CSV_OPTIONS if metadata["format"] == "csv" else {}
