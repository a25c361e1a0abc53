"""List, read and write individually named files from within Spark tasks.

Spark's built-in file sources list everything in one process, skip empty files and names that start
with ``_`` or ``.``, and generate their own output file names. These functions take the file names
from a column instead.
"""

import posixpath
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count_if,
    left,
    length,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    url_decode,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from gaugeworks.functions.basic import ColumnOrName, column
from gaugeworks.functions.text import base_name, replace_literal
from gaugeworks.hadoop import qualify_path
from gaugeworks.operators.ordering import union_all
from gaugeworks.sources.folder import Folder
from gaugeworks.workspace import (
    checkpoint_with_metrics,
    create_local_df,
    materialize,
    scratch_path,
    shuffle_partitions,
)

Batches = Iterator[pa.RecordBatch]

_ENTRIES_SCHEMA = "path string, is_folder boolean"
_SPANS_SCHEMA = "path string, rank bigint, part string, start bigint, length bigint"
_ENTRIES_PER_BATCH = 10_000
_FOLDERS_PER_TASK = 1_000
_MAX_NAME_BYTES = 255
_HIDDEN_PATH_PATTERN = r"(?:\A|/)(?:\.|_[^/=]*+(?:/|\z))"
# Non-data files left by writers: success markers, checksums and temporary files.
_MARKER_FILE_PATTERN = r"(?s)\A(?:_SUCCESS|\..*\.(?:crc|pending))\z"
_MAX_CONCURRENT_FILES = 8
_BYTES_PER_BATCH = 4 * 2**20


def list_tree(spark: SparkSession, root: str) -> DataFrame:
    """List ``root`` recursively, returning relative ``path``, ``is_folder`` and ``size_bytes``.

    The traversal is breadth-first, with each level's folders distributed across the cluster.
    """
    entries_df, levels = list_folder(spark, root), []
    while True:
        entries_df, metrics = checkpoint_with_metrics(
            entries_df, folders=count_if("is_folder")
        )
        levels.append(entries_df)
        if not metrics["folders"]:
            return _with_entry_sizes(union_all(levels), root)
        num_partitions = max(
            spark.sparkContext.defaultParallelism,
            metrics["folders"] // _FOLDERS_PER_TASK,
        )
        folders_df = entries_df.where("is_folder").repartition(
            min(num_partitions, metrics["folders"]), "path"
        )
        entries_df = _list_entries(folders_df.select("path"), root)


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``path`` and ``is_folder`` for each entry directly inside ``folder``."""
    return _list_entries(create_local_df(spark, [("",)], "path string"), folder)


def list_by_suffix(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """Return ``name`` and ``size_bytes`` for files directly in ``folder`` ending in ``suffix``."""
    is_match = ~col("is_folder") & col("path").endswith(suffix)
    files_df = _with_entry_sizes(list_folder(spark, folder).where(is_match), folder)
    return files_df.select(col("path").alias("name"), "size_bytes")


def read_files(df: DataFrame, root: str, path: Column) -> DataFrame:
    """Add ``content``: the bytes of the file at ``path`` under ``root``, or null if it is missing.

    ``root`` may be a bare scheme such as ``s3a://`` if the paths start with a bucket.
    """
    return map_files(df, root, Folder.read, [path], "content binary")


def with_file_size(df: DataFrame, root: str, path: Column) -> DataFrame:
    """Add ``size_bytes`` for the file at ``path`` under ``root``, or null if it is missing."""
    return map_files(df, root, Folder.size, [path], "size_bytes bigint")


def map_files(
    df: DataFrame,
    root: str,
    func: Callable,
    arguments: Sequence[ColumnOrName],
    result_ddl: str,
) -> DataFrame:
    """Add the column declared in ``result_ddl`` by calling ``func(folder, *arguments)`` per row."""
    root, (field,) = location_prefix(df.sparkSession, root), StructType.fromDDL(
        result_ddl
    )
    arrow_type = to_arrow_type(field.dataType)
    arg_columns = {
        f"_argument_{index}": column(value) for index, value in enumerate(arguments)
    }
    arg_names = list(arg_columns)

    def map_partition(batches: Batches) -> Batches:
        row_func = partial(func, Folder(root))
        with _file_mapper(root) as mapper:
            for batch in batches:
                remaining, args = (
                    batch.drop_columns(arg_names),
                    batch.select(arg_names).to_pydict(),
                )
                for values in _batch_by_bytes(
                    partial(mapper, row_func), *args.values()
                ):
                    chunk, remaining = (
                        remaining[: len(values)],
                        remaining[len(values) :],
                    )
                    yield chunk.append_column(field.name, pa.array(values, arrow_type))

    return df.withColumns(arg_columns).mapInArrow(
        map_partition, StructType([*df.schema, field])
    )


def is_marker_file(name: Column) -> Column:
    """Return whether ``name`` is a writer's success marker, checksum or temporary file."""
    return name.rlike(_MARKER_FILE_PATTERN)


def is_visible_to_spark(path: Column) -> Column:
    """Return false for paths that Spark's built-in readers would skip."""
    return ~path.rlike(_HIDDEN_PATH_PATTERN)


def percent_decode(location: Column) -> Column:
    """Decode a percent-encoded URL from Spark's readers, preserving literal plus signs."""
    return url_decode(replace_literal(location, "+", "%2B"))


def location_prefix(spark: SparkSession, root: str) -> str:
    """Return the prefix that fully qualifies a path relative to ``root``."""
    return root if root.endswith("://") else qualify_path(spark, root).rstrip("/") + "/"


def shorten_long_file_name(path: Column, suffix: str) -> Column:
    """Replace the file name with its hash plus ``suffix`` if it exceeds the file system limit."""
    name = base_name(path, "/")
    folder = left(path, length(path) - length(name))
    shortened = concat(folder, sha2(name, 256), lit(suffix))
    return when(octet_length(name) > _MAX_NAME_BYTES, shortened).otherwise(path)


def write_files(
    df: DataFrame, root: str, path: Column, staging_dir: str | None = None
) -> DataFrame:
    """Eagerly write each non-null ``content`` to its ``path`` and return the other columns.

    Each write is atomic and overwrites any existing file of the same name, so task retries are
    safe. Other files under ``root`` are not modified.

    Args:
        staging_dir: an existing folder on the same file system for temporary files. By default
            they are hidden files under ``root``, where a lost executor may leave one behind.
    """
    root = location_prefix(df.sparkSession, root)
    staging_dir = staging_dir and location_prefix(df.sparkSession, staging_dir)

    def write_partition(batches: Batches) -> Batches:
        with _file_mapper(root) as mapper:
            for batch in batches:
                non_null = batch.select(["_path", "content"]).filter(
                    batch["content"].is_valid()
                )
                with Folder.for_writing(root, len(non_null), staging_dir) as store:
                    list(mapper(store.write, *non_null.to_pydict().values()))
                yield batch.drop_columns(["_path", "content"])

    files_df = df.withColumns({"_path": path, "content": col("content").cast("binary")})
    return materialize(files_df.mapInArrow(write_partition, df.drop("content").schema))


def write_text_files(
    df: DataFrame,
    root: str,
    path: Column,
    sort_key: Column,
    text: Column,
    preamble: str = "",
) -> DataFrame:
    """Write ``text``, ordered by ``sort_key``, to one file per ``path`` and return the paths.

    Sorting and formatting are evenly distributed regardless of file size: tasks write sorted ranges
    to part files in the shared scratch folder, and each output file is assembled by copying bytes.
    """
    spark = df.sparkSession
    root, parts_dir = location_prefix(spark, root), location_prefix(
        spark, scratch_path(spark, "parts")
    )

    def merge_parts(batches: Batches) -> Batches:
        source, target = Folder(parts_dir), Folder(root)
        for batch in batches:
            for file in batch.to_pylist():
                with target.create(file["path"]) as stream:
                    stream.write(preamble.encode())
                    for span in file["spans"]:
                        source.copy(span["part"], span["start"], span["length"], stream)
            yield batch.select(["path"])

    sorted_df = df.withColumn("_path", path).orderBy("_path", sort_key)
    text_df = sorted_df.select(col("_path").alias("path"), text.alias("text"))
    spans_df = text_df.mapInArrow(
        lambda batches: _write_part(batches, parts_dir), _SPANS_SCHEMA
    )
    sorted_spans = sort_array(collect_list(struct("rank", "part", "start", "length")))
    files_df = spans_df.groupBy("path").agg(sorted_spans.alias("spans"))
    num_partitions = spark.sparkContext.defaultParallelism
    return materialize(
        files_df.repartition(num_partitions, "path").mapInArrow(
            merge_parts, "path string"
        )
    )


@contextmanager
def _file_mapper(root: str) -> Iterator[Callable]:
    """Yield the ``map`` function a task uses to process small files under ``root``.

    Remote storage is latency-bound, so it uses a thread pool. Mounted folders are processed
    sequentially because threads would contend for the GIL and the directory lock.
    """
    if root.startswith("file:"):
        yield map
    else:
        with ThreadPoolExecutor(_MAX_CONCURRENT_FILES) as pool:
            yield pool.map


def _batch_by_bytes(map_rows: Callable, *arguments: list) -> Iterator[list]:
    """Yield the results of ``map_rows`` in order, flushing a batch at the byte threshold."""
    values, buffered_bytes = [], 0
    for start in range(0, len(arguments[0]), _MAX_CONCURRENT_FILES):
        for value in map_rows(
            *(arg[start : start + _MAX_CONCURRENT_FILES] for arg in arguments)
        ):
            values.append(value)
            buffered_bytes += len(value) if isinstance(value, bytes) else 0
        if buffered_bytes >= _BYTES_PER_BATCH:
            yield values
            values, buffered_bytes = [], 0
    if values:
        yield values


def _with_entry_sizes(entries_df: DataFrame, root: str) -> DataFrame:
    """Add ``size_bytes``, repartitioning first because each folder is listed by a single task."""
    partitioned_df = entries_df.repartition(
        shuffle_partitions(entries_df.sparkSession), "path"
    )
    return with_file_size(partitioned_df, root, col("path"))


def _write_part(batches: Batches, folder: str) -> Batches:
    """Write a sorted partition to a part file and yield each path's byte range within it."""
    name = uuid.uuid4().hex
    partition_id = TaskContext.get().partitionId()
    spans = {}
    with Folder(folder).create(name) as stream:
        for batch in batches:
            runs = pc.run_end_encode(batch["path"])
            ends = runs.run_ends.to_pylist()
            for path, start, end in zip(runs.values.to_pylist(), [0, *ends], ends):
                span = {
                    "path": path,
                    "rank": partition_id,
                    "part": name,
                    "start": stream.tell(),
                }
                span = spans.setdefault(path, span)
                stream.write("".join(batch["text"][start:end].to_pylist()).encode())
                span["length"] = stream.tell() - span["start"]
    if spans:
        yield pa.RecordBatch.from_pylist(list(spans.values()))


def _list_entries(folders_df: DataFrame, root: str) -> DataFrame:
    root = location_prefix(folders_df.sparkSession, root)

    def to_record_batch(entries: list[dict]) -> pa.RecordBatch:
        types = {"path": pa.string(), "is_folder": pa.bool_()}
        return pa.RecordBatch.from_pylist(entries, pa.schema(types))

    def list_partition(batches: Batches) -> Batches:
        store, entries = Folder(root), []
        for folder in (path for batch in batches for path in batch["path"].to_pylist()):
            for name, is_folder in store.entries(folder):
                entries.append(
                    {"path": posixpath.join(folder, name), "is_folder": is_folder}
                )
                if len(entries) == _ENTRIES_PER_BATCH:
                    yield to_record_batch(entries)
                    entries = []
        yield to_record_batch(entries)

    return folders_df.mapInArrow(list_partition, _ENTRIES_SCHEMA)
