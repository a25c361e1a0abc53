"""Intermediate results that survive executor loss, and size-checked collection of small tables.

All results are stored in the shared directory configured by ``spark.checkpoint.dir``.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugeworks.hadoop import get_file_system, to_hadoop_path

MAX_COLLECT_ROWS = 100_000

ROWS_PER_TASK_SETTING = "spark.gaugeworks.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000

_MAX_CONCURRENT_STEPS = 8
_MAX_TASK_FACTOR = 8
_materialized: ContextVar[list[str]] = ContextVar("materialized")


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def rows_per_task(spark: SparkSession) -> int:
    """Return the target row count for tasks that buffer all their input to sort or group it."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Return the task count needed to stay within :func:`rows_per_task` and use all cores."""
    return max(-(-rows // rows_per_task(spark)), spark.sparkContext.defaultParallelism)


def estimate_shuffle_task_count(spark: SparkSession, rows: int) -> int:
    """Like :func:`estimate_task_count`, but also account for map-side shuffle memory.

    Spark streams rows to at most ``spark.shuffle.sort.bypassMergeThreshold`` reduce tasks; above
    that, each map task buffers its whole input split. Making the reduce tasks a few times larger
    than usual takes less memory.
    """
    sc = spark.sparkContext
    num_tasks = estimate_task_count(spark, rows)
    bypass_threshold = int(
        sc.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    if (
        sc.defaultParallelism
        <= bypass_threshold
        < num_tasks
        <= bypass_threshold * _MAX_TASK_FACTOR
    ):
        return bypass_threshold
    return num_tasks


def shared_folder(spark: SparkSession) -> str:
    """This application's folder inside ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="gaugeworks-"))
    return sc.getCheckpointDir()


def scratch_name(prefix: str) -> str:
    """Generate a unique name for a directory or database table."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared directory."""
    return f"{shared_folder(spark)}/{scratch_name(prefix)}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a large DataFrame as Parquet, so that later scans read only what they need."""
    spark = rows.sparkSession
    path = scratch_path(spark, "stage")
    rows.write.parquet(path)
    _materialized.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the directories that :func:`materialize` created within the block.

    This keeps a stream from filling the shared directory. DataFrames created in the block must not
    be used after it exits.
    """
    materialized_paths: list[str] = []
    token = _materialized.set(materialized_paths)
    try:
        yield
    finally:
        _materialized.reset(token)
        for path in materialized_paths:
            get_file_system(spark, path).delete(to_hadoop_path(spark, path), True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage; cheaper than Parquet for summaries."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def observe(rows: DataFrame, /, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics to be collected during the next action on the returned DataFrame."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return rows.observe(observation, *metric_exprs), observation


def checkpoint_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and compute aggregate metrics over it in the same job."""
    observed_df, observation = observe(rows, **metrics)
    return checkpoint(observed_df), observation.get


def run_concurrently(*steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently, so that short jobs can use otherwise idle executors.

    Waits for all steps and returns their results, or raises the first error in step order.
    """
    inherit_session = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_session(step)) for step in steps
        ]
    return [future.result() for future in futures]


def collect_small(
    rows: DataFrame, description: str, limit: int = MAX_COLLECT_ROWS
) -> list[Row]:
    """Collect a small config table, raising rather than truncating if it exceeds ``limit`` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"Expected at most {limit} {description}")
    return collected


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so no worker is needed to serve it."""
    return spark.createDataFrame(to_arrow_table(rows, schema))


def to_arrow_table(rows: Iterable[Sequence], schema: str | StructType) -> pa.Table:
    """Convert tuples to an Arrow table using the types of a Spark schema."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))
