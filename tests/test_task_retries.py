"""Test that no data is lost or duplicated when every task fails midway and is retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, count

from gaugeworks.operators.ordering import sort_with_row_number
from gaugeworks.sources.files import list_tree, write_files
from gaugeworks.sources.versioned import VersionedTable
from gaugeworks.workspace import checkpoint_with_metrics
from tests.helpers import assert_same_rows, settings

ROW_COUNT = 600


@pytest.fixture
def flaky_rows(spark):
    """Yield a range of ``ROW_COUNT`` IDs whose tasks fail midway through their first attempt."""

    def fail_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 10 and TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("executor lost")
            yield batch

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 10}):
        yield spark.range(ROW_COUNT, numPartitions=3).mapInArrow(
            fail_first_attempt, "id bigint"
        )


def test_append_writes_and_counts_each_row_once(spark, flaky_rows, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    assert table.append(flaky_rows) == ROW_COUNT
    assert_same_rows(table.read(), zip(range(ROW_COUNT)))


def test_metrics_ignore_failed_attempts(flaky_rows):
    assert checkpoint_with_metrics(flaky_rows, rows=count("*"))[1] == {
        "rows": ROW_COUNT
    }


def test_row_numbers_have_no_gaps(flaky_rows, many_partitions):
    assert_same_rows(
        sort_with_row_number(flaky_rows, ["id"], start=0), enumerate(range(ROW_COUNT))
    )


def test_retries_leave_no_partial_files(spark, flaky_rows, tmp_path_factory):
    root, staging_dir = (
        str(tmp_path_factory.mktemp(name)) for name in ("root", "aside")
    )
    name_col = col("id").cast("string")
    assert (
        write_files(
            flaky_rows.withColumn("content", name_col), root, name_col, staging_dir
        ).count()
        == ROW_COUNT
    )
    assert_same_rows(
        list_tree(spark, root), [(str(n), False, len(str(n))) for n in range(ROW_COUNT)]
    )
