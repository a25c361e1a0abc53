"""Test that steps buffering rows in memory scale by partition count rather than partition size."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, lit, spark_partition_id

from gaugeworks.operators.reshape import pivot_matrix
from gaugeworks.plans import measurements
from gaugeworks.plans.scoring import preparation
from gaugeworks.plans.scoring.classes import Classifier
from gaugeworks.workspace import ROWS_PER_TASK_SETTING
from tests.helpers import settings

ROWS, PER_TASK = 20_000, 1_000


@pytest.fixture
def raw(spark):
    """Yield a single-partition DataFrame with ten features per file, all in the same month."""
    with settings(spark, {ROWS_PER_TASK_SETTING: PER_TASK}):
        yield spark.range(0, ROWS, 1, 1).selectExpr(
            "id AS row_order",
            "string(id div 10) AS file_name",
            "'2024-05-01 00:00:00' AS last_write_time",
            *[f"string(id % 10) AS {header}" for header in measurements.HEADERS],
            "string(id) AS value",
        )


def max_partition_rows(df, partition_col) -> int:
    return (
        df.select(partition_col.alias("part"))
        .groupBy("part")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


def test_preparation_bounds_partition_size_and_keeps_first_row_of_hot_key(raw):
    skewed_cols = {
        "row_order": col("row_order") + ROWS,
        "file_name": lit("0"),
        "value": lit("-1"),
    }
    prepared_df = preparation.prepare_features(
        raw.withColumns(skewed_cols).union(raw), Classifier([])
    )
    assert max_partition_rows(prepared_df, spark_partition_id()) <= PER_TASK
    assert prepared_df.selectExpr(
        "count(*)", "count_if(value = row_order)"
    ).first() == (ROWS, ROWS)


def test_preparation_uses_buffered_shuffle_only_for_very_large_inputs(spark, raw):
    for rows_per_task, expected_partitions in [(25, 200), (12, 1667)]:
        with settings(spark, {ROWS_PER_TASK_SETTING: rows_per_task}):
            assert (
                preparation.prepare_features(raw, Classifier([])).rdd.getNumPartitions()
                == expected_partitions
            )


def test_hot_keys_are_isolated_without_recomputing_keys(raw, capsys):
    skewed_cols = {"row_order": col("row_order") + ROWS, "file_name": lit(None)}
    prepared_df = preparation.prepare_features(
        raw.withColumns(skewed_cols).union(raw), Classifier([])
    )
    prepared_df.explain("formatted")
    filters = [
        line for line in capsys.readouterr().out.splitlines() if "Condition :" in line
    ]
    assert filters and not any("concat_ws" in line for line in filters)
    assert sorted(row.row_order for row in prepared_df.collect()) == list(
        range(ROWS + 10)
    )


def test_pivot_matrix_bounds_partition_size(raw):
    matrix_df = pivot_matrix(raw, "file_name", "header_1", "row_order").rows
    assert max_partition_rows(matrix_df, spark_partition_id()) * 10 <= 1.5 * PER_TASK
    assert (
        matrix_df.filter("present = 10 AND cells[3] = int(file_name) * 10 + 3").count()
        == ROWS / 10
    )


def test_archive_splits_large_month_partition_across_files(raw, tmp_path):
    archive_df = measurements.archive_by_month(raw, str(tmp_path))
    assert max_partition_rows(archive_df, input_file_name()) <= 1.5 * PER_TASK
    assert (
        sorted(archive_df.collect())
        == raw.withColumn("month", lit("2024-05")).collect()
    )
