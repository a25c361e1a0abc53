"""Tests that large exports and many small reports avoid unnecessary scans, batches and copies."""

from unittest.mock import Mock

from pyspark.sql.functions import spark_partition_id

from gaugeworks.plans import measurements
from gaugeworks.plans.scoring import job
from gaugeworks.plans.scoring.classes import Classifier
from gaugeworks.plans.scoring.predictions import ModelSet
from gaugeworks.sources import files
from gaugeworks.sources.csv_files import format_header_line
from gaugeworks.sources.csv_pieces import BLOCK_BYTES_SETTING
from gaugeworks.sources.folder import Folder
from gaugeworks.workspace import ROWS_PER_TASK_SETTING, create_local_df
from tests.helpers import settings


def write_export(path, values) -> str:
    """Write a synthetic export with one record per value and return its path."""
    records = "".join(f"a.alg,,h,,,,,{value}\n" for value in values)
    path.write_text(format_header_line(measurements.EXPORT_COLUMNS) + records, "utf-8")
    return str(path)


def test_large_export_is_split_across_partitions(spark, tmp_path):
    export_path = write_export(tmp_path / "all.csv", range(20_000))
    with settings(spark, {ROWS_PER_TASK_SETTING: 1_000, BLOCK_BYTES_SETTING: 4_096}):
        df = measurements.read_exports(spark, export_path).rows
        valid_df = df.filter("value = string(row_order) AND header_2 IS NULL")
        sizes = [
            size for _, size in valid_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(sizes) == 20_000 and max(sizes) <= 1_500


def test_reports_non_numeric_values_without_materializing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(job, "materialize", Mock(wraps=job.materialize))
    values = ["1.5", "off", "", " 2e-1 ", "9" * 400, "2x2", '"1\n2"', "-3.", "-", "٣"]
    export_path = write_export(tmp_path / "all.csv", values)
    schema = (
        "line_no bigint, feature_key string, lower_limit double, upper_limit double"
    )
    setup = job.ScoringSetup(
        Classifier([]), ModelSet([]), create_local_df(spark, [], schema)
    )
    problems_df = job.score_files(spark, export_path, f"{tmp_path}/out", setup).problems
    actual = sorted(problems_df.select("row_order", "detail").collect())
    assert actual == [(1, "off"), (4, "9" * 400), (6, "1\n2"), (8, "-"), (9, "٣")]
    job.materialize.assert_not_called()


def test_batches_files_by_total_bytes():
    def batch_sizes(file_size: int, num_files: int) -> list[int]:
        return list(
            map(
                len,
                files._batch_by_bytes(
                    lambda sizes: map(bytes, sizes), [file_size] * num_files
                ),
            )
        )

    assert batch_sizes(100, 1_000) == [1_000]
    assert batch_sizes(2**20, 20) == [8, 8, 4]


def test_bulk_write_uses_staging_directory_and_cleans_up(tmp_path):
    with Folder.for_writing(f"file:{tmp_path}/", 1_000) as folder:
        with folder.create("a.csv") as stream:
            stream.write(b"a")
            assert [entry.is_dir() for entry in tmp_path.iterdir()] == [True]
        folder.write("below/b.csv", b"b")
    assert sorted(entry.name for entry in tmp_path.rglob("*")) == [
        "a.csv",
        "b.csv",
        "below",
    ]
