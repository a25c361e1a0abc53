"""Test that streams match batch results for any micro-batch split and restart without duplicates."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from gaugeworks.operators.profile import moments
from gaugeworks.plans.measurements import count_filtered_values, parse_feature_values
from gaugeworks.queries import scoring, scoring_sql
from gaugeworks.sources.tables import MEASUREMENTS_SCHEMA, read_table
from gaugeworks.streaming import measurements
from gaugeworks.streaming.core import (
    Schedule,
    UpsertTable,
    report_pending_files,
    read_file_stream,
)
from gaugeworks.streaming.scoring import read_report, start_scoring
from tests.helpers import assert_matches_sql, assert_same_rows


@pytest.fixture(scope="module")
def raw(spark, small_data):
    return read_table(spark, small_data, "measurements")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends input rows and runs a stream from its last checkpoint."""

    def run_stream(start_query, batch_df=None) -> str:
        if batch_df is not None:
            batch_df.write.mode("append").parquet(f"{tmp_path}/inbox")
        stream_df = read_file_stream(spark, f"{tmp_path}/inbox", MEASUREMENTS_SCHEMA)
        start_query(
            stream_df, f"{tmp_path}/table", Schedule(f"{tmp_path}/progress")
        ).awaitTermination()
        return f"{tmp_path}/table"

    return run_stream


def test_rows_are_ingested_exactly_once(spark, raw, deliver):
    for batch_df in (
        raw.filter("row_order >= 900"),
        raw.filter("row_order < 900"),
        None,
    ):
        table_path = deliver(measurements.start_landing, batch_df)
    assert_same_rows(spark.read.parquet(table_path).drop("entity"), raw.collect())


def test_statistics_recover_from_failure_after_upsert(spark, raw, deliver):
    original_upsert = UpsertTable.upsert

    def upsert_then_fail(table, df):
        original_upsert(table, df)
        raise ConnectionError("stopped")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "upsert", upsert_then_fail)
        deliver(measurements.start_feature_statistics, raw.filter("row_order >= 50"))
    table_path = deliver(
        measurements.start_feature_statistics, raw.filter("row_order < 50")
    )
    expected = (
        parse_feature_values(raw)
        .dropna()
        .groupBy("feature")
        .agg(*moments("number"))
        .collect()
    )
    assert_same_rows(
        measurements.feature_statistics_table(spark, table_path).read(), expected
    )


def test_daily_counts_include_late_rows(spark, raw, deliver):
    for batch_df in (raw.filter("row_order >= 50"), raw.filter("row_order < 50")):
        table_path = deliver(measurements.start_daily_counts, batch_df)
    daily_df = measurements.daily_counts_table(spark, table_path).read()
    totals_df = daily_df.groupBy("machine").sum(
        "rows_seen", "rows_dropped", "null_values"
    )
    assert_same_rows(
        totals_df,
        count_filtered_values(raw).drop("rows_after", "non_numbers").collect(),
    )


def test_reports_update_for_late_rows_and_single_model_batches(
    spark, small_data, raw, deliver
):
    setup = scoring.load_setup(spark, small_data)
    hash_bucket = pmod(xxhash64("row_order"), lit(2))
    batch_id_col = when(col("header_1") == "Tower", 2).otherwise(hash_bucket)
    for batch_id in range(3):
        batch_df = raw.filter(batch_id_col == batch_id)
        table_path = deliver(
            lambda stream_df, *args: start_scoring(stream_df, setup, *args), batch_df
        )
    assert_matches_sql(
        read_report(spark, table_path), scoring_sql.PREDICTION_REPORT, small_data
    )


def test_files_skipped_by_stream_are_reported(spark, tmp_path):
    for name in ("a.csv", "_b.csv", ".c.csv", "_SUCCESS", ".a.csv.crc"):
        (tmp_path / name).touch()
    assert report_pending_files(spark, str(tmp_path), f"{tmp_path}/report") == 2
