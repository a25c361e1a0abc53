"""Queries on feed uploads: individual ingestion steps and the output tables of the validated load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gaugeworks.operators import validation
from gaugeworks.plans.feeds import arrivals, contents
from gaugeworks.plans.feeds.job import (
    RESULT_COLUMNS,
    FeedSetup,
    load_uploads,
    stage_uploads,
)
from gaugeworks.plans.feeds.tables import FeedStore
from gaugeworks.sources.jdbc import SUCCESS_STATUS, DatabaseError, get_session_database
from gaugeworks.sources.tables import read_table
from gaugeworks.sources.versioned import save_table
from gaugeworks.workspace import materialize, scratch_name, scratch_path


def load_validated_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the validated load and return each upload's outcome, staged row count and published flag."""
    return _load_feed_store(spark, data_dir).results.read().select(*RESULT_COLUMNS)


def stage_feed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest accepted upload into each staging table without publishing."""
    store = FeedStore(spark, scratch_path(spark, "feeds"))
    stage_uploads(_read_uploads(spark, data_dir), load_setup(spark, data_dir), store)
    return store.staging.read_all().withColumnRenamed("table_name", "staging_table")


def publish_live_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load and return the contents of the live tables."""
    live_tables = _load_feed_store(spark, data_dir).live
    return live_tables.read_all().withColumnRenamed("table_name", "live_table")


def append_upload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load and return the audit log: one row per upload with its actual status."""
    return _load_feed_store(spark, data_dir).audit.read()


def build_notification_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load and return the email notifications prepared for feed owners."""
    return _load_feed_store(spark, data_dir).outbox.read()


def parse_upload_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and normalize each upload's environment, feed, location and archive timestamp."""
    return arrivals.parse_parameters(
        arrivals.deduplicate_uploads(_read_uploads(spark, data_dir))
    ).select(
        *["upload_id", "env", "feed", "bucket", "folder", "file_name", "archive_path"],
        *["archived_at", "archived_text"],
    )


def route_and_gate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each upload's target tables, mode, recipients and whether its environment allows loading."""
    setup = load_setup(spark, data_dir)
    uploads_df = arrivals.deduplicate_uploads(_read_uploads(spark, data_dir))
    return arrivals.build_load_decisions(
        uploads_df, setup.registry, setup.config
    ).select(
        "upload_id",
        "staging_table",
        "live_table",
        "mode",
        "recipients",
        "flag",
        "decision",
    )


def read_upload_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of readable files as strings, and report unreadable files with a reason."""
    parsed_df = materialize(_parse_uploads(spark, data_dir))
    save_table(
        contents.get_unreadable_files(parsed_df),
        scratch_path(spark, "unreadable"),
        "csv",
    )
    return contents.get_data_rows(parsed_df)


def list_unreadable_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the uploads whose files cannot be parsed, with the reason for each."""
    return contents.get_unreadable_files(_parse_uploads(spark, data_dir))


def inspect_upload_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each file: size, encoding, checksum, row count and first upload with identical content."""
    return contents.profile_files(
        contents.get_upload_files(_read_uploads(spark, data_dir))
    )


def type_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uploaded rows with ``amount`` cast to decimal and ``booked_on`` cast to date."""
    return contents.cast_fields(
        contents.get_data_rows(_parse_uploads(spark, data_dir))
    ).drop("name")


def validate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each readable file and return its violation counts, verdict and message."""
    parsed_df = materialize(_parse_uploads(spark, data_dir))
    readable_files_df = parsed_df.filter(
        col("row_no").isNull() & col("problem").isNull()
    )
    results_df = contents.validate_with_rules(
        contents.get_data_rows(parsed_df), readable_files_df
    )
    return results_df.select(
        "upload_id",
        col("checked_rows").alias("data_rows"),
        *["missing_ids", "repeated_ids", "bad_amounts", "bad_dates"],
        validation.classify_outcome("message").alias("verdict"),
        "message",
    )


def validate_table_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the ``lineitem`` table against one rule of each type."""
    order_keys = read_table(spark, data_dir, "orders").select("o_orderkey")
    rules = [
        validation.required("required", "l_shipdate"),
        validation.in_range("range", "l_quantity", 1, 50, validation.WARNING),
        validation.allowed("allowed", "l_returnflag", ["A", "N", "R"]),
        validation.Unique("unique", ["l_orderkey", "l_linenumber"]),
        validation.ForeignKey("reference", ["l_orderkey"], order_keys),
    ]
    return validation.validate_table(read_table(spark, data_dir, "lineitem"), rules)


def database_replace_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all uploaded rows into a database staging table twice, overwriting the first load."""
    database = get_session_database(spark)
    table = scratch_name("staging")
    rows = materialize(contents.get_data_rows(_parse_uploads(spark, data_dir)))
    for _ in range(2):
        status = database.replace(rows, table)
        if status != SUCCESS_STATUS:
            raise DatabaseError(status)
    return database.read(table, split_on="upload_id")


def load_setup(spark: SparkSession, data_dir: str) -> FeedSetup:
    """Load ``feed_registry`` and ``feed_config`` into a setup with the default validation checks."""
    registry = read_table(spark, data_dir, "feed_registry")
    return FeedSetup(registry, read_table(spark, data_dir, "feed_config"))


def _read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "uploads")


def _parse_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return contents.parse_files(
        contents.get_upload_files(_read_uploads(spark, data_dir))
    )


def _load_feed_store(spark: SparkSession, data_dir: str) -> FeedStore:
    store = FeedStore(spark, scratch_path(spark, "feeds"))
    load_uploads(_read_uploads(spark, data_dir), load_setup(spark, data_dir), store)
    return store
