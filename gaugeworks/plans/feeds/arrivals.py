"""Route uploads and decide whether to load them, using metadata only."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when, xxhash64

from gaugeworks.functions.flags import json_flag_lookup, parse_flags
from gaugeworks.functions.text import (
    base_name,
    folder_name,
    normalize_text,
    replace_literal,
)
from gaugeworks.functions.times import format_timestamp, parse_compact_timestamp
from gaugeworks.operators.joins import lookup_join
from gaugeworks.workspace import create_local_df

UPLOAD_PARAMETER_NAMES = (
    "env",
    "feed",
    "bucket",
    "object_key",
    "archive_path",
    "archive_time",
)

# Per-environment config keys, and the only flag value that enables a feed.
FLAGS_CONFIG_KEY = "feed_flags"
DEFAULT_RECIPIENTS_CONFIG_KEY = "notify_default"
FLAG_ON = "1"

DECISION_PROCEED = "go"
DECISION_BLOCKED = "blocked"
DECISION_UNKNOWN_FEED = "unknown_feed"


def create_upload_df(
    spark: SparkSession, upload_id: int | None = None, **parameters: str
) -> DataFrame:
    """Create a single-row upload DataFrame from the parameters in ``UPLOAD_PARAMETER_NAMES``.

    ``upload_id`` defaults to a hash of the parameters, so a repeated call is a duplicate delivery.
    """
    schema = ", ".join(f"{name} string" for name in UPLOAD_PARAMETER_NAMES)
    upload = create_local_df(
        spark, [[parameters[name] for name in UPLOAD_PARAMETER_NAMES]], schema
    )
    id_expr = (
        xxhash64(*UPLOAD_PARAMETER_NAMES)
        if upload_id is None
        else lit(upload_id).cast("long")
    )
    return upload.select(id_expr.alias("upload_id"), "*")


def deduplicate_uploads(deliveries: DataFrame) -> DataFrame:
    """Keep one row per ``upload_id``; duplicate deliveries are assumed to be identical."""
    return deliveries.dropDuplicates(["upload_id"])


def parse_parameters(uploads: DataFrame) -> DataFrame:
    """Normalize names and object keys, and add ``folder``, ``file_name`` and the archive time.

    Storage events encode spaces as ``+``. Percent escapes are part of the name and are not decoded.
    """
    object_key = replace_literal("object_key", "+", " ")
    return uploads.withColumns(
        {
            "env": normalize_text("env"),
            "feed": normalize_text("feed"),
            "bucket": replace_literal("bucket", "+", " "),
            "archive_path": replace_literal("archive_path", "+", " "),
            "folder": folder_name(object_key, "/"),
            "file_name": base_name(object_key, "/"),
            "archived_at": parse_compact_timestamp("archive_time"),
        }
    ).withColumn("archived_text", format_timestamp("archived_at"))


def route_feeds(
    uploads: DataFrame, registry: DataFrame, config: DataFrame
) -> DataFrame:
    """Add the feed's registry columns (null for unknown feeds) and the email ``recipients``."""
    config_key = coalesce("recipients_key", lit(DEFAULT_RECIPIENTS_CONFIG_KEY))
    recipients = config.select("env", "item", col("value").alias("recipients"))
    routed = lookup_join(uploads, registry, ["feed"]).withColumn("item", config_key)
    return lookup_join(routed, recipients, ["env", "item"]).drop("item")


def apply_feed_flags(routed: DataFrame, config: DataFrame) -> DataFrame:
    """Add the feed's ``flag`` for its environment and the resulting load ``decision``."""
    feed_flags = config.filter(col("item") == FLAGS_CONFIG_KEY).select(
        "env", col("value").alias("_document"), parse_flags("value").alias("_flags")
    )
    decision = (
        when(col("mode").isNull(), DECISION_UNKNOWN_FEED)
        .when(col("flag") == FLAG_ON, DECISION_PROCEED)
        .otherwise(DECISION_BLOCKED)
    )
    return (
        lookup_join(routed, feed_flags, ["env"])
        .withColumn("flag", json_flag_lookup("_document", "feed", col("_flags")))
        .withColumn("decision", decision)
        .drop("_document", "_flags")
    )


def build_load_decisions(
    uploads: DataFrame, registry: DataFrame, config: DataFrame
) -> DataFrame:
    """Parse and route uploads, then apply feed flags to decide which ones to load."""
    return apply_feed_flags(
        route_feeds(parse_parameters(uploads), registry, config), config
    )
