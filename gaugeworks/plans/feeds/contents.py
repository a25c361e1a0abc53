"""Parse, profile, cast and validate the contents of uploaded files."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, sha2, when

from gaugeworks.functions.basic import any_of
from gaugeworks.functions.csv_text import is_utf8
from gaugeworks.functions.numbers import parse_grouped_number
from gaugeworks.functions.text import md5_fingerprint
from gaugeworks.functions.times import parse_date
from gaugeworks.operators import validation
from gaugeworks.operators.joins import lookup_join, split_by_bloom_filter
from gaugeworks.plans.feeds.arrivals import deduplicate_uploads
from gaugeworks.sources.csv_files import parse_csv_contents
from gaugeworks.workspace import materialize

FIELDS = ("id", "name", "amount", "booked_on")

# Field values that are parsed as null.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "None")

# Takes staged rows and their uploads; returns upload_id and message for each upload.
Validator = Callable[[DataFrame, DataFrame], DataFrame]


def get_upload_files(deliveries: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return one row per upload with ``upload_id``, ``content`` and any extra columns.

    Duplicate deliveries are detected from the IDs alone, so only their content is shuffled.
    """
    duplicate_ids = deliveries.groupBy("upload_id").count().filter("count > 1")
    files = deliveries.select("upload_id", "content", *extra_cols)
    possible_duplicates, unique_files = split_by_bloom_filter(
        files, duplicate_ids, "upload_id"
    )
    return unique_files.unionByName(deduplicate_uploads(possible_duplicates))


def parse_files(files: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Parse CSV files into string rows for :func:`get_data_rows` and :func:`get_parse_outcomes`."""
    return parse_csv_contents(files, fields, NULL_TOKENS)


def get_data_rows(parsed: DataFrame) -> DataFrame:
    """Return the data rows of all readable files."""
    return parsed.filter(col("row_no").isNotNull()).drop("problem")


def filter_rows_by_uploads(uploads: DataFrame, rows: DataFrame) -> DataFrame:
    """Keep the rows that belong to ``uploads``. Rows may be heavily skewed toward one upload."""
    return lookup_join(rows, uploads.select("upload_id"), ["upload_id"], "left_semi")


def get_unreadable_files(parsed: DataFrame) -> DataFrame:
    """Return ``upload_id`` and ``problem`` for unreadable files, which produce no data rows."""
    return parsed.filter(col("problem").isNotNull()).select("upload_id", "problem")


def get_parse_outcomes(parsed: DataFrame, *metadata_cols: str) -> DataFrame:
    """Return each file's parse error (``problem``) or, if readable, its ``data_rows`` count."""
    row_count = when(col("problem").isNull(), count("row_no"))
    return parsed.groupBy("upload_id", "problem", *metadata_cols).agg(
        row_count.alias("data_rows")
    )


def profile_files(files: DataFrame) -> DataFrame:
    """Return each file's size, MD5, encoding, row count and first upload with the same content.

    Duplicates are detected by SHA-256, since MD5 is vulnerable to collision attacks.
    """
    content = col("content")
    metadata = {
        "size_bytes": octet_length(content).cast("long"),
        "md5": md5_fingerprint(content),
        "encoding": when(is_utf8(content), "utf-8").when(
            content.isNotNull(), "latin-1"
        ),
    }
    with_metadata = files.withColumns(metadata | {"digest": sha2(content, 256)})
    profiles = materialize(
        get_parse_outcomes(parse_files(with_metadata), *metadata, "digest")
    )
    first_uploads = profiles.groupBy("digest").agg(
        F.min("upload_id").alias("first_upload_id")
    )
    with_first_upload = lookup_join(profiles, first_uploads, ["digest"])
    return with_first_upload.select(
        "upload_id", *metadata, "first_upload_id", "data_rows"
    )


def cast_fields(rows: DataFrame) -> DataFrame:
    """Cast amounts and dates; ``lossy`` flags rows where a non-null value failed to parse."""
    casts = {
        "amount": parse_grouped_number("amount"),
        "booked_on": parse_date("booked_on"),
    }
    converted = rows.withColumns({f"_{name}": expr for name, expr in casts.items()})
    lossy = any_of(col(name).isNotNull() & col(f"_{name}").isNull() for name in casts)
    replaced = converted.withColumns(
        {"lossy": lossy} | {name: col(f"_{name}") for name in casts}
    )
    return replaced.select(*rows.columns, "lossy")


def get_default_rules() -> list[validation.Rule]:
    """Return rules that fail on missing or duplicate IDs and invalid amounts; dates only warn."""
    return [
        validation.required("missing_ids", "id"),
        validation.Unique("repeated_ids", ["id"], spare_first=True),
        validation.convertible("bad_amounts", "amount", parse_grouped_number("amount")),
        validation.required("bad_dates", parse_date("booked_on"), validation.WARNING),
    ]


def validate_with_rules(
    rows: DataFrame, uploads: DataFrame, rules: Sequence[validation.Rule] | None = None
) -> DataFrame:
    """Validate all uploads in one job and count violations per rule. Implements ``Validator``."""
    rules = get_default_rules() if rules is None else rules
    counts = validation.count_violations(rows, rules, ["upload_id"], groups=uploads)
    return counts.withColumn("message", validation.result_message(rules))
