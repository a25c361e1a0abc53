"""Read and transform raw instrument exports, which have one row per setting.

The *entity* is the tuning file that a row came from, the *machine* is the instrument, and the
*feature* is the setting's full name. A *reading* is a row with a numeric value.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, substring, substring_index, when
from pyspark.sql.types import NumericType

from gaugeworks.functions.basic import any_of, null_as_false
from gaugeworks.functions.numbers import PLAIN_DECIMAL, is_plain_decimal, parse_number
from gaugeworks.functions.text import base_name, join_with_placeholder
from gaugeworks.functions.times import parse_timestamp
from gaugeworks.operators.profile import count_dropped
from gaugeworks.sources.ordered_csv import CsvReadResult, open_ordered_csv
from gaugeworks.sources.versioned import save_table
from gaugeworks.workspace import observe, estimate_task_count

log = logging.getLogger(__name__)

PATH_SEPARATOR = "\\"
HEADERS = ("header_1", "header_2", "header_3", "header_4", "header_5")
EXPORT_COLUMNS = ("file_name", "last_write_time", *HEADERS, "value")

# Placeholder for a missing header level in a feature name.
MISSING_HEADER = "None"
# Delimiters that identify a compound value: dimensions, such as 512x512, or a list.
COMPOUND_DELIMITERS = ("x", ",")


def entity() -> Column:
    """Return the file's base name; same-named files in different folders are one entity."""
    return base_name("file_name", PATH_SEPARATOR).alias("entity")


def machine() -> Column:
    """Return the third segment of the file path, or null if there are fewer than three."""
    parent_path, machine_path = (
        substring_index("file_name", PATH_SEPARATOR, depth) for depth in (2, 3)
    )
    return when(
        parent_path != col("file_name"), base_name(machine_path, PATH_SEPARATOR)
    ).alias("machine")


def feature() -> Column:
    """Return the five header levels joined by dots."""
    return join_with_placeholder(HEADERS, ".", MISSING_HEADER).alias("feature")


def number() -> Column:
    """Parse the value as a finite number, or return null."""
    return parse_number(col("value").cast("string")).alias("number")


def is_compound() -> Column:
    """Check whether the value holds dimensions or a list rather than a scalar; false for null."""
    return null_as_false(
        any_of(col("value").contains(delimiter) for delimiter in COMPOUND_DELIMITERS)
    )


def is_non_numeric() -> Column:
    """Check whether the value is non-null text that is neither compound nor a valid number."""
    is_non_decimal = null_as_false(~is_plain_decimal(col("value").cast("string")))
    return is_non_decimal & ~is_compound() & number().isNull()


def drop_compound_values(raw: DataFrame) -> DataFrame:
    """Drop rows with compound values, keeping nulls. No-op if the column is already numeric."""
    already_numeric = isinstance(raw.schema["value"].dataType, NumericType)
    return raw if already_numeric else raw.filter(~is_compound())


def parse_feature_values(raw: DataFrame) -> DataFrame:
    """Return ``row_order``, ``feature`` and ``number`` (null if non-numeric) for every row."""
    return raw.select("row_order", feature(), number())


def count_filtered_values(raw: DataFrame) -> DataFrame:
    """Count dropped compound values and remaining null and non-numeric values per machine."""
    return raw.groupBy(machine()).agg(
        *count_dropped(is_compound()),
        count_if(col("value").isNull()).alias("null_values"),
        count_if(is_non_numeric()).alias("non_numbers"),
    )


def read_exports(
    spark: SparkSession,
    path: str,
    suffix: str = "",
    columns: Sequence[str] = EXPORT_COLUMNS,
) -> CsvReadResult:
    """Read a CSV export with a header row, or a folder of them, preserving file order.

    Empty fields become null, except for the file name, which stays an empty string. Each file must
    contain all ``EXPORT_COLUMNS``, even if ``columns`` selects only a subset.
    """
    read_rows, unread = open_ordered_csv(spark, path, EXPORT_COLUMNS, suffix=suffix)
    return CsvReadResult(
        _to_measurements(read_rows(only=["row_order", *columns]), columns), unread
    )


def read_exports_with_non_decimal_rows(
    spark: SparkSession, path: str
) -> tuple[CsvReadResult, DataFrame]:
    """Like :func:`read_exports`, but also return the rows whose value is not a plain decimal.

    This small subset includes all non-numeric values and is far cheaper to scan than the full data.
    """
    read_rows, unread = open_ordered_csv(spark, path, EXPORT_COLUMNS)
    non_decimal_rows = _to_measurements(read_rows({"value": PLAIN_DECIMAL}))
    return CsvReadResult(_to_measurements(read_rows()), unread), non_decimal_rows


def build_machine_features(
    raw: DataFrame, output_path: str
) -> tuple[DataFrame, dict[str, int]]:
    """Write the long-format training table of machine, feature and value.

    Returns the table and the ``rows_read`` and ``rows_dropped`` metrics observed during the write.
    """
    observed, metrics = observe(
        raw, rows_read=count("*"), rows_dropped=count_if(is_compound())
    )
    filtered = drop_compound_values(observed)
    table = save_table(
        filtered.select("row_order", "file_name", machine(), feature(), "value"),
        output_path,
    )
    log.info("Read %(rows_read)s rows and dropped %(rows_dropped)s", metrics.get)
    return table, metrics.get


def build_machine_features_from_folder(
    spark: SparkSession, folder: str, output_path: str, suffix: str = ".txt"
) -> tuple[DataFrame, dict[str, int]]:
    """Run :func:`build_machine_features` on the exports in a folder (non-recursive)."""
    exports = read_exports(spark, folder, suffix, ["file_name", *HEADERS, "value"])
    return build_machine_features(exports.all_rows(), output_path)


def archive_by_month(raw: DataFrame, archive_path: str) -> DataFrame:
    """Overwrite the Parquet archive, partitioned by ``month``, and return the saved table.

    Rows without a valid timestamp go to the ``unknown`` partition. A partitioned write sorts each
    task's rows, so the data is first split into fixed-size ranges by month and ``row_order``.
    """
    has_timestamp = parse_timestamp("last_write_time").isNotNull()
    month = when(
        has_timestamp, substring("last_write_time", 1, len("yyyy-MM"))
    ).otherwise("unknown")
    num_partitions = estimate_task_count(raw.sparkSession, raw.count())
    partitioned = raw.withColumn("month", month).repartitionByRange(
        num_partitions, "month", "row_order"
    )
    return save_table(partitioned, archive_path, partition_by=["month"])


def _to_measurements(
    records: DataFrame, columns: Sequence[str] = EXPORT_COLUMNS
) -> DataFrame:
    rows = records.select("row_order", *columns)
    return rows.fillna({"file_name": ""}) if "file_name" in columns else rows
