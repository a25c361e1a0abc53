"""Write and read per-entity CSV reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    lit,
    raise_error,
    regexp_replace,
    sha2,
    when,
)

from gaugeworks.functions.basic import ColumnOrName, column
from gaugeworks.functions.csv_text import format_record
from gaugeworks.functions.text import null_if_sentinel, replace_literal
from gaugeworks.operators.ordering import collect_ordered
from gaugeworks.plans.scoring.predictions import FOUND, NOT_FOUND
from gaugeworks.sources.csv_files import format_header_line, parse_csv_contents
from gaugeworks.sources.files import shorten_long_file_name, read_files, write_files

# Downstream consumers depend on this header and file naming convention.
REPORT_HEADER = ("FeatureName_io", "Prediction", "lower_limit", "upper_limit")
REPORT_PREFIX = "prediction_"
TUNING_FILE_EXTENSION = ".alg"

_UNSAFE_CHARACTER = r"[/\x00]"


def report_file_name(entity: ColumnOrName) -> Column:
    """Build a file name from the report prefix and the entity name with ``.alg`` removed.

    ``.csv`` is appended unless the name already contains ``csv``.
    """
    stem = _stem(entity)
    return concat(
        lit(REPORT_PREFIX), stem, when(stem.contains("csv"), "").otherwise(".csv")
    )


def report_path(entity: ColumnOrName) -> Column:
    """Return an entity's path relative to the report directory, independent of other entities.

    A standard ``<name>.alg`` entity has a unique report name and is stored at the top level.
    Any other entity gets its own subdirectory to avoid file name collisions.
    """
    stem = _stem(entity)
    file_name = report_file_name(entity)
    sanitized_name = shorten_long_file_name(
        regexp_replace(file_name, _UNSAFE_CHARACTER, "_"), ".csv"
    )
    is_standard_name = (
        column(entity) == concat(stem, lit(TUNING_FILE_EXTENSION))
    ) & ~stem.contains("csv")
    hashed_path = concat_ws("/", sha2(column(entity), 256), sanitized_name)
    return when(is_standard_name & (sanitized_name == file_name), file_name).otherwise(
        hashed_path
    )


def write_reports(report_df: DataFrame, report_dir: str) -> DataFrame:
    """Write each entity's report atomically, preserving existing reports for other entities.

    Returns ``entity``, ``report_file`` and ``path`` for each file written. A report has one line
    per manifest output, regardless of how many measurements the entity has.
    """
    prediction = col("prediction").cast("string")
    display_value = when(col("status") == FOUND, prediction).otherwise(NOT_FOUND)
    record = format_record(["feature_key", display_value, "lower_limit", "upper_limit"])
    csv_body = array_join(collect_ordered("record", "line"), "")
    files_df = (
        report_df.select("entity", "line", record.alias("record"))
        .groupBy("entity")
        .agg(concat(lit(format_header_line(REPORT_HEADER)), csv_body).alias("content"))
        .withColumns(
            {"report_file": report_file_name("entity"), "path": report_path("entity")}
        )
    )
    return write_files(files_df, report_dir, col("path"))


def read_reports(report_paths_df: DataFrame, report_dir: str) -> DataFrame:
    """Read the data rows back from the listed report files.

    The path list is much smaller than the files, so it is repartitioned first to use all cores.
    """
    num_partitions = report_paths_df.sparkSession.sparkContext.defaultParallelism
    files_df = read_files(
        report_paths_df.repartition(num_partitions, "path"), report_dir, col("path")
    )
    read_error = raise_error(concat_ws(": ", "path", "problem"))
    is_data_row = when(col("problem").isNull(), col("row_no").isNotNull()).otherwise(
        read_error
    )
    parsed_df = parse_csv_contents(files_df, REPORT_HEADER, null_tokens=()).filter(
        is_data_row
    )
    key_col, prediction_col, *limit_cols = REPORT_HEADER
    return parsed_df.select(
        "entity",
        col(key_col).alias("feature_key"),
        "report_file",
        (col("row_no") + 1).cast("int").alias("line"),
        when(col(prediction_col) == NOT_FOUND, NOT_FOUND)
        .otherwise(FOUND)
        .alias("status"),
        *[
            _parse_number(name).alias(name.lower())
            for name in (prediction_col, *limit_cols)
        ],
    )


def _parse_number(col_name: str) -> Column:
    """Cast to double, replacing known sentinels with null first because failed casts are slow."""
    return null_if_sentinel(col_name, "", NOT_FOUND).try_cast("double")


def _stem(entity: ColumnOrName) -> Column:
    return replace_literal(entity, TUNING_FILE_EXTENSION, "")
