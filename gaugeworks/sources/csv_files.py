"""Read and write CSV with headers: exports, per-group files and small files in a binary column."""

import csv
import io
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    coalesce,
    col,
    concat,
    exists,
    get,
    lit,
    posexplode_outer,
    size,
    transform,
    when,
)

from gaugeworks.functions import csv_text
from gaugeworks.functions.basic import ColumnOrName, column, nested_literal
from gaugeworks.functions.text import null_if_sentinel
from gaugeworks.sources.files import write_text_files
from gaugeworks.sources.versioned import CSV_OPTIONS, VersionedTable

BAD_COLUMN_PREFIX = "the column "


def read_csv_inferred(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read CSV files with headers and infer the schema, which requires an extra scan."""
    return spark.read.options(**CSV_OPTIONS).csv(paths, inferSchema=True)


def export_csv(
    df: DataFrame, path: str, index: str | None = None, with_index: bool = True
) -> VersionedTable:
    """Overwrite the export at ``path`` as CSV with headers and return the versioned table.

    The ``index`` column is written first, or omitted if ``with_index`` is false.
    """
    index_columns = [index] if index and with_index else []
    output_columns = [*index_columns, *(name for name in df.columns if name != index)]
    table = VersionedTable(df.sparkSession, path)
    table.replace(df.select(*map(column, output_columns)), "csv")
    return table


def write_csv_per_group(
    df: DataFrame,
    root: str,
    path: Column,
    order_by: ColumnOrName,
    columns: Sequence[str],
) -> DataFrame:
    """Write one CSV file with a header per distinct ``path`` and return the paths.

    Rows are sorted by ``order_by``. Groups may be of any size.
    """
    record = csv_text.format_record(columns)
    return write_text_files(
        df, root, path, column(order_by), record, format_header_line(columns)
    )


def format_header_line(columns: Sequence[str]) -> str:
    """Format ``columns`` as a CSV header line."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerow(columns)
    return buffer.getvalue()


def parse_csv_contents(
    files_df: DataFrame, header: Sequence[str], null_tokens: Sequence[str] = ("",)
) -> DataFrame:
    """Parse the binary ``content`` column as CSV, decoding as UTF-8 with a Latin-1 fallback.

    The result has the other columns of ``files_df``, ``problem``, ``row_no`` and a string column
    for each name in ``header``. Every file produces one row with a null ``row_no``, where
    ``problem`` holds the parse error, if any. Valid files also produce data rows numbered from 0.
    """
    decoded_df = files_df.withColumn("_text", csv_text.decode_text("content"))
    validated_df = decoded_df.withColumn(
        "problem", csv_text.find_csv_error("_text", header)
    )
    field_positions = {name: lit(position) for position, name in enumerate(header)}
    return _explode_records(
        files_df,
        validated_df,
        csv_text.split_records("_text"),
        field_positions,
        null_tokens,
    )


def parse_csv_by_name(
    files_df: DataFrame,
    columns: Sequence[str],
    allowed_names: Column,
    null_tokens: Sequence[str] = ("",),
) -> DataFrame:
    """Like :func:`parse_csv_contents`, but resolve ``columns`` by name from each file's header.

    Columns may appear in any order; missing ones are null. If a header name is duplicated or not
    in the row's ``allowed_names`` array, ``problem`` starts with ``BAD_COLUMN_PREFIX``.
    """
    header_names = col("_names")
    records = col("_records")
    unknown_name = get(array_except(header_names, allowed_names), 0)
    duplicate_name = get(
        F.filter(header_names, lambda name, i: array_position(header_names, name) <= i),
        0,
    )
    has_extra_fields = exists(
        records, lambda record: size(csv_text.split_fields(record)) > size(header_names)
    )
    parse_error = coalesce(
        when(col("_text").isNull(), csv_text.EMPTY_FILE_ERROR),
        when(header_names.isNull(), "the file has no header"),
        concat(lit(BAD_COLUMN_PREFIX), unknown_name, lit(" is unknown")),
        concat(lit(BAD_COLUMN_PREFIX), duplicate_name, lit(" is repeated")),
        csv_text.find_quoting_error("_text"),
        when(has_extra_fields, csv_text.too_many_fields_error(size(header_names))),
    )
    requested_names = nested_literal(list(columns), "array<string>")
    header_positions = transform(
        requested_names, lambda name: array_position(header_names, name).cast("int") - 1
    )
    validated_df = (
        files_df.withColumn("_text", csv_text.decode_text("content"))
        .withColumn("_records", csv_text.split_records("_text"))
        .withColumn("_names", csv_text.split_fields(get(records, 0)))
        .withColumns({"problem": parse_error, "_places": header_positions})
    )
    field_positions = {
        name: get("_places", index) for index, name in enumerate(columns)
    }
    return _explode_records(
        files_df, validated_df, records, field_positions, null_tokens
    )


def _explode_records(
    files_df: DataFrame,
    validated_df: DataFrame,
    records: Column,
    field_positions: Mapping[str, Column],
    null_tokens: Sequence[str],
) -> DataFrame:
    """Explode valid files to one row per record; missing fields and ``null_tokens`` become null."""
    passthrough_columns = [
        column(name) for name in files_df.columns if name != "content"
    ]
    record_position = col("_place")
    valid_records = when(col("problem").isNull(), records)
    exploded_df = validated_df.select(
        "*", posexplode_outer(valid_records).alias("_place", "_record")
    )
    parsed_df = exploded_df.withColumns(
        {
            "row_no": when(record_position > 0, record_position.cast("long") - 1),
            "_fields": when(record_position > 0, csv_text.split_fields("_record")),
        }
    )
    fields = [
        null_if_sentinel(get("_fields", position), *null_tokens).alias(name)
        for name, position in field_positions.items()
    ]
    return parsed_df.select(*passthrough_columns, "problem", "row_no", *fields)
