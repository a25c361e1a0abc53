"""Read CSV files with headers, of any size or name, as string columns with record positions."""

import posixpath
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    get,
    lit,
    lower,
    nullif,
    regexp_replace,
    transform,
    when,
)

from gaugeworks.functions import csv_text
from gaugeworks.functions.basic import column, nested_literal
from gaugeworks.hadoop import is_file, qualify_path
from gaugeworks.operators.ordering import sort_with_row_number, union_all
from gaugeworks.sources.csv_pieces import plan_splits, read_fields, read_headers
from gaugeworks.sources.files import is_marker_file, list_folder
from gaugeworks.workspace import checkpoint, create_local_df

# Lets row_order fit in a long for up to 33 million files of 274 billion rows each.
_MAX_ROWS_PER_FILE = 2**38


class CsvReadResult(NamedTuple):
    """Rows from the readable files, plus the ``file`` and ``problem`` of each unreadable one."""

    rows: DataFrame
    unread: DataFrame

    def all_rows(self) -> DataFrame:
        """Return the rows, raising ``ValueError`` if any file was unreadable."""
        if failure := self.unread.first():
            raise ValueError(f"Cannot read {failure['file']}: {failure['problem']}")
        return self.rows


class CsvSource(NamedTuple):
    """CSV files with precomputed splits and headers, which can be parsed repeatedly.

    ``rows()`` returns all records. ``rows({column: pattern})`` filters during parsing, dropping
    records where that column is null or matches the RE2 pattern; positions are unaffected.
    ``rows(only=names)`` prunes to those columns, avoiding the cost of transferring the others.
    """

    rows: Callable[..., DataFrame]
    unread: DataFrame


def read_ordered_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    aliases: Mapping[str, str] | None = None,
    null_tokens: Sequence[str] = ("",),
    suffix: str = "",
) -> CsvReadResult:
    """Read a CSV file, or all files directly in a directory, tracking record order.

    Rows contain ``file``, ``position``, ``row_order`` and the requested columns as strings.
    ``position`` is the zero-based record index within a file, excluding the header. ``row_order``
    is globally unique, ordered by file name and position; in the first file it equals the position.

    Each file is decoded as UTF-8, or entirely as Latin-1 if any byte is invalid. Columns are
    resolved by name against each file's header, ignoring case, spaces and underscores. Only marker
    files such as ``_SUCCESS`` are skipped silently; other unreadable entries are reported with
    their error. Every action on the rows parses the files again.

    Args:
        aliases: mapping from column name to an alternative header name.
        suffix: when reading a directory, include only file names with this suffix.
    """
    source = open_ordered_csv(spark, path, columns, aliases, null_tokens, suffix)
    return CsvReadResult(source.rows(), source.unread)


def open_ordered_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    aliases: Mapping[str, str] | None = None,
    null_tokens: Sequence[str] = ("",),
    suffix: str = "",
) -> CsvSource:
    """Like :func:`read_ordered_csv`, but return a source for repeated, optionally filtered scans."""
    root, entries = _find_files(spark, path, suffix)
    splits = plan_splits(entries.filter("NOT is_folder"), root)
    layouts = checkpoint(
        _resolve_column_indices(read_headers(splits, root), columns, aliases or {})
    )
    readable_files = sort_with_row_number(
        layouts.filter("problem IS NULL"), ["path"], "file_no", start=0
    )
    non_empty_splits = splits.filter("end > start").join(readable_files, "path")

    def read_rows(
        unless: Mapping[str, str] | None = None, only: Sequence[str] = ()
    ) -> DataFrame:
        unless = unless or {}
        required_cols = [
            name for name in columns if not only or name in only or name in unless
        ]
        exclude_patterns = {
            required_cols.index(name): pattern for name, pattern in unless.items()
        }
        field_indices = array(
            *(get("places", columns.index(name)) for name in required_cols)
        )
        projected_splits = non_empty_splits.withColumns(
            {"file": col("path"), "places": field_indices.cast("array<int>")}
        )
        file_cols = ["file"] if not only or "file" in only else []
        fields = read_fields(
            projected_splits,
            root,
            [*file_cols, "file_no"],
            len(required_cols),
            null_tokens,
            exclude_patterns,
        )
        records = fields.select(
            *file_cols,
            "position",
            (col("file_no") * _MAX_ROWS_PER_FILE + col("position")).alias("row_order"),
            *[
                col(f"field_{index}").alias(name)
                for index, name in enumerate(required_cols)
            ],
        )
        return records.select(*map(column, only)) if only else records

    subdirs = entries.filter("is_folder").withColumn("problem", lit("it is a folder"))
    unreadable = union_all([layouts.filter("problem IS NOT NULL"), subdirs])
    return CsvSource(read_rows, unreadable.select(col("path").alias("file"), "problem"))


def _find_files(spark: SparkSession, path: str, suffix: str) -> tuple[str, DataFrame]:
    """Return the root directory and its entries to read, as ``path`` and ``is_folder``."""
    if is_file(spark, path):
        parent_dir, name = posixpath.split(qualify_path(spark, path))
        return parent_dir, create_local_df(
            spark, [(name, False)], "path string, is_folder boolean"
        )
    entries = list_folder(spark, path).filter(~is_marker_file(col("path")))
    if suffix:
        entries = entries.filter(col("path").endswith(suffix) & ~col("is_folder"))
    return path, checkpoint(entries)


def _resolve_column_indices(
    headers: DataFrame, columns: Sequence[str], aliases: Mapping[str, str]
) -> DataFrame:
    """Return each file's indices of the requested columns (``places``) or error (``problem``)."""

    def normalize_name(name: Column) -> Column:
        return lower(regexp_replace(name, r"[\s_]", ""))

    def find_index(candidate_names: Column) -> Column:
        positions = [
            nullif(array_position("names", normalize_name(candidate_names[i])), lit(0))
            for i in (0, 1)
        ]
        return (coalesce(*positions) - 1).cast("int")

    header = get(csv_text.split_records(csv_text.decode_text("content")), 0)
    requested_cols = nested_literal(
        [[name, aliases.get(name)] for name in columns], "array<array<string>>"
    )
    missing_col = get(
        F.filter(
            requested_cols, lambda candidate_names: find_index(candidate_names).isNull()
        ),
        0,
    )[0]
    missing_col_error = when(
        col("names").isNotNull(), concat(lit("it has no column "), missing_col)
    )
    return headers.withColumn(
        "names", transform(csv_text.split_fields(header), normalize_name)
    ).select(
        "path",
        transform(requested_cols, find_index).alias("places"),
        coalesce("fault", missing_col_error).alias("problem"),
    )
