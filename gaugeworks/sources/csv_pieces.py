"""Divide CSV files of any size and name into splits that can be parsed independently.

Spark's readers skip some file names, infer compression from others, do not expose record
positions, and read a multiline CSV file in a single task. Here tasks read raw byte ranges instead.
A first pass finds the record boundaries in each block for both possible initial states, inside and
outside quotes; a small summary per block then resolves the actual state. Each split is read with
its file's header, so it is a self-contained CSV file. Only the block summaries are ever shuffled.
"""

import codecs
import re
from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count_if,
    expr,
    greatest,
    ifnull,
    last,
    lit,
    max_by,
    pmod,
    when,
)
from pyspark.sql.types import StructType

from gaugeworks.functions import csv_text
from gaugeworks.sources.files import Batches, location_prefix, map_files, with_file_size
from gaugeworks.sources.folder import Folder
from gaugeworks.workspace import checkpoint, shuffle_partitions, estimate_task_count

BLOCK_BYTES_SETTING = "spark.gaugeworks.csvBlockBytes"
DEFAULT_BLOCK_BYTES = 2 * 2**20
LONGEST_RECORD_BYTES = 2**29

RECORD_TOO_LONG_ERROR = f"a record is longer than {LONGEST_RECORD_BYTES} bytes"

_RECORD_ENDS_TYPE = (
    "struct<records: bigint, first: bigint, last: bigint, open: boolean>"
)
_BLOCK_SCAN_TYPE = f"struct<utf8: boolean, too_long: boolean, outside: {_RECORD_ENDS_TYPE}, inside: {_RECORD_ENDS_TYPE}>"
_NEXT_RECORD = re.compile(csv_text.NEXT_RECORD.encode())
_RECORD_TEXT = re.compile(csv_text.RECORD_TEXT)
_FIELD_PARTS = re.compile(csv_text.FIELD_PARTS)
_LINE_SEARCH_BYTES = 2**16
_SPLIT_COLUMNS = ["path", "size_bytes", "utf8", "header_end", "start", "end"]


def plan_splits(files_df: DataFrame, root: str) -> DataFrame:
    """Return one row per split of each distinct ``path`` under ``root``, for :func:`read_splits`.

    ``first_row`` is the number of data records before the split, and ``records`` counts all records
    that end in its block. Every file has a split with ``block`` 0. A file with a ``fault``, such as
    an unclosed quote, has only that split, with no data.
    """
    spark = files_df.sparkSession
    block_bytes = int(spark.conf.get(BLOCK_BYTES_SETTING, str(DEFAULT_BLOCK_BYTES)))
    paths_df = (
        files_df.select("path")
        .repartition(shuffle_partitions(spark), "path")
        .distinct()
    )
    block_expr = f"explode(sequence(0, (greatest(size_bytes, 1) - 1) div {block_bytes})) AS block"
    blocks_df = with_file_size(paths_df, root, col("path")).selectExpr("*", block_expr)
    scanned_df = map_files(
        _spread(blocks_df),
        root,
        partial(_scan_block, block_bytes),
        ["path", "size_bytes", "block"],
        f"scan {_BLOCK_SCAN_TYPE}",
    )
    return checkpoint(_resolve_quote_state(scanned_df))


def read_splits(splits_df: DataFrame, root: str, keep: Sequence[str]) -> DataFrame:
    """Return the ``keep`` columns and ``content``: the header plus the split's records, or null.

    Content is returned as UTF-8. A file containing any invalid UTF-8 is decoded entirely as Latin-1.
    """
    input_df = _spread(splits_df).select(*dict.fromkeys([*keep, *_SPLIT_COLUMNS]))
    return map_files(
        input_df, root, _read_split, _SPLIT_COLUMNS, "content binary"
    ).select(*keep, "content")


def read_fields(
    splits_df: DataFrame,
    root: str,
    keep: Sequence[str],
    width: int,
    null_tokens: Sequence[str] = (),
    exclude_patterns: Mapping[int, str] | None = None,
) -> DataFrame:
    """Return each data record's ``keep`` columns, ``position`` in its file, and selected fields.

    ``field_0``, ``field_1`` and so on hold the strings at the ``width`` column indices in the
    split's ``places``. A field is null if the record is too short or the value is in
    ``null_tokens``. The task count scales with the record count to keep task size bounded, so the
    rows can be grouped without being materialized first.

    Args:
        exclude_patterns: regexes by field index; a record is dropped if any of these fields
            matches or is null.
    """
    root, keep = location_prefix(splits_df.sparkSession, root), list(keep)
    added_ddl = [
        "position bigint",
        *(f"field_{index} string" for index in range(width)),
    ]
    schema = StructType(
        [*splits_df.select(*keep).schema, *StructType.fromDDL(", ".join(added_ddl))]
    )

    def read_partition(batches: Batches) -> Batches:
        folder = Folder(root)
        tokens = pa.array(null_tokens, pa.string())
        for batch in batches:
            for index, split in enumerate(batch.to_pylist()):
                content = _read_split(folder, *(split[name] for name in _SPLIT_COLUMNS))
                count, fields = _parse_split(content, split["places"])
                fields = [_replace_null_tokens(values, tokens) for values in fields]
                passthrough = [pa.repeat(batch[name][index], count) for name in keep]
                positions = np.arange(count) + split["first_row"]
                table = pa.table([*passthrough, positions, *fields], schema.names)
                for field, pattern in (exclude_patterns or {}).items():
                    matches = pc.match_substring_regex(table[f"field_{field}"], pattern)
                    table = table.filter(pc.invert(matches))
                yield from table.to_batches()

    record_count = splits_df.agg(F.sum("records")).first()[0] or 0
    partitioned_df = _spread(
        splits_df, estimate_task_count(splits_df.sparkSession, record_count)
    )
    input_df = partitioned_df.select(
        *dict.fromkeys([*keep, *_SPLIT_COLUMNS, "first_row", "places"])
    )
    return input_df.mapInArrow(read_partition, schema)


def read_headers(splits_df: DataFrame, root: str) -> DataFrame:
    """Return each file's ``path``, ``fault`` and header (as ``content``)."""
    header_splits_df = splits_df.filter("block = 0").withColumn("end", col("start"))
    return read_splits(header_splits_df, root, ["path", "fault"])


def _spread(blocks_df: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Repartition blocks round-robin, since each small row represents a large byte range."""
    num_partitions = num_partitions or shuffle_partitions(blocks_df.sparkSession)
    partition_id = pmod(F.hash("path") + col("block"), lit(num_partitions)).cast("int")
    return blocks_df.repartitionById(num_partitions, partition_id)


def _resolve_quote_state(scanned_df: DataFrame) -> DataFrame:
    """Determine whether each block starts inside quotes and derive the split boundaries.

    A block preserves the quote state, toggles it, or resets it to a fixed value. Its initial state
    is therefore the state after the last reset, with all toggles since then applied.
    """
    file_window = Window.partitionBy("path")
    preceding = file_window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    opens_quote = col("scan.outside.open")
    stays_open = col("scan.inside.open")
    reset_state = when(
        opens_quote == stays_open, opens_quote.cast("long") + col("flips")
    )
    in_quotes = (
        ifnull(last(reset_state, True).over(preceding), lit(0)) + col("flips")
    ) % 2 == 1
    scan_error = when(
        bool_or("scan.too_long").over(file_window), RECORD_TOO_LONG_ERROR
    ).when(
        max_by("ends.open", "block").over(file_window), csv_text.UNCLOSED_QUOTE_ERROR
    )
    header_end = ifnull(F.min("ends.first").over(file_window), lit(0))
    ranges_df = (
        scanned_df.withColumn(
            "flips", count_if(opens_quote & ~stays_open).over(preceding)
        )
        .withColumn(
            "ends", when(in_quotes, col("scan.inside")).otherwise(col("scan.outside"))
        )
        .select(
            *["path", "size_bytes", "block", "ends"],
            col("ends.records").alias("records"),
            scan_error.alias("fault"),
            bool_and("scan.utf8").over(file_window).alias("utf8"),
            header_end.alias("header_end"),
            greatest(F.max("ends.last").over(preceding), header_end).alias("start"),
            greatest(F.sum("ends.records").over(preceding) - 1, lit(0)).alias(
                "first_row"
            ),
        )
    )
    max_length = greatest(
        "header_end", F.max(col("ends.first") - col("start")).over(file_window)
    )
    length_error = when(max_length > LONGEST_RECORD_BYTES, RECORD_TOO_LONG_ERROR)
    return (
        ranges_df.withColumn("fault", ifnull("fault", length_error))
        .withColumn("end", expr("if(fault IS NULL, greatest(start, ends.last), start)"))
        .filter("block = 0 OR end > start")
        .drop("ends")
    )


def _scan_block(
    block_bytes: int, folder: Folder, path: str, size: int | None, block: int
):
    """Scan the lines that start in a block for record boundaries and UTF-8 validity."""
    if size is None:
        return None
    start = block * block_bytes
    end = min((block + 1) * block_bytes, size)
    with folder.open(path) as file:
        start = _find_next_line_start(file, start - 1, end) if block else 0
        limit = min(end + LONGEST_RECORD_BYTES, size)
        end = _find_next_line_start(file, end - 1, limit) if start < end else end
        if end == limit < size:
            return True, True, None, None
        data = file.read_at(end - start, start)
    if not block and data.startswith(codecs.BOM_UTF8):
        start = len(codecs.BOM_UTF8)
        data = data.removeprefix(codecs.BOM_UTF8)
    # A final line without a line feed still counts as a record, even a lone carriage return.
    lines = data if data.endswith(b"\n") or not data else data + b" \n"
    inside_ends = _find_record_ends(b'"' + lines, start - 1, end) if block else None
    outside_ends = _find_record_ends(lines, start, end)
    utf8 = data.isascii() or data.decode(errors="replace").encode() == data
    return utf8, False, outside_ends, inside_ends or outside_ends


def _find_next_line_start(file: pa.NativeFile, start: int, limit: int) -> int:
    """Return the offset after the first line feed in ``[start, limit)``, or ``limit`` if none."""
    for offset in range(start, limit, _LINE_SEARCH_BYTES):
        newline_index = file.read_at(
            min(_LINE_SEARCH_BYTES, limit - offset), offset
        ).find(b"\n")
        if newline_index >= 0:
            return offset + newline_index + 1
    return limit


def _find_record_ends(lines: bytes, offset: int, limit: int) -> tuple:
    """Return the record count, the first and last end offsets, and whether a quote is left open."""
    no_empty_lines = b"\n\n" not in lines and (
        b"\r" not in lines or b"\n\r\n" not in lines
    )
    count = first_end = last_end = 0
    while record := _NEXT_RECORD.match(lines, last_end):
        count, first_end, last_end = count + 1, first_end or record.end(), record.end()
        if no_empty_lines:
            # Up to the next quote every line is a record, so counting line feeds is enough.
            quote_index = lines.find(b'"', last_end)
            last_end = (
                lines.rfind(b"\n", 0, quote_index if quote_index >= 0 else None) + 1
            )
            count += lines.count(b"\n", record.end(), last_end)
    end_offsets = [
        min(offset + end, limit) if count else None for end in (first_end, last_end)
    ]
    return count, *end_offsets, b'"' in lines[last_end:]


def _read_split(
    folder: Folder,
    path: str,
    size: int | None,
    utf8: bool,
    header_end: int,
    start: int,
    end: int,
) -> bytes | None:
    if size is None:
        return None
    with folder.open(path) as file:
        header = file.read_at(
            header_end if header_end <= LONGEST_RECORD_BYTES else 0, 0
        )
        data = header.removeprefix(codecs.BOM_UTF8) + file.read_at(end - start, start)
    return codecs.BOM_UTF8 + (data if utf8 else data.decode("latin-1").encode())


def _parse_split(content: bytes, places: Sequence[int]) -> tuple[int, list]:
    """Return a split's data record count and a string array for each column index in ``places``.

    Arrow's reader treats a lone carriage return as a line ending, handles NUL bytes unreliably and
    rejects records with differing field counts. Such splits fall back to the regex parser.
    """
    if (
        b"\0" in content
        or b"\r" in content
        and content.count(b"\r") != content.count(b"\r\n")
    ):
        return _parse_split_with_regex(content, places)
    names = [f"f{index}" for index in places]
    types = dict.fromkeys(names, pa.string())
    read_opts = csv.ReadOptions(
        use_threads=False, block_size=len(content) + 1, autogenerate_column_names=True
    )
    convert_opts = csv.ConvertOptions(column_types=types, include_columns=list(types))
    parse_opts = csv.ParseOptions(newlines_in_values=True)
    try:
        table = csv.read_csv(
            pa.BufferReader(content), read_opts, parse_opts, convert_opts
        ).slice(1)
    except pa.ArrowInvalid:
        return _parse_split_with_regex(content, places)
    return len(table), [table[name] for name in names]


def _replace_null_tokens(values: pa.Array, tokens: pa.Array) -> pa.Array:
    """Replace values found in ``tokens`` with null.

    Uses ``take`` because Arrow's ``if_else`` computes wrong offsets for sliced string arrays.
    """
    mask = np.asarray(pc.is_in(values, tokens), bool)
    return (
        values.take(pa.array(np.arange(len(values)), mask=mask))
        if mask.any()
        else values
    )


def _parse_split_with_regex(content: bytes, places: Sequence[int]) -> tuple[int, list]:
    def parse_fields(record: str) -> list[str]:
        if '"' not in record:
            return record.split(",")
        parts = _FIELD_PARTS.findall(record + ",")
        return [quoted.replace('""', '"') + unquoted for quoted, unquoted in parts]

    raw_records = _RECORD_TEXT.findall(content.decode("utf-8-sig"))
    records = [parse_fields(text) for text in raw_records if text][1:]
    columns = (
        [row[index] if index < len(row) else None for row in records]
        for index in places
    )
    return len(records), [pa.array(values, pa.string()) for values in columns]
