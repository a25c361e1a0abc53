"""Functions to decode, parse and format CSV content stored in a column.

Records are comma-delimited and end with LF or CRLF. A field that starts with a double quote may
contain commas, line breaks and escaped (doubled) quotes, and should end at its closing quote; a
quote anywhere else is treated literally. Empty lines outside quotes are skipped. All quantifiers
are possessive, so the patterns run in linear time and constant stack space on input of any length.
"""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    decode,
    format_string,
    is_valid_utf8,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    substr,
    substring,
    transform,
    try_validate_utf8,
    when,
)

from gaugeworks.functions.basic import ColumnOrName, any_of, column
from gaugeworks.functions.text import replace_literal

EMPTY_FILE_ERROR = "the file has no content"
UNCLOSED_QUOTE_ERROR = "a quote stays open"
TEXT_AFTER_QUOTE_ERROR = "a quoted field continues after its closing quote"

_BYTE_ORDER_MARK = b"\xef\xbb\xbf"
_LINE_END = r"(?:\r?+\n)"
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_INSIDE_QUOTES}"|(?!"))(?:[^,\r\n]++|\r(?!\n))*+'
_STRICT_FIELD = rf'(?:"{_INSIDE_QUOTES}"|(?!")(?:[^,\r\n]++|\r(?!\n))*+)'
# Match a record in few steps by stopping only at quotes and line endings, not at commas.
_RECORD = rf'(?:[^"\r\n]++|(?<![^,\n])"{_INSIDE_QUOTES}"|(?<=[^,\n])"|\r(?!\n))++'

NEXT_RECORD = rf"{_LINE_END}*+{_RECORD}{_LINE_END}"
RECORD_TEXT = rf"{_LINE_END}*+({_RECORD})?+"
# Match a field and its trailing comma, capturing the quoted part and the remainder.
FIELD_PARTS = rf'(?:"({_INSIDE_QUOTES})")?+([^,]*+),'


def is_utf8(content: ColumnOrName) -> Column:
    """Check whether the content is valid UTF-8."""
    return is_valid_utf8(column(content).cast("string"))


def decode_latin1(content: ColumnOrName) -> Column:
    """Decode bytes as Latin-1, which accepts any byte."""
    return decode(column(content).cast("binary"), "ISO-8859-1")


def decode_text(content: ColumnOrName) -> Column:
    """Strip any BOM and decode as UTF-8; if any byte is invalid, use Latin-1 for the whole file."""
    content = column(content)
    has_bom = substring(content, 1, len(_BYTE_ORDER_MARK)) == lit(_BYTE_ORDER_MARK)
    body = when(has_bom, substr(content, lit(len(_BYTE_ORDER_MARK) + 1))).otherwise(
        content
    )
    return coalesce(try_validate_utf8(body.cast("string")), decode_latin1(body))


def find_csv_error(text: ColumnOrName, header: Sequence[str]) -> Column:
    """Return an error message if the text is not valid CSV with the given header, else null."""
    text = column(text)
    names_pattern = ",".join(
        f'(?:{re.escape(name)}|"{re.escape(name)}")' for name in header
    )
    header_pattern = rf"\A{_LINE_END}*+{names_pattern}(?={_LINE_END}|\z)"
    record_pattern = rf"{_STRICT_FIELD}(?:,{_STRICT_FIELD}){{0,{len(header) - 1}}}+"
    return (
        when(
            text.rlike(rf"{header_pattern}(?:{_LINE_END}{record_pattern})*+\z"),
            lit(None),
        )
        .when(text.isNull(), EMPTY_FILE_ERROR)
        .when(
            ~text.rlike(header_pattern), f"the first record is not {','.join(header)}"
        )
        .otherwise(
            coalesce(find_quoting_error(text), too_many_fields_error(lit(len(header))))
        )
    )


def find_quoting_error(text: ColumnOrName) -> Column:
    """Return an error message if the CSV text has malformed quoting, else null."""
    text = column(text)
    return (
        when(
            text.rlike(rf"\A{_STRICT_FIELD}(?:(?:,|{_LINE_END}){_STRICT_FIELD})*+\z"),
            None,
        )
        .when(text.rlike(rf"\A(?:{_LINE_END}|{_RECORD})*+\z"), TEXT_AFTER_QUOTE_ERROR)
        .when(text.isNotNull(), UNCLOSED_QUOTE_ERROR)
    )


def too_many_fields_error(max_fields: Column) -> Column:
    return format_string("a record has more than %d fields", max_fields)


def split_records(text: ColumnOrName) -> Column:
    """Split well-formed CSV text into records in file order, including the header."""
    pattern = rf"\G{_LINE_END}*+({_RECORD})(?:{_LINE_END}|\z)"
    return regexp_extract_all(column(text), lit(pattern), 1)


def split_fields(record: ColumnOrName) -> Column:
    """Split a record into unquoted field values, using a plain split if it has no quotes."""
    record = column(record)
    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(rf"\G({_FIELD}),"), 1)
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def format_record(fields: Iterable[ColumnOrName]) -> Column:
    """Format a newline-terminated CSV record, quoting as needed. Nulls become empty fields."""

    def format_field(field: ColumnOrName) -> Column:
        text = coalesce(column(field).cast("string"), lit(""))
        quoted = concat(lit('"'), replace_literal(text, '"', '""'), lit('"'))
        return when(any_of(map(text.contains, '",\r\n')), quoted).otherwise(text)

    formatted_fields = [format_field(field) for field in fields]
    if len(formatted_fields) == 1:
        formatted_fields = [
            when(formatted_fields[0] == "", '""').otherwise(formatted_fields[0])
        ]
    return concat(concat_ws(",", *formatted_fields), lit("\n"))


def _unquote(field: Column) -> Column:
    quoted_pattern = rf'\A"({_INSIDE_QUOTES})"'
    unescaped = replace_literal(regexp_extract(field, quoted_pattern, 1), '""', '"')
    unquoted = concat(unescaped, regexp_replace(field, quoted_pattern, ""))
    return when(field.startswith('"'), unquoted).otherwise(field)
