"""Functions to split, join and normalize strings. Separators are literals, never regexes."""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    get,
    greatest,
    left,
    lit,
    lower,
    md5,
    regexp_replace,
    replace,
    reverse,
    split,
    substring,
    substring_index,
    transform,
    when,
)

from gaugeworks.functions.basic import ColumnOrName, column, null_as_false

WHITE_SPACE = r"\p{IsWhite_Space}"

# The lookbehind avoids rescanning a long run of interior whitespace once per character.
_OUTER_WHITE_SPACE = rf"\A{WHITE_SPACE}++|(?<!{WHITE_SPACE}){WHITE_SPACE}++\z"


def strip(text: ColumnOrName) -> Column:
    """Strip surrounding Unicode whitespace; Spark's ``trim`` would leave tabs and line breaks."""
    return regexp_replace(column(text), _OUTER_WHITE_SPACE, "")


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase and strip a manually entered name."""
    return strip(lower(column(text)))


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether a regex matches anywhere in the text; null text returns false."""
    return null_as_false(column(text).rlike(pattern))


def replace_literal(text: ColumnOrName, old: str, new: str) -> Column:
    """Replace every occurrence of ``old``."""
    return replace(column(text), lit(old), lit(new))


def null_if_sentinel(text: ColumnOrName, *sentinels: str) -> Column:
    """Replace sentinel values such as ``NA`` with null."""
    return when(~column(text).isin(list(sentinels)), column(text))


def split_limit(
    text: ColumnOrName, separator: str, splits: int | None = None
) -> Column:
    """Split from the left at most ``splits`` times, keeping empty parts."""
    return split(
        column(text), re.escape(separator), -1 if splits is None else splits + 1
    )


def rsplit_limit(text: ColumnOrName, separator: str, splits: int) -> Column:
    """Split from the right at most ``splits`` times, returning parts in left-to-right order."""
    reversed_parts = split_limit(reverse(column(text)), separator[::-1], splits)
    return reverse(transform(reversed_parts, reverse))


def split_to_columns(
    text: ColumnOrName, separator: str, names: Sequence[str], splits: int | None = None
) -> list[Column]:
    """Split text into named columns, filling missing parts with null."""
    parts = split_limit(text, separator, splits)
    return [get(parts, index).alias(name) for index, name in enumerate(names)]


def base_name(path: ColumnOrName, separator: str) -> Column:
    """Return the text after the last separator, or the whole path if there is none."""
    return substring_index(column(path), separator, -1)


def folder_name(path: ColumnOrName, separator: str) -> Column:
    """Return the text before the last separator, or ``''`` if there is none."""
    length = (
        F.length(column(path)) - F.length(base_name(path, separator)) - len(separator)
    )
    return left(column(path), length)


def join_with_placeholder(
    parts: Iterable[ColumnOrName], separator: str, null_token: str
) -> Column:
    """Concatenate columns as strings, replacing nulls with ``null_token`` so no part is skipped."""
    strings = [coalesce(column(part).cast("string"), lit(null_token)) for part in parts]
    return concat_ws(separator, *strings)


def concat_columns(parts: Iterable[ColumnOrName], separator: str) -> Column:
    """Concatenate string columns with a separator; null if any input is null."""
    interleaved = [expr for part in parts for expr in (lit(separator), column(part))]
    return concat(*interleaved[1:])


def join_array(items: ColumnOrName, separator: str) -> Column:
    """Join an array of strings into one delimited string, without escaping."""
    return array_join(column(items), separator)


def slice_string(text: ColumnOrName, start: int, stop: int) -> Column:
    """Return ``text[start:stop]`` in code points; negative indexes count from the end."""

    def resolve_index(index: int) -> Column:
        if index >= 0:
            return lit(index)
        return greatest(F.length(column(text)) + index, lit(0))

    return substring(
        column(text),
        resolve_index(start) + 1,
        resolve_index(stop) - resolve_index(start),
    )


def md5_fingerprint(value: ColumnOrName) -> Column:
    """Return the MD5 digest of binary data or UTF-8 text as 32 lowercase hex digits."""
    return md5(column(value).cast("binary"))
