"""Numeric parsing functions. Invalid input returns null instead of failing the job."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nanvl, regexp_extract, when

from gaugeworks.functions.basic import ColumnOrName, column
from gaugeworks.functions.text import WHITE_SPACE, replace_literal

# This pattern behaves the same in the Spark and Arrow regex engines.
PLAIN_DECIMAL = r"\A-?[0-9]{1,300}(?:\.[0-9]*)?\z"

_DECIMAL = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_AMOUNT = r"[+-]?[0-9]{1,16}(?:\.[0-9]{1,2})?"


def is_finite(number: ColumnOrName) -> Column:
    """Return false for NaN and infinities, and null for null. Spark orders NaN above infinity."""
    return F.abs(column(number)) < math.inf


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(number), column(number))


def nan_to_null(number: ColumnOrName) -> Column:
    """Replace NaN with null."""
    return nanvl(column(number), lit(None))


def is_plain_decimal(text: ColumnOrName) -> Column:
    """Check for plain decimal notation: a fast test matching most numbers and no invalid input."""
    return column(text).rlike(PLAIN_DECIMAL)


def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite decimal such as ``-4``, ``+.5`` or ``2E-1`` as a double; null if invalid.

    A cast alone would also accept ``NaN``, ``1e999`` and ``1.5d``. Nearly all values are plain
    decimals, which are always finite and skip the slower general pattern. Invalid text is never
    cast, because a failed cast is far more expensive than a successful one.
    """
    text = column(text)
    fallback = finite_or_null(_extract_trimmed(text, _DECIMAL).try_cast("double"))
    is_decimal = text.rlike(_build_padded_pattern(_DECIMAL))
    return when(is_plain_decimal(text), text.try_cast("double")).when(
        is_decimal, fallback
    )


def parse_grouped_number(text: ColumnOrName) -> Column:
    """Parse an amount with comma thousands separators as an exact ``decimal(18,2)``, else null."""
    digits = _extract_trimmed(replace_literal(text, ",", ""), _AMOUNT)
    return digits.try_cast("decimal(18,2)")


def _extract_trimmed(text: Column, pattern: str) -> Column:
    return regexp_extract(text, _build_padded_pattern(pattern), 1)


def _build_padded_pattern(pattern: str) -> str:
    return rf"\A{WHITE_SPACE}*+({pattern}){WHITE_SPACE}*+\z"
