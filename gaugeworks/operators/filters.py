"""Null-safe row filters. Null predicates count as false before negation, so no rows are lost."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame

from gaugeworks.functions.basic import (
    ColumnOrName,
    all_of,
    any_of,
    column,
    null_as_false,
    quote_identifier,
)
from gaugeworks.functions.text import matches
from gaugeworks.operators.columns import is_missing


def filter_contains(df: DataFrame, text_col: ColumnOrName, pattern: str) -> DataFrame:
    """Keep rows whose text contains a match for the regular expression."""
    return df.filter(column(text_col).rlike(pattern))


def filter_not_contains(
    df: DataFrame, text_col: ColumnOrName, pattern: str
) -> DataFrame:
    """Keep exactly the rows that :func:`filter_contains` drops, including those with null text."""
    return df.filter(~matches(text_col, pattern))


def filter_compound(df: DataFrame, *predicate_groups: Sequence[Column]) -> DataFrame:
    """Keep rows that satisfy every predicate in at least one group."""
    return df.filter(any_of(all_of(predicates) for predicates in predicate_groups))


def is_listed(scope: Column, name_col: ColumnOrName, values: Iterable[str]) -> Column:
    """Return whether a row satisfies ``scope`` and its name is in ``values``."""
    return null_as_false(scope & column(name_col).isin(list(values)))


def exclude_listed(
    df: DataFrame, scope: Column, name_col: ColumnOrName, values: Iterable[str]
) -> DataFrame:
    """Drop rows that satisfy ``scope`` and whose name is in ``values``."""
    return df.filter(~is_listed(scope, name_col, values))


def is_complete_row(df: DataFrame, ignoring: Iterable[str] = ()) -> Column:
    """Return whether a row has no null or NaN values outside the ignored columns."""
    ignored_cols = set(ignoring)
    return all_of(
        ~is_missing(df, name) for name in df.columns if name not in ignored_cols
    )


def drop_null_rows(df: DataFrame, ignoring: Iterable[str] = ()) -> DataFrame:
    """Drop rows with a null or NaN value outside the ignored columns."""
    return df.dropna(
        subset=[quote_identifier(name) for name in df.drop(*ignoring).columns]
    )
