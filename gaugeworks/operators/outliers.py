"""Outlier detection and handling using z-scores, quartiles or Tukey's fences.

Statistics are aggregated per group and joined back, so a group never has to fit in one task.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    greatest,
    least,
    sqrt,
    struct,
    try_divide,
    when,
    zip_with,
)

from gaugeworks.functions.arrays import array_build
from gaugeworks.functions.basic import column, null_as_false
from gaugeworks.functions.numbers import is_finite, nan_to_null
from gaugeworks.operators.joins import lookup_join
from gaugeworks.operators.profile import moments, compute_elementwise_moments
from gaugeworks.operators.quartiles import summarize

DEFAULT_ZSCORE_THRESHOLD = 3.0
# Tukey's fences, in interquartile ranges (Exploratory Data Analysis, 1977).
INNER_FENCE = 1.5
OUTER_FENCE = 3.0

# If one of ten values differs from the rest, its |z| is exactly 3; rounding must not flag it. The
# error in the mean grows with the values' magnitude and sqrt(n), so the tolerance does too. It is
# capped at a tiny fraction of the standard deviation, or it would mask outliers at low variance.
ROUNDING_TOLERANCE_PER_VALUE = 16 * 2.0**-52
MAX_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class OutlierMethod:
    """An outlier predicate that takes a value and the struct of its group's statistics."""

    is_outlier: Callable[[Column, Column], Column]
    needs_quartiles: bool


def zscore(threshold: float = DEFAULT_ZSCORE_THRESHOLD) -> OutlierMethod:
    """Flag values strictly more than ``threshold`` population standard deviations from the mean."""

    def is_outlier(value: Column, stats: Column) -> Column:
        magnitude = greatest(-stats["minimum"], stats["maximum"])
        tolerance = magnitude * ROUNDING_TOLERANCE_PER_VALUE * sqrt(stats["n"])
        max_deviation = threshold * stats["std"] + least(
            tolerance, MAX_ROUNDING_TOLERANCE * stats["std"]
        )
        return F.abs(value - stats["mean"]) > max_deviation

    return OutlierMethod(is_outlier, needs_quartiles=False)


def tukey(reach: float = INNER_FENCE) -> OutlierMethod:
    """Flag values strictly more than ``reach`` interquartile ranges below q1 or above q3."""

    def is_outlier(value: Column, stats: Column) -> Column:
        margin = reach * (stats["q3"] - stats["q1"])
        return (value < stats["q1"] - margin) | (value > stats["q3"] + margin)

    return OutlierMethod(is_outlier, needs_quartiles=True)


def outside_quartiles() -> OutlierMethod:
    """Flag values strictly below q1 or above q3, which is about half of all values."""
    return tukey(reach=0.0)


def join_group_statistics(
    df: DataFrame, summary_df: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Join a per-group summary to each row as a ``statistics`` struct."""
    stat_cols = [name for name in summary_df.columns if name not in group_by]
    stats_df = summary_df.select(
        *map(column, group_by), struct(*stat_cols).alias("statistics")
    )
    return lookup_join(df, stats_df, group_by, null_safe=True)


def with_statistics(
    df: DataFrame, value_col: str, group_by: Sequence[str], quartiles: bool
) -> DataFrame:
    """Add a ``statistics`` struct with the group's moments and, optionally, its quartiles."""
    if quartiles:
        summary_df = summarize(df, value_col, group_by)
    else:
        summary_df = df.groupBy(*map(column, group_by)).agg(
            *moments(nan_to_null(value_col))
        )
    return join_group_statistics(df, summary_df, group_by)


def outlier_flag(
    df: DataFrame,
    value_col: str,
    methods: Mapping[str, OutlierMethod],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add one flag column per method, keeping all rows. Flags are null for missing values."""
    needs_quartiles = any(method.needs_quartiles for method in methods.values())
    flags = {name: _is_outlier(method, value_col) for name, method in methods.items()}
    return (
        with_statistics(df, value_col, group_by, needs_quartiles)
        .withColumns(flags)
        .drop("statistics")
    )


def drop_outliers(
    df: DataFrame, value_col: str, method: OutlierMethod, group_by: Sequence[str] = ()
) -> DataFrame:
    """Drop outlier rows, keeping rows with a missing value."""
    with_stats_df = with_statistics(df, value_col, group_by, method.needs_quartiles)
    return with_stats_df.filter(~null_as_false(_is_outlier(method, value_col))).drop(
        "statistics"
    )


def replace_outliers_with_group_mean(
    df: DataFrame, value_col: str, method: OutlierMethod, group_by: Sequence[str] = ()
) -> DataFrame:
    """Replace outliers with their group's mean (outliers included) and add a ``replaced`` flag."""
    is_replaced = null_as_false(_is_outlier(method, value_col))
    new_value = when(is_replaced, col("statistics.mean")).otherwise(column(value_col))
    with_stats_df = with_statistics(df, value_col, group_by, method.needs_quartiles)
    return with_stats_df.withColumns(
        {value_col: new_value, "replaced": is_replaced}
    ).drop("statistics")


def find_zscore_outliers(
    df: DataFrame,
    value_col: str,
    group_by: Sequence[str] = (),
    threshold: float = DEFAULT_ZSCORE_THRESHOLD,
) -> DataFrame:
    """Return rows whose absolute z-score exceeds ``threshold``, with the signed score as ``z``."""
    z = try_divide(column(value_col) - col("statistics.mean"), col("statistics.std"))
    with_stats_df = with_statistics(df, value_col, group_by, quartiles=False)
    return (
        with_stats_df.filter(_is_outlier(zscore(threshold), value_col))
        .withColumn("z", z)
        .drop("statistics")
    )


def find_tukey_outliers(
    df: DataFrame,
    value_col: str,
    group_by: Sequence[str] = (),
    summary_df: DataFrame | None = None,
) -> DataFrame:
    """Return rows outside the inner fences, with their ``side`` and outermost ``fence`` exceeded.

    Fences use exact quartiles, or the per-group ``q1`` and ``q3`` from ``summary_df`` if provided.
    """
    summary_df = (
        summarize(df, value_col, group_by) if summary_df is None else summary_df
    )
    side = when(column(value_col) < col("statistics.q1"), "low").otherwise("high")
    fence = when(_is_outlier(tukey(OUTER_FENCE), value_col), "outer").otherwise("inner")
    return (
        join_group_statistics(df, summary_df, group_by)
        .filter(_is_outlier(tukey(INNER_FENCE), value_col))
        .withColumns({"side": side, "fence": fence})
        .drop("statistics")
    )


def remove_rows_with_outliers(
    df: DataFrame, columns: Sequence[str], threshold: float = DEFAULT_ZSCORE_THRESHOLD
) -> DataFrame:
    """Drop rows of a wide DataFrame that have a z-score outlier in any of the given columns.

    Statistics are computed once over each column's finite values, before any rows are dropped.
    """
    values = array_build(columns).cast("array<double>")
    is_outlier = zscore(threshold).is_outlier
    flags = zip_with(
        values,
        compute_elementwise_moments(df, values),
        lambda value, stats: is_finite(value) & is_outlier(value, stats),
    )
    return df.filter(~null_as_false(array_contains(flags, True)))


def _is_outlier(method: OutlierMethod, value_col: str) -> Column:
    return method.is_outlier(nan_to_null(value_col), col("statistics"))
