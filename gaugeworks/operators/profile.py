"""Summary statistics. All use fixed-size aggregates, so skewed groups are reduced map-side."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    posexplode,
    stddev_pop,
    struct,
    var_pop,
    when,
)
from pyspark.sql.types import NumericType

from gaugeworks.functions.basic import (
    ColumnOrName,
    column,
    nested_literal,
    null_as_false,
)
from gaugeworks.functions.numbers import finite_or_null
from gaugeworks.operators.columns import is_missing
from gaugeworks.operators.joins import lookup_join, estimate_hash_table_bytes
from gaugeworks.workspace import checkpoint_with_metrics, collect_small

# Dividing by this power of two is exact, and keeps the square of any double from overflowing.
OVERFLOW_SCALE_FACTOR = 2.0**600


def mean(value: ColumnOrName) -> Column:
    """Return the mean, which is exact if all values are equal."""
    return when(_all_equal(value), F.min(column(value))).otherwise(
        _aggregate_without_overflow(avg, value)
    )


def safe_stddev_pop(value: ColumnOrName) -> Column:
    """Return the population standard deviation, which is finite even if the variance overflows."""
    return when(_all_equal(value), 0.0).otherwise(
        _aggregate_without_overflow(stddev_pop, value)
    )


def variance(value: ColumnOrName) -> Column:
    """Return the population variance, which is exactly 0 if all values are equal."""
    return when(_all_equal(value), 0.0).otherwise(var_pop(column(value)))


def product(value: ColumnOrName) -> Column:
    """Return the double-precision product, or 0 if any value is zero, even after an overflow."""
    return when(bool_or(column(value) == 0), 0.0).otherwise(F.product(column(value)))


def count_zeros(value: ColumnOrName) -> Column:
    """Count values equal to 0, including negative zero."""
    return count_if(column(value) == 0)


def moments(value: ColumnOrName) -> list[Column]:
    """Return the aggregates ``n``, ``mean``, ``std`` (population), ``minimum`` and ``maximum``."""
    return [
        count(column(value)).alias("n"),
        mean(value).alias("mean"),
        safe_stddev_pop(value).alias("std"),
        F.min(column(value)).alias("minimum"),
        F.max(column(value)).alias("maximum"),
    ]


def compute_elementwise_moments(df: DataFrame, vector: ColumnOrName) -> Column:
    """Compute the :func:`moments` of the finite values at each vector index, across all rows.

    Returns a literal array of structs that can be zipped with each row's vector.
    """
    elements_df = df.select(posexplode(column(vector)).alias("place", "value"))
    summary_df = elements_df.groupBy("place").agg(*moments(finite_or_null("value")))
    stats = [
        row.asDict() for row in sorted(collect_small(summary_df, "places in a vector"))
    ]
    return nested_literal(stats, f"array<{summary_df.schema.simpleString()}>")


def count_dropped(is_dropped: Column) -> list[Column]:
    """Return the aggregates ``rows_before``, ``rows_dropped`` and ``rows_after`` for a filter."""
    total_count = count("*")
    dropped_count = count_if(null_as_false(is_dropped))
    return [
        total_count.alias("rows_before"),
        dropped_count.alias("rows_dropped"),
        (total_count - dropped_count).alias("rows_after"),
    ]


def aggregate_column(
    df: DataFrame, value_col: str, position_col: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute :func:`moments`, total, variance, argmin and argmax per group with a non-null value.

    ``min_at`` and ``max_at`` hold the positions of the extremes; ties take the lowest position.
    They are computed in a second scan, because ``min`` over structs would make Spark sort all rows.
    """
    value = column(value_col)
    key_cols = [column(key) for key in group_by]
    agg_exprs = [
        *moments(value),
        F.sum(value).alias("total"),
        variance(value).alias("variance"),
    ]
    summary_df = df.groupBy(*key_cols).agg(*agg_exprs).filter(col("n") > 0)
    summary_df, metrics = checkpoint_with_metrics(
        summary_df, size=estimate_hash_table_bytes(summary_df)
    )
    values_df = df.select(
        *key_cols, value.alias("_x"), column(position_col).alias("_place")
    )
    joined_df = lookup_join(
        values_df,
        summary_df,
        group_by,
        "inner",
        null_safe=True,
        lookup_bytes=metrics["size"],
    )
    extremes = joined_df.filter("_x IN (minimum, maximum)").groupBy(
        *map(column, summary_df.columns)
    )
    return extremes.agg(
        expr("min(if(_x = minimum, _place, NULL)) AS min_at"),
        expr("min(if(_x = maximum, _place, NULL)) AS max_at"),
    )


def profile_shape(df: DataFrame) -> DataFrame:
    """Return one row per column: position, type, DataFrame shape, and missing and zero counts."""
    column_profiles = []
    for position, field in enumerate(df.schema):
        is_numeric = isinstance(field.dataType, NumericType)
        column_profiles.append(
            struct(
                lit(field.name).alias("column_name"),
                lit(position).alias("position"),
                lit(field.dataType.simpleString()).alias("data_type"),
                count("*").alias("row_count"),
                lit(len(df.columns)).alias("column_count"),
                count_if(is_missing(df, field.name)).alias("missing"),
                (
                    count_zeros(field.name) if is_numeric else lit(None).cast("long")
                ).alias("zeros"),
            )
        )
    return df.agg(array(*column_profiles).alias("columns")).select(inline("columns"))


def _aggregate_without_overflow(
    agg_func: Callable[[Column], Column], value: ColumnOrName
) -> Column:
    """Apply an aggregate. On overflow, aggregate scaled-down values and rescale the result."""
    rescaled = agg_func(column(value) / OVERFLOW_SCALE_FACTOR) * OVERFLOW_SCALE_FACTOR
    return coalesce(finite_or_null(agg_func(column(value))), rescaled)


def _all_equal(value: ColumnOrName) -> Column:
    return F.min(column(value)) == F.max(column(value))
