"""Count, mean, standard deviation, min, max and quartiles for groups of any size.

Spark's exact ``percentile`` holds all of a group's values in one task. This module uses histogram
buckets instead: cumulative counts identify the buckets that contain the target ranks, and only
those are split further, until each holds one distinct value. Only counts are shuffled, and two or
three passes are enough in practice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    floor,
    greatest,
    log2,
    percentile_approx,
    rint,
    signum,
    sqrt,
    when,
)

from gaugeworks.functions.basic import any_of, column
from gaugeworks.functions.numbers import finite_or_null, nan_to_null
from gaugeworks.operators.joins import lookup_join, estimate_hash_table_bytes
from gaugeworks.operators.ordering import union_all
from gaugeworks.operators.profile import (
    OVERFLOW_SCALE_FACTOR,
    safe_stddev_pop,
    mean,
    moments,
)
from gaugeworks.operators.reshape import melt_long
from gaugeworks.workspace import checkpoint_with_metrics, create_local_df

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
STATISTICS = ("n", "mean", "std", "minimum", *QUARTILES, "maximum")

CELLS_PER_DOUBLING = 16
PIECES_PER_CELL = 4096
VALUES_LISTED_PER_CELL = 65_536

# The relative rank error of an approximate quartile is at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 1000
_MAX_SAFE_TO_SQUARE = 1e140


def summarize(
    rows: DataFrame, value: str, by: Sequence[str] = (), exact: bool = True
) -> DataFrame:
    """Compute ``STATISTICS`` for each group with at least one value, using the population ``std``.

    Exact quartiles interpolate linearly at position ``p * (n - 1)`` of the sorted values.
    Approximate quartiles use a sketch and take a single pass. Nulls and NaNs are ignored.
    """
    values = rows.select(
        *map(column, by), nan_to_null(column(value).cast("double")).alias("_x")
    )
    summary = _summarize_exact(values, by) if exact else _summarize_approx(values, by)
    return summary.filter(col("n") > 0).select(*map(column, by), *STATISTICS)


def describe(
    rows: DataFrame, value: str, by: Sequence[str] = (), exact: bool = True
) -> DataFrame:
    """Like :func:`summarize`, but with the sample standard deviation (null for a single value)."""
    n = col("n")
    sample_std = when(n > 1, col("std") * sqrt(n / (n - 1)))
    return summarize(rows, value, by, exact).withColumn("std", sample_std)


def describe_numeric(
    rows: DataFrame, columns: Sequence[str], exact: bool = True
) -> DataFrame:
    """Run :func:`describe` on each column, returning one row per ``column_name`` even if empty."""
    long_df = melt_long(rows.select(*map(column, columns)), ids=[])
    names = create_local_df(
        rows.sparkSession, [(name,) for name in columns], "column_name string"
    )
    summary = describe(long_df, "value", ["column_name"], exact)
    return names.join(summary, "column_name", "left").fillna({"n": 0})


def magnitude_bucket_keys(value: Column, buckets_per_doubling: int) -> list[Column]:
    """Return grouping keys that map any double to one of a bounded set of log-scale buckets."""
    return [signum(value), rint(log2(F.abs(value)) * buckets_per_doubling)]


def _summarize_approx(values: DataFrame, by: Sequence[str]) -> DataFrame:
    sketch = percentile_approx("_x", list(QUARTILES.values()), _SKETCH_ACCURACY)
    quartiles = [sketch[index].alias(name) for index, name in enumerate(QUARTILES)]
    return values.groupBy(*map(column, by)).agg(*moments("_x"), *quartiles)


def _summarize_exact(values: DataFrame, by: Sequence[str]) -> DataFrame:
    needs_split = col("_low") < col("_high")
    has_target_rank = any_of(
        _contains_rank(rank) for p in QUARTILES.values() for rank in _bounding_ranks(p)
    )
    buckets = _build_coarse_buckets(values, by)
    levels = []
    while True:
        buckets, metrics = checkpoint_with_metrics(
            buckets.filter(has_target_rank),
            mixed=count_if(needs_split),
            size=estimate_hash_table_bytes(buckets),
        )
        levels.append(buckets)
        if not metrics["mixed"]:
            break
        buckets = _split_buckets(
            values, buckets.filter(needs_split), by, metrics["size"]
        )
    group_stats = [
        F.max(name).alias(name) for name in STATISTICS if name not in QUARTILES
    ]
    quartiles = [_interpolate_quantile(p).alias(name) for name, p in QUARTILES.items()]
    return union_all(levels).groupBy(*map(column, by)).agg(*group_stats, *quartiles)


def _build_coarse_buckets(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build the initial buckets, each with the count of smaller values and its group's moments."""
    keys = [column(key) for key in by]
    count = col("_count")
    buckets = (
        values.groupBy(*keys, *magnitude_bucket_keys(col("_x"), CELLS_PER_DOUBLING))
        .agg(
            *_bucket_aggregates(),
            mean("_x").alias("_mean"),
            safe_stddev_pop("_x").alias("_std"),
        )
        .filter(count > 0)
    )
    window = Window.partitionBy(*keys)
    is_constant = col("minimum") == col("maximum")
    scale = when(
        greatest(-col("minimum"), "maximum") > _MAX_SAFE_TO_SQUARE,
        OVERFLOW_SCALE_FACTOR,
    ).otherwise(1.0)
    sum_of_squares = count * (
        (col("_std") / scale) ** 2 + ((col("_mean") - col("mean")) / scale) ** 2
    )

    def group_mean(scale: float) -> Column:
        return (
            F.sum(col("_mean") / scale * count).over(window)
            / F.sum(count).over(window)
            * scale
        )

    with_group_stats = buckets.withColumns(
        {
            "_before": _count_preceding(keys),
            "n": F.sum(count).over(window),
            "mean": coalesce(
                finite_or_null(group_mean(1.0)), group_mean(OVERFLOW_SCALE_FACTOR)
            ),
            "minimum": F.min("_low").over(window),
            "maximum": F.max("_high").over(window),
        }
    )
    return with_group_stats.select(
        *keys,
        *["_count", "_low", "_high", "_before", "n", "minimum", "maximum"],
        when(is_constant, col("minimum")).otherwise(col("mean")).alias("mean"),
        when(is_constant, 0.0)
        .otherwise(sqrt(F.sum(sum_of_squares).over(window) / col("n")) * scale)
        .alias("std"),
    )


def _split_buckets(
    values: DataFrame, buckets: DataFrame, by: Sequence[str], lookup_bytes: int
) -> DataFrame:
    """Split small buckets by distinct value and large ones into equal-width ranges, and recount."""
    keys = [column(key) for key in by]
    x = col("_x")
    low = col("_low")
    high = col("_high")
    buckets = buckets.select(
        *keys, "n", "_count", "_low", "_high", col("_before").alias("_parent")
    )
    sub_bucket = when(col("_count") <= VALUES_LISTED_PER_CELL, x).otherwise(
        rint((x - low) / (high - low) * PIECES_PER_CELL)
    )
    return (
        lookup_join(
            values, buckets, by, "inner", null_safe=True, lookup_bytes=lookup_bytes
        )
        .filter(x.between(low, high))
        .groupBy(*keys, "n", "_parent", sub_bucket.alias("_piece"))
        .agg(*_bucket_aggregates())
        .withColumn(
            "_before", col("_parent") + _count_preceding([*keys, col("_parent")])
        )
        .drop("_parent", "_piece")
    )


def _bucket_aggregates() -> list[Column]:
    return [
        F.count("_x").alias("_count"),
        F.min("_x").alias("_low"),
        F.max("_x").alias("_high"),
    ]


def _count_preceding(keys: list[Column]) -> Column:
    return F.sum("_count").over(Window.partitionBy(*keys).orderBy("_low")) - col(
        "_count"
    )


def _bounding_ranks(p: float) -> tuple[Column, Column]:
    position = (col("n") - 1) * p
    return floor(position), ceil(position)


def _contains_rank(rank: Column) -> Column:
    return (col("_before") <= rank) & (rank < col("_before") + col("_count"))


def _interpolate_quantile(p: float) -> Column:
    """Return an aggregate expression that interpolates quantile ``p`` from a group's buckets."""
    is_single_value = col("_low") == col("_high")
    lower, upper = (
        F.max(when(is_single_value & _contains_rank(rank), col("_low")))
        for rank in _bounding_ranks(p)
    )
    fraction = (F.max("n") - 1) * p % 1
    return when(lower == upper, lower).otherwise(lower + (upper - lower) * fraction)
