"""Iterative z-score outlier removal (sigma clipping).

The retained values of a group always form an interval, so no rows need rewriting. Each pass
aggregates the remaining values into a bounded number of buckets, narrowest near the interval's
ends, where the next clipping bounds will fall. While the bounds fall between buckets, the bucket
statistics determine exactly what is removed; only a bound inside a bucket requires another pass.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, least, lit, log2, rint
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugeworks.functions.basic import column
from gaugeworks.functions.numbers import finite_or_null
from gaugeworks.operators.joins import lookup_join, estimate_hash_table_bytes
from gaugeworks.operators.ordering import union_all
from gaugeworks.operators.outliers import (
    DEFAULT_ZSCORE_THRESHOLD,
    MAX_ROUNDING_TOLERANCE,
    ROUNDING_TOLERANCE_PER_VALUE,
)
from gaugeworks.operators.profile import moments
from gaugeworks.operators.quartiles import magnitude_bucket_keys
from gaugeworks.workspace import checkpoint_with_metrics

CELLS_PER_DOUBLING = 256

_TRIM_STATE_SCHEMA = (
    "rounds int, total bigint, kept bigint, mean double, std double, "
    "low double, high double, stable boolean"
)


def trim_until_stable(
    rows: DataFrame,
    value: str,
    by: Sequence[str],
    z_threshold: float = DEFAULT_ZSCORE_THRESHOLD,
) -> DataFrame:
    """Remove outliers from each group until convergence and return summary statistics.

    Returns ``rounds`` (iterations that removed values), the ``kept`` and ``removed`` counts, and
    the ``mean`` and population ``std`` of the retained values. Non-finite values are ignored.
    ``rows`` is scanned several times, so materialize it if it is expensive to compute.
    """
    keys = [column(key) for key in by]
    x = col("_x")
    low = col("low")
    high = col("high")
    values = rows.select(
        *keys, finite_or_null(column(value).cast("double")).alias("_x")
    )
    schema = StructType(
        [*values.schema[: len(by)], *StructType.fromDDL(_TRIM_STATE_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def trim_group(buckets: pa.Table) -> pa.Table:
        group_key = {key: buckets[key][0].as_py() for key in by}
        return pa.Table.from_pylist(
            [group_key | _trim_buckets(buckets, z_threshold)], arrow_schema
        )

    def run_pass(
        remaining: DataFrame, bucket_keys: list[Column]
    ) -> tuple[DataFrame, dict]:
        bucket_cols = [
            expr.alias(f"_cell_{index}") for index, expr in enumerate(bucket_keys)
        ]
        buckets = remaining.groupBy(*keys, "rounds", "total", *bucket_cols).agg(
            *moments(x)
        )
        state = (
            buckets.where(col("n") > 0).groupBy(*keys).applyInArrow(trim_group, schema)
        )
        unconverged_count = count_if(~col("stable"))
        return checkpoint_with_metrics(
            state, unfinished=unconverged_count, size=estimate_hash_table_bytes(state)
        )

    initial_values = values.withColumns({"rounds": lit(0), "total": lit(0)})
    state, metrics = run_pass(
        initial_values, magnitude_bucket_keys(x, CELLS_PER_DOUBLING)
    )
    converged = [state.where("stable")]
    distance_bucket = rint(log2(least(x - low, high - x)) * CELLS_PER_DOUBLING)
    while metrics["unfinished"]:
        intervals = state.where(~col("stable")).select(
            *keys, "rounds", "total", low, high
        )
        joined = lookup_join(
            values, intervals, by, "inner", null_safe=True, lookup_bytes=metrics["size"]
        )
        remaining = joined.where(x.between(low, high))
        state, metrics = run_pass(remaining, [x - low < high - x, distance_bucket])
        converged.append(state.where("stable"))
    removed_count = (col("total") - col("kept")).alias("removed")
    return union_all(converged).select(
        *keys, "rounds", "kept", removed_count, "mean", "std"
    )


def _trim_buckets(buckets: pa.Table, z_threshold: float) -> dict:
    """Drop one group's outlier buckets until it converges or a bound falls inside a bucket."""
    sorted_buckets = buckets.select(["n", "mean", "std", "minimum", "maximum"]).sort_by(
        "minimum"
    )
    bucket_stats = np.column_stack(
        [values.to_numpy() for values in sorted_buckets.columns]
    )
    rounds = buckets["rounds"][0].as_py()
    total = buckets["total"][0].as_py() or int(bucket_stats[:, 0].sum())
    while True:
        counts, means, stds, minima, maxima = bucket_stats.T
        weights = counts / counts.sum()
        mean = weights @ means
        std = np.hypot.reduce(np.sqrt(weights) * np.hypot(stds, means - mean))
        tolerance = (
            max(-minima[0], maxima[-1])
            * ROUNDING_TOLERANCE_PER_VALUE
            * np.sqrt(counts.sum())
        )
        max_deviation = z_threshold * std + min(tolerance, MAX_ROUNDING_TOLERANCE * std)
        low = max(minima[0], mean - max_deviation)
        high = min(maxima[-1], mean + max_deviation)
        inside = (minima >= low) & (maxima <= high)
        outside = (maxima < low) | (minima > high)
        stable = bool(inside.all() or outside.all() or not 0 < std < np.inf)
        rounds += not stable
        if stable or not (inside | outside).all():
            counters = {"rounds": rounds, "total": total, "kept": int(counts.sum())}
            return counters | {
                "mean": mean,
                "std": std,
                "low": low,
                "high": high,
                "stable": stable,
            }
        bucket_stats = bucket_stats[inside]
