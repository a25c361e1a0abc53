"""Order-dependent operators. Row order is always defined by an explicit column.

None of them sorts an entire group in one task: first and last rows use aggregates, top-N rows are
limited before the shuffle, and global sorts use range partitioning.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from gaugeworks.functions.basic import ColumnOrName, column, null_as_false
from gaugeworks.operators.joins import create_lookup_df, lookup_join
from gaugeworks.workspace import (
    materialize,
    rows_per_task,
    shuffle_partitions,
    estimate_shuffle_task_count,
)

PAGE_SIZE = 100_000

_NUM_HASH_BUCKETS = 2**12
_RANGE_BUCKET_BITS = 18


def deduplicate_keep_first(
    df: DataFrame, keys: Sequence[str], order_by: ColumnOrName
) -> DataFrame:
    """Keep the first row per key by ``order_by``, including its nulls. Ties must be duplicates."""
    return _deduplicate_by_key(df, keys, min_by, column(order_by))


def deduplicate_keep_first_high_cardinality(
    df: DataFrame, keys: Sequence[str], order_by: ColumnOrName
) -> DataFrame:
    """Deduplicate like :func:`deduplicate_keep_first`, optimized for mostly unique keys.

    Map-side aggregation would hold most of an input split in memory for little benefit. Instead,
    rows are counted and repartitioned to a bounded size. Only skewed keys, which would overload a
    task, are pre-aggregated. ``df`` is scanned twice, or three times if there are skewed keys.
    """
    spark = df.sparkSession
    key_cols = [column(key) for key in keys]
    bucket = pmod(xxhash64(*key_cols), lit(_NUM_HASH_BUCKETS))
    counts = dict(df.groupBy(bucket).count().collect())
    total_rows = sum(counts.values())
    num_tasks = estimate_shuffle_task_count(spark, total_rows)
    skew_threshold = max(
        rows_per_task(spark),
        total_rows // num_tasks,
        2 * total_rows // _NUM_HASH_BUCKETS,
    )
    if skewed_buckets := [
        (bucket_id,) for bucket_id, count in counts.items() if count > skew_threshold
    ]:
        # Filtering on the bucket would duplicate the key expressions, and the generated code could
        # grow too large for the JVM to compile. A join avoids the duplication.
        skewed_buckets_df = create_lookup_df(spark, skewed_buckets, "_slot bigint")
        is_skewed = bucket == col("_slot")
        deduplicated_df = deduplicate_keep_first(
            df.join(skewed_buckets_df, is_skewed).drop("_slot"), keys, order_by
        )
        non_skewed_df = df.join(skewed_buckets_df, is_skewed, "left").filter(
            col("_slot").isNull()
        )
        df = non_skewed_df.drop("_slot").unionByName(deduplicated_df)
    return deduplicate_keep_first(df.repartition(num_tasks, *key_cols), keys, order_by)


def deduplicate_keep_last(
    df: DataFrame, keys: Sequence[str], order_by: ColumnOrName
) -> DataFrame:
    """Keep the last row per key by ``order_by``, including its nulls. Ties must be duplicates."""
    return _deduplicate_by_key(df, keys, max_by, column(order_by))


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def upsert_by_key(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Upsert DataFrames in order, with later ones taking precedence. Each must have unique keys."""
    indexed_dfs = [df.withColumn("_frame", lit(index)) for index, df in enumerate(dfs)]
    return deduplicate_keep_last(union_all(indexed_dfs), keys, "_frame").drop("_frame")


def head_rows(df: DataFrame, order_by: Sequence[ColumnOrName], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows in sort order. Each task emits only its local top ``n``."""
    return df.orderBy(*map(column, order_by)).limit(n)


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their one-based ``position``.

    Spark also applies the limit map-side, so a skewed group shuffles only ``n`` rows per task.
    Each task still sorts all its rows; use :func:`prefilter_top_n` to reduce them first.
    """
    window = Window.partitionBy(*map(column, group_by)).orderBy(*map(column, order_by))
    return df.withColumn("position", row_number().over(window)).filter(
        col("position") <= n
    )


def prefilter_top_n(
    df: DataFrame, group_by: Sequence[str], value_col: str, tiebreaker_col: str, n: int
) -> DataFrame:
    """Drop most rows outside their group's top ``n`` by value, without sorting the input.

    Ties are broken by ascending ``tiebreaker_col``, and rows with a null value are dropped. A first
    pass splits each group into buckets and takes a maximum row from each. The ``n``-th best of
    these is the cutoff: ``n`` rows rank at least as high, so lower-ranked rows can be dropped.
    """
    value = column(value_col)
    tiebreaker = column(tiebreaker_col)
    cutoff = col("_bar")
    cutoff_tiebreaker = col("_bar_place")
    bucket_cols = {
        "_stretch": shiftright(monotonically_increasing_id(), _RANGE_BUCKET_BITS),
        "_lane": pmod(F.hash(tiebreaker), lit(2 * max(n, 1))),
    }
    bucket_max_df = (
        df.withColumns(bucket_cols)
        .groupBy(*map(column, group_by), *bucket_cols)
        .agg(
            (F.max(value) + 0).alias("_bar"),
            max_by(tiebreaker, value).alias("_bar_place"),
        )
    )
    ranked_df = top_n_per_group(
        bucket_max_df, group_by, [cutoff.desc_nulls_last(), cutoff_tiebreaker], n
    )
    cutoffs_df = ranked_df.filter(col("position") == n).select(
        *map(column, group_by), cutoff, cutoff_tiebreaker
    )
    is_below_cutoff = null_as_false(
        (value < cutoff) | (value == cutoff) & (tiebreaker > cutoff_tiebreaker)
    )
    # A standalone null check would be pushed down below the join and recompute the value.
    is_candidate = ~when(value.isNull(), True).otherwise(is_below_cutoff)
    return (
        lookup_join(df, cutoffs_df, group_by, null_safe=True)
        .filter(is_candidate)
        .drop("_bar", "_bar_place")
    )


def sort_with_row_number(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_col: str = "position",
    start: int = 1,
) -> DataFrame:
    """Sort a DataFrame globally and add consecutive row numbers.

    Each range partition numbers its own rows; only one count per partition is exchanged.
    """
    sorted_df = materialize(
        df.orderBy(*map(column, order_by)).withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )
    start_rows = accumulate((count for _, _, count in partition_stats), initial=start)
    offsets = [
        (partition_id, start_row - min_id)
        for (partition_id, min_id, _), start_row in zip(partition_stats, start_rows)
    ]
    offsets_df = create_lookup_df(df.sparkSession, offsets, "_range int, _shift bigint")
    return sorted_df.join(offsets_df, "_range").select(
        *map(column, df.columns), (col("_serial") + col("_shift")).alias(output_col)
    )


def with_next_marked_time(
    df: DataFrame, keys: Sequence[str], time_col: str, flag_col: str, output_col: str
) -> DataFrame:
    """Add the time of the next strictly later flagged row with the same keys, or null if none.

    Rows are range-partitioned by (keys, time), so a skewed key spans many tasks. A row with no
    match in its own partition falls back to the first flagged row in later partitions if the keys
    match; that lookup table has one row per partition. Keys must not be null.
    """
    sort_cols = [*keys, time_col]
    partitioned_df = materialize(
        df.repartitionByRange(*map(column, sort_cols)).withColumn(
            "_range", spark_partition_id()
        )
    )
    first_flagged_df = (
        partitioned_df.filter(column(flag_col))
        .groupBy("_range")
        .agg(F.min(struct(*sort_cols)))
    )
    fallback_rows = []
    for partition_id, first_row in sorted(first_flagged_df.collect()):
        fallback_rows += [
            (earlier_id, *first_row)
            for earlier_id in range(len(fallback_rows), partition_id)
        ]
    schema = partitioned_df.select(
        "_range", *keys, column(time_col).alias("_beyond")
    ).schema
    fallback_df = create_lookup_df(df.sparkSession, fallback_rows, schema)
    later_rows_window = (
        Window.partitionBy("_range", *keys)
        .orderBy(column(time_col).desc())
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    next_in_partition = F.min(when(column(flag_col), column(time_col))).over(
        later_rows_window
    )
    repartitioned_df = partitioned_df.repartitionById(
        shuffle_partitions(df.sparkSession), "_range"
    )
    return repartitioned_df.join(fallback_df, ["_range", *keys], "left").select(
        *map(column, df.columns),
        coalesce(next_in_partition, "_beyond").alias(output_col),
    )


def collect_ordered(value_col: ColumnOrName, order_by: ColumnOrName) -> Column:
    """Aggregate a small group's non-null values into an ordered array, keeping duplicates."""
    entry = struct(column(order_by).alias("order"), column(value_col).alias("value"))
    return sort_array(collect_list(when(column(value_col).isNotNull(), entry)))["value"]


def collect_pages(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    order_by: str,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Collect each group's non-null values into one ordered ``items`` array per ``page``.

    A page covers ``page_size`` consecutive values of the unique integer column ``order_by``, which
    bounds the array length regardless of group size.
    """
    page = column(order_by) - pmod(column(order_by), lit(page_size))
    pages = df.groupBy(*map(column, group_by), page.alias("page"))
    return pages.agg(collect_ordered(value_col, order_by).alias("items"))


def collect_column(
    df: DataFrame, group_by: Sequence[str], value_col: str, order_by: str
) -> DataFrame:
    """Collect each group's non-null values into a single ordered ``items`` array.

    Pages are sorted in parallel and concatenated at the end, but the full array must fit in one
    row. Use :func:`collect_pages` for groups that may be too large.
    """
    all_items = flatten(collect_ordered("items", "page")).alias("items")
    return (
        collect_pages(df, group_by, value_col, order_by)
        .groupBy(*map(column, group_by))
        .agg(all_items)
    )


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
    order_by: Column,
) -> DataFrame:
    agg_exprs = [
        agg_func(column(name), order_by).alias(name)
        for name in df.columns
        if name not in keys
    ]
    return (
        df.groupBy(*map(column, keys)).agg(*agg_exprs).select(*map(column, df.columns))
    )
