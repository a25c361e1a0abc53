"""Skew-tolerant joins between a large DataFrame and a lookup table with few rows per key."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from gaugeworks.functions.basic import all_of, column
from gaugeworks.workspace import (
    to_arrow_table,
    checkpoint,
    checkpoint_with_metrics,
    create_local_df,
    shuffle_partitions,
)

BROADCAST_THRESHOLD_CONF_KEY = "spark.gaugeworks.broadcastBytes"
DEFAULT_BROADCAST_THRESHOLD_BYTES = 32 * 2**20

_CELL_BYTES = 8
_HASHED_ROW_BYTES = 64
_NUM_HASH_BUCKETS = 2**16
_FILTER_WORDS = 2**20
# Above this many keys, the Bloom filter's false positive rate is about 50% or more.
_BLOOM_FILTER_MAX_KEYS = 32 * _FILTER_WORDS


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` that has a bounded number of rows per key.

    The lookup is checkpointed and its size estimated. It is broadcast only if it is no larger than
    ``spark.gaugeworks.broadcastBytes``; otherwise both sides are shuffled, with skewed keys salted.
    Join key types must match, except for integer width, so both strategies return the same rows.

    Args:
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        null_safe: whether null keys match each other, as they do in ``groupBy``.
        lookup_bytes: the :func:`estimate_hash_table_bytes` of an already materialized lookup.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"Not a lookup join: {how}")
    for key in keys:
        types = [_get_join_key_type(side, key) for side in (rows, lookup)]
        if types[0] != types[1]:
            raise TypeError(
                f"The key {key} is {types[0]} in the rows but {types[1]} in the lookup"
            )
    if lookup_bytes is None:
        lookup, metrics = checkpoint_with_metrics(
            lookup, size=estimate_hash_table_bytes(lookup)
        )
        lookup_bytes = metrics["size"]
    if lookup_bytes <= _get_broadcast_threshold(rows.sparkSession):
        return _equi_join(rows, broadcast(lookup), keys, how, null_safe)
    return (_salted_join if keys else _equi_join)(rows, lookup, keys, how, null_safe)


def sparse_lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a null-safe :func:`lookup_join` optimized for wide rows with a low match rate.

    If the lookup is too large to broadcast, a Bloom filter on its first key is broadcast instead,
    and only the rows that pass it are shuffled. The result does not depend on the strategy used.
    """
    lookup, metrics = checkpoint_with_metrics(
        lookup, size=estimate_hash_table_bytes(lookup), rows=F.count("*")
    )

    def join(df: DataFrame) -> DataFrame:
        return lookup_join(
            df, lookup, keys, how, null_safe=True, lookup_bytes=metrics["size"]
        )

    if (
        metrics["size"] <= _get_broadcast_threshold(rows.sparkSession)
        or metrics["rows"] > _BLOOM_FILTER_MAX_KEYS
    ):
        return join(rows)
    candidates_df, unmatched_df = split_by_bloom_filter(rows, lookup, keys[0])
    if how in ("inner", "left_semi"):
        return join(candidates_df)
    return join(candidates_df).unionByName(unmatched_df, allowMissingColumns=True)


def with_group_aggregates(rows: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Add group-level aggregates to each row, optimized for high-cardinality keys.

    A window needs one shuffle, whereas aggregating and joining back needs two. The join is used
    only for skewed groups, which a window would send to a single task. ``rows`` is scanned several
    times, so materialize it if it is expensive to compute.
    """
    bucket = pmod(xxhash64(column(key)), lit(_NUM_HASH_BUCKETS))
    skewed_buckets_df = _find_skewed_buckets(rows, bucket)
    is_skewed = bucket == col("_slot")
    skewed_df, non_skewed_df = (
        rows.join(skewed_buckets_df, is_skewed, how)
        for how in ("left_semi", "left_anti")
    )
    summary_df = skewed_df.groupBy(column(key)).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    window = Window.partitionBy(column(key))
    windowed_df = non_skewed_df.withColumns(
        {name: expr.over(window) for name, expr in aggregates.items()}
    )
    return windowed_df.unionByName(
        lookup_join(skewed_df, summary_df, [key], null_safe=True)
    )


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches and definite non-matches.

    Builds a blocked Bloom filter from ``keys_df``: each key sets three bits in one of
    ``_FILTER_WORDS`` 64-bit words, so the broadcast never exceeds that many rows.
    """
    key_hash = xxhash64(column(key).cast(_get_join_key_type(rows, key)))
    word_index = pmod(key_hash, lit(_FILTER_WORDS))
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (40, 46, 52)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_df = keys_df.groupBy(word_index.alias("_filter_word")).agg(
        bit_or(mask).alias("_filter_bits")
    )
    bloom_df = broadcast(checkpoint(bloom_df))
    might_contain = (word_index == col("_filter_word")) & (
        mask.bitwiseAND(col("_filter_bits")) == mask
    )
    return rows.join(bloom_df, might_contain, "left_semi"), rows.join(
        bloom_df, might_contain, "left_anti"
    )


def create_lookup_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a lookup DataFrame from tuples, with a broadcast hint if it is small enough."""
    table = to_arrow_table(rows, schema)
    df = spark.createDataFrame(table)
    return broadcast(df) if table.nbytes <= _get_broadcast_threshold(spark) else df


def estimate_hash_table_bytes(rows: DataFrame) -> Column:
    """Return an aggregate that estimates the DataFrame's size in bytes as a join hash table."""
    row_bytes = lit(_HASHED_ROW_BYTES + _CELL_BYTES * len(rows.columns)).cast("long")
    for field in rows.schema:
        value = column(field.name)
        data_type = field.dataType
        if isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, NumericType
        ):
            row_bytes += coalesce(array_size(value), lit(0)).cast("long") * _CELL_BYTES
        elif isinstance(
            data_type, StringType | BinaryType | ArrayType | MapType | StructType
        ):
            row_bytes += coalesce(octet_length(value.cast("string")), lit(0))
    return coalesce(F.sum(row_bytes), lit(0))


def _get_join_key_type(side: DataFrame, key: str) -> str:
    data_type = side.schema[key].dataType
    return "bigint" if isinstance(data_type, IntegralType) else data_type.simpleString()


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return int(
        spark.conf.get(
            BROADCAST_THRESHOLD_CONF_KEY, str(DEFAULT_BROADCAST_THRESHOLD_BYTES)
        )
    )


def _equi_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    key_aliases = {key: f"_lookup_key_{index}" for index, key in enumerate(keys)}
    condition = all_of(
        (
            column(key).eqNullSafe(column(alias))
            if null_safe
            else column(key) == column(alias)
        )
        for key, alias in key_aliases.items()
    )
    return rows.join(lookup.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def _salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    """Join with skewed keys salted across several tasks, replicating only their lookup rows.

    The salt is derived from the input partition ID. This also spreads out identical rows and,
    unlike a random salt, is deterministic across task retries.
    """
    widened_keys = [column(key).cast(_get_join_key_type(rows, key)) for key in keys]
    bucket = pmod(xxhash64(*widened_keys), lit(_NUM_HASH_BUCKETS))
    skewed_buckets_df = _find_skewed_buckets(rows, bucket)
    num_salts = coalesce("_spread", lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined_df = side.join(skewed_buckets_df, bucket == col("_slot"), "left")
        return joined_df.withColumn("_salt", salt).drop("_slot", "_spread")

    return _equi_join(
        add_salt(rows, spark_partition_id() % num_salts),
        add_salt(lookup, explode(sequence(lit(0), num_salts - 1))).hint("merge"),
        [*keys, "_salt"],
        how,
        null_safe,
    ).drop("_salt")


def _find_skewed_buckets(rows: DataFrame, bucket: Column) -> DataFrame:
    """Return the hash buckets holding more than a quarter of the average row count per task.

    The result has at most ``_NUM_HASH_BUCKETS`` rows.
    """
    spark = rows.sparkSession
    counts = rows.groupBy(bucket.alias("slot")).count().toArrow().to_pydict()
    skew_threshold = sum(counts["count"]) / min(
        4 * shuffle_partitions(spark), _NUM_HASH_BUCKETS // 2
    )
    skewed_buckets = [
        (bucket_id, math.ceil(count / skew_threshold))
        for bucket_id, count in zip(counts["slot"], counts["count"])
        if count > max(skew_threshold, 1)
    ]
    return broadcast(
        create_local_df(spark, skewed_buckets, "_slot bigint, _spread int")
    )
