"""Compare re-exported rows with their first export."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, array_size, col, count

from gaugeworks.functions.arrays import array_build, array_is_close
from gaugeworks.functions.basic import column
from gaugeworks.operators.joins import lookup_join


def compare_with_first(
    df: DataFrame, key_col: str, order_col: str, columns: Sequence[str]
) -> DataFrame:
    """Compare each later row with its key's first row, counting differences beyond float tolerance.

    Returns ``<order_col>``, ``first_<order_col>``, ``differing`` and ``all_close``. Null keys are
    excluded. Duplicate keys are detected from the key and order columns alone, so the lookup table
    holds only the first rows of those keys.
    """
    first_order_col = f"first_{order_col}"
    vectors = df.filter(column(key_col).isNotNull()).select(
        column(key_col).alias("key"),
        column(order_col).alias("id"),
        array_build(columns).alias("vector"),
    )
    key_counts = vectors.groupBy("key").agg(
        F.min("id").alias("id"), count("*").alias("rows")
    )
    first_rows = lookup_join(
        vectors, key_counts.filter("rows > 1").select("id"), ["id"], "left_semi"
    )
    is_close = array_is_close("vector", "first_vector")
    return (
        lookup_join(
            vectors,
            first_rows.toDF("key", first_order_col, "first_vector"),
            ["key"],
            "inner",
        )
        .filter(col("id") != column(first_order_col))
        .select(
            col("id").alias(order_col),
            column(first_order_col),
            array_size(array_remove(is_close, True)).alias("differing"),
        )
        .withColumn("all_close", col("differing") == 0)
    )
