"""Batch updates, deletes and lookups against a table with no primary key.

Matching uses SQL equality: a request applies to every row with equal keys, and nulls never match.
The lookup side of each join is deduplicated by key, so duplicate rows and requests do not fan out.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from gaugeworks.functions.basic import column
from gaugeworks.operators.joins import lookup_join
from gaugeworks.operators.ordering import deduplicate_keep_first


def apply_updates(
    df: DataFrame,
    updates_df: DataFrame,
    keys: Sequence[str],
    assignments: Mapping[str, str],
    order_col: str,
) -> DataFrame:
    """Update matching rows and add ``matched_by``, the ``order_col`` value of the applied update.

    If several updates match a row, the one with the lowest ``order_col`` is applied. Updates are
    not chained and never insert rows.

    Args:
        assignments: maps each target column to the ``updates_df`` column with its new value.
    """
    aliases = {target: f"_new_{index}" for index, target in enumerate(assignments)}
    new_values = [
        column(assignments[target]).alias(name) for target, name in aliases.items()
    ]
    source_df = updates_df.select(
        *map(column, keys), column(order_col).alias("matched_by"), *new_values
    )
    is_matched = col("matched_by").isNotNull()
    updated_cols = {
        target: when(is_matched, col(name)).otherwise(column(target))
        for target, name in aliases.items()
    }
    joined_df = lookup_join(
        df, deduplicate_keep_first(source_df, keys, "matched_by"), keys
    )
    return joined_df.withColumns(updated_cols).drop(*aliases.values())


def apply_deletes(
    df: DataFrame, requests_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Remove the rows that match any delete request."""
    return lookup_join(
        df, requests_df.select(*map(column, keys)).distinct(), keys, "left_anti"
    )


def count_deleted(
    df: DataFrame, requests_df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Return ``rows_deleted`` per request, identified by ``order_col``; duplicates get 0."""
    key_cols = [column(key) for key in keys]
    key_counts_df = df.groupBy(*key_cols).agg(count("*").alias("rows_deleted"))
    deduped_df = requests_df.groupBy(*key_cols).agg(
        F.min(column(order_col)).alias(order_col)
    )
    counts_df = deduped_df.join(key_counts_df, list(keys)).select(
        column(order_col), "rows_deleted"
    )
    return (
        requests_df.select(column(order_col))
        .join(counts_df, order_col, "left")
        .fillna({"rows_deleted": 0})
    )


def lookup_first(
    df: DataFrame, requests_df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Left join each request to its first matching row, ordered by ``order_col``."""
    return lookup_join(requests_df, deduplicate_keep_first(df, keys, order_col), keys)
