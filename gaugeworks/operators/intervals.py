"""Find the minimum-value interval containing a point, for any number of intervals per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc_nulls_last, explode, min_by

from gaugeworks.operators.joins import lookup_join, estimate_hash_table_bytes
from gaugeworks.operators.ordering import sort_with_row_number, union_all
from gaugeworks.workspace import checkpoint_with_metrics


def find_min_covering_interval(
    intervals_df: DataFrame, points_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the ``start`` of the minimum-value interval covering each point with the same keys.

    Endpoints and points are sorted together to map keys and times to dense positions. Each interval
    is decomposed into a few segment tree nodes, and each point queries only the path from its leaf
    to the root. This avoids a range join and never moves a whole key to one task. Points without
    a covering interval are omitted.

    Args:
        intervals_df: the keys, a unique ``start``, an ``end`` (null if open-ended) and the value.
        points_df: the keys and a unique ``time``, which must not equal any start or end.
    """
    endpoints = explode(array("start", "end")).alias("time")
    endpoints = intervals_df.select(*keys, endpoints, "start", value_col)
    events_df = union_all([endpoints, points_df.select(*keys, "time")])
    indexed_df = sort_with_row_number(
        events_df, [*keys, asc_nulls_last("time"), "start"], "place"
    )
    spans = indexed_df.filter("start IS NOT NULL").groupBy("start", value_col)
    spans = spans.agg((F.min("place") + 1).alias("low"), F.max("place").alias("high"))
    nodes_df = (
        spans.filter("low < high")
        .selectExpr("*", "explode(sequence(0, length(bin(high - low)) - 1)) AS level")
        .selectExpr(
            "*", "shiftright(low - 1, level) + 1 AS a", "shiftright(high, level) AS b"
        )
        .filter("a < b")
        .selectExpr(
            "*",
            "explode(array(if(a % 2 = 1, a, NULL), if(b % 2 = 1, b - 1, NULL))) node",
        )
        .filter("node IS NOT NULL")
        .groupBy("level", "node")
        .agg(min_by("start", value_col).alias("start"), F.min(value_col).alias("least"))
    )
    nodes_df, metrics = checkpoint_with_metrics(
        nodes_df, top=F.max("level"), size=estimate_hash_table_bytes(nodes_df)
    )
    queries_df = (
        indexed_df.filter("start IS NULL")
        .selectExpr(
            "time", "place", f"explode(sequence(0, {metrics['top'] or 0})) AS level"
        )
        .selectExpr("time", "level", "shiftright(place, level) AS node")
    )
    matches_df = lookup_join(
        queries_df, nodes_df, ["level", "node"], "inner", lookup_bytes=metrics["size"]
    )
    return matches_df.groupBy("time").agg(min_by("start", "least").alias("start"))
