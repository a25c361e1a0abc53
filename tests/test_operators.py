"""Tests for DataFrame operators against brute-force results, with skew, nulls and duplicates."""

import math
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    nullif,
    spark_partition_id,
    struct,
    when,
)

from gaugeworks.operators import columns, filters, joins, ordering, profile, reshape
from gaugeworks.operators.joins import (
    BROADCAST_THRESHOLD_CONF_KEY,
    lookup_join,
    with_group_aggregates,
)
from gaugeworks.operators.repeats import compare_with_first
from gaugeworks.operators.search import flag_containing
from gaugeworks.workspace import collect_small, create_local_df
from tests.helpers import assert_same_rows, settings


def test_supports_column_names_with_dots_and_slashes(spark):
    schema = "a int, `b.c/d` double, e string"
    df = create_local_df(spark, [(1, 2.0, "x"), (2, math.nan, "y")], schema)
    assert columns.select_columns(df, ["b.c/d", "a"]).columns == ["b.c/d", "a"]
    assert columns.drop_columns(df, ["b.c/d", -1]).columns == ["a"]
    assert columns.rename_columns(df, {"a": "e", "e": "a"}).columns == [
        "e",
        "b.c/d",
        "a",
    ]
    assert_same_rows(filters.drop_null_rows(df), [(1, 2.0, "x")])
    assert_same_rows(columns.align_columns(df, ["x.y", "a"]), [(None, 1), (None, 2)])


def test_drop_columns_raises_on_unknown_columns(spark):
    df = spark.range(1)
    with pytest.raises(KeyError):
        columns.drop_columns(df, ["other"])
    with pytest.raises(IndexError):
        columns.drop_columns(df, [1])


def test_cast_column_raises_or_returns_null_on_invalid_values(spark):
    df = create_local_df(spark, [("1.5",), (None,), ("4X4",)], "v string")
    assert_same_rows(
        columns.cast_column(df, "v", "double", False), [(1.5,), (None,), (None,)]
    )
    with pytest.raises(PySparkException, match="v is no double: 4X4"):
        columns.cast_column(df, "v", "double").collect()


def test_negated_filters_keep_nulls(spark):
    df = create_local_df(spark, [("4x4",), ("1",), (None,)], "v string")
    assert_same_rows(filters.filter_contains(df, "v", "x|,"), [("4x4",)])
    assert_same_rows(filters.filter_not_contains(df, "v", "x|,"), [("1",), (None,)])
    assert_same_rows(
        filters.exclude_listed(df, lit(True), "v", ["1"]), [("4x4",), (None,)]
    )


def test_collect_small_raises_when_row_limit_is_exceeded(spark):
    with pytest.raises(ValueError, match="at most 3 rules"):
        collect_small(spark.range(4), "rules", limit=3)


def make_skewed_rows(spark):
    """Return a DataFrame in which 50% of rows share a hot key and 10% have a null key."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 10 != 1, col("id") % 300)
    return spark.range(4000, numPartitions=16).select(key.alias("key"))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(spark, no_broadcast, how):
    lookup_df = create_local_df(
        spark, [(k, str(k)) for k in [None, *range(200)]], "key int, v string"
    )
    df = make_skewed_rows(spark)
    expected = df.join(lookup_df, "key", how).collect()
    assert_same_rows(lookup_join(df, lookup_df, ["key"], how), expected)


def test_salted_join_distributes_hot_key_across_partitions(
    spark, no_broadcast, many_partitions
):
    lookup_df = create_local_df(
        spark, [(None, "none"), (0, "hot")], "key bigint, v string"
    )
    joined_df = lookup_join(make_skewed_rows(spark), lookup_df, ["key"], null_safe=True)
    partitions_pdf = joined_df.select(
        "v", spark_partition_id().alias("task")
    ).toPandas()
    assert partitions_pdf.v.value_counts().to_dict() == {"hot": 2000, "none": 400}
    assert partitions_pdf[partitions_pdf.v == "hot"].task.value_counts().max() <= 750


def test_group_aggregates_match_window_without_partition_skew(spark, many_partitions):
    df = spark.range(3000, numPartitions=6).selectExpr(
        "id", "if(id % 2 = 0, NULL, id div 4) key"
    )
    result_df = with_group_aggregates(df, "key", last=F.max("id"))
    assert_same_rows(
        result_df, df.selectExpr("*", "max(id) OVER (PARTITION BY key)").collect()
    )
    assert (
        result_df.where("key IS NULL").select(spark_partition_id()).distinct().count()
        == 6
    )


def test_deduplicate_upsert_and_head_preserve_nulls(spark):
    df = create_local_df(
        spark, [("a", 2, 5), ("a", 1, None), (None, 3, 7)], "k string, o int, v int"
    )
    assert_same_rows(
        ordering.deduplicate_keep_first(df, ["k"], "o"), [("a", 1, None), (None, 3, 7)]
    )
    upserted_df = ordering.upsert_by_key([df.where("o > 1"), df.where("o = 1")], ["k"])
    assert_same_rows(upserted_df, [("a", 1, None), (None, 3, 7)])
    assert_same_rows(ordering.head_rows(df, [desc("o")], 1), [(None, 3, 7)])


def test_row_numbers_are_consecutive_across_range_partitions(spark, many_partitions):
    df = spark.range(3000, numPartitions=5).withColumn("v", col("id") % 3)
    expected = sorted(range(3000), key=lambda i: (-(i % 3), i))
    numbered_df = ordering.sort_with_row_number(df, [desc("v"), "id"]).select(
        "position", "id"
    )
    assert_same_rows(numbered_df, enumerate(expected, 1))
    assert ordering.sort_with_row_number(df.where("id < 0"), ["id"]).count() == 0


def test_finds_next_marked_time_across_range_partitions(spark, many_partitions):
    rng = random.Random(1)
    rows = [(rng.choice("aaaabc"), t // 2, rng.random() < 0.01) for t in range(1500)]
    df = create_local_df(spark, rows, "key string, time bigint, marked boolean")
    later_times = [
        [t for k, t, marked in rows if marked and k == key and t > time]
        for key, time, _ in rows
    ]
    expected = [
        (*row, min(times, default=None)) for row, times in zip(rows, later_times)
    ]
    assert_same_rows(
        ordering.with_next_marked_time(df, ["key"], "time", "marked", "next"), expected
    )


def test_collect_column_preserves_order_across_buckets(spark):
    positions = [5 * 10**9, -1, 7, -(10**7), 100_000, 99_999]
    df = create_local_df(
        spark, [(n, str(n)) for n in positions] + [(3, None)], "n bigint, v string"
    )
    assert_same_rows(
        ordering.collect_column(df, [], "v", "n"), [([*map(str, sorted(positions))],)]
    )


def test_pivot_matrix_orders_names_by_code_point(spark):
    rows = [("e", "b", 1.0), ("e", "B", None), ("f", "a.`/", 3.0)]
    rows += [("f", "𝄞", 4.0), ("g", "ﬁ", 5.0)]
    df = create_local_df(spark, rows, "entity string, name string, value double")
    matrix = reshape.pivot_matrix(df, "entity", "name", "value")
    assert_same_rows(matrix.columns, zip(["B", "a.`/", "b", "ﬁ", "𝄞"], range(5)))
    assert_same_rows(
        matrix.rows,
        [
            ("e", [None, None, 1.0, None, None], 2),
            ("f", [None, 3.0, None, None, 4.0], 2),
            ("g", [None, None, None, 5.0, None], 1),
        ],
    )


@pytest.mark.parametrize("lengths", [(), (3, 5, 7), (9, 17, 40, 100), (1,)])
def test_flag_containing_matches_substrings_of_any_length(spark, no_broadcast, lengths):
    rng = random.Random(2)
    texts = ["".join(rng.choices("abé.𝄞 ", k=rng.randrange(200))) for _ in range(150)]
    terms = [text[-length:] for length in lengths for text in rng.sample(texts, 4)]
    texts_df = create_local_df(spark, enumerate([*texts, None]), "id int, text string")
    terms_df = create_local_df(
        spark, [(term,) for term in [*terms, *terms, "", None]], "term string"
    )
    expected = [any(term and term in text for term in terms) for text in texts]
    result_df = flag_containing(texts_df, "text", terms_df).select("id", "matched")
    assert_same_rows(result_df, enumerate([*expected, False]))


@pytest.mark.parametrize("broadcast_bytes", [-1, 2**20])
def test_rejects_mismatched_join_key_types_with_or_without_broadcast(
    spark, broadcast_bytes
):
    df = create_local_df(spark, [(1,)], "k int")
    lookup_df = create_local_df(spark, [(1.5,)], "k double")
    with settings(
        spark, {BROADCAST_THRESHOLD_CONF_KEY: broadcast_bytes}
    ), pytest.raises(TypeError):
        lookup_join(df, lookup_df, ["k"])


def test_flag_containing_handles_long_text_with_many_partial_matches(spark):
    texts_df = create_local_df(
        spark, enumerate(["é" * 400_000, "é" * 400_000 + "x"]), "n int, t string"
    )
    terms_df = create_local_df(spark, [("é" * 100 + "x",)], "term string")
    assert_same_rows(
        flag_containing(texts_df, "t", terms_df).drop("t"), [(0, False), (1, True)]
    )


def test_aggregate_column_matches_known_values(spark):
    rows = [
        (None, 4, 1.0),
        (None, 2, 5.0),
        (None, 3, 1.0),
        (None, 7, 5.0),
        ("empty", 1, None),
    ]
    df = create_local_df(spark, rows, "name string, place int, x double")
    aggregated_df = profile.aggregate_column(df, "x", "place", ["name"])
    assert_same_rows(aggregated_df, [(None, 4, 3.0, 2.0, 1.0, 5.0, 12.0, 4.0, 3, 2)])


def test_compare_with_first_matches_known_values(spark):
    runs = [
        (2, "a", 1.000001, 5.0),
        (1, "a", 1.0, 5.0),
        (3, "a", 1.1, None),
        (4, "b", 0.0, 0.0),
    ]
    runs += [(5, None, 0.0, 0.0), (6, None, 0.0, 0.0)]
    df = create_local_df(spark, runs, "n int, path string, x double, y double")
    comparison_df = compare_with_first(df, "path", "n", ["x", "y"])
    assert_same_rows(comparison_df, [(2, 1, 0, True), (3, 1, 2, False)])


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "_FILTER_WORDS", 256)
    df = spark.range(20_000).select(nullif("id", lit(1)).alias("key"))
    is_lookup_key = col("key").isNull() | (col("key") % 20 == 0)
    lookup_df = df.where(is_lookup_key).select(col("key").cast("int"))
    candidates_df, unmatched_df = joins.split_by_bloom_filter(df, lookup_df, "key")
    assert candidates_df.where(is_lookup_key).count() == 1001
    assert 20_000 - unmatched_df.count() == candidates_df.count() < 1500


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_sparse_lookup_join_matches_null_safe_join(spark, no_broadcast, how):
    rows = [(1, 1), (1, 1), (1, 2), (None, 1), (None, None), (7, 7)]
    df = create_local_df(spark, rows, "a int, b int").withColumn(
        "c.d", struct("a", lit("x"))
    )
    lookup_rows = [(1, 1, "p"), (None, 1, "q"), (9, 9, "r")]
    lookup_df = create_local_df(spark, lookup_rows, "a int, b int, v string")
    join_condition = df["a"].eqNullSafe(lookup_df["a"]) & df["b"].eqNullSafe(
        lookup_df["b"]
    )
    expected_df = df.join(lookup_df, join_condition, how).drop(
        lookup_df["a"], lookup_df["b"]
    )
    assert_same_rows(
        joins.sparse_lookup_join(df, lookup_df, ["a", "b"], how), expected_df.collect()
    )


def test_prefilter_top_n_prunes_candidates_and_retains_top_rows(spark):
    values_sql = (
        "sin(id), if(id % 2 = 0, 0D, -0D), NULL, double(id % 7), if(id < 10, 1D, NULL)"
    )
    df = spark.range(0, 50_000, 1, 20).selectExpr(
        "id", "nullif(id % 5, 0) AS g", f"array({values_sql})[int(id % 5)] AS v"
    )
    candidates_df = ordering.prefilter_top_n(df, ["g"], "v", "id", 5)
    order_by = [-col("v") + 0.0, "id"]
    assert candidates_df.count() < 700
    expected = ordering.top_n_per_group(
        df.dropna(subset="v"), ["g"], order_by, 5
    ).collect()
    assert_same_rows(
        ordering.top_n_per_group(candidates_df, ["g"], order_by, 5), expected
    )
