"""Tests for quartiles, outlier detection and trimming against NumPy reference results."""

import math
from collections import defaultdict

import numpy as np
import pytest

from gaugeworks.operators import outliers, quartiles, trimming
from gaugeworks.plans.measurements import parse_feature_values
from gaugeworks.queries import statistics
from gaugeworks.sources.tables import read_table
from gaugeworks.workspace import create_local_df, materialize
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def groups() -> dict:
    rng = np.random.default_rng(3)
    return {
        "hot": rng.normal(1000, 0.01, 20_000),
        "heavy tails": rng.standard_cauchy(2000),
        "spikes": np.r_[rng.normal(0, 1, 500), 1e12, -1e9],
        "mostly zero": np.r_[np.zeros(90), -0.0, rng.normal(0, 1, 9)],
        "constant": np.full(7, 0.1),
        "single": np.array([-2.5]),
        None: np.array([1.0, 2.0, 3.0, 4.0]),
    }


@pytest.fixture(scope="module")
def values(spark, groups):
    rows = [(name, float(x)) for name, samples in groups.items() for x in samples]
    rows += [("single", None), ("single", math.nan), ("no values", None)]
    return materialize(
        create_local_df(spark, rows, "name string, x double").repartition(4)
    )


@pytest.fixture(scope="module")
def readings(spark, medium_data) -> dict:
    samples_by_feature = defaultdict(list)
    for row in (
        parse_feature_values(read_table(spark, medium_data, "measurements"))
        .dropna()
        .collect()
    ):
        samples_by_feature[row.feature].append(row.number)
    return {
        feature: np.sort(samples) for feature, samples in samples_by_feature.items()
    }


def reference_summary_stats(x: np.ndarray) -> tuple:
    std = float(x.std(ddof=1)) if len(x) > 1 else None
    return (
        len(x),
        float(x.mean()),
        std,
        *np.quantile(x, [0, 0.25, 0.5, 0.75, 1]).tolist(),
    )


def reference_trimmed_stats(x: np.ndarray) -> tuple:
    total, iterations = len(x), 0
    while (
        np.ptp(x) and (is_outlier := np.abs(x - x.mean()) > (3 + 3e-12) * x.std()).any()
    ):
        x, iterations = x[~is_outlier], iterations + 1
    return iterations, len(x), total - len(x), float(x.mean()), float(x.std())


def is_within_rank_tolerance(x: np.ndarray, p: float, value: float) -> bool:
    last_index = len(x) - 1
    return (
        x[math.floor((p - 0.01) * last_index)]
        <= value
        <= x[math.ceil((p + 0.01) * last_index)]
    )


def test_describe_is_exact(values, groups):
    expected = [(name, *reference_summary_stats(x)) for name, x in groups.items()]
    assert_same_rows(quartiles.describe(values, "x", ["name"]), expected)


def test_describe_is_exact_after_repeated_bucket_splits(
    values, groups, monkeypatch, no_broadcast
):
    monkeypatch.setattr(quartiles, "VALUES_LISTED_PER_CELL", 50)
    monkeypatch.setattr(quartiles, "PIECES_PER_CELL", 64)
    expected = [(name, *reference_summary_stats(x)) for name, x in groups.items()]
    assert_same_rows(quartiles.describe(values, "x", ["name"]), expected)


def test_grouping_keys_are_optional(values, groups):
    all_values = np.concatenate(list(groups.values()))
    assert_same_rows(
        quartiles.describe(values, "x"), [reference_summary_stats(all_values)]
    )
    filtered_df = outliers.drop_outliers(values, "x", outliers.zscore())
    assert_same_rows(values.exceptAll(filtered_df), [("spikes", 1e12)])


def test_describe_numeric_handles_empty_input(values):
    assert_same_rows(
        quartiles.describe_numeric(values.limit(0), ["x"]), [("x", 0, *[None] * 7)]
    )


@pytest.mark.parametrize("cells_per_doubling", [256, 8])
def test_trimming_is_exact_regardless_of_bucket_width(
    values, groups, monkeypatch, cells_per_doubling
):
    monkeypatch.setattr(trimming, "CELLS_PER_DOUBLING", cells_per_doubling)
    expected = [(name, *reference_trimmed_stats(x)) for name, x in groups.items()]
    assert_same_rows(trimming.trim_until_stable(values, "x", ["name"]), expected)


def test_zscore_of_exactly_three_is_not_an_outlier(spark):
    rows = [(k, x) for k in range(1, 40) for x in [0.3] * 9 + [0.3 + k / 7]]
    df = create_local_df(spark, rows, "k int, x double")
    assert outliers.find_zscore_outliers(df, "x", ["k"]).count() == 0


def test_boundary_values_with_large_offset_are_not_flagged_or_trimmed(spark):
    offsets = np.linspace(10, 1000, 300).round(3).tolist()
    rows = [
        (offset, x)
        for offset in [50.0, *offsets]
        for x in [offset] * 9 + [offset + 0.001]
    ]
    rows += [(0.0, x) for x in [1.0] * 99 + [1 + 2**-46]]
    df = create_local_df(spark, rows, "k double, x double")
    assert_same_rows(
        outliers.find_zscore_outliers(df, "x", ["k"]).select("k"), [(0.0,)]
    )
    trimmed_groups_df = trimming.trim_until_stable(df, "x", ["k"]).filter("removed > 0")
    assert_same_rows(trimmed_groups_df.select("k", "removed"), [(0.0, 1)])


def test_handles_outlier_that_overflows_when_squared(spark):
    df = create_local_df(
        spark, [("a", x) for x in [0.0] * 99 + [1e200]], "k string, x double"
    )
    for exact in (True, False):
        assert quartiles.describe(df, "x", exact=exact).first().std == pytest.approx(
            1e199
        )
    assert_same_rows(
        outliers.find_zscore_outliers(df, "x"), [("a", 1e200, math.sqrt(99))]
    )
    assert_same_rows(
        trimming.trim_until_stable(df, "x", ["k"]), [("a", 1, 99, 1, 0.0, 0.0)]
    )


def test_replaces_and_removes_outliers(spark):
    df = create_local_df(
        spark, [(x,) for x in (1.0, 2.0, 3.0, 4.0, 90.0, None)], "x double"
    )
    replaced_df = outliers.replace_outliers_with_group_mean(df, "x", outliers.tukey())
    assert_same_rows(
        replaced_df, [(x, x == 20) for x in (1.0, 2.0, 3.0, 4.0, 20.0, None)]
    )
    wide_rows = [(0.0, 1.0)] * 20 + [(9.0, 1.0), (None, -9.0), (math.inf, None)]
    filtered_df = outliers.remove_rows_with_outliers(
        create_local_df(spark, wide_rows, "a double, b double"), "ab"
    )
    assert_same_rows(filtered_df, wide_rows[:20] + wide_rows[22:])


def test_measurement_trimming_matches_reference(spark, medium_data, readings):
    expected = [
        (feature, *reference_trimmed_stats(x)) for feature, x in readings.items()
    ]
    assert_same_rows(
        statistics.trim_outliers_until_stable(spark, medium_data), expected
    )


def test_approximate_quartiles_are_within_one_percent_rank_error(
    spark, medium_data, readings
):
    result = statistics.describe_features_approx(spark, medium_data).collect()
    exact_stats = [
        (name, *reference_summary_stats(x)[:4], float(x[-1]))
        for name, x in readings.items()
    ]
    assert_same_rows([(*row[:5], row.maximum) for row in result], exact_stats)
    for row in result:
        for name, p in quartiles.QUARTILES.items():
            assert is_within_rank_tolerance(readings[row.feature], p, row[name])


def test_tukey_outlier_counts_are_exact_for_reported_quartiles(
    spark, medium_data, readings
):
    result = statistics.outliers_by_tukey_approx(spark, medium_data).collect()
    assert {row.feature: row.n for row in result} == {
        name: len(x) for name, x in readings.items()
    }
    for feature, _, q1, q3, *counts in result:
        x, iqr = readings[feature], q3 - q1
        assert is_within_rank_tolerance(x, 0.25, q1) and is_within_rank_tolerance(
            x, 0.75, q3
        )
        assert counts == [
            ((x < q1 - k * iqr) | (x > q3 + k * iqr)).sum() for k in (1.5, 3)
        ]
