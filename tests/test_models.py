"""Tests for training, evaluation, persistence and inference of individual models."""

import math

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from gaugeworks.models.base import Model
from gaugeworks.models.boosted import BoostingSettings, fit_boosted
from gaugeworks.models.custom import CustomModel
from gaugeworks.models.linear import LinearModel, fit_linear
from gaugeworks.models.metrics import regression_metrics
from gaugeworks.models.preparation import minmax_scale, prune_features
from gaugeworks.models.registry import ModelRegistry, ModelUnavailable
from gaugeworks.workspace import create_local_df
from tests.helpers import assert_same_rows

SMALL_BOOSTING_SETTINGS = BoostingSettings(trees=2, depth=2)


def test_regression_metrics_match_known_values(spark):
    rows = [
        ("a", 1, 1),
        ("a", 2, 2),
        ("a", 3, 3),
        ("a", 4, 6),
        ("a", None, 9),
        ("b", 0, 1),
    ]
    df = create_local_df(spark, rows, "model string, label double, prediction double")
    expected_a = ("a", 4, 1.0, 1.0, 0.125, 0.2, -0.2, 100.0)
    expected_b = ("b", 1, 1.0, 1.0, 2.0**52, None, None, None)
    assert_same_rows(regression_metrics(df, 1, ["model"]), [expected_a, expected_b])
    adjusted = regression_metrics(
        df.filter("model = 'a'"), 1, adjust_for_rows=10
    ).first()
    assert adjusted.adjusted_r2 == pytest.approx(0.1)


def test_least_squares_with_constant_collinear_and_large_offset_features(spark):
    rng = np.random.default_rng(9)
    a = rng.normal(1e6, 1, 500)
    b = rng.normal(0, 1e-4, 500)
    y = 2 * a + 3e4 * b + rng.normal(0, 0.1, 500)
    rows = np.column_stack([a, b, 2 * b, np.full(500, 0.1), y]).tolist()
    rows += [[None, 1, 1, 1, 1], [1, math.inf, 1, 1, 1], [1, 1, 1, 1, math.nan]]
    df = create_local_df(
        spark, rows, "a double, b double, twice double, constant double, y double"
    )
    (weights,) = fit_linear(df.repartition(7), df.columns[:4], "y").weights
    expected = np.linalg.lstsq(
        np.column_stack([a - a.mean(), b - b.mean()]), y - y.mean()
    )[0]
    assert [weights[0], weights[1] + 2 * weights[2]] == pytest.approx(
        expected, rel=1e-7
    )
    assert weights[3] == 0


def test_least_squares_with_too_few_rows(spark):
    schema = "a double, b double, c double, y double"
    df = create_local_df(spark, [(1, 5, 2, 3), (2, 4, 7, 9)], schema)
    assert fit_linear(df.limit(0), ["a"], "y") is None
    assert fit_linear(df.limit(1), ["a"], "y").intercepts == [3.0]
    predictions_df = fit_linear(df, ["a", "b", "c"], "y").predict(df, ["p"])
    assert_same_rows(predictions_df.select("p"), [(3.0,), (9.0,)])


def test_registry_isolates_versions_and_raises_for_unavailable_models(spark, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    name = "a/../b: é"
    models = [LinearModel(["x"], ["y"], [0.1 * n], [[1 / 3]], [2.0]) for n in (1, 2)]
    assert [registry.save(name, model) for model in models] == [1, 2]
    reopened_registry = ModelRegistry(spark, str(tmp_path))
    assert [reopened_registry.load(name, version) for version in (1, 2)] == models
    registry.set_stage(name, 1, "production")
    assert reopened_registry.version_in_stage(name, "production") == 1
    for invalid_call in (
        lambda: reopened_registry.load(name, 3),
        lambda: reopened_registry.load("other", 1),
        lambda: reopened_registry.load_fitting(name, 1, ["z"], ["y"]),
        lambda: reopened_registry.version_in_stage(name, "staging"),
    ):
        with pytest.raises(ModelUnavailable):
            invalid_call()


def test_boosted_model_round_trips_and_imputes_missing_features(spark, tmp_path):
    train_df = spark.range(101).select(
        "id", expr("id * 1D AS `x.1`"), expr("id * 2D AS y")
    )
    model = fit_boosted(train_df, ["x.1"], ["y", "id"], "id", SMALL_BOOSTING_SETTINGS)
    registry = ModelRegistry(spark, str(tmp_path))
    loaded = registry.load("deck a", registry.save("deck a", model))
    test_df = create_local_df(
        spark, [(3.0,), (50.0,), (None,), (math.nan,)], "`x.1` double"
    )
    low_prediction, *predictions_at_mean = [
        row[1:] for row in loaded.predict(test_df).collect()
    ]
    assert (
        len(set(predictions_at_mean)) == 1 and low_prediction < predictions_at_mean[0]
    )
    assert_same_rows(loaded.predict(test_df), model.predict(test_df).collect())


def test_boosted_model_without_features_predicts_mean(spark):
    model = fit_boosted(spark.range(5), [], ["id"], "id", SMALL_BOOSTING_SETTINGS)
    assert (
        model.predict(spark.range(1), ["p"]).first().p == 2
        and model.importances() == {}
    )


def test_custom_model_raises_on_output_count_mismatch(spark):
    model = CustomModel(["id"], ["a", "b"], lambda: lambda inputs: inputs.to_numpy())
    with pytest.raises(PySparkException, match="for 2 outputs"):
        model.predict(spark.range(3)).collect()


def test_scaling_and_pruning(spark):
    vectors = [[-1, 7], [0, 7], [3, 7], [math.inf, None]]
    scaled = minmax_scale(
        create_local_df(spark, zip(vectors), "v array<double>"), "v"
    ).collect()
    assert [row.v for row in scaled] == [[0, 0], [0.25, 0], [1, 0], [1, None]]
    assert prune_features(["a", "b", "c"], {"c": 0.961, "b": 0.019, "a": 0.02}) == [
        "a",
        "c",
    ]


def test_boosted_model_is_independent_of_parallelism(spark, monkeypatch):
    df = spark.range(25_000).selectExpr(
        "id", "sin(id) AS x", "sin(id) + cos(7 * id) / 9 AS y"
    )
    predictions = []
    for cores in (1, 2):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        model = fit_boosted(
            df.repartition(cores), ["x"], ["y"], "id", SMALL_BOOSTING_SETTINGS
        )
        predictions.append(model.predict(df, ["p"]).select("p").collect())
    assert predictions[0] == predictions[1]


def test_linear_predict_rounding_matches_base_implementation(spark):
    model = LinearModel(["a", "b"], ["y"], [1.0], [[1e16, -1e16]], [0.0, 0.0])
    df = create_local_df(spark, [(1.0, 1.0), (0.1, 0.3)], "a double, b double")
    assert model.predict(df).collect() == Model.predict(model, df).collect()


def test_custom_model_can_be_saved_with_explicit_version(spark, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    factor = 3
    model = CustomModel.by_position(1, 1, lambda: lambda inputs: inputs["id"] * factor)
    assert [registry.save("opaque", model, 7), registry.save("opaque", model)] == [7, 8]
    loaded = ModelRegistry(spark, str(tmp_path)).load_fitting(
        "opaque", 7, ["id"], ["y"]
    )
    assert_same_rows(loaded.predict(spark.range(2)), [(0, 0.0), (1, 3.0)])
    with pytest.raises(ModelUnavailable):
        registry.load_fitting("opaque", 7, ["id", "other"], ["y"])
