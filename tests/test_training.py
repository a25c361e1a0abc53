"""Tests for the training jobs: test-set accuracy, parity with NumPy, and output tables."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from gaugeworks.models.boosted import BoostingSettings
from gaugeworks.models.registry import ModelRegistry
from gaugeworks.plans.measurements import EXPORT_COLUMNS
from gaugeworks.plans.scoring.classes import Classifier
from gaugeworks.plans.scoring.manifest import ModelSpec
from gaugeworks.plans.scoring.predictions import ModelSet
from gaugeworks.plans.training import studies
from gaugeworks.plans.training.job import train_prune_refit
from gaugeworks.plans.training.manifest_models import (
    ManifestTraining,
    train_listed_models,
)
from gaugeworks.plans.training.matrix import INPUTS, SPARES, TrainingSpec
from gaugeworks.plans.training.runs import train_from_exports
from gaugeworks.queries import scoring, training
from gaugeworks.sources.tables import MEASUREMENTS_SCHEMA, read_table
from gaugeworks.sources.versioned import VersionedTable
from gaugeworks.workspace import create_local_df

FAST_TRAINING_SPEC = TrainingSpec(boosting=BoostingSettings(trees=3))


@pytest.fixture(scope="module")
def matrix(spark, medium_data):
    return read_table(spark, medium_data, "training_matrix")


@pytest.fixture(scope="module")
def complete(matrix) -> pd.DataFrame:
    return matrix.drop(*SPARES).toPandas().dropna()


def held_out_r2(pdf: pd.DataFrame, prediction_col: str = "prediction") -> float:
    test_pdf = pdf[pdf.split == "test"]
    return 1 - (
        (test_pdf.label - test_pdf[prediction_col]) ** 2
    ).mean() / test_pdf.label.var(ddof=0)


def fit_with_numpy(pdf: pd.DataFrame, input_cols: list[str]) -> np.ndarray:
    x, y = pdf[input_cols], pdf.target_1
    weights = np.linalg.lstsq(x - x.mean(), y - y.mean())[0]
    return np.r_[y.mean() - x.mean() @ weights, weights]


def read_output_table(spark, path) -> pd.DataFrame:
    return VersionedTable(spark, str(path)).read().toPandas()


def test_split_is_unbiased_and_independent_of_row_order(
    spark, medium_data, matrix, complete
):
    split_pdf = (
        training.split_train_test(spark, medium_data).toPandas().sort_values("row_id")
    )
    assert list(split_pdf.row_id) == sorted(complete.row_id)
    is_test = (split_pdf.split == "test").to_numpy()
    for subset in (is_test, *np.array_split(is_test, 2)):
        assert abs(subset.sum() - 0.3 * len(subset)) <= 2 * math.sqrt(len(subset)) + 1
    shuffled_pdf = (
        FAST_TRAINING_SPEC.split_rows(matrix.repartition(5))
        .orderBy("row_id")
        .toPandas()
    )
    assert list(shuffled_pdf.split) == list(split_pdf.split)


def test_train_prune_refit_writes_outputs_and_saves_model(
    spark, matrix, complete, tmp_path
):
    registry = ModelRegistry(spark, f"{tmp_path}/models")
    result = train_prune_refit(matrix, str(tmp_path), registry, "shift")
    predictions = result.predictions.toPandas().set_index("row_id")
    r2_scores = [held_out_r2(predictions, "first_prediction"), held_out_r2(predictions)]
    assert (
        len(predictions)
        == len(read_output_table(spark, tmp_path / "rows"))
        == len(complete)
    )
    assert min(r2_scores) >= 0.7
    metrics = read_output_table(spark, tmp_path / "metrics").sort_values("model")
    assert list(metrics.r2) == pytest.approx(r2_scores)
    profile = read_output_table(spark, tmp_path / "profile").set_index("column_name")
    assert (
        len(profile) == 35
        and profile.zeros["target_1"] == (complete.target_1 == 0).sum()
    )

    importances = read_output_table(spark, tmp_path / "importances")
    saved_model = registry.load("shift", result.version)
    assert saved_model.inputs == sorted(importances[~importances.pruned].input_name)
    rescored = saved_model.predict(matrix, ["p"]).toPandas().set_index("row_id").p
    assert list(rescored[predictions.index]) == list(predictions.prediction)


def test_boosted_trees_predict_incomplete_rows(spark, medium_data, matrix, complete):
    predictions = training.fit_boosted_trees(spark, medium_data).toPandas()
    assert (predictions.split == "incomplete").sum() == matrix.count() - len(complete)
    assert np.isfinite(predictions.prediction).all() and held_out_r2(predictions) >= 0.7


def test_non_training_labels_do_not_leak_into_predictions(matrix):
    label = when(col("split") == "train", col("target_1")).otherwise(
        col("target_1") + 99
    )
    perturbed_df = (
        FAST_TRAINING_SPEC.mark_rows(matrix)
        .withColumn("target_1", label)
        .drop("split")
        .repartition(3)
    )
    before, after = (
        sorted(
            studies.fit_and_predict_all_rows(df, FAST_TRAINING_SPEC)
            .select("row_id", "prediction")
            .collect()
        )
        for df in (matrix, perturbed_df)
    )
    assert before == after


def test_all_targets_meet_r2_threshold(spark, medium_data, complete):
    predictions = training.fit_all_targets(spark, medium_data).toPandas()
    assert (
        len(predictions) == 8 * len(complete)
        and predictions.groupby("row_id").split.nunique().max() == 1
    )
    assert (
        min(held_out_r2(target_pdf) for _, target_pdf in predictions.groupby("target"))
        >= 0.7
    )


def test_feature_importances_are_normalized_and_ranked(spark, medium_data):
    importances = training.rank_feature_importance(spark, medium_data).toPandas()
    assert (
        importances.importance.sum() == pytest.approx(1)
        and importances.pruned.sum() >= 17
    )
    assert importances.sort_values("position").importance.is_monotonic_decreasing
    assert importances.set_index("input_name").importance["input_34"] == 0


def test_pruning_stops_when_no_features_are_dropped(spark, medium_data):
    history = training.prune_until_stable(spark, medium_data).toPandas()
    rounds = [round_pdf for _, round_pdf in history.groupby("round")]
    for previous, current in zip(rounds, rounds[1:]):
        assert set(current.input_name) == set(previous[previous.kept].input_name)
    assert (
        len(rounds[0]) == 34
        and rounds[-1].kept.all()
        and rounds[-1].test_r2.min() >= 0.7
    )


def test_boosted_trees_outperform_least_squares_and_mean_baseline(
    spark, medium_data, complete
):
    result = (
        training.compare_model_families(spark, medium_data)
        .toPandas()
        .set_index("model")
    )
    assert (
        result.r2["mean"] <= 0 < result.r2["least_squares"] < result.r2["boosted_trees"]
    )
    assert set(result.complete_rows) == {len(complete)}


def test_least_squares_coefficients_match_numpy(spark, medium_data, complete):
    coefficients = dict(training.fit_least_squares(spark, medium_data).collect())
    expected = dict(zip(["intercept", *INPUTS], fit_with_numpy(complete, list(INPUTS))))
    assert (
        coefficients == pytest.approx(expected, abs=1e-10)
        and coefficients["input_34"] == 0
    )


def test_saved_model_versions_match_numpy_predictions(
    spark, medium_data, matrix, complete
):
    scored = (
        training.score_saved_model(spark, medium_data).toPandas().sort_values("row_id")
    )
    matrix_pdf = matrix.toPandas().sort_values("row_id")
    for version, input_cols in ((1, list(INPUTS)), (2, list(INPUTS[:24]))):
        intercept, *weights = fit_with_numpy(complete, input_cols)
        expected = (
            intercept
            + matrix_pdf[input_cols].fillna(complete[input_cols].mean()) @ weights
        )
        assert np.allclose(
            scored[scored.version == version].prediction, expected, atol=1e-10
        )


def test_empty_training_set_returns_empty_results(spark, matrix, tmp_path):
    incomplete_df = matrix.withColumn("input_01", lit(math.nan))
    registry = ModelRegistry(spark, f"{tmp_path}/models")
    results = [
        train_prune_refit(incomplete_df, str(tmp_path), registry, "none").predictions,
        studies.fit_and_predict_all_rows(incomplete_df, FAST_TRAINING_SPEC),
        studies.fit_least_squares_coefficients(incomplete_df, FAST_TRAINING_SPEC),
        studies.train_all_targets(incomplete_df, registry, "none", FAST_TRAINING_SPEC),
        studies.prune_features_iteratively(incomplete_df, FAST_TRAINING_SPEC),
    ]
    assert [result.count() for result in results] == [0] * 5
    metrics = studies.evaluate_model_families(
        incomplete_df, f"{tmp_path}/tests", FAST_TRAINING_SPEC
    ).collect()
    assert [(row.complete_rows, row.r2) for row in metrics] == [(0, None)] * 3


def test_manifest_models_are_accurate_and_ready_for_scoring(
    spark, medium_data, tmp_path
):
    raw_df = read_table(spark, medium_data, "measurements")
    classifier = scoring.load_classifier(spark, medium_data)
    specs = scoring.load_specs(spark, medium_data)
    registry = ModelRegistry(spark, f"{tmp_path}/m")
    predictions = train_listed_models(
        raw_df, classifier, specs, registry, str(tmp_path)
    ).toPandas()
    groups = [group for _, group in predictions.groupby(["model_name", "feature_key"])]
    r2_scores = [
        held_out_r2(group) for group in groups if (group.split == "train").sum() >= 200
    ]
    assert (
        np.median(r2_scores) >= 0.5
        and predictions.groupby("entity").split.nunique().max() == 1
    )
    assert len(read_output_table(spark, tmp_path / "metrics")) == len(groups)

    models = ModelSet.load(specs, registry)
    outcomes = read_output_table(spark, tmp_path / "models")
    incomplete_models = set(outcomes.dropna(subset="untrained_outputs").model_name)
    assert (
        not models.skipped
        and {name for _, name in models.unfitted} == incomplete_models
    )
    scored = models.score(raw_df, classifier).toPandas()
    joined = predictions.merge(scored, on=["model_name", "feature_key", "entity"])
    assert len(joined) > 0 and np.allclose(joined.prediction_x, joined.prediction_y)


@pytest.mark.parametrize(
    "boosting", [None, FAST_TRAINING_SPEC.boosting], ids=["linear", "trees"]
)
def test_unfitted_output_does_not_affect_other_outputs(spark, tmp_path, boosting):
    measurements = [
        (f"{n}.alg", *pair) for n in range(80) for pair in (("x", n), ("y", 2 * n))
    ]
    measurements += [("gap.alg", "y", 1), ("gap.alg", "z", 1)]
    rows = [
        (n, file, None, name, *"....", str(v))
        for n, (file, name, v) in enumerate(measurements)
    ]
    raw_df = create_local_df(spark, rows, MEASUREMENTS_SCHEMA)
    classifier = Classifier([])
    x, y, z = (f"{name}........_none" for name in "xyz")
    specs = [ModelSpec("partly", [x], [z, y]), ModelSpec("not at all", ["absent"], [y])]
    registry = ModelRegistry(spark, f"{tmp_path}/models")
    config = ManifestTraining(boosting)
    predictions = train_listed_models(
        raw_df, classifier, specs, registry, str(tmp_path), config
    ).toPandas()
    assert len(predictions) == 80 and held_out_r2(predictions) > 0.8

    models = ModelSet.load(specs, registry)
    assert models.unfitted == [(z, "partly"), (y, "not at all")]
    scored = (
        models.score(raw_df, classifier)
        .where("is_final")
        .toPandas()
        .set_index("entity")
    )
    assert scored[scored.feature_key == z].prediction.isna().all()
    scored_y = scored[(scored.feature_key == y) & (scored.model_name == "partly")]
    assert list(scored_y.prediction[predictions.entity]) == list(predictions.prediction)
    training_mean = predictions[predictions.split == "train"].label.mean() / 2
    assert list(scored_y.input_values["gap.alg"]) == [pytest.approx(training_mean)]


def test_trains_from_export_directory(spark, tmp_path):
    def build_export_csv(runs):
        values = [(n, "x", n) for n in runs] + [(n, "c", 1) for n in runs]
        values += [
            (n, "y", y) for n in runs for y in ("4x4", "bad" if n == 7 else 2 * n, 0)
        ]
        body = "".join(
            f"d\\e\\m{n % 2}\\{n},,{name},,,,,{value}\n" for n, name, value in values
        )
        return f"{','.join(EXPORT_COLUMNS)}\n{body}"

    for name, runs in {
        ".a.txt": range(50),
        "_b.txt": range(50, 100),
        "c.csv": [100],
    }.items():
        (tmp_path / name).write_text(build_export_csv(runs))
    x, c, y = (f"{name}.None.None.None.None" for name in "xcy")
    spec = TrainingSpec(inputs=[x, c], label=y, boosting=FAST_TRAINING_SPEC.boosting)
    registry = ModelRegistry(spark, f"{tmp_path}/models")
    output_dir = tmp_path / "out"
    result = train_from_exports(
        spark, str(tmp_path), str(output_dir), registry, "y", spec
    )
    predictions = result.predictions.toPandas()
    assert sorted(predictions.label) == [2 * n for n in range(100) if n != 7]
    assert set(predictions.machine) == {"m0", "m1"} and held_out_r2(predictions) > 0.8
    assert read_output_table(spark, output_dir / "counts").values.tolist() == [
        [500, 100]
    ]
    assert registry.load("y", result.version).inputs == [x]
