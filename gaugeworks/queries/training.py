"""Queries that train, save and apply regression models."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from gaugeworks.models.base import assemble_features
from gaugeworks.models.boosted import BoostingSettings
from gaugeworks.models.custom import CustomModel
from gaugeworks.models.linear import fit_linear
from gaugeworks.models.preparation import minmax_scale
from gaugeworks.models.registry import ModelRegistry
from gaugeworks.operators.ordering import union_all
from gaugeworks.plans.scoring.job import ScoringSetup
from gaugeworks.plans.scoring.predictions import ModelSet
from gaugeworks.plans.training import studies
from gaugeworks.plans.training.job import train_prune_refit
from gaugeworks.plans.training.manifest_models import (
    ManifestTraining,
    train_listed_models,
)
from gaugeworks.plans.training.matrix import KEY, TrainingSpec
from gaugeworks.queries.scoring import load_classifier, load_specs
from gaugeworks.sources.tables import read_table
from gaugeworks.workspace import create_local_df, scratch_path

TRAINING_SPEC = TrainingSpec()


def train_prune_refit_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job and return predictions for complete rows before and after pruning.

    :func:`gaugeworks.plans.training.job.train_from_csv` runs the same job on CSV files.
    """
    matrix_df = _read_training_matrix(spark, data_dir)
    output_path = scratch_path(spark, "training")
    return train_prune_refit(
        matrix_df,
        output_path,
        _create_scratch_registry(spark),
        TRAINING_SPEC.label,
        TRAINING_SPEC,
    ).predictions


def train_manifest_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and register every model in the manifest using the raw measurements."""
    return train_listed_models(
        read_table(spark, data_dir, "measurements"),
        load_classifier(spark, data_dir),
        load_specs(spark, data_dir),
        _create_scratch_registry(spark),
        scratch_path(spark, "training"),
    )


def score_trained_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and register boosted trees for the manifest, reload them and score every file.

    Files in the ``test`` split are held out from training. Each row includes the model inputs, with
    missing values imputed from training means. Unfitted outputs have no model name or prediction.
    """
    raw_df = read_table(spark, data_dir, "measurements")
    registry = _create_scratch_registry(spark)
    classifier = load_classifier(spark, data_dir)
    specs = load_specs(spark, data_dir)
    config = ManifestTraining(BoostingSettings())
    train_listed_models(
        raw_df, classifier, specs, registry, scratch_path(spark, "training"), config
    )
    limits_df = read_table(spark, data_dir, "spec_limits")
    report_df = ScoringSetup(
        classifier, ModelSet.load(specs, registry), limits_df
    ).report(raw_df)
    return report_df.select(
        *["entity", "feature_key", config.split()],
        when(col("has_fit"), col("model_name")).alias("model_name"),
        *["input_values", "status", "prediction", "lower_limit", "upper_limit"],
    )


def scale_inputs_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete row's feature vector, min-max scaled to [0, 1], and its label."""
    complete_df = TRAINING_SPEC.complete_rows(_read_training_matrix(spark, data_dir))
    features = assemble_features(complete_df, TRAINING_SPEC.inputs).alias("features")
    return minmax_scale(
        complete_df.select(KEY, features, col(TRAINING_SPEC.label).alias("label")),
        "features",
    )


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign complete rows to a deterministic 70/30 train/test split."""
    return TRAINING_SPEC.split_rows(_read_training_matrix(spark, data_dir)).select(
        KEY, "split"
    )


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted trees for the first target and score every row."""
    return studies.fit_and_predict_all_rows(
        _read_training_matrix(spark, data_dir), TRAINING_SPEC
    )


def fit_least_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of the first target on all inputs and return its coefficients."""
    return studies.fit_least_squares_coefficients(
        _read_training_matrix(spark, data_dir), TRAINING_SPEC
    )


def fit_all_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save one model for all eight targets, then score every complete row."""
    matrix_df = _read_training_matrix(spark, data_dir)
    return studies.train_all_targets(
        matrix_df, _create_scratch_registry(spark), "all_targets", TRAINING_SPEC
    )


def rank_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank inputs by boosted-tree feature importance and flag those to prune."""
    model = TRAINING_SPEC.fit_trees(
        TRAINING_SPEC.split_rows(_read_training_matrix(spark, data_dir))
    )
    return studies.build_importance_table(spark, model, TRAINING_SPEC.threshold)


def prune_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively drop low-importance features and refit until none are left to prune."""
    return studies.prune_features_iteratively(
        _read_training_matrix(spark, data_dir), TRAINING_SPEC
    )


def compare_model_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare boosted trees, least squares and a constant baseline on the same test set."""
    return studies.evaluate_model_families(
        _read_training_matrix(spark, data_dir),
        scratch_path(spark, "tests"),
        TRAINING_SPEC,
    )


def score_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save two linear model versions, then reload each and score all rows.

    The first version uses all inputs; the second uses only the first 24.
    """
    matrix_df = _read_training_matrix(spark, data_dir)
    registry = _create_scratch_registry(spark)
    versions = []
    for inputs in (TRAINING_SPEC.inputs, TRAINING_SPEC.inputs[:24]):
        model = fit_linear(
            TRAINING_SPEC.complete_rows(matrix_df), inputs, TRAINING_SPEC.label
        )
        if model is None:
            return create_local_df(
                spark, [], f"{KEY} bigint, version int, prediction double"
            )
        versions.append(registry.save(TRAINING_SPEC.label, model))

    def score_version(version: int) -> DataFrame:
        scored_df = registry.load(TRAINING_SPEC.label, version).predict(
            matrix_df, ["prediction"]
        )
        return scored_df.select(KEY, lit(version).alias("version"), "prediction")

    return union_all([score_version(version) for version in versions])


def score_with_custom_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a custom two-output predictor with one input column missing from the table."""
    inputs = ["input_02", "input_01", "input_99"]
    outputs = ["blend", "radius"]
    model = CustomModel(
        inputs, outputs, load_predictor=lambda: _compute_blend_and_radius
    )
    return model.predict(_read_training_matrix(spark, data_dir)).select(KEY, *outputs)


def _compute_blend_and_radius(inputs: pd.DataFrame) -> np.ndarray:
    a, b, c = inputs.fillna(0.0).to_numpy().T
    return np.column_stack([1 + 0.5 * a + 0.25 * b + c, np.sqrt(a * a + b * b)])


def _read_training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_matrix")


def _create_scratch_registry(spark: SparkSession) -> ModelRegistry:
    return ModelRegistry(spark, scratch_path(spark, "models"))
