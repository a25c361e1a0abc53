"""Queries that prepare measurements and score them with the models in the manifest."""

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.models.registry import PRODUCTION, CoefficientTable
from gaugeworks.plans.scoring import manifest, preparation
from gaugeworks.plans.scoring.classes import Classifier
from gaugeworks.plans.scoring.job import ScoringSetup, run_scoring
from gaugeworks.plans.scoring.predictions import (
    ModelSet,
    compute_error_metrics,
    summarize_breaches,
)
from gaugeworks.plans.scoring.reports import read_reports, write_reports
from gaugeworks.sources.tables import read_table
from gaugeworks.workspace import scratch_path

LISTED_FEATURES = {
    "shift_x": "Emitter.std.Shift.None.x_input1",
    "shift_y": "Emitter.std.Shift.None.y_input1",
    "band_slope": "Band Filter.RampDown.Band03.None.dUx/dV_input1",
    "offset_small": "Table.home.Offset.None.z_none",
    "offset_capital": "Table.home.Offset.None.Z_none",
    "old_shift": "Emitter.old.Shift.None.x_input1",
}


def score_measurement_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring job and return the status, prediction and limits per file and output.

    :func:`gaugeworks.plans.scoring.job.score_files` runs the same job on CSV files.
    """
    raw_df = _read_measurements(spark, data_dir)
    setup = load_setup(spark, data_dir)
    return run_scoring(raw_df, setup, scratch_path(spark, "scoring")).report.drop(
        "model_name"
    )


def write_prediction_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one named CSV report per file and return the rows read back from the reports."""
    reports_dir = scratch_path(spark, "reports")
    report = load_setup(spark, data_dir).report(_read_measurements(spark, data_dir))
    return read_reports(write_reports(report, reports_dir), reports_dir)


def list_scoring_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """List problems that fail strict scoring: non-numeric values, skipped models and missing limits."""
    return load_setup(spark, data_dir).problems(_read_measurements(spark, data_dir))


def limit_breaches_by_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize missing outputs and predicted and observed limit breaches per file."""
    return summarize_breaches(
        load_setup(spark, data_dir).report(_read_measurements(spark, data_dir))
    )


def classify_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each measurement using the first matching rule."""
    classified_df = load_classifier(spark, data_dir).classify(
        _read_measurements(spark, data_dir)
    )
    return classified_df.select("row_order", "feature", "rule_no", "label", "excluded")


def prepare_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report non-numeric values and return one numeric value per file and feature key."""
    raw_df = _read_measurements(spark, data_dir)
    classifier = load_classifier(spark, data_dir)
    return preparation.validate_and_prepare_features(
        raw_df, classifier, scratch_path(spark, "problems")
    )


def pivot_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide matrix of all files and all feature keys, and return its rows."""
    raw_df = _read_measurements(spark, data_dir)
    classifier = load_classifier(spark, data_dir)
    return preparation.write_feature_matrix(
        raw_df, classifier, scratch_path(spark, "matrix")
    ).rows


def pivot_listed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot to one row per file with a named column for each entry in ``LISTED_FEATURES``."""
    raw_df = _read_measurements(spark, data_dir)
    classifier = load_classifier(spark, data_dir)
    return preparation.pivot_features(raw_df, classifier, LISTED_FEATURES)


def parse_model_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the manifest into each model's ordered inputs and outputs."""
    return manifest.parse_manifest(read_table(spark, data_dir, "model_manifest"))


def gather_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an input vector for each model and file."""
    raw_df = _read_measurements(spark, data_dir)
    classifier = load_classifier(spark, data_dir)
    return manifest.build_input_vectors(raw_df, classifier, load_specs(spark, data_dir))


def model_input_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files in which each model input is populated, null or missing."""
    raw_df = _read_measurements(spark, data_dir)
    classifier = load_classifier(spark, data_dir)
    return manifest.compute_input_coverage(
        raw_df, classifier, load_specs(spark, data_dir)
    )


def score_manifest_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's predictions, including those overridden by a later model."""
    return _score_measurements(
        spark, data_dir, _load_models(spark, data_dir, 1)
    ).select(
        "entity", "model_name", "output_index", "feature_key", "prediction", "is_final"
    )


def score_production_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final predictions of the production model versions."""
    return _get_final_predictions(
        spark, data_dir, _load_models(spark, data_dir, PRODUCTION)
    )


def score_production_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score with production models, falling back to version 1 for outputs they do not predict."""
    fallback = _load_models(spark, data_dir, 1)
    production = _load_models(spark, data_dir, PRODUCTION)
    return _get_final_predictions(
        spark, data_dir, ModelSet([*fallback.models, *production.models])
    )


def prediction_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for each model's predictions against the observed values."""
    return compute_error_metrics(
        _score_measurements(spark, data_dir, _load_models(spark, data_dir, 1))
    )


def load_classifier(spark: SparkSession, data_dir: str) -> Classifier:
    """Build a classifier from the ``feature_rules`` table."""
    return Classifier.from_table(read_table(spark, data_dir, "feature_rules"))


def load_specs(spark: SparkSession, data_dir: str) -> list[manifest.ModelSpec]:
    """Load the model specs from the ``model_manifest`` table."""
    return manifest.collect_model_specs(read_table(spark, data_dir, "model_manifest"))


def load_setup(spark: SparkSession, data_dir: str) -> ScoringSetup:
    """Load the classification rules, spec limits and version 1 models from ``data_dir``."""
    limits = read_table(spark, data_dir, "spec_limits")
    return ScoringSetup(
        load_classifier(spark, data_dir), _load_models(spark, data_dir, 1), limits
    )


def _read_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "measurements")


def _load_models(spark: SparkSession, data_dir: str, version: int | str) -> ModelSet:
    source = CoefficientTable(read_table(spark, data_dir, "model_versions"))
    return ModelSet.load(load_specs(spark, data_dir), source, version)


def _score_measurements(
    spark: SparkSession, data_dir: str, models: ModelSet
) -> DataFrame:
    return models.score(
        _read_measurements(spark, data_dir), load_classifier(spark, data_dir)
    )


def _get_final_predictions(
    spark: SparkSession, data_dir: str, models: ModelSet
) -> DataFrame:
    predictions_df = _score_measurements(spark, data_dir, models).filter("is_final")
    return predictions_df.select(
        "entity", "feature_key", "model_name", "version", "prediction"
    )
