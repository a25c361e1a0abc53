"""End-to-end training job: clean, profile, split, fit, evaluate, prune, refit and save."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from gaugeworks.functions.basic import column
from gaugeworks.models.metrics import regression_metrics
from gaugeworks.models.preparation import prune_features
from gaugeworks.models.registry import ModelRegistry
from gaugeworks.operators.columns import get_columns_or_null, select_columns
from gaugeworks.operators.profile import profile_shape
from gaugeworks.operators.quartiles import describe_numeric
from gaugeworks.plans.training.matrix import (
    TrainingSpec,
    export_rows,
    get_test_split,
    read_matrix_csv,
)
from gaugeworks.plans.training.studies import build_importance_table
from gaugeworks.sources.versioned import save_table
from gaugeworks.workspace import materialize, run_concurrently

log = logging.getLogger(__name__)

_MODEL_ENTRY = "struct<model: string, inputs: int, prediction: double>"
_PREDICTIONS = ("first_prediction", "prediction")


class TrainingResult(NamedTuple):
    """Initial and pruned model predictions for each complete row, and the saved version, if any."""

    predictions: DataFrame
    version: int | None


def train_prune_refit(
    matrix_df: DataFrame,
    output: str,
    registry: ModelRegistry,
    model_name: str,
    spec: TrainingSpec = TrainingSpec(),
) -> TrainingResult:
    """Run :func:`fit_prune_refit` on the wide export, and also write ``rows`` and ``profile``."""
    split_df = materialize(spec.split_rows(matrix_df))
    result, *_ = run_concurrently(
        lambda: fit_prune_refit(split_df, output, registry, model_name, spec),
        lambda: export_rows(split_df.drop("split"), f"{output}/rows"),
        lambda: save_table(
            _profile_columns(split_df, [*spec.inputs, spec.label]),
            f"{output}/profile",
            "csv",
        ),
    )
    return result


def fit_prune_refit(
    split_df: DataFrame,
    output: str,
    registry: ModelRegistry,
    model_name: str,
    spec: TrainingSpec,
) -> TrainingResult:
    """Fit boosted trees, prune low-importance features, refit and save the result as ``model_name``.

    Both fits reuse the same prepared training data. Writes ``importances``, ``predictions`` and
    ``metrics`` under ``output``.
    """
    spark = split_df.sparkSession
    training_data = spec.lay_out(split_df)
    columns = [spec.key, "split", column(spec.label).alias("label")]
    if training_data is None:
        log.warning("There are no training rows, so %s was not trained", model_name)
        placeholder_cols = get_columns_or_null(split_df, _PREDICTIONS)
        return TrainingResult(
            split_df.select(*columns, *placeholder_cols).limit(0), None
        )
    initial_model = training_data.fit(spec.inputs)
    importances_df = build_importance_table(spark, initial_model, spec.threshold)
    pruned_model, _ = run_concurrently(
        lambda: training_data.fit(
            prune_features(spec.inputs, initial_model.importances(), spec.threshold)
        ),
        lambda: save_table(importances_df, f"{output}/importances", "csv"),
    )

    def evaluate() -> DataFrame:
        scored_df = pruned_model.predict(
            initial_model.predict(split_df, _PREDICTIONS[:1]), _PREDICTIONS[1:]
        )
        predictions_df = save_table(
            scored_df.select(*columns, *_PREDICTIONS), f"{output}/predictions"
        )
        metrics_df = _evaluate_both_models(
            predictions_df, len(initial_model.inputs), len(pruned_model.inputs)
        )
        save_table(metrics_df, f"{output}/metrics", "csv")
        return predictions_df

    return TrainingResult(
        *run_concurrently(evaluate, lambda: registry.save(model_name, pruned_model))
    )


def train_from_csv(
    spark: SparkSession,
    path: str,
    output: str,
    registry: ModelRegistry,
    model_name: str,
    spec: TrainingSpec = TrainingSpec(),
) -> TrainingResult:
    """Run :func:`train_prune_refit` on a CSV export with headers, given as a file or directory."""
    return train_prune_refit(
        read_matrix_csv(spark, path, spec), output, registry, model_name, spec
    )


def _profile_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    zero_counts_df = profile_shape(select_columns(df, columns)).select(
        "column_name", "position", "zeros"
    )
    stats_df = describe_numeric(df, columns).join(zero_counts_df, "column_name")
    return stats_df.orderBy("position").drop("position")


def _evaluate_both_models(
    predictions_df: DataFrame, initial_input_count: int, pruned_input_count: int
) -> DataFrame:
    model_entries = array(
        struct(lit("first"), lit(initial_input_count), "first_prediction").cast(
            _MODEL_ENTRY
        ),
        struct(lit("pruned"), lit(pruned_input_count), "prediction").cast(_MODEL_ENTRY),
    )
    unpivoted_df = get_test_split(predictions_df).select("label", inline(model_entries))
    return regression_metrics(unpivoted_df, col("inputs"), ["model", "inputs"])
