"""Train every manifest model from raw measurements, using the same feature preparation as scoring.

An entity is usable for an output if it has values for that output and all the model's inputs. An
output with no usable training entities keeps its position in the model and predicts null.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from gaugeworks.functions.arrays import all_finite
from gaugeworks.models.base import Model
from gaugeworks.models.boosted import BoostedModel, BoostingSettings, fit_boosted
from gaugeworks.models.linear import LinearFit, LinearModel, fit_linear_by_key
from gaugeworks.models.metrics import regression_metrics
from gaugeworks.models.preparation import SEED, TEST_SHARE, train_test_split
from gaugeworks.models.registry import ModelRegistry
from gaugeworks.operators.joins import create_lookup_df
from gaugeworks.plans.scoring.classes import Classifier
from gaugeworks.plans.scoring.manifest import ModelSpec, with_input_vectors
from gaugeworks.plans.scoring.predictions import LoadedModel, ModelSet
from gaugeworks.plans.scoring.preparation import (
    FeatureLayout,
    distinct_keys,
    build_entity_vectors,
    value_at,
)
from gaugeworks.plans.training.matrix import get_test_split, get_train_split
from gaugeworks.sources.versioned import save_table
from gaugeworks.workspace import create_local_df, materialize, run_concurrently


@dataclass(frozen=True)
class ManifestTraining:
    """Split and model settings. Uses boosted trees if ``boosting`` is set, otherwise least squares."""

    boosting: BoostingSettings | None = None
    test_share: float = TEST_SHARE
    seed: int = SEED

    def split(self) -> Column:
        """Assign each row to the train or test split based on its ``entity``."""
        return train_test_split("entity", self.test_share, self.seed).alias("split")


def train_listed_models(
    raw_df: DataFrame,
    classifier: Classifier,
    specs: Sequence[ModelSpec],
    registry: ModelRegistry,
    output: str,
    config: ManifestTraining = ManifestTraining(),
) -> DataFrame:
    """Fit and register the models, and return a prediction per model, output and usable entity.

    Writes ``predictions``, ``metrics`` and ``models`` under ``output``. The ``models`` table lists
    each model's new version and any outputs that could not be trained.
    """
    layout = FeatureLayout(spec.keys for spec in specs)
    entities_df = materialize(
        build_entity_vectors(raw_df, classifier, layout).select("*", config.split())
    )
    if config.boosting:
        models = _fit_trees(
            get_train_split(entities_df), specs, layout, config.boosting
        )
    else:
        models = _fit_least_squares(get_train_split(entities_df), specs, layout)
    versions = run_concurrently(
        *(partial(registry.save, s.name, m) for s, m in zip(specs, models))
    )
    model_set = ModelSet(list(map(LoadedModel, specs, versions, models)))

    is_usable = (
        col("is_first_mention")
        & all_finite("given_values")
        & col("observed").isNotNull()
    )
    scored_df = (
        model_set.predict(entities_df)
        .filter(is_usable)
        .withColumnRenamed("observed", "label")
    )
    columns = [
        "model_name",
        "feature_key",
        "entity",
        "split",
        "label",
        "prediction",
        "input_count",
    ]
    predictions_df = save_table(scored_df.select(*columns), f"{output}/predictions")
    test_df = get_test_split(predictions_df)
    metrics_df = regression_metrics(
        test_df, col("input_count"), ["model_name", "feature_key"]
    )
    untrained_outputs = [",".join(model.unfitted_outputs) or None for model in models]
    summary_df = create_local_df(
        raw_df.sparkSession,
        zip([spec.name for spec in specs], versions, untrained_outputs),
        "model_name string, version bigint, untrained_outputs string",
    )
    run_concurrently(
        lambda: save_table(metrics_df, f"{output}/metrics", "csv"),
        lambda: save_table(summary_df.coalesce(1), f"{output}/models", "csv"),
    )
    return predictions_df.drop("input_count")


def _list_targets(specs: Sequence[ModelSpec]) -> list[tuple[ModelSpec, str]]:
    return [(spec, key) for spec in specs for key in distinct_keys([spec.outputs])]


def _fit_least_squares(
    entities_df: DataFrame, specs: Sequence[ModelSpec], layout: FeatureLayout
) -> list[Model]:
    """Fit a linear regression for every model output in a single pass over the entities."""
    targets = [(spec.name, key) for spec, key in _list_targets(specs)]
    target_rows = [
        (fit_id, name, *layout.slots([key]))
        for fit_id, (name, key) in enumerate(targets)
    ]
    schema = "fit bigint, model_name string, slot int"
    samples_df = (
        with_input_vectors(entities_df, specs, layout)
        .filter(all_finite("input_values"))
        .join(
            create_lookup_df(entities_df.sparkSession, target_rows, schema),
            "model_name",
        )
        .select("fit", "input_values", value_at(col("slot")))
        .toDF("fit", "features", "label")
    )
    fits_by_target = {
        targets[fit_id]: fit for fit_id, fit in fit_linear_by_key(samples_df).items()
    }

    def build_model(spec: ModelSpec) -> LinearModel:
        zeros = [0.0] * len(spec.inputs)
        output_fits = [
            fits_by_target.get((spec.name, key), LinearFit(0, None, zeros, zeros))
            for key in spec.outputs
        ]
        return LinearModel(
            inputs=spec.inputs,
            outputs=spec.outputs,
            intercepts=[fit.intercept for fit in output_fits],
            weights=[fit.weights for fit in output_fits],
            fill=max(output_fits, key=lambda fit: fit.rows).means,
        )

    return list(map(build_model, specs))


def _fit_trees(
    entities_df: DataFrame,
    specs: Sequence[ModelSpec],
    layout: FeatureLayout,
    settings: BoostingSettings,
) -> list[Model]:
    """Fit boosted trees concurrently, one fit per output, since each has its own usable entities.

    Values are materialized once with a column per slot, so each fit reads only the columns it needs.
    """
    slots = layout.slots(distinct_keys(spec.keys for spec in specs))
    slot_cols = [value_at(lit(slot)).alias(f"slot_{slot}") for slot in slots]
    wide_df = materialize(entities_df.select("entity", *slot_cols))

    def fit_output(spec: ModelSpec, key: str) -> tuple:
        *input_cols, label_col = (
            f"slot_{slot}" for slot in layout.slots([*spec.inputs, key])
        )
        model = fit_boosted(wide_df, input_cols, [label_col], "entity", settings)
        return (spec.name, key), (
            (*model.fills, *model.ensembles) if model else (None, None)
        )

    fits_by_target = dict(
        run_concurrently(
            *(partial(fit_output, *target) for target in _list_targets(specs))
        )
    )

    def build_model(spec: ModelSpec) -> BoostedModel:
        fill_values, ensembles = zip(
            *(fits_by_target[spec.name, key] for key in spec.outputs)
        )
        return BoostedModel(spec.inputs, spec.outputs, fill_values, ensembles)

    return list(map(build_model, specs))
