"""Batch inference for all models in a manifest, and evaluation of their predictions."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import cached_property, partial
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    flatten,
    posexplode,
    when,
    zip_with,
)

from gaugeworks.functions.basic import nested_literal
from gaugeworks.functions.numbers import nan_to_null
from gaugeworks.models.base import Model, fill_missing
from gaugeworks.models.custom import CustomModel, apply_predictors
from gaugeworks.models.linear import COEFFICIENTS_TYPE, LinearModel, predict_linear
from gaugeworks.models.metrics import regression_metrics
from gaugeworks.models.registry import ModelSource, ModelUnavailable
from gaugeworks.operators.joins import create_lookup_df, lookup_join
from gaugeworks.operators.ordering import deduplicate_keep_first
from gaugeworks.plans.scoring.classes import Classifier
from gaugeworks.plans.scoring.manifest import ModelSpec
from gaugeworks.plans.scoring.preparation import (
    FeatureLayout,
    distinct_keys,
    build_entity_vectors,
    has_key_at,
    value_at,
    values_at,
)
from gaugeworks.workspace import run_concurrently

FOUND = "found"
NOT_FOUND = "Not found"
REPORT_COLUMNS = (
    "entity",
    "feature_key",
    "status",
    "prediction",
    "lower_limit",
    "upper_limit",
)


@dataclass(frozen=True)
class LoadedModel:
    """A manifest entry with its loaded model and version number."""

    spec: ModelSpec
    version: int
    model: Model

    @property
    def is_custom(self) -> bool:
        return type(self.model) is CustomModel


@dataclass(frozen=True)
class ModelSet:
    """The models to run, in manifest order, and the reason each skipped model was not loaded."""

    models: Sequence[LoadedModel]
    skipped: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def load(
        cls, specs: Sequence[ModelSpec], source: ModelSource, version: int | str = 1
    ) -> "ModelSet":
        """Load each model at ``version``, which is a version number or a stage name."""

        def try_load_model(spec: ModelSpec) -> LoadedModel | str:
            try:
                is_stage = isinstance(version, str)
                resolved_version = (
                    source.version_in_stage(spec.name, version) if is_stage else version
                )
                model = source.load_fitting(
                    spec.name, resolved_version, spec.inputs, spec.outputs
                )
                return LoadedModel(spec, resolved_version, model)
            except ModelUnavailable as exc:
                return str(exc)

        results = run_concurrently(*(partial(try_load_model, spec) for spec in specs))
        skipped = {
            spec.name: result
            for spec, result in zip(specs, results)
            if isinstance(result, str)
        }
        return cls(
            [result for result in results if isinstance(result, LoadedModel)], skipped
        )

    @property
    def unfitted(self) -> list[tuple[str, str]]:
        """A ``(feature_key, model_name)`` pair for each unfitted output."""
        return [
            (key, m.spec.name) for m in self.models for key in m.model.unfitted_outputs
        ]

    @property
    def outputs(self) -> list[str]:
        """The distinct output keys, in report order."""
        return distinct_keys(loaded.spec.outputs for loaded in self.models)

    @cached_property
    def layout(self) -> FeatureLayout:
        """The feature layout covering all model inputs and outputs."""
        return FeatureLayout(loaded.spec.keys for loaded in self.models)

    def score(self, raw_df: DataFrame, classifier: Classifier) -> DataFrame:
        """Build entity vectors from raw measurements and run :meth:`predict` on them."""
        return self.predict(build_entity_vectors(raw_df, classifier, self.layout))

    def predict(self, entities_df: DataFrame) -> DataFrame:
        """Return one ``prediction`` row per entity, model and output.

        Each entity's ``values`` array must follow :attr:`layout`. The result also includes:

        - ``found``: whether the entity has the output's feature key.
        - ``observed``: the entity's actual value for the output.
        - ``line``: the output's line number in a report.
        - ``is_final``: whether this is the last model fitted for the output or, if none is
          fitted, the last model that lists it.
        - ``given_values``: the model inputs before imputation.
        - ``input_values``: the model inputs after imputation.
        """
        passthrough_cols = entities_df.columns
        groups_by_col = {
            f"_predictions_{index}": group for index, group in enumerate(self._groups())
        }
        for output_col, group in groups_by_col.items():
            entities_df = self._apply(group, entities_df, output_col)
        predictions = concat(nested_literal([], "array<double>"), *groups_by_col)
        slot = col("slot")
        return (
            entities_df.select(
                *passthrough_cols,
                posexplode(predictions).alias("output_no", "prediction"),
            )
            .join(self._output_table(entities_df.sparkSession), "output_no")
            .withColumns({"found": has_key_at(slot), "observed": value_at(slot)})
            .withColumn("given_values", values_at(col("input_slots")))
            .withColumn("input_values", fill_missing(col("given_values"), col("fill")))
            .drop("output_no", "slot", "values", "input_slots", "fill")
        )

    def _groups(self) -> Iterator[list[LoadedModel]]:
        """Yield model groups in execution order.

        All custom models form the first group. The rest follow in manifest order, with consecutive
        linear models batched together and every other model in its own group.
        """
        if custom_models := [loaded for loaded in self.models if loaded.is_custom]:
            yield custom_models
        other_models = (loaded for loaded in self.models if not loaded.is_custom)
        for is_linear, group in groupby(
            other_models, lambda m: isinstance(m.model, LinearModel)
        ):
            if is_linear:
                yield list(group)
            else:
                yield from ([loaded] for loaded in group)

    def _apply(
        self, group: Sequence[LoadedModel], entities_df: DataFrame, output_col: str
    ) -> DataFrame:
        """Apply a model group in one step, so the query plan does not grow with the group size."""
        input_slots = nested_literal(
            [self.layout.slots(m.spec.inputs) for m in group], "array<array<int>>"
        )
        if len(group) == 1:
            return group[0].model.apply(
                entities_df, values_at(input_slots[0]), output_col
            )
        if group[0].is_custom:
            custom_models = [loaded.model for loaded in group]
            return apply_predictors(
                custom_models, entities_df, values_at(flatten(input_slots)), output_col
            )
        models = nested_literal(
            [asdict(loaded.model) for loaded in group], f"array<{COEFFICIENTS_TYPE}>"
        )
        predictions = zip_with(
            models,
            input_slots,
            lambda model, slots: predict_linear(model, values_at(slots)),
        )
        return entities_df.withColumn(output_col, flatten(predictions))

    def _output_table(self, spark: SparkSession) -> DataFrame:
        """Build a lookup table with one row per model output; the manifest bounds its size."""
        outputs = [
            (m, index, key)
            for m in self.models
            for index, key in enumerate(m.spec.outputs)
        ]
        fill_values = [loaded.model.fill_for(index) for loaded, index, _ in outputs]
        ids_fitted_last = sorted(
            range(len(outputs)),
            key=lambda output_id: fill_values[output_id] is not None,
        )
        final_id_by_key = {
            outputs[output_id][2]: output_id for output_id in ids_fitted_last
        }
        line_by_key = {key: line_no for line_no, key in enumerate(self.outputs, 1)}
        execution_order = sorted(
            range(len(outputs)),
            key=lambda output_id: not outputs[output_id][0].is_custom,
        )
        position_by_id = {
            output_id: position for position, output_id in enumerate(execution_order)
        }
        get_slots = self.layout.slots
        rows = [
            (
                position_by_id[output_id],
                *(
                    loaded.spec.name,
                    loaded.version,
                    len(loaded.spec.inputs),
                    index,
                    key,
                ),
                *(
                    final_id_by_key[key] == output_id,
                    loaded.spec.outputs.index(key) == index,
                    fill is not None,
                ),
                *(
                    line_by_key[key],
                    *get_slots([key]),
                    get_slots(loaded.spec.inputs),
                    fill,
                ),
            )
            for output_id, ((loaded, index, key), fill) in enumerate(
                zip(outputs, fill_values)
            )
        ]
        return create_lookup_df(
            spark,
            rows,
            "output_no int, model_name string, version bigint, input_count int, output_index int, "
            "feature_key string, is_final boolean, is_first_mention boolean, has_fit boolean, "
            "line int, slot int, input_slots array<int>, fill array<double>",
        )


def mask_absent_outputs(predictions_df: DataFrame) -> DataFrame:
    """Add ``status`` and set ``prediction`` to null where the entity lacks the output."""
    is_found = col("found")
    return predictions_df.withColumns(
        {
            "status": when(is_found, FOUND).otherwise(NOT_FOUND),
            "prediction": when(is_found, col("prediction")),
        }
    )


def join_limits(df: DataFrame, limits_df: DataFrame) -> DataFrame:
    """Left join the lower and upper limits on ``feature_key``, using the first entry per key."""
    selected_df = limits_df.select(
        "feature_key", "lower_limit", "upper_limit", "line_no"
    )
    deduplicated_df = deduplicate_keep_first(
        selected_df, ["feature_key"], "line_no"
    ).drop("line_no")
    return lookup_join(df, deduplicated_df, ["feature_key"])


def build_report(predictions_df: DataFrame, limits_df: DataFrame) -> DataFrame:
    """Return the final prediction per entity and output, with its status and limits."""
    return join_limits(
        mask_absent_outputs(predictions_df.filter("is_final")), limits_df
    )


def summarize_breaches(report_df: DataFrame) -> DataFrame:
    """Count each entity's outputs, missing outputs, and predicted and observed limit breaches."""

    def is_outside_limits(col_name: str) -> Column:
        value = nan_to_null(col_name)
        return (value < nan_to_null("lower_limit")) | (
            value > nan_to_null("upper_limit")
        )

    return report_df.groupBy("entity").agg(
        count("*").alias("outputs"),
        count_if(col("status") == NOT_FOUND).alias("not_found"),
        count_if(is_outside_limits("prediction")).alias("predicted_outside"),
        count_if(is_outside_limits("observed")).alias("observed_outside"),
    )


def compute_error_metrics(predictions_df: DataFrame) -> DataFrame:
    """Compute regression metrics per model and output, using the observed values as labels."""
    group_cols = ["model_name", "output_index", "feature_key"]
    return regression_metrics(
        predictions_df, col("input_count"), group_cols, label="observed"
    )
