"""The manually maintained model manifest, which lists each model's ordered inputs and outputs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    inline,
    isnan,
    isnull,
    max_by,
    posexplode,
)

from gaugeworks.functions.basic import nested_literal
from gaugeworks.functions.numbers import nan_to_null
from gaugeworks.functions.text import split_limit
from gaugeworks.operators.ordering import sort_with_row_number
from gaugeworks.plans.scoring.classes import Classifier
from gaugeworks.plans.scoring.preparation import (
    FeatureLayout,
    distinct_keys,
    build_entity_vectors,
    values_at,
)
from gaugeworks.workspace import collect_small, create_local_df


@dataclass(frozen=True)
class ModelSpec:
    """A model's manifest entry. Inputs and outputs are feature keys."""

    name: str
    inputs: Sequence[str]
    outputs: Sequence[str]

    @property
    def keys(self) -> list[str]:
        """The distinct input and output feature keys."""
        return distinct_keys([self.inputs, self.outputs])


def parse_manifest(manifest_df: DataFrame) -> DataFrame:
    """Return one row per model, splitting inputs and outputs on commas without trimming.

    A duplicate model name uses its last definition and keeps its first ``position``.
    """
    return sort_with_row_number(
        _get_latest_definitions(manifest_df), ["first_line"]
    ).select(
        "model_name",
        col("position").cast("int"),
        "inputs",
        "outputs",
        array_size("inputs").alias("input_count"),
        array_size("outputs").alias("output_count"),
    )


def collect_model_specs(manifest_df: DataFrame) -> list[ModelSpec]:
    """Collect the same models as :func:`parse_manifest` to the driver, ordered by position."""
    rows = sorted(
        collect_small(_get_latest_definitions(manifest_df), "models"),
        key=lambda row: row["first_line"],
    )
    return [ModelSpec(row["model_name"], row["inputs"], row["outputs"]) for row in rows]


def with_input_vectors(
    entities_df: DataFrame, specs: Sequence[ModelSpec], layout: FeatureLayout
) -> DataFrame:
    """Explode to one row per entity and model, adding ``model_name`` and an ``input_values`` array."""
    model_slots = nested_literal(
        [
            {"model_name": spec.name, "_slots": layout.slots(spec.inputs)}
            for spec in specs
        ],
        "array<struct<model_name: string, _slots: array<int>>>",
    )
    exploded_df = entities_df.select("*", inline(model_slots))
    return exploded_df.withColumn("input_values", values_at(col("_slots"))).drop(
        "_slots"
    )


def build_input_vectors(
    raw_df: DataFrame, classifier: Classifier, specs: Sequence[ModelSpec]
) -> DataFrame:
    """Build ``input_values`` for every entity and model, even when all inputs are missing."""
    layout = FeatureLayout(spec.inputs for spec in specs)
    return with_input_vectors(
        build_entity_vectors(raw_df, classifier, layout), specs, layout
    ).drop("values")


def compute_input_coverage(
    raw_df: DataFrame, classifier: Classifier, specs: Sequence[ModelSpec]
) -> DataFrame:
    """For each model input, count the entities where it is populated, null or absent."""
    layout = FeatureLayout(spec.inputs for spec in specs)
    input_rows = [
        (slot, spec.name, index, spec.inputs[index])
        for spec in specs
        for index, slot in enumerate(layout.slots(spec.inputs))
    ]
    schema = "slot int, model_name string, input_index int, feature_key string"
    counts_df = (
        build_entity_vectors(raw_df, classifier, layout)
        .select(posexplode("values").alias("slot", "cell"))
        .groupBy("slot")
        .agg(
            count(nan_to_null("cell")).alias("with_value"),
            count_if(isnan("cell")).alias("with_null"),
            count_if(isnull("cell")).alias("absent"),
        )
    )
    inputs_df = create_local_df(raw_df.sparkSession, input_rows, schema)
    return inputs_df.join(counts_df, "slot", "left").drop("slot").fillna(0)


def _get_latest_definitions(manifest_df: DataFrame) -> DataFrame:
    complete_df = manifest_df.dropna(subset=["model_name", "inputs", "outputs"])
    return complete_df.groupBy("model_name").agg(
        F.min("line_no").alias("first_line"),
        split_limit(max_by("inputs", "line_no"), ",").alias("inputs"),
        split_limit(max_by("outputs", "line_no"), ",").alias("outputs"),
    )
