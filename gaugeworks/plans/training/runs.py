"""Train and save a model from raw exports. A *run* is all rows with the same full file name."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, ifnull, lit

from gaugeworks.models.registry import ModelRegistry
from gaugeworks.operators.filters import drop_null_rows
from gaugeworks.operators.ordering import deduplicate_keep_first
from gaugeworks.operators.reshape import pivot_wide
from gaugeworks.plans.measurements import (
    build_machine_features_from_folder,
    machine,
    number,
)
from gaugeworks.plans.training.job import TrainingResult, fit_prune_refit
from gaugeworks.plans.training.matrix import TrainingSpec
from gaugeworks.sources.csv_files import export_csv
from gaugeworks.sources.versioned import save_table
from gaugeworks.workspace import create_local_df, materialize

RUN_KEY = "file_name"


def pivot_complete_runs(features: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Pivot each run's first value per given feature, dropping runs with any missing or non-numeric."""
    selected_df = features.filter(col("feature").isin(*feature_names))
    numeric_df = selected_df.select(RUN_KEY, "feature", number(), "row_order")
    deduplicated_df = deduplicate_keep_first(
        numeric_df, [RUN_KEY, "feature"], "row_order"
    )
    return drop_null_rows(
        pivot_wide(
            deduplicated_df,
            RUN_KEY,
            "feature",
            "number",
            dict(zip(feature_names, feature_names)),
        )
    )


def train_from_exports(
    spark: SparkSession,
    folder: str,
    output_dir: str,
    registry: ModelRegistry,
    model_name: str,
    spec: TrainingSpec,
) -> TrainingResult:
    """Train on a folder's top-level ``.txt`` exports, treating the spec's columns as feature names.

    In addition to the outputs of :func:`fit_prune_refit`, write to ``output_dir`` the long-format
    ``features`` table, the ``counts`` of rows read and dropped, and a CSV of the complete ``runs``
    used for training.
    """
    features, counts = build_machine_features_from_folder(
        spark, folder, f"{output_dir}/features"
    )
    counts_df = create_local_df(
        spark, [counts.values()], ", ".join(f"{key} bigint" for key in counts)
    )
    save_table(counts_df, f"{output_dir}/counts", "csv")
    export = export_csv(
        pivot_complete_runs(features, [*spec.inputs, spec.label]),
        f"{output_dir}/runs",
        RUN_KEY,
    )

    spec = replace(spec, key=RUN_KEY, spares=())
    runs_df = export.read().withColumn(RUN_KEY, ifnull(RUN_KEY, lit("")))
    result = fit_prune_refit(
        materialize(spec.split_rows(runs_df)), output_dir, registry, model_name, spec
    )
    non_key_columns = result.predictions.drop(RUN_KEY).columns
    return result._replace(
        predictions=result.predictions.select(RUN_KEY, machine(), *non_key_columns)
    )
