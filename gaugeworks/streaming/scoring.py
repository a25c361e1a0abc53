"""Incrementally update each entity's prediction report from rows that may arrive out of order.

The state has one fixed-size row per entity and model: the earliest value so far for each of that
model's feature keys. It is a regular streaming aggregation, so skewed entities are partially
aggregated before the shuffle, and a micro-batch reads and rescores only the entities it affects.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    map_from_entries,
    min_by,
    posexplode,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from gaugeworks.operators.joins import create_lookup_df
from gaugeworks.plans.scoring.job import ScoringSetup
from gaugeworks.plans.scoring.predictions import REPORT_COLUMNS, ModelSet, build_report
from gaugeworks.plans.scoring.preparation import extract_keyed_values
from gaugeworks.streaming.core import Schedule, UpsertTable
from gaugeworks.workspace import materialize, temporary_results


def start_scoring(
    measurements: DataFrame, setup: ScoringSetup, path: str, schedule: Schedule
) -> StreamingQuery:
    """Start a query that keeps the report at ``path`` equal to a batch run over all rows so far.

    The state schema depends on the manifest; use a new checkpoint after changing the setup.
    """
    spark = measurements.sparkSession
    table = _report_table(spark, path)
    max_key_count = max(
        (len(model.spec.keys) for model in setup.models.models), default=1
    )
    first_values = array(
        *[_first_value_at(position) for position in range(max_key_count)]
    )
    state = (
        extract_keyed_values(measurements, setup.classifier)
        .join(_build_key_positions(spark, setup.models), "feature_key", "left")
        .groupBy("entity", "model_name")
        .agg(count("*").alias("rows_seen"), first_values.alias("cells"))
    )

    def update_reports(batch_df: DataFrame, _batch_id: int) -> None:
        # State is committed only if the batch is fully consumed, even if scoring needs less of it.
        with temporary_results(spark):
            table.upsert(_rescore(materialize(batch_df), setup))

    return schedule.start(
        state.writeStream.outputMode("update").foreachBatch(update_reports)
    )


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Return the current report rows for all entities."""
    return _report_table(spark, path).read().select(*REPORT_COLUMNS)


def _report_table(spark: SparkSession, path: str) -> UpsertTable:
    return UpsertTable(spark, path, ["entity", "feature_key"], revision="revision")


def _build_key_positions(spark: SparkSession, model_set: ModelSet) -> DataFrame:
    """Build a lookup of each key's position in its model's state, bounded by the manifest size."""
    key_positions = [
        (key, model.spec.name, position, *model_set.layout.slots([key]))
        for model in model_set.models
        for position, key in enumerate(model.spec.keys)
    ]
    schema = "feature_key string, model_name string, place int, slot int"
    return create_lookup_df(spark, key_positions, schema)


def _first_value_at(position: int) -> Column:
    row_order = when(col("place") == position, col("row_order"))
    return struct(
        F.min(row_order).isNotNull().alias("seen"),
        min_by("value", row_order).alias("value"),
    )


def _rescore(updated_state: DataFrame, setup: ScoringSetup) -> DataFrame:
    """Recompute the report rows for entities whose state changed.

    A row's revision is the number of measurements its model has seen. A model not updated in this
    batch emits revision 0, which takes effect only while that model has no measurements.
    """
    populated_slot = when(col("cell.seen"), col("slot"))
    revision_entry = when(
        col("model_name").isNotNull(), struct("model_name", "rows_seen")
    )
    entities = (
        updated_state.select("*", posexplode("cells").alias("place", "cell"))
        .join(
            _build_key_positions(updated_state.sparkSession, setup.models),
            ["model_name", "place"],
            "left",
        )
        .groupBy("entity")
        .agg(
            setup.models.layout.collect_values(
                col("cell.value"), populated_slot, repeats=True
            ),
            map_from_entries(collect_set(revision_entry)).alias("revisions"),
        )
    )
    revision = coalesce(col("revisions")[col("model_name")], lit(0)).alias("revision")
    report = build_report(setup.models.predict(entities), setup.limits)
    return report.select(*REPORT_COLUMNS, revision)
