"""Feature preparation shared by scoring and training, producing one value per entity and key."""

import logging
import math
from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, lit, transform, when, xxhash64

from gaugeworks.functions.basic import bind
from gaugeworks.functions.numbers import nan_to_null
from gaugeworks.operators.joins import create_lookup_df
from gaugeworks.operators.ordering import (
    deduplicate_keep_first,
    deduplicate_keep_first_high_cardinality,
)
from gaugeworks.operators.reshape import (
    Matrix,
    collect_by_index,
    pivot_matrix,
    pivot_wide,
)
from gaugeworks.plans.measurements import (
    drop_compound_values,
    entity,
    is_non_numeric,
    number,
)
from gaugeworks.plans.scoring.classes import Classifier
from gaugeworks.sources.versioned import VersionedTable, save_table
from gaugeworks.workspace import materialize

log = logging.getLogger(__name__)

PROBLEMS_SCHEMA = (
    "problem string, subject string, detail string, entity string, row_order bigint"
)

_MAX_ERROR_EXAMPLES = 5


class StrictModeError(ValueError):
    """Raised when problems are found in strict mode. The run's problem report lists them all."""


class FeatureLayout:
    """Maps selected feature keys to slots (indices) in a compact per-entity ``values`` array.

    In that array, null means the key is absent for the entity, and NaN means the key is present
    but has no numeric value.
    """

    def __init__(self, key_lists: Iterable[Sequence[str]]):
        self._slots = {key: slot for slot, key in enumerate(distinct_keys(key_lists))}

    def slots(self, keys: Iterable[str]) -> list[int]:
        return [self._slots[key] for key in keys]

    def table(self, spark: SparkSession) -> DataFrame:
        """Return a ``feature_key`` to ``slot`` lookup table to join to measurements."""
        return create_lookup_df(
            spark, self._slots.items(), "feature_key string, slot int"
        )

    def collect_values(
        self, value: Column, slot: Column, repeats: bool = False
    ) -> Column:
        """Aggregate an entity's rows into a ``values`` array with one element per slot."""
        value_or_nan = coalesce(value, lit(math.nan))
        return collect_by_index(slot, value_or_nan, len(self._slots), repeats).alias(
            "values"
        )


def distinct_keys(key_lists: Iterable[Sequence[str]]) -> list[str]:
    """Flatten and deduplicate lists of feature keys, preserving first-occurrence order."""
    return list(dict.fromkeys(key for keys in key_lists for key in keys))


def value_at(slot: Column) -> Column:
    """Return the number at ``slot`` in an entity's ``values``, or null if absent or NaN."""
    return _number_at(col("values"), slot)


def values_at(slots: Column) -> Column:
    """Apply :func:`value_at` to each element of an array of slots."""
    return bind(
        col("values"), lambda values: transform(slots, partial(_number_at, values))
    )


def has_key_at(slot: Column) -> Column:
    """Check whether the entity has the feature key at ``slot``, even without a numeric value."""
    return get("values", slot).isNotNull()


def extract_keyed_values(raw_df: DataFrame, classifier: Classifier) -> DataFrame:
    """Extract ``entity``, ``feature_key``, ``value`` and ``row_order`` without deduplicating.

    Compound values (sizes and lists) and excluded features are dropped; any other non-numeric
    value becomes null.
    """
    filtered_df = classifier.drop_excluded(drop_compound_values(raw_df))
    key = classifier.feature_key().alias("feature_key")
    return filtered_df.select(entity(), key, number().alias("value"), "row_order")


def prepare_features(raw_df: DataFrame, classifier: Classifier) -> DataFrame:
    """Deduplicate the result of :func:`extract_keyed_values` by entity and feature key.

    The first row is kept, even if its value is null.
    """
    return deduplicate_keep_first_high_cardinality(
        extract_keyed_values(raw_df, classifier), ["entity", "feature_key"], "row_order"
    )


def build_entity_vectors(
    raw_df: DataFrame, classifier: Classifier, layout: FeatureLayout
) -> DataFrame:
    """Return the result of :func:`prepare_features` as one ``values`` array per ``entity``.

    An entity's rows with keys outside ``layout`` are reduced to a single row before the shuffle,
    which is enough to keep the entity in the result.
    """
    slots_df = layout.table(raw_df.sparkSession)
    indexed_df = (
        extract_keyed_values(raw_df, classifier)
        .join(slots_df, "feature_key", "left")
        .drop("feature_key")
    )
    deduplicated_df = deduplicate_keep_first(
        indexed_df, ["entity", "slot"], "row_order"
    )
    # Partial aggregation into lists does not reduce shuffle size, so collect them once, after
    # repartitioning. This requires a sort, which is faster on a hash than on entity names that
    # share a prefix.
    grouped = deduplicated_df.repartition("entity").groupBy(
        xxhash64("entity").alias("_hash"), "entity"
    )
    return grouped.agg(layout.collect_values(col("value"), col("slot"))).drop("_hash")


def pivot_features(
    raw_df: DataFrame, classifier: Classifier, columns: Mapping[str, str]
) -> DataFrame:
    """Pivot to one row per entity; ``columns`` maps output column names to feature keys."""
    key = col("feature_key")
    selected_key = when(key.isin(list(columns.values())), key)
    features_df = extract_keyed_values(raw_df, classifier).withColumn(
        "feature_key", selected_key
    )
    deduplicated_df = deduplicate_keep_first(
        features_df, ["entity", "feature_key"], "row_order"
    )
    return pivot_wide(deduplicated_df, "entity", "feature_key", "value", columns)


def write_feature_matrix(
    raw_df: DataFrame, classifier: Classifier, output: str
) -> Matrix:
    """Write the full wide matrix as the tables ``rows`` and ``columns``, and return them."""
    matrix = pivot_matrix(
        materialize(prepare_features(raw_df, classifier)),
        "entity",
        "feature_key",
        "value",
    )
    columns_df = save_table(matrix.columns, f"{output}/columns")
    return Matrix(save_table(matrix.rows, f"{output}/rows"), columns_df)


def find_non_numeric_problems(raw_df: DataFrame, classifier: Classifier) -> DataFrame:
    """Return the non-numeric values that preparation sets to null, as ``PROBLEMS_SCHEMA`` rows."""
    return classifier.drop_excluded(raw_df.filter(is_non_numeric())).select(
        lit("non_number").alias("problem"),
        classifier.feature_key().alias("subject"),
        col("value").cast("string").alias("detail"),
        entity(),
        "row_order",
    )


def report_problems(
    problems_df: DataFrame, path: str, strict: bool = False
) -> DataFrame:
    """Write a problem report as CSV. In strict mode, raise an error if it is not empty."""
    table = VersionedTable(problems_df.sparkSession, path)
    count = table.replace(problems_df, "csv")
    if count and strict:
        examples = [tuple(row) for row in table.read().take(_MAX_ERROR_EXAMPLES)]
        raise StrictModeError(
            f"{count} problems are listed in {path}, such as {examples}"
        )
    log.info("%d problems are listed in %s", count, path)
    return table.read()


def validate_and_prepare_features(
    raw_df: DataFrame, classifier: Classifier, problems_path: str, strict: bool = False
) -> DataFrame:
    """Report non-numeric values, failing on any if ``strict``, then run :func:`prepare_features`."""
    report_problems(
        find_non_numeric_problems(raw_df, classifier), problems_path, strict
    )
    return prepare_features(raw_df, classifier)


def _number_at(values: Column, slot: Column) -> Column:
    return nan_to_null(get(values, slot))
