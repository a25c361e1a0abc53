"""Train/test splitting, feature scaling and feature selection."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, when, xxhash64, zip_with

from gaugeworks.functions.basic import ColumnOrName, column
from gaugeworks.functions.numbers import nan_to_null
from gaugeworks.operators.profile import compute_elementwise_moments

TRAIN = "train"
TEST = "test"

SEED = 123
TEST_SHARE = 0.3
IMPORTANCE_THRESHOLD = 0.02

_SPLIT_BUCKETS = 1_000_000


def train_test_split(
    key: ColumnOrName, test_fraction: float = TEST_SHARE, seed: int = SEED
) -> Column:
    """Assign each row to ``train`` or ``test`` by hashing its key.

    Unlike ``randomSplit``, the assignment is independent of partitioning and stays stable when
    other rows are added.
    """
    bucket = pmod(xxhash64(lit(seed), column(key)), lit(_SPLIT_BUCKETS))
    return when(bucket < test_fraction * _SPLIT_BUCKETS, TEST).otherwise(TRAIN)


def minmax_scale(df: DataFrame, features_col: str) -> DataFrame:
    """Scale each feature in an array column to [0, 1] using its min and max over all rows.

    Constant features become 0. Infinities are excluded from the min and max and clipped to 0 or 1.
    """

    def scale(value: Column, stats: Column) -> Column:
        span = stats["maximum"] - stats["minimum"]
        normalized = (nan_to_null(value) - stats["minimum"]) / when(
            span > 0, span
        ).otherwise(1.0)
        return when(normalized < 0, 0.0).when(normalized > 1, 1.0).otherwise(normalized)

    scaled = zip_with(
        column(features_col), compute_elementwise_moments(df, features_col), scale
    )
    return df.withColumn(features_col, scaled)


def prune_features(
    inputs: Sequence[str],
    importances: Mapping[str, float],
    threshold: float = IMPORTANCE_THRESHOLD,
) -> list[str]:
    """Return the inputs whose importance is at least ``threshold``, preserving their order."""
    return [name for name in inputs if importances[name] >= threshold]
