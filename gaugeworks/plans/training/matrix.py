"""Read, split and train on the wide-format training export, which has one row per tuning run."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from gaugeworks.functions.basic import column
from gaugeworks.functions.text import base_name
from gaugeworks.models import preparation
from gaugeworks.models.boosted import BoostedModel, BoostingSettings, TrainingRows
from gaugeworks.operators.filters import drop_null_rows, is_complete_row
from gaugeworks.plans.measurements import PATH_SEPARATOR
from gaugeworks.sources.csv_files import export_csv
from gaugeworks.sources.ordered_csv import read_ordered_csv
from gaugeworks.sources.versioned import VersionedTable

INPUTS = tuple(f"input_{index:02d}" for index in range(1, 35))
TARGETS = tuple(f"target_{index}" for index in range(1, 9))
SPARES = tuple(f"spare_{index}" for index in range(1, 5))

KEY = "row_id"
INCOMPLETE = "incomplete"


@dataclass(frozen=True)
class TrainingSpec:
    """Column roles in the export, and settings for splitting, fitting and feature pruning."""

    inputs: Sequence[str] = INPUTS
    targets: Sequence[str] = TARGETS
    spares: Sequence[str] = SPARES
    label: str = TARGETS[0]
    test_share: float = preparation.TEST_SHARE
    seed: int = preparation.SEED
    threshold: float = preparation.IMPORTANCE_THRESHOLD
    boosting: BoostingSettings = BoostingSettings()
    key: str = KEY

    def complete_rows(self, matrix_df: DataFrame) -> DataFrame:
        """Drop the spare columns, then drop rows containing a null or NaN."""
        return drop_null_rows(matrix_df.drop(*self.spares))

    def split_rows(self, matrix_df: DataFrame) -> DataFrame:
        """Return the complete rows with a train/test ``split`` column."""
        return self.complete_rows(matrix_df).withColumn("split", self._side())

    def mark_rows(self, matrix_df: DataFrame) -> DataFrame:
        """Add ``split`` to all rows, using ``incomplete`` for those missing a required value."""
        is_complete = is_complete_row(matrix_df, ignoring=self.spares)
        return matrix_df.withColumn(
            "split", when(is_complete, self._side()).otherwise(INCOMPLETE)
        )

    def lay_out(
        self, split_df: DataFrame, outputs: Sequence[str] = ()
    ) -> TrainingRows | None:
        """Prepare the training split for fitting ``outputs``, which defaults to the label."""
        train_df = get_train_split(split_df)
        outputs = outputs or [self.label]
        return TrainingRows.lay_out(
            train_df, self.inputs, outputs, self.key, self.boosting
        )

    def fit_trees(
        self, split_df: DataFrame, outputs: Sequence[str] = ()
    ) -> BoostedModel | None:
        """Fit boosted trees once on all inputs, or return None if there are no training rows."""
        training_data = self.lay_out(split_df, outputs)
        return training_data and training_data.fit(self.inputs)

    def _side(self) -> Column:
        return preparation.train_test_split(self.key, self.test_share, self.seed)


def get_train_split(df: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return df.filter(col("split") == preparation.TRAIN)


def get_test_split(df: DataFrame) -> DataFrame:
    """Return the rows in the test split."""
    return df.filter(col("split") == preparation.TEST)


def read_matrix_csv(spark: SparkSession, path: str, spec: TrainingSpec) -> DataFrame:
    """Read the export from CSV files with headers, using the row order as ``row_id``.

    Input and target values that cannot be cast to double become null.
    """
    numeric_cols = [*spec.inputs, *spec.targets]
    raw_df = read_ordered_csv(spark, path, ["path", *numeric_cols]).all_rows()
    typed_cols = [column(name).try_cast("double").alias(name) for name in numeric_cols]
    return raw_df.select(col("row_order").alias(KEY), "path", *typed_cols)


def export_rows(df: DataFrame, path: str, with_index: bool = True) -> VersionedTable:
    """Overwrite a CSV export of training rows, keeping only the file name in the ``path`` column."""
    export_df = df.withColumn("path", base_name("path", PATH_SEPARATOR))
    return export_csv(export_df, path, KEY, with_index)
