"""The common interface for all model types."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, zip_with

from gaugeworks.functions.numbers import nan_to_null
from gaugeworks.operators.columns import get_columns_or_null


@dataclass(frozen=True)
class Model(ABC):
    """A predictor with ordered, named inputs and outputs."""

    inputs: Sequence[str]
    outputs: Sequence[str]

    @abstractmethod
    def apply(self, df: DataFrame, features: Column, output_col: str) -> DataFrame:
        """Score the ``features`` array and add the array of predictions as ``output_col``."""

    def fill_for(self, output_index: int) -> Sequence[float | None] | None:
        """Return each input's imputation value, if any, or None if the output is unfitted."""
        return [None] * len(self.inputs)

    @property
    def unfitted_outputs(self) -> list[str]:
        """The outputs that are always predicted as null."""
        return [
            name
            for index, name in enumerate(self.outputs)
            if self.fill_for(index) is None
        ]

    def predict(
        self, df: DataFrame, output_cols: Sequence[str] | None = None
    ) -> DataFrame:
        """Add one column per output to a wide table. Absent input columns are treated as null.

        Args:
            output_cols: names of the prediction columns; defaults to the model's output names.
        """
        outputs = {
            name: col("_outputs")[j]
            for j, name in enumerate(output_cols or self.outputs)
        }
        scored_df = self.apply(df, assemble_features(df, self.inputs), "_outputs")
        return scored_df.withColumns(outputs).drop("_outputs")


def assemble_features(df: DataFrame, inputs: Sequence[str]) -> Column:
    """Assemble the input columns into an array of doubles, using null for absent columns."""
    return array(*get_columns_or_null(df, inputs)).cast("array<double>")


def fill_missing(features: Column, fill_values: Column) -> Column:
    """Replace each null or NaN in ``features`` with the matching element of ``fill_values``."""
    return zip_with(
        features, fill_values, lambda x, default: coalesce(nan_to_null(x), default)
    )
