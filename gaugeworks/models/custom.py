"""Batch inference on DataFrames with predictors from any library."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, explode

from gaugeworks.hadoop import read_bytes, write_bytes
from gaugeworks.models.base import Model

Predictor = Callable[[pd.DataFrame], ArrayLike]

_LOADER_FILE = "loader.pickle"


@dataclass(frozen=True)
class CustomModel(Model):
    """A black-box predictor, loaded once per task by ``load_predictor``.

    The predictor receives batches as pandas DataFrames with the inputs in order and NaN for
    missing values. It must return one row per input row and one column per named output.
    """

    load_predictor: Callable[[], Predictor]

    @classmethod
    def by_position(
        cls, num_inputs: int, num_outputs: int, load_predictor: Callable[[], Predictor]
    ) -> "CustomModel":
        """Create a model with positional inputs and outputs, to be named by a manifest."""
        return cls([None] * num_inputs, [None] * num_outputs, load_predictor)

    def save(self, spark: SparkSession, folder: str) -> dict:
        """Pickle the loader and the objects it references under ``folder``."""
        write_bytes(
            spark, f"{folder}/{_LOADER_FILE}", cloudpickle.dumps(self.load_predictor)
        )
        return {"inputs": list(self.inputs), "outputs": list(self.outputs)}

    @classmethod
    def load(cls, spark: SparkSession, folder: str, metadata: dict) -> "CustomModel":
        """Load a saved model. Unpickling can run arbitrary code, so use only trusted registries."""
        loader = cloudpickle.loads(read_bytes(spark, f"{folder}/{_LOADER_FILE}"))
        return cls(**metadata, load_predictor=loader)

    def apply(self, df: DataFrame, features: Column, output_col: str) -> DataFrame:
        return apply_predictors([self], df, features, output_col)


def apply_predictors(
    models: Sequence[CustomModel], df: DataFrame, features: Column, output_col: str
) -> DataFrame:
    """Run any number of predictors in one Python process per task.

    ``features`` holds the inputs concatenated in model order, and ``output_col`` receives the
    outputs in the same order.
    """
    loaders = [model.load_predictor for model in models]
    signatures = [(list(model.inputs), len(model.outputs)) for model in models]
    split_indices = np.cumsum([len(inputs) for inputs, _ in signatures])[:-1]

    def predict_all(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        predictors = [load() for load in loaders]
        for batch in batches:
            values = (
                batch.flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
            )
            matrices = np.hsplit(values, split_indices)
            outputs = []
            for predictor, matrix, (inputs, num_outputs) in zip(
                predictors, matrices, signatures
            ):
                pdf = pd.DataFrame(matrix, columns=inputs, copy=True)
                outputs.append(
                    _validate_predictions(predictor(pdf), (len(batch), num_outputs))
                )
            predictions = np.hstack(outputs)
            offsets = np.arange(len(batch) + 1) * predictions.shape[1]
            yield pa.ListArray.from_arrays(offsets, pa.array(predictions.ravel()))

    # Spark cannot pass nested lambda expressions to a UDF; explode turns them into a plain column.
    inputs_df = df.withColumn("_inputs", explode(array(features)))
    predict_udf = arrow_udf(predict_all, "array<double>")
    return inputs_df.withColumn(output_col, predict_udf("_inputs")).drop("_inputs")


def _validate_predictions(predictions: ArrayLike, shape: tuple[int, int]) -> np.ndarray:
    matrix = np.asarray(predictions, dtype=float)
    matrix = matrix[:, None] if matrix.ndim == 1 else matrix
    if matrix.shape != shape:
        raise ValueError(
            f"The predictor returned shape {matrix.shape} for {shape[1]} outputs"
        )
    return matrix
