"""Linear models, and ordinary least squares for any number of fits in one pass over the data.

Each task reduces its rows to the triangular factor of a QR decomposition, and factors are merged
by decomposing them again (tall-skinny QR; Demmel, Grigori, Hoemmen and Langou, 2012). Unlike the
normal equations, this is numerically stable for correlated inputs and handles collinear ones.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    spark_partition_id,
    zip_with,
)

from gaugeworks.functions.arrays import dot
from gaugeworks.functions.basic import bind, column, nested_literal
from gaugeworks.functions.numbers import nan_to_null
from gaugeworks.models.base import Model, assemble_features, fill_missing
from gaugeworks.operators.columns import get_columns_or_null, require_columns
from gaugeworks.workspace import collect_small

COEFFICIENTS_TYPE = "struct<intercepts: array<double>, weights: array<array<double>>, fill: array<double>>"

_SUMMARY_SCHEMA = "fit bigint, rows bigint, lowest array<double>, highest array<double>, factor array<double>"
# Factors are merged in two stages, so no single task receives a factor from every other task.
_MERGE_BUCKETS = 1024
_COLLINEARITY_TOLERANCE = 1e-11
_MAX_CODEGEN_TERMS = 100


@dataclass(frozen=True)
class LinearModel(Model):
    """Predicts output j as ``intercepts[j] + weights[j] @ inputs``, after imputing missing inputs.

    The intercept of an unfitted output is None.
    """

    intercepts: Sequence[float | None]
    weights: Sequence[Sequence[float]]
    fill: Sequence[float]

    def apply(self, df: DataFrame, features: Column, output_col: str) -> DataFrame:
        coefficients = nested_literal(asdict(self), COEFFICIENTS_TYPE)
        return df.withColumn(output_col, predict_linear(coefficients, features))

    def fill_for(self, output_index: int) -> Sequence[float | None] | None:
        return None if self.intercepts[output_index] is None else self.fill

    def predict(
        self, df: DataFrame, output_cols: Sequence[str] | None = None
    ) -> DataFrame:
        """Add prediction columns, unrolling the dot products of small models to enable codegen.

        Terms are summed in the same order as in :meth:`apply`.
        """
        if not 0 < len(self.inputs) * len(self.outputs) <= _MAX_CODEGEN_TERMS:
            return super().predict(df, output_cols)
        inputs = [
            coalesce(nan_to_null(value.cast("double")), lit(default))
            for value, default in zip(get_columns_or_null(df, self.inputs), self.fill)
        ]
        predictions = [
            lit(intercept)
            + sum((x * weight for x, weight in zip(inputs, weights)), lit(0.0))
            for intercept, weights in zip(self.intercepts, self.weights)
        ]
        return df.withColumns(dict(zip(output_cols or self.outputs, predictions)))

    def save(self, spark: SparkSession, folder: str) -> dict:
        """Return the whole model as metadata; no files are written."""
        return asdict(self)

    @classmethod
    def load(cls, spark: SparkSession, folder: str, metadata: dict) -> "LinearModel":
        return cls(**metadata)


class LinearFit(NamedTuple):
    """The fitted coefficients for one output, with the training means of its inputs."""

    rows: int
    intercept: float | None
    weights: list[float]
    means: list[float]


def predict_linear(coefficients: Column, features: Column) -> Column:
    """Compute the predictions of a linear model stored as a ``COEFFICIENTS_TYPE`` struct."""

    def compute_outputs(inputs: Column) -> Column:
        intercepts = coefficients["intercepts"]
        weights = coefficients["weights"]
        return zip_with(
            intercepts, weights, lambda intercept, w: intercept + dot(w, inputs)
        )

    return bind(fill_missing(features, coefficients["fill"]), compute_outputs)


def fit_linear(df: DataFrame, inputs: Sequence[str], label: str) -> LinearModel | None:
    """Fit ordinary least squares with an intercept; return None if there are no valid rows.

    At prediction time, missing inputs are imputed with their training means.
    """
    require_columns(df, [*inputs, label])
    samples_df = df.select(
        lit(0).alias("fit"),
        assemble_features(df, inputs).alias("features"),
        column(label).alias("label"),
    )
    fit = fit_linear_by_key(samples_df).get(0)
    return fit and LinearModel(
        list(inputs), [label], [fit.intercept], [fit.weights], fit.means
    )


def fit_linear_by_key(samples_df: DataFrame) -> dict[int, LinearFit]:
    """Regress ``label`` on the ``features`` array, separately for each integer ``fit`` key.

    Rows with missing or infinite values are dropped. A constant input gets a weight of exactly 0,
    and collinear inputs share their weight.
    """
    augmented = concat(array(lit(1.0)), "features", array(col("label").cast("double")))
    partials_df = samples_df.select("fit", augmented.alias("numbers")).mapInArrow(
        lambda batches: _merge_summaries(_summarize_batches(batches)), _SUMMARY_SCHEMA
    )
    merged_df = (
        partials_df.repartition("fit", spark_partition_id() % _MERGE_BUCKETS)
        .mapInArrow(_merge_batches, _SUMMARY_SCHEMA)
        .repartition("fit")
        .mapInArrow(_merge_batches, _SUMMARY_SCHEMA)
    )
    return {
        row["fit"]: _solve_least_squares(row.asDict())
        for row in collect_small(merged_df, "fits")
    }


def _summarize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        fit_ids = batch["fit"].to_numpy()
        for fit_id in np.unique(fit_ids):
            group = batch["numbers"].filter(fit_ids == fit_id)
            matrix = (
                group.flatten().to_numpy(zero_copy_only=False).reshape(len(group), -1)
            )
            matrix = matrix[np.isfinite(matrix).all(axis=1)]
            if len(matrix):
                bounds = {"lowest": matrix.min(axis=0), "highest": matrix.max(axis=0)}
                yield {
                    "fit": int(fit_id),
                    "rows": len(matrix),
                    **bounds,
                    "factor": matrix.ravel(),
                }


def _merge_summaries(summaries: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    merged: dict[int, dict] = {}
    for summary in summaries:
        acc = merged.get(summary["fit"], summary | {"rows": 0, "factor": []})
        stacked = np.concatenate([acc["factor"], summary["factor"]]).reshape(
            -1, len(summary["lowest"])
        )
        merged[summary["fit"]] = {
            "fit": summary["fit"],
            "rows": acc["rows"] + summary["rows"],
            "lowest": np.minimum(acc["lowest"], summary["lowest"]),
            "highest": np.maximum(acc["highest"], summary["highest"]),
            "factor": np.linalg.qr(stacked, mode="r").ravel(),
        }
    if merged:
        yield pa.RecordBatch.from_pylist(list(merged.values()))


def _merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _merge_summaries(
        summary for batch in batches for summary in batch.to_pylist()
    )


def _solve_least_squares(summary: dict) -> LinearFit:
    """Solve for the coefficients using the merged R factor.

    The factor's first row gives the means, and the rest is the R factor of the centred data.
    """
    factor = np.reshape(summary["factor"], (-1, len(summary["lowest"])))
    means = factor[0, 1:] / factor[0, 0]
    non_constant = np.less(summary["lowest"], summary["highest"])[1:-1]
    inputs = factor[1:, 1:-1][:, non_constant]
    label = factor[1:, -1]
    weights = np.zeros(len(non_constant))
    if non_constant.any():
        scale = np.maximum(np.abs(inputs).max(axis=0), np.finfo(float).tiny)
        weights[non_constant] = (
            np.linalg.lstsq(inputs / scale, label, _COLLINEARITY_TOLERANCE)[0] / scale
        )
    intercept = float(means[-1] - means[:-1] @ weights)
    return LinearFit(summary["rows"], intercept, weights.tolist(), means[:-1].tolist())
