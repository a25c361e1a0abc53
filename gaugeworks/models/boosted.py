"""Gradient-boosted regression trees with squared error loss, trained with MLlib."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, lit

from gaugeworks.functions.arrays import all_finite, array_build
from gaugeworks.functions.basic import column, nested_literal
from gaugeworks.models.base import Model, assemble_features, fill_missing
from gaugeworks.workspace import checkpoint, run_concurrently


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for gradient boosting.

    Each level of each tree takes a pass over the data, so the defaults favour few, shallow trees.
    MLlib samples bin edges per task, so ``rows_per_task`` affects the fitted model. Cluster size
    does not.
    """

    trees: int = 20
    depth: int = 3
    step_size: float = 0.25
    rows_per_leaf: int = 10
    bins: int = 32
    seed: int = 123
    rows_per_task: int = 100_000


@dataclass(frozen=True)
class BoostedModel(Model):
    """One tree ensemble per output, with the training means used to impute missing inputs.

    Both are None for an unfitted output.
    """

    fills: Sequence[Sequence[float] | None]
    ensembles: Sequence[GBTRegressionModel | None]

    def apply(self, df: DataFrame, features: Column, output_col: str) -> DataFrame:
        temp_cols = [f"_output_{index}" for index in range(len(self.outputs))]
        last_fill = None
        for name, fill, ensemble in zip(temp_cols, self.fills, self.ensembles):
            if ensemble is None:
                df = df.withColumn(name, lit(None).cast("double"))
                continue
            if fill != last_fill:
                imputed = fill_missing(
                    features, nested_literal(list(fill), "array<double>")
                )
                df = df.withColumn("_vector", _to_feature_vector(imputed, self.inputs))
                last_fill = fill
            df = ensemble.transform(df).withColumnRenamed("_prediction", name)
        return df.withColumn(output_col, array(*temp_cols)).drop("_vector", *temp_cols)

    def fill_for(self, output_index: int) -> Sequence[float | None] | None:
        return self.fills[output_index]

    def importances(self) -> dict[str, float]:
        """Return normalized feature importances in descending order, breaking ties by name."""
        scores = sum(
            model.featureImportances.toArray() for model in self.ensembles if model
        )
        scores = (scores / (scores.sum() or 1.0)).tolist()
        return dict(
            sorted(zip(self.inputs, scores), key=lambda item: (-item[1], item[0]))
        )

    def save(self, spark: SparkSession, folder: str) -> dict:
        """Save the ensembles under ``folder`` and return the remaining fields as metadata."""

        def save_ensemble(index: int) -> None:
            if self.ensembles[index] is not None:
                self.ensembles[index].write().session(spark).save(f"{folder}/{index}")

        _run_per_output(save_ensemble, len(self.outputs))
        return {
            "inputs": list(self.inputs),
            "outputs": list(self.outputs),
            "fills": self.fills,
        }

    @classmethod
    def load(cls, spark: SparkSession, folder: str, metadata: dict) -> "BoostedModel":
        def load_ensemble(index: int) -> GBTRegressionModel | None:
            if metadata["fills"][index] is None:
                return None
            return GBTRegressionModel.read().session(spark).load(f"{folder}/{index}")

        return cls(
            **metadata,
            ensembles=_run_per_output(load_ensemble, len(metadata["outputs"])),
        )


@dataclass(frozen=True)
class TrainingRows:
    """Training data, partitioned and checkpointed once for repeated fits on feature subsets."""

    rows: DataFrame
    means: Mapping[str, float]
    outputs: Sequence[str]
    settings: BoostingSettings

    @classmethod
    def lay_out(
        cls,
        df: DataFrame,
        inputs: Sequence[str],
        outputs: Sequence[str],
        key: str,
        settings: BoostingSettings = BoostingSettings(),
    ) -> "TrainingRows | None":
        """Checkpoint the rows whose inputs and outputs are all finite; return None if none qualify.

        Rows are partitioned and sorted by their unique ``key``, so fits do not depend on the
        source row order.
        """
        valid_df = df.filter(all_finite(array_build([*inputs, *outputs])))
        count, *means = valid_df.agg(
            F.count("*"), *[avg(column(name)) for name in inputs]
        ).first()
        if not count:
            return None
        partitioned_df = (
            valid_df.select(*map(column, dict.fromkeys([key, *inputs, *outputs])))
            .repartition(math.ceil(count / settings.rows_per_task), column(key))
            .sortWithinPartitions(column(key))
        )
        return cls(
            checkpoint(partitioned_df),
            dict(zip(inputs, means)),
            list(outputs),
            settings,
        )

    def fit(self, inputs: Sequence[str]) -> BoostedModel:
        """Fit one ensemble per output on the given inputs."""
        settings = self.settings
        vector = _to_feature_vector(assemble_features(self.rows, inputs), inputs)

        def fit_ensemble(index: int) -> GBTRegressionModel:
            label = column(self.outputs[index]).cast("double").alias("_label")
            return GBTRegressor(
                featuresCol="_vector",
                labelCol="_label",
                predictionCol="_prediction",
                lossType="squared",
                maxIter=settings.trees,
                maxDepth=settings.depth,
                stepSize=settings.step_size,
                minInstancesPerNode=settings.rows_per_leaf,
                maxBins=settings.bins,
                seed=settings.seed,
            ).fit(self.rows.select(vector.alias("_vector"), label))

        fills = [[self.means[name] for name in inputs]] * len(self.outputs)
        return BoostedModel(
            list(inputs), self.outputs, fills, _run_per_output(fit_ensemble, len(fills))
        )


def fit_boosted(
    df: DataFrame,
    inputs: Sequence[str],
    outputs: Sequence[str],
    key: str,
    settings: BoostingSettings = BoostingSettings(),
) -> BoostedModel | None:
    """Prepare :class:`TrainingRows` and fit one model; return None if there are no valid rows."""
    training_data = TrainingRows.lay_out(df, inputs, outputs, key, settings)
    return training_data and training_data.fit(inputs)


def _to_feature_vector(features: Column, inputs: Sequence[str]) -> Column:
    """Convert a feature array to an MLlib vector.

    MLlib needs at least one feature, so a model without inputs gets a constant feature and
    predicts the mean.
    """
    return array_to_vector(features if inputs else array(lit(0.0)))


def _run_per_output(action: Callable[[int], object], num_outputs: int) -> list:
    return run_concurrently(*(partial(action, index) for index in range(num_outputs)))
