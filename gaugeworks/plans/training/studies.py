"""Model fits and comparisons on the wide export. Results are empty if there are no training rows."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrays_zip, col, count_if, inline, lit

from gaugeworks.functions.basic import column
from gaugeworks.functions.numbers import nan_to_null
from gaugeworks.models.boosted import BoostedModel
from gaugeworks.models.linear import fit_linear
from gaugeworks.models.metrics import regression_metrics
from gaugeworks.models.preparation import TEST, prune_features
from gaugeworks.models.registry import ModelRegistry
from gaugeworks.operators.columns import align_columns
from gaugeworks.operators.reshape import melt_long
from gaugeworks.plans.training.matrix import (
    KEY,
    TrainingSpec,
    get_test_split,
    get_train_split,
)
from gaugeworks.sources.versioned import save_table
from gaugeworks.workspace import create_local_df, materialize, observe


def fit_and_predict_all_rows(matrix: DataFrame, spec: TrainingSpec) -> DataFrame:
    """Fit boosted trees for the label and predict all rows, including test and incomplete rows."""
    model = spec.fit_trees(spec.split_rows(matrix))
    if model is None:
        schema = f"{KEY} bigint, split string, label double, prediction double"
        return create_local_df(matrix.sparkSession, [], schema)
    predictions_df = model.predict(spec.mark_rows(matrix), ["prediction"])
    return predictions_df.select(
        KEY, "split", nan_to_null(spec.label).alias("label"), "prediction"
    )


def fit_least_squares_coefficients(matrix: DataFrame, spec: TrainingSpec) -> DataFrame:
    """Fit least squares on all complete rows and return the intercept and input coefficients."""
    model = fit_linear(spec.complete_rows(matrix), spec.inputs, spec.label)
    coefficients = [*model.intercepts, *model.weights[0]] if model else []
    terms = zip(["intercept", *spec.inputs], coefficients)
    return create_local_df(
        matrix.sparkSession, terms, "term string, coefficient double"
    )


def train_all_targets(
    matrix: DataFrame, registry: ModelRegistry, model_name: str, spec: TrainingSpec
) -> DataFrame:
    """Fit and save a multi-output model, returning one prediction per complete row and ``target``."""
    split_df = materialize(spec.split_rows(matrix))
    model = spec.fit_trees(split_df, outputs=spec.targets)
    if model is None:
        schema = f"{KEY} bigint, target string, split string, label double, prediction double"
        return create_local_df(matrix.sparkSession, [], schema)
    registry.save(model_name, model)
    prediction_columns = [f"prediction_{index}" for index in range(len(spec.targets))]
    per_target = arrays_zip(
        lit(list(spec.targets)).alias("target"),
        array(*map(column, spec.targets)).alias("label"),
        array(*prediction_columns).alias("prediction"),
    )
    long_df = model.predict(split_df, prediction_columns).select(
        KEY, "split", inline(per_target)
    )
    return long_df.select(KEY, "target", "split", "label", "prediction")


def build_importance_table(
    spark: SparkSession, model: BoostedModel | None, threshold: float
) -> DataFrame:
    """Rank inputs by descending ``importance``, flagging those below the threshold as ``pruned``."""
    importances = model.importances() if model else {}
    rows = [
        (name, importance, position, importance < threshold)
        for position, (name, importance) in enumerate(importances.items(), 1)
    ]
    schema = "input_name string, importance double, position int, pruned boolean"
    return create_local_df(spark, rows, schema)


def prune_features_iteratively(matrix: DataFrame, spec: TrainingSpec) -> DataFrame:
    """Refit and prune low-importance inputs until a round prunes none or all of them.

    Return one row per round and input.
    """
    split_df, inputs, history = (
        materialize(spec.split_rows(matrix)),
        list(spec.inputs),
        [],
    )
    training_data = spec.lay_out(split_df)
    for round_number in count(1) if training_data else ():
        model = training_data.fit(inputs)
        predictions_df = model.predict(get_test_split(split_df), ["prediction"])
        r2 = regression_metrics(predictions_df, len(inputs), label=spec.label).first()[
            "r2"
        ]
        importances = model.importances()
        selected_inputs = prune_features(inputs, importances, spec.threshold)
        history += [
            (round_number, name, importances[name], name in selected_inputs, r2)
            for name in inputs
        ]
        if not selected_inputs or selected_inputs == inputs:
            break
        inputs = selected_inputs
    schema = (
        "round int, input_name string, importance double, kept boolean, test_r2 double"
    )
    return create_local_df(matrix.sparkSession, history, schema)


def evaluate_model_families(
    matrix: DataFrame, predictions_path: str, spec: TrainingSpec
) -> DataFrame:
    """Evaluate a mean baseline, least squares and boosted trees on the same test split.

    Metrics are computed from the test predictions as written to ``predictions_path``.
    """
    count_exprs = {
        "complete_rows": F.count("*"),
        "test_rows": count_if(col("split") == TEST),
    }
    observed_df, observation = observe(spec.split_rows(matrix), **count_exprs)
    split_df = materialize(observed_df)
    models = {
        "mean": fit_linear(get_train_split(split_df), [], spec.label),
        "least_squares": fit_linear(get_train_split(split_df), spec.inputs, spec.label),
        "boosted_trees": spec.fit_trees(split_df),
    }
    test_df = get_test_split(split_df).withColumn("label", column(spec.label))
    for name, model in models.items():
        test_df = model.predict(test_df, [name]) if model else test_df
    wide_df = align_columns(test_df, [KEY, "label", *models])
    predictions_df = save_table(
        melt_long(wide_df, [KEY, "label"], "model", "prediction"), predictions_path
    )
    model_names_df = create_local_df(
        matrix.sparkSession, [(name,) for name in models], "model string"
    )
    metrics_df = model_names_df.join(
        regression_metrics(predictions_df, len(spec.inputs), ["model"]), "model", "left"
    )
    count_columns = [
        lit(observation.get[name]).cast("long").alias(name) for name in count_exprs
    ]
    return metrics_df.select(
        "model", *count_columns, "rmse", "mape", "r2", "adjusted_r2"
    )
