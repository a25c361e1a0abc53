"""Tests for scoring the same entities with multiple models."""

import math
import re

from gaugeworks.models.custom import CustomModel
from gaugeworks.models.linear import LinearModel
from gaugeworks.plans.scoring.manifest import ModelSpec
from gaugeworks.plans.scoring.predictions import LoadedModel, ModelSet
from gaugeworks.workspace import create_local_df, materialize
from tests.helpers import assert_same_rows


def predict(spark, models: list, values: list):
    specs = [
        ModelSpec(f"m{n}", model.inputs, model.outputs)
        for n, model in enumerate(models)
    ]
    entities_df = create_local_df(
        spark, [("e", values)], "entity string, values array<double>"
    )
    loaded_models = [LoadedModel(spec, 1, model) for spec, model in zip(specs, models)]
    return ModelSet(loaded_models).predict(materialize(entities_df))


def test_custom_models_share_one_arrow_eval_node_and_preserve_order(spark, capsys):
    models = [
        LinearModel(
            ["a", "b", "c"], ["y"], [100.0], [[1.0, 1.0, 1.0]], [0.0, 0.0, 0.0]
        ),
        CustomModel(["b", "a"], ["y", "z"], lambda: lambda inputs: inputs * 10),
        LinearModel(["a"], ["z"], [200.0], [[1.0]], [0.0]),
        CustomModel(["c"], ["w"], lambda: lambda inputs: inputs["c"].fillna(-1)),
        CustomModel([], ["v"], lambda: lambda inputs: [7] * len(inputs)),
    ]
    result_df = predict(spark, models, [1.0, 2.0, math.nan])
    expected = [
        ("m0", "y", 103.0, False),
        ("m1", "y", 20.0, True),
        ("m1", "z", 10.0, False),
    ]
    expected += [
        ("m2", "z", 201.0, True),
        ("m3", "w", -1.0, True),
        ("m4", "v", 7.0, True),
    ]
    assert_same_rows(
        result_df.select("model_name", "feature_key", "prediction", "is_final"),
        expected,
    )
    result_df.explain("formatted")
    assert len(re.findall(r"\) ArrowEvalPython", capsys.readouterr().out)) == 1
