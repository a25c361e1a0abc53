"""Tests for column pruning when training the models in a manifest."""

from gaugeworks.models.boosted import BoostingSettings
from gaugeworks.plans.scoring.manifest import ModelSpec
from gaugeworks.plans.scoring.preparation import FeatureLayout
from gaugeworks.plans.training import manifest_models
from gaugeworks.workspace import create_local_df, materialize


def test_each_fit_reads_only_required_columns(spark, monkeypatch, capsys):
    specs = [ModelSpec("one", ["a"], ["y"]), ModelSpec("two", ["b", "a"], ["z"])]
    captured_dfs = {}

    def fake_fit_boosted(df, inputs, outputs, key, settings):
        captured_dfs[len(inputs)] = df.select(*inputs, *outputs)

    monkeypatch.setattr(manifest_models, "fit_boosted", fake_fit_boosted)
    entities_df = create_local_df(
        spark, [("e", [1.0, 2.0, None, 4.0])], "entity string, values array<double>"
    )
    layout = FeatureLayout(spec.keys for spec in specs)
    manifest_models._fit_trees(
        materialize(entities_df), specs, layout, BoostingSettings()
    )
    assert [captured_dfs[1].first(), captured_dfs[2].first()] == [
        (1.0, 2.0),
        (None, 1.0, 4.0),
    ]
    captured_dfs[1].explain("formatted")
    assert "ReadSchema: struct<slot_0:double,slot_1:double>" in capsys.readouterr().out
