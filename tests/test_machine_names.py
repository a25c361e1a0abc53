"""Tests for extracting the machine name from an exported file's path."""

from gaugeworks.plans.measurements import machine
from gaugeworks.workspace import create_local_df


def test_extracts_machine_name_without_splitting_path(spark, capsys):
    expected = {
        "d:\\t\\m1\\a\\b.alg": "m1",
        "d:\\t\\é": "é",
        "\\\\host\\a": "host",
        "\\\\": "",
    }
    expected |= {
        "d:\\t\\\\a": "",
        "d:\\a.alg": None,
        "d:\\": None,
        "": None,
        None: None,
    }
    paths_df = create_local_df(
        spark, [(path,) for path in expected], "file_name string"
    ).repartition(1)
    result_df = paths_df.select("file_name", machine())
    assert dict(result_df.collect()) == expected
    result_df.explain()
    assert "split(" not in capsys.readouterr().out
