"""Tests for the scoring job, from CSV files to reports, using hand-computed expected results."""

import csv

import pytest

from gaugeworks.models.custom import CustomModel
from gaugeworks.models.linear import LinearModel
from gaugeworks.models.registry import CoefficientTable
from gaugeworks.plans.measurements import build_machine_features_from_folder
from gaugeworks.plans.scoring import manifest
from gaugeworks.plans.scoring.classes import Classifier, FeatureRule
from gaugeworks.plans.scoring.job import ScoringSetup, run_scoring, score_files
from gaugeworks.plans.scoring.predictions import (
    LoadedModel,
    ModelSet,
    summarize_breaches,
)
from gaugeworks.plans.scoring.preparation import StrictModeError, prepare_features
from gaugeworks.plans.scoring.reports import read_reports, write_reports
from gaugeworks.sources.tables import MEASUREMENTS_SCHEMA
from gaugeworks.workspace import create_local_df
from tests.helpers import assert_same_rows

FLOW = "Pump.hi.flow.None.x_input1"
GAIN = "Pump.low.gain.None.y_input2"
VALVE = "Valve.hi.flow.None.x_output1"
SIZE = "Valve.hi.size.None.x_output1"
EXPORT_HEADER = [
    "FileName",
    "LastWriteTime",
    *(f"Header_{n}" for n in range(1, 6)),
    "Value",
]
A, B = "d:\\runs\\m1\\a.alg", "b.alg"
EXPORT = [
    (A, None, "Pump", "hi", "flow", None, "x", "1.5"),
    (A, None, "Pump", "hi", "flow", None, "x", "9.9"),
    ("e:\\other\\a.alg", None, "Pump", "low", "gain", None, "y", " 2e-1 "),
    (A, None, "Valve", "hi", "flow", None, "x", None),
    (A, None, "Valve", "hi", "flow", None, "x", "7"),
    (A, None, "Valve", "hi", "size", None, "x", "4x4"),
    (B, None, "Pump", "hi", "spare", None, "x", "3"),
    (B, None, "Valve", "hi", "size", None, "x", "4X4"),
    ("only dropped.alg", None, "Fan", None, "gain", None, "dv/dt", "1,5"),
]
MANIFEST = [
    ("first", "replaced", "by the third line"),
    ("second", f"{GAIN},absent", VALVE),
    ("first", f"{FLOW},{GAIN}", f"{SIZE},{VALVE}"),
    ("unregistered", FLOW, "other"),
    ("misfit", FLOW, "other"),
    ("undefined", None, "other"),
]
VERSIONS = [
    ("first", 1, "archived", [1.0, 2.0], [[2.0, 10.0], [0.0, 0.0]]),
    ("first", 2, "production", [5.0, 6.0], [[0.0, 0.0], [0.0, 0.0]]),
    ("second", 1, None, [3.0], [[5.0, 100.0]]),
    ("misfit", 1, "production", [1.0], [[1.0, 1.0]]),
]


def write_csv(path, header, rows) -> str:
    with open(path, "w", newline="") as file:
        csv.writer(file).writerows([header, *rows])
    return str(path)


@pytest.fixture(scope="module")
def raw(spark):
    return create_local_df(
        spark, [(n, *row) for n, row in enumerate(EXPORT)], MEASUREMENTS_SCHEMA
    )


@pytest.fixture(scope="module")
def source(spark):
    schema = "model_name string, version bigint, stage string, intercepts array<double>"
    return CoefficientTable(
        create_local_df(spark, VERSIONS, f"{schema}, weights array<array<double>>")
    )


@pytest.fixture(scope="module")
def scoring(spark, source, tmp_path_factory):
    config_dir = tmp_path_factory.mktemp("lists")
    rules = [
        FeatureRule(
            2, "input1", header_1_in=["Pump"], excluded=["Pump.hi.spare.None.x"]
        ),
        FeatureRule(1, "input2", header_2_prefixes=["lo"], header_3_in=["gain"]),
        FeatureRule(
            3, "output1", header_1_in=["Valve"], excluded=["Pump.hi.flow.None.x"]
        ),
    ]
    limits = [(VALVE, None, 9), (VALVE, 0, 1)]
    return ScoringSetup.from_csv(
        spark,
        write_csv(
            config_dir / "manifest.csv", ["model_name", "inputs", "outputs"], MANIFEST
        ),
        write_csv(
            config_dir / "limits.csv",
            ["FeatureName_io", "lower_limit", "upper_limit"],
            limits,
        ),
        Classifier(rules),
        source,
    )


def test_deduplication_keeps_first_row_even_if_null(raw, scoring):
    expected = [
        ("a.alg", FLOW, 1.5, 0),
        ("a.alg", GAIN, 0.2, 2),
        ("a.alg", VALVE, None, 3),
    ]
    assert_same_rows(
        prepare_features(raw, scoring.classifier), [*expected, (B, SIZE, None, 7)]
    )


def test_score_files_writes_reports(spark, scoring, tmp_path):
    export_path = write_csv(tmp_path / "input.csv", EXPORT_HEADER, EXPORT)
    result = score_files(spark, export_path, str(tmp_path), scoring)
    header = "FeatureName_io,Prediction,lower_limit,upper_limit\n"
    assert {
        path.name: path.read_text() for path in (tmp_path / "reports").iterdir()
    } == {
        "prediction_a.csv": f"{header}{SIZE},Not found,,\n{VALVE},4.0,,9.0\n",
        "prediction_b.csv": f"{header}{SIZE},1.0,,\n{VALVE},Not found,,9.0\n",
    }
    skipped = [("skipped_model", "unregistered"), ("skipped_model", "misfit")]
    problems_df = result.problems.select("problem", "subject")
    assert_same_rows(
        problems_df, [("non_number", SIZE), ("missing_limits", SIZE), *skipped]
    )


def test_scores_hidden_files_and_reports_unreadable_files(spark, scoring, tmp_path):
    write_csv(tmp_path / ".first.csv", EXPORT_HEADER, EXPORT[:1])
    write_csv(tmp_path / "_rest.csv", EXPORT_HEADER, EXPORT[1:])
    write_csv(tmp_path / "notes.csv", ["note"], [["no export"]])
    result = score_files(spark, str(tmp_path), f"{tmp_path}/out", scoring)
    assert (
        result.report.filter(f"entity = 'a.alg' AND feature_key = '{VALVE}'").first()[3]
        == 4.0
    )
    unread_df = result.problems.filter("problem = 'unread_file'").select(
        "subject", "detail"
    )
    assert_same_rows(unread_df, [("notes.csv", "it has no column file_name")])


def test_input_coverage_matches_expected_counts(raw, scoring):
    spec = manifest.ModelSpec("m", [FLOW, VALVE, "absent"], [SIZE])
    expected = [
        ("m", 0, FLOW, 1, 0, 1),
        ("m", 1, VALVE, 0, 1, 1),
        ("m", 2, "absent", 0, 0, 2),
    ]
    assert_same_rows(
        manifest.compute_input_coverage(raw, scoring.classifier, [spec]), expected
    )


def test_breach_summary_matches_expected_counts(spark):
    rows = [("found", 1.0, 3.0, 1.0, 2.0), ("found", 0.5, None, 1.0, None)]
    rows += [("found", 9.0, 9.0, None, None), ("Not found", None, None, 1.0, 2.0)]
    numeric_fields = (
        "prediction double, observed double, lower_limit double, upper_limit double"
    )
    report_df = create_local_df(
        spark, rows, f"status string, {numeric_fields}"
    ).selectExpr("*", "'a' AS entity")
    assert_same_rows(summarize_breaches(report_df), [("a", 4, 1, 1, 1)])


def test_strict_mode_fails_before_writing_reports(raw, scoring, tmp_path):
    with pytest.raises(StrictModeError, match="4 problems"):
        run_scoring(raw, scoring, str(tmp_path), strict=True)
    assert not (tmp_path / "reports").exists()


def test_loads_models_by_stage(scoring, source):
    specs = [loaded.spec for loaded in scoring.models.models]
    production = ModelSet.load(specs, source, "production")
    assert [(loaded.spec.name, loaded.version) for loaded in production.models] == [
        ("first", 2)
    ]
    assert list(production.skipped) == ["second"]


def test_scores_many_models_of_mixed_types(raw, scoring):
    def to_loaded_model(model) -> LoadedModel:
        spec = manifest.ModelSpec(model.outputs[0], model.inputs, model.outputs)
        return LoadedModel(spec, 1, model)

    linear = [
        to_loaded_model(LinearModel([FLOW], [f"out {n}"], [n], [[2.0]], [0.5]))
        for n in range(2000)
    ]
    custom = CustomModel(
        [FLOW, "absent"], ["missing"], lambda: lambda x: x.isna().sum(axis=1)
    )
    scored_df = ModelSet([*linear[:-1], to_loaded_model(custom), linear[-1]]).score(
        raw, scoring.classifier
    )
    expected = [("a.alg", "missing", 1.0), (B, "missing", 2.0)]
    expected += [
        (e, f"out {n}", n + x)
        for n in range(2000)
        for e, x in (("a.alg", 3.0), (B, 1.0))
    ]
    assert_same_rows(scored_df.select("entity", "feature_key", "prediction"), expected)


def test_empty_input_or_model_set_returns_no_rows(raw, scoring, tmp_path):
    assert run_scoring(raw.limit(0), scoring, str(tmp_path)).report.count() == 0
    assert ModelSet([]).score(raw, Classifier([])).count() == 0
    assert manifest.build_input_vectors(raw, Classifier([]), []).count() == 0


def test_report_paths_are_unique_and_rerun_overwrites_only_matching_entities(
    spark, tmp_path
):
    def build_report(entities, prediction):
        rows = [
            (entity, ' "a", b', 1, "found", prediction, None, 1e-7)
            for entity in entities
        ]
        schema = "entity string, feature_key string, line int, status string, prediction double"
        return create_local_df(
            spark, rows, f"{schema}, lower_limit double, upper_limit double"
        )

    other_entities = [
        "a",
        "a.csv",
        "a.alg.csv",
        "a.alg.alg",
        "A.alg",
        "",
        "../x/y.alg",
        "é" * 200 + ".alg",
    ]
    written_df = write_reports(
        build_report(["a.alg", *other_entities], 0.1), str(tmp_path)
    )
    write_reports(build_report(["a.alg"], 0.2), str(tmp_path))
    expected_df = build_report(other_entities, 0.1).union(build_report(["a.alg"], 0.2))
    assert_same_rows(
        read_reports(written_df, str(tmp_path)).drop("report_file"),
        expected_df.collect(),
    )
    assert len(list(tmp_path.rglob("prediction_a.csv"))) == 5


def test_machine_features_use_only_top_level_txt_files(spark, tmp_path):
    (tmp_path / "in" / "old.txt").mkdir(parents=True)
    for name in ("all [1].txt", "other.csv", "old.txt/nested.txt"):
        write_csv(tmp_path / "in" / name, EXPORT_HEADER, EXPORT)
    features_df, counts = build_machine_features_from_folder(
        spark, f"{tmp_path}/in", f"{tmp_path}/out"
    )
    assert counts == {"rows_read": 9, "rows_dropped": 2}
    rows = sorted(features_df.collect())
    assert [row.row_order for row in rows] == [0, 1, 2, 3, 4, 6, 7]
    assert (
        rows[0][2:] == ("m1", "Pump.hi.flow.None.x", "1.5")
        and rows[2].value == " 2e-1 "
    )
