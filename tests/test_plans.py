"""Tests for physical plan properties that determine whether a query scales to large inputs."""

import re

import pytest

from gaugeworks.queries import arrays, feeds, photos, scoring, shaping, statistics


@pytest.fixture
def plan(spark, small_data, capsys):
    def explain(query) -> str:
        query(spark, small_data).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("query", "expected_shuffles"),
    [
        (scoring.classify_measurements, 0),
        (scoring.prepare_measurements, 1),
        (scoring.limit_breaches_by_entity, 2),
        (feeds.type_feed_rows, 1),
        (statistics.flag_outliers, 0),
        (statistics.reduce_machine_features, 1),
        (shaping.sort_readings, 0),
        (shaping.top_readings, 1),
    ],
)
def test_plan_has_expected_shuffles_and_no_costly_operators(
    plan, query, expected_shuffles
):
    plan_text = plan(query)
    assert count_shuffles(plan_text) == expected_shuffles
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|Python|InArrow", plan_text
    )


@pytest.mark.parametrize("query", [photos.flip_photos, arrays.solve_linear_systems])
def test_arrow_udfs_run_once_without_shuffle(plan, query):
    plan_text = plan(query)
    assert (
        count_shuffles(plan_text) == 0
        and len(re.findall(r"\) ArrowEvalPython", plan_text)) == 1
    )


def test_non_duplicate_uploads_are_parsed_without_shuffle(plan):
    union_plan = plan(feeds.type_feed_rows).split("\n\n")[0].split("Union")[1]
    unique_branch, duplicate_branch = union_plan.split("Scan parquet", 1)
    assert "LeftAnti" in unique_branch and "Exchange" not in unique_branch
    assert re.search(r" Exchange .*LeftSemi", duplicate_branch, re.DOTALL)


def test_min_max_aggregation_avoids_sort(plan):
    assert "Sort" not in plan(statistics.reduce_machine_features)


def test_top_n_applies_partial_limit_before_shuffle(plan):
    assert re.search(r"WindowGroupLimit\n.*\n.*Partial", plan(shaping.top_readings))
