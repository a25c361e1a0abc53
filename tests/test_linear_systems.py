"""Tests for the linear system solver against exact solutions and NumPy."""

import math

import numpy as np

from gaugeworks.operators.linear_systems import solve_systems
from gaugeworks.queries.arrays import solve_linear_systems
from gaugeworks.sources.tables import read_table
from gaugeworks.workspace import create_local_df
from tests.helpers import is_close


def test_solve_systems_edge_cases(spark):
    cases = [
        ([[3, -2], [-1, 4]], [1, 3], "solved", [1.0, 1.0]),
        ([[0, 2], [4, 0]], [6, 2], "solved", [0.5, 3.0]),
        ([[1e-200, 0], [0, 2e-200]], [1, 1], "solved", [1e200, 5e199]),
        ([[1, 2], [3, 5]], [1e9, 0], "solved", [-5e9, 3e9]),
        ([[3, 6], [9, 15]], [1e9, 0], "solved", [-5e9 / 3, 1e9]),
        ([[0.1, 0.2], [0.3, 0.6]], [1, 3], "singular", None),
        ([[0]], [0], "singular", None),
        ([[1, 2]], [1, 2], "invalid", None),
        ([[1, 2], [3]], [1, 2], "invalid", None),
        ([[math.nan]], [1], "invalid", None),
        ([[1]], [None], "invalid", None),
        ([None], [1], "invalid", None),
        ([], [], "invalid", None),
        (None, None, "invalid", None),
    ]
    df = create_local_df(
        spark, [c[:2] for c in cases], "a array<array<double>>, b array<double>"
    )
    for row, case in zip(solve_systems(df, "a", "b").collect(), cases, strict=True):
        assert is_close((row.status, row.solution), case[2:])
        assert row.residual < 1e-5 if row.solution else row.residual is None


def test_solve_linear_systems_on_sample_data(spark, medium_data):
    systems_df = read_table(spark, medium_data, "linear_systems")
    rows = (
        solve_linear_systems(spark, medium_data).join(systems_df, "system_id").collect()
    )
    assert len(rows) == systems_df.count()
    for row in rows:
        size = len(row.rhs or [])
        is_square = (
            size
            and [len(matrix_row or []) for matrix_row in row.coefficients or []]
            == [size] * size
        )
        if (
            not is_square
            or not np.isfinite(np.array([*row.coefficients, row.rhs], float)).all()
        ):
            assert row.status == "invalid"
        elif np.linalg.matrix_rank(row.coefficients) < size:
            assert row.status == "singular"
        elif np.linalg.cond(row.coefficients) <= 1e10:
            assert np.allclose(np.dot(row.coefficients, row.solution), row.rhs)
