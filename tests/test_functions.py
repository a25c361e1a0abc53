"""Edge-case tests for column functions. All malformed inputs are synthetic."""

import hashlib
import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import array, array_repeat, col, lit, struct

from gaugeworks.functions import arrays, numbers, text
from gaugeworks.functions.basic import all_of, any_of
from gaugeworks.queries.arrays import random_int_arrays
from tests.helpers import evaluate_expression, is_close, settings

NAN, INF = math.nan, math.inf
PATHS = ["", "a", "\\", "d:\\x\\m\\f.alg", "\\\\host\\a\\b\\c\\é𝄞", "a\\\\b\\"]


@pytest.mark.parametrize("ansi", [True, False])
def test_parse_number(spark, ansi):
    valid = {"-4": -4, "+.5": 0.5, "2E-1": 0.2, "7.": 7}
    valid |= {"\u2003 1.5\t\n": 1.5, "\xa01e308\x85": 1e308}
    invalid = [None, "", ".", "NaN", "Infinity", "1e999", "9" * 400]
    invalid += ["1.5d", "0x1F", "1 2", "١", "\x1f1"]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = evaluate_expression(
            spark, numbers.parse_number("v"), [*valid, *invalid]
        )
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_parse_grouped_number(spark):
    valid = {"1,234.50": "1234.50", " -7 ": "-7", ", +0.5\t": "0.5", "9" * 16: "9" * 16}
    invalid = [None, "", "1e3", "$40.00", "(15.00)", "1.", ".5", "1.234", "9" * 17]
    parsed = evaluate_expression(
        spark, numbers.parse_grouped_number("v"), [*valid, *invalid]
    )
    assert parsed == [*map(Decimal, valid.values()), *[None] * len(invalid)]


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        (lambda: text.split_limit("v", "\\"), lambda s: s.split("\\")),
        (lambda: text.split_limit("v", "\\", 3), lambda s: s.split("\\", 3)),
        (lambda: text.rsplit_limit("v", "\\", 3), lambda s: s.rsplit("\\", 3)),
        (lambda: text.base_name("v", "\\"), lambda s: s.rpartition("\\")[2]),
        (lambda: text.folder_name("v", "\\"), lambda s: s.rpartition("\\")[0]),
        (lambda: text.slice_string("v", 1, 4), lambda s: s[1:4]),
        (lambda: text.slice_string("v", -3, -1), lambda s: s[-3:-1]),
        (
            lambda: text.md5_fingerprint("v"),
            lambda s: hashlib.md5(s.encode()).hexdigest(),
        ),
    ],
)
def test_text_functions_match_python_equivalents(spark, expression, expected):
    assert evaluate_expression(spark, expression(), [*PATHS, None]) == [
        *map(expected, PATHS),
        None,
    ]


def test_normalize_text_trims_unicode_whitespace(spark):
    names = ["\t Open  Orders\r\n", "\u3000QA\xa0", " ", None]
    assert evaluate_expression(spark, text.normalize_text("v"), names) == [
        "open  orders",
        "qa",
        "",
        None,
    ]


def test_thousands_of_conditions_can_be_combined(spark):
    conditions = [col("v") == "a"] * 2000
    combined = array(all_of(conditions), any_of(conditions), all_of([]), any_of([]))
    assert evaluate_expression(spark, combined, ["a"]) == [[True, True, True, False]]


def test_array_reduce_skips_non_finite_values(spark):
    vectors = [[None, 3.0, NAN, -1.0, 3.0, INF, -1.0], [0.1] * 3, [NAN], [], None]
    mixed, constant, *empty = evaluate_expression(
        spark, arrays.array_reduce("v"), vectors, "array<double>"
    )
    assert tuple(mixed) == (4, 4.0, 9.0, 1.0, 4.0, 2.0, -1.0, 3.0, 3, 1)
    assert (constant.variance, constant.max_index) == (0.0, 0)
    assert empty == [None] * 3


def test_building_reshaping_and_slicing_arrays(spark):
    matrix = arrays.array_reshape("v", 2)
    results = struct(
        matrix.alias("matrix"),
        arrays.array_shape(matrix, 2).alias("shape"),
        arrays.array_stride(matrix, 2, 2).alias("strided"),
        arrays.array_linspace(
            arrays.array_index("v", 0), arrays.array_index("v", -1), 5
        ),
    )
    even_length, odd_length, empty = evaluate_expression(
        spark, results, [[2, 0, 3, 3, 7, 10], [1], []], "array<int>"
    )
    assert tuple(even_length) == (
        [[2, 0], [3, 3], [7, 10]],
        [3, 2],
        [[2], [7]],
        [2, 4, 6, 8, 10],
    )
    assert tuple(odd_length) == (None, None, None, [1.0] * 5)
    assert tuple(empty) == (None,) * 4


def test_matrix_vector_product_is_null_for_invalid_operands(spark):
    product = arrays.matrix_vector_product("v", lit([1.0, 3.0]))
    matrices = [
        [[3.0, -2.0], [-1.0, 4.0]],
        [[1.0]],
        [[1.0, None]],
        [[1.0, INF]],
        [None],
        [],
        None,
    ]
    assert evaluate_expression(spark, product, matrices, "array<array<double>>") == [
        [-3, 11],
        *[None] * 6,
    ]


def test_array_is_close_matches_numpy(spark):
    values = [0.0, 1e-9, 1.0, 1.000001, 1.1, INF, -INF, NAN]
    is_close_expr = arrays.array_is_close(array_repeat("v", len(values)), lit(values))
    expected = np.isclose(np.array(values)[:, None], values).tolist()
    assert is_close(
        evaluate_expression(spark, is_close_expr, [*values, None], "double"),
        [*expected, [False] * 8],
    )


def test_random_digits_are_uniform_and_independent(spark, medium_data):
    draws = np.array(
        [row.draws for row in random_int_arrays(spark, medium_data).collect()]
    )
    n = len(draws)
    tolerance = 1.5 * math.sqrt(len(draws)) + 2
    for i in range(6):
        assert (
            np.abs(np.bincount(draws[:, i], minlength=10) - n / 10).max() <= tolerance
        )
        for j in range(i):
            assert abs((draws[:, i] == draws[:, j]).sum() - n / 10) <= tolerance
