"""Row-wise vector and matrix arithmetic on array columns. Indexes are zero-based."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_contains,
    array_max,
    array_min,
    array_position,
    array_repeat,
    array_size,
    forall,
    get,
    isnan,
    lit,
    nanvl,
    pmod,
    sequence,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from gaugeworks.functions.basic import ColumnOrName, bind, column, null_as_false
from gaugeworks.functions.numbers import is_finite

RELATIVE_TOLERANCE = 1e-5
ABSOLUTE_TOLERANCE = 1e-8


def array_build(items: Sequence) -> Column:
    """Build an array from columns; nested lists become nested arrays."""
    return F.array(
        *[array_build(i) if isinstance(i, list | tuple) else column(i) for i in items]
    )


def array_fill(value: float, length: int) -> Column:
    """Return an array of doubles with ``value`` repeated ``length`` times."""
    return array_repeat(lit(float(value)), length)


def array_linspace(start: ColumnOrName, stop: ColumnOrName, num_points: int) -> Column:
    """Return evenly spaced numbers ending exactly at ``stop``; null if either endpoint is null."""
    start, stop = column(start).cast("double"), column(stop).cast("double")
    if num_points <= 1:
        values = array_repeat(start, num_points)
    else:
        steps = sequence(lit(0), lit(num_points - 2))
        prefix = transform(
            steps, lambda step: start + step * (stop - start) / (num_points - 1)
        )
        values = array_append(prefix, stop)
    return when(start.isNotNull() & stop.isNotNull(), values)


def array_random_ints(
    key: ColumnOrName, high: int, length: int, seed: int = 0
) -> Column:
    """Generate pseudorandom integers in ``[0, high)``, determined only by seed, key and index."""
    hashes = [xxhash64(lit(seed), column(key), lit(index)) for index in range(length)]
    return F.array(*[pmod(hash_value, lit(high)).cast("int") for hash_value in hashes])


def array_reshape(vector: ColumnOrName, width: int) -> Column:
    """Reshape a vector into rows of ``width``; null if it is empty or does not divide evenly."""
    vector = column(vector)
    length = array_size(vector)
    starts = sequence(lit(1), length, lit(width))
    matrix = transform(starts, lambda start: F.slice(vector, start, width))
    return when((length > 0) & (length % width == 0), matrix)


def array_shape(array: ColumnOrName, ndim: int) -> Column:
    """Return each axis length, based on the first element at each level; null for a null array."""
    lengths, subarray = [], column(array)
    for _ in range(ndim):
        lengths.append(array_size(subarray))
        subarray = get(subarray, 0)
    return when(column(array).isNotNull(), F.array(*lengths))


def array_index(array: ColumnOrName, index: int) -> Column:
    """Return the element at ``index``, or null if out of bounds; negatives count from the end."""
    return try_element_at(column(array), lit(index + 1 if index >= 0 else index))


def array_slice(array: ColumnOrName, start: int, stop: int) -> Column:
    """Return the elements in ``[start, stop)``, clipped to the array bounds."""
    if not 0 <= start <= stop:
        raise ValueError(f"Not a range of positions: {start} to {stop}")
    return F.slice(column(array), start + 1, stop - start)


def array_stride(array: ColumnOrName, step: int, *inner_steps: int) -> Column:
    """Select every ``step``-th element, applying ``inner_steps`` along the inner axes."""
    if step < 1:
        raise ValueError(f"A step must be positive, not {step}")
    strided = F.filter(column(array), lambda _, index: index % step == 0)
    return (
        transform(strided, lambda row: array_stride(row, *inner_steps))
        if inner_steps
        else strided
    )


def array_map_math(vector: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    """Apply a function such as ``F.sin`` to every element, in double precision."""
    return transform(column(vector), lambda element: func(element.cast("double")))


def array_sum(vector: ColumnOrName) -> Column:
    """Sum the elements from left to right."""
    return aggregate(column(vector), lit(0.0), lambda acc, x: acc + x)


def array_reduce(vector: ColumnOrName) -> Column:
    """Return a struct of summary statistics over the finite elements; null if there are none.

    Uses population variance and standard deviation. The min and max indexes refer to the first
    occurrence in the unfiltered array.
    """
    values = column(vector).cast("array<double>")

    def summarize(finite_values: Column) -> Column:
        aggregates = struct(
            finite_values.alias("finite"),
            array_size(finite_values).alias("n"),
            array_sum(finite_values).alias("total"),
            array_min(finite_values).alias("minimum"),
            array_max(finite_values).alias("maximum"),
        )
        return when(array_size(finite_values) > 0, bind(aggregates, compute_statistics))

    def compute_statistics(aggregates: Column) -> Column:
        finite_values = aggregates["finite"]
        minimum = aggregates["minimum"]
        maximum = aggregates["maximum"]
        mean = aggregates["total"] / aggregates["n"]
        sum_of_squares = aggregate(
            finite_values, lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean)
        )
        product = aggregate(finite_values, lit(1.0), lambda acc, x: acc * x)
        return bind(
            when(minimum == maximum, 0.0).otherwise(sum_of_squares / aggregates["n"]),
            lambda variance: struct(
                aggregates["n"].alias("n"),
                aggregates["total"].alias("total"),
                nanvl(product, lit(0.0)).alias("product"),
                mean.alias("mean"),
                variance.alias("variance"),
                sqrt(variance).alias("std"),
                minimum.alias("minimum"),
                maximum.alias("maximum"),
                (array_position(values, minimum) - 1).cast("int").alias("min_index"),
                (array_position(values, maximum) - 1).cast("int").alias("max_index"),
            ),
        )

    return bind(F.filter(values, is_finite), summarize)


def all_finite(vector: ColumnOrName) -> Column:
    """Check that the vector is non-empty and contains only finite numbers."""
    vector = column(vector)
    return null_as_false((array_size(vector) > 0) & forall(vector, is_finite))


def can_multiply(matrix: ColumnOrName, vector: ColumnOrName) -> Column:
    """Check that both operands are non-empty and finite, and each row has the vector's length."""
    matrix = column(matrix)
    length = array_size(column(vector))
    all_rows_valid = forall(
        matrix, lambda row: all_finite(row) & (array_size(row) == length)
    )
    return null_as_false((array_size(matrix) > 0) & all_finite(vector) & all_rows_valid)


def dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute the dot product of two vectors."""
    return array_sum(zip_with(column(left), column(right), lambda a, b: a * b))


def matrix_vector_product(matrix: ColumnOrName, vector: ColumnOrName) -> Column:
    """Multiply the matrix by the vector; null if :func:`can_multiply` is false."""
    product = transform(column(matrix), lambda row: dot(row, vector))
    return when(can_multiply(matrix, vector), product)


def array_is_close(
    actual: ColumnOrName,
    expected: ColumnOrName,
    rtol: float = RELATIVE_TOLERANCE,
    atol: float = ABSOLUTE_TOLERANCE,
) -> Column:
    """Check element-wise whether ``|actual - expected| <= atol + rtol * |expected|``.

    Null and NaN are never close, and an infinity is close only to itself.
    """

    def is_close(a: Column, b: Column) -> Column:
        within_tolerance = F.abs(a - b) <= atol + rtol * F.abs(b)
        return null_as_false(
            when(is_finite(b), within_tolerance).otherwise((a == b) & ~isnan(b))
        )

    return zip_with(column(actual), column(expected), is_close)


def array_allclose(
    actual: ColumnOrName, expected: ColumnOrName, **tolerances: float
) -> Column:
    """Check that :func:`array_is_close` is true for every element."""
    return null_as_false(
        ~array_contains(array_is_close(actual, expected, **tolerances), False)
    )
