"""Row-wise queries on vectors, matrices and small linear systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sin, sqrt

from gaugeworks.functions import arrays
from gaugeworks.functions.numbers import nan_to_null
from gaugeworks.operators.linear_systems import solve_systems
from gaugeworks.operators.repeats import compare_with_first
from gaugeworks.plans.training.matrix import INPUTS
from gaugeworks.sources.tables import read_table


def make_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build flat and nested arrays of four inputs, constant arrays, and a linspace between two inputs."""
    a, b, c, d = map(nan_to_null, INPUTS[:4])
    return read_table(spark, data_dir, "training_matrix").select(
        "row_id",
        arrays.array_build([a, b, c, d]).alias("flat"),
        arrays.array_build([[a, b], [c, d]]).alias("nested"),
        arrays.array_fill(0, 3).alias("zeros"),
        arrays.array_fill(1, 10).alias("ones"),
        arrays.array_linspace(a, b, 5).alias("points"),
    )


def random_int_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate six reproducible random digits for each training row."""
    draws = arrays.array_random_ints("row_id", high=10, length=6, seed=0)
    return read_table(spark, data_dir, "training_matrix").select(
        "row_id", draws.alias("draws")
    )


def reshape_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshape each embedding into an eight-column matrix and return it with its shape."""
    matrix = arrays.array_reshape("embedding", 8).alias("matrix")
    reshaped_df = read_table(spark, data_dir, "embeddings").select("vec_id", matrix)
    return reshaped_df.withColumn("shape", arrays.array_shape("matrix", 2))


def slice_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract elements, rows, ranges and strided slices from each system's vector and matrix."""
    return read_table(spark, data_dir, "linear_systems").select(
        "system_id",
        arrays.array_index("rhs", 0).alias("first_value"),
        arrays.array_index("rhs", -1).alias("last_value"),
        arrays.array_slice("rhs", 0, 2).alias("first_two"),
        arrays.array_index("coefficients", 1).alias("second_row"),
        arrays.array_slice("coefficients", 0, 2).alias("top_rows"),
        arrays.array_stride("coefficients", 2, 2).alias("strided"),
    )


def vector_math(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the element-wise sine and square root of each embedding."""
    return read_table(spark, data_dir, "embeddings").select(
        "vec_id",
        arrays.array_map_math("embedding", sin).alias("sines"),
        arrays.array_map_math("embedding", sqrt).alias("roots"),
    )


def reduce_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each embedding's sum, product, mean, variance, std, min, max, argmin and argmax."""
    stats = arrays.array_reduce("embedding").alias("reduced")
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return (
        embeddings_df.select("vec_id", stats)
        .select("vec_id", "reduced.*")
        .fillna({"n": 0})
    )


def multiply_matrix_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each system's matrix-vector product, or null if the shapes are incompatible."""
    product = arrays.matrix_vector_product("coefficients", "rhs").alias("product")
    return read_table(spark, data_dir, "linear_systems").select("system_id", product)


def compare_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the inputs of each re-exported run match those of its first export."""
    matrix = read_table(spark, data_dir, "training_matrix")
    return compare_with_first(matrix, "path", "row_id", INPUTS)


def solve_linear_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solve each linear system, compute its residual, and flag unsolvable systems."""
    solutions_df = solve_systems(
        read_table(spark, data_dir, "linear_systems"), "coefficients", "rhs"
    )
    return solutions_df.select("system_id", "status", "solution", "residual")
