"""DuckDB reference queries for :mod:`gaugeworks.queries.arrays`, where expressible in SQL."""

from gaugeworks.plans.training.matrix import INPUTS
from gaugeworks.queries.training_sql import unpivot_sql

BUILT_ARRAYS = """
SELECT row_id, [a, b, c, d] AS flat, [[a, b], [c, d]] AS nested,
       CAST(repeat([0], 3) AS DOUBLE[]) AS zeros, CAST(repeat([1], 10) AS DOUBLE[]) AS ones,
       CASE WHEN a IS NOT NULL AND b IS NOT NULL
            THEN list_transform(range(4), lambda i: a + i * (b - a) / 4) || [b] END AS points
FROM (SELECT row_id, nullif(input_01, 'NaN') AS a, nullif(input_02, 'NaN') AS b,
             nullif(input_03, 'NaN') AS c, nullif(input_04, 'NaN') AS d FROM training_matrix)"""

RESHAPED_VECTORS = """
SELECT vec_id,
       CASE WHEN fits THEN list_transform(range(1, n, 8), lambda i: embedding[i:i + 7]) END
           AS matrix,
       CASE WHEN fits THEN CAST([n // 8, 8] AS INT[]) END AS shape
FROM (SELECT *, len(embedding) AS n, n > 0 AND n % 8 = 0 AS fits FROM embeddings)"""

MATRIX_SLICES = """
SELECT system_id, rhs[1] AS first_value, rhs[-1] AS last_value, rhs[1:2] AS first_two,
       coefficients[2] AS second_row, coefficients[1:2] AS top_rows,
       list_transform(list_filter(coefficients, lambda r, i: i % 2 = 1),
                      lambda r: list_filter(r, lambda x, j: j % 2 = 1)) AS strided
FROM linear_systems"""

SINES_AND_ROOTS = """
SELECT vec_id,
       list_transform(v, lambda x: CASE WHEN isinf(x) THEN 'NaN' ELSE sin(x) END) AS sines,
       list_transform(v, lambda x: CASE WHEN x < 0 THEN 'NaN' ELSE sqrt(x) END) AS roots
FROM (SELECT vec_id, CAST(embedding AS DOUBLE[]) AS v FROM embeddings)"""

VECTOR_STATISTICS = """
WITH elements AS (
    SELECT vec_id, CAST(generate_subscripts(embedding, 1) - 1 AS INT) AS i,
           CAST(unnest(embedding) AS DOUBLE) AS x
    FROM embeddings)
SELECT vec_id, CAST(count(x) AS INT) AS n, sum(x) AS total, product(x) AS product, avg(x) AS mean,
       var_pop(x) AS variance, stddev_pop(x) AS std, min(x) AS minimum, max(x) AS maximum,
       first(i ORDER BY x, i) AS min_index, first(i ORDER BY x DESC, i) AS max_index
FROM embeddings LEFT JOIN (SELECT * FROM elements WHERE isfinite(x)) USING (vec_id)
GROUP BY vec_id"""

MATRIX_VECTOR_PRODUCTS = """
WITH numbers AS (SELECT *, flatten(coefficients) || rhs AS cells FROM linear_systems)
SELECT system_id,
       CASE WHEN len(rhs) > 0 AND len(coefficients) > 0
             AND len(list_filter(coefficients, lambda r: len(r) = len(rhs))) = len(coefficients)
             AND len(list_filter(cells, lambda x: isfinite(x))) = len(cells)
            THEN list_transform(coefficients,
                                lambda r: list_sum(list_transform(r, lambda x, j: x * rhs[j])))
       END AS product
FROM numbers"""

DIFFERENCES_FROM_FIRST_EXPORT = f"""
WITH cells AS (
    SELECT row_id, value AS a, first(row_id) OVER w AS first_row_id, first(value) OVER w AS b
    FROM ({unpivot_sql("training_matrix", INPUTS)}) WHERE path IS NOT NULL
    WINDOW w AS (PARTITION BY path, column_name ORDER BY row_id))
SELECT row_id, first_row_id,
       CAST(count(*) FILTER (((isinf(a) AND a = b)
           OR (isfinite(b) AND abs(a - b) <= 1e-8 + 1e-5 * abs(b))) IS NOT TRUE) AS INT)
           AS differing,
       differing = 0 AS all_close
FROM cells WHERE row_id <> first_row_id GROUP BY row_id, first_row_id"""
