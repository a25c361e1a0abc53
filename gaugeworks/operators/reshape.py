"""Pivot and unpivot between long and wide formats.

Names derived from the data are stored as values. As Spark column names they would collide when
they differ only by case, and thousands of columns would slow down query planning.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    first,
    flatten,
    get,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from gaugeworks.functions.basic import bind, column, quote_identifier
from gaugeworks.functions.numbers import nan_to_null
from gaugeworks.operators.joins import lookup_join
from gaugeworks.operators.ordering import sort_with_row_number
from gaugeworks.workspace import estimate_task_count


class Matrix(NamedTuple):
    """A wide table: ``rows`` has a ``cells`` array, and ``columns`` maps its positions to names."""

    rows: DataFrame
    columns: DataFrame


def pivot_wide(
    df: DataFrame,
    index_col: str,
    name_col: str,
    value_col: str,
    columns: Mapping[str, str],
) -> DataFrame:
    """Pivot to one row per index; ``columns`` maps each output column to a name in ``name_col``.

    (index, name) pairs must be unique. An index with none of the requested names still gets a row.
    """
    names = list(dict.fromkeys(columns.values()))
    pivoted = (
        df.groupBy(column(index_col))
        .pivot(quote_identifier(name_col), names)
        .agg(first(column(value_col)))
    )
    renamed = pivoted.toDF(
        index_col, *(f"_cell_{position}" for position in range(len(names)))
    )
    output_cols = [
        col(f"_cell_{names.index(key)}").alias(alias) for alias, key in columns.items()
    ]
    return renamed.select(column(index_col), *output_cols)


def pivot_matrix(
    df: DataFrame, index_col: str, name_col: str, value_col: str
) -> Matrix:
    """Pivot on all distinct names, in code point order. (index, name) pairs must be unique.

    ``present`` counts the names for each index, including those with null values. The aggregation
    sorts each task's rows, so the input is first repartitioned into fixed-size partitions.
    """
    columns = sort_with_row_number(
        df.select(column(name_col)).distinct(), [name_col], "column_index", start=0
    )
    cells = collect_by_index(col("column_index"), column(value_col), columns.count())
    matrix = (
        lookup_join(df, columns, [name_col], "inner", null_safe=True)
        .repartition(
            estimate_task_count(df.sparkSession, df.count()), column(index_col)
        )
        .groupBy(column(index_col))
        .agg(cells.alias("cells"), count("*").alias("present"))
    )
    return Matrix(matrix, columns)


def collect_by_index(
    index: Column, value: Column, size: int, deduplicate: bool = False
) -> Column:
    """Aggregate values into a dense array of length ``size``, placing each at its ``index``.

    Unfilled elements are null, and rows with a null index are ignored. Each group must have at most
    one row per index, or a few identical rows with ``deduplicate``, so the aggregation buffer is
    never much larger than the result.
    """
    null_value = lit(None).cast("double")

    def fill_gaps(entries: Column) -> Column:
        def left_pad(entry: Column, position: Column) -> Column:
            prev_index = coalesce(get(entries, position - 1)["at"], lit(-1))
            return array_append(
                array_repeat(null_value, entry["at"] - prev_index - 1), entry["cell"]
            )

        padded = concat(
            flatten(transform(entries, left_pad)), array_repeat(null_value, size)
        )
        return F.slice(padded, 1, size)

    entry = struct(index.cast("int").alias("at"), value.cast("double").alias("cell"))
    collect = collect_set if deduplicate else collect_list
    return bind(sort_array(collect(when(index.isNotNull(), entry))), fill_gaps)


def melt_long(
    df: DataFrame,
    ids: Sequence[str],
    name_col: str = "column_name",
    value_col: str = "value",
) -> DataFrame:
    """Unpivot the numeric columns not in ``ids``, keeping missing values as null."""
    melted = df.unpivot([column(key) for key in ids], None, name_col, value_col)
    return melted.withColumn(value_col, nan_to_null(value_col))
