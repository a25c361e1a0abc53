"""Column operations for conforming a DataFrame to a target schema.

Spark silently ignores unknown columns when dropping or renaming. These helpers raise an error
instead, because an unknown column almost always means that the upstream export has changed.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat, isnan, lit, raise_error, when
from pyspark.sql.types import DoubleType, FloatType

from gaugeworks.functions.basic import column


def require_columns(rows: DataFrame, names: Iterable[str]) -> None:
    """Raise ``KeyError`` if any of the given columns is missing from the DataFrame."""
    unknown = sorted(set(names) - set(rows.columns))
    if unknown:
        raise KeyError(f"Unknown columns: {unknown}")


def select_columns(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the given columns in the given order."""
    require_columns(rows, names)
    return rows.select(*map(column, names))


def drop_columns(rows: DataFrame, unwanted: Iterable[str | int]) -> DataFrame:
    """Drop columns by name or zero-based index. All indices refer to the input DataFrame."""
    existing_cols, drop_cols = rows.columns, []
    for item in unwanted:
        if isinstance(item, int) and not -len(existing_cols) <= item < len(
            existing_cols
        ):
            raise IndexError(
                f"No column at position {item}; the table has {len(existing_cols)}"
            )
        drop_cols.append(existing_cols[item] if isinstance(item, int) else item)
    require_columns(rows, drop_cols)
    return rows.drop(*drop_cols)


def rename_columns(rows: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, which allows two columns to swap names."""
    require_columns(rows, new_names)
    return rows.toDF(*[new_names.get(name, name) for name in rows.columns])


def add_constant_columns(rows: DataFrame, constants: Mapping[str, object]) -> DataFrame:
    """Add or overwrite columns with literal values."""
    return rows.withColumns({name: lit(value) for name, value in constants.items()})


def get_columns_or_null(
    rows: DataFrame, names: Iterable[str], missing_type: str = "double"
) -> list[Column]:
    """Return the named columns, substituting a typed null for any that are missing."""
    existing_cols = set(rows.columns)
    null_col = lit(None).cast(missing_type)
    return [
        column(name) if name in existing_cols else null_col.alias(name)
        for name in names
    ]


def align_columns(
    rows: DataFrame, names: Sequence[str], missing_type: str = "double"
) -> DataFrame:
    """Conform to a column list: reorder, drop extra columns and add missing ones as null."""
    return rows.select(*get_columns_or_null(rows, names, missing_type))


def cast_column(
    rows: DataFrame, name: str, data_type: str, strict: bool = True
) -> DataFrame:
    """Cast a column. Invalid values fail the job if ``strict``, and become null otherwise."""
    require_columns(rows, [name])
    source = column(name)
    converted = column(name).try_cast(data_type)
    if strict:
        error_message = concat(
            lit(f"{name} is no {data_type}: "), source.cast("string")
        )
        converted = coalesce(
            converted, when(source.isNotNull(), raise_error(error_message))
        )
    return rows.withColumn(name, converted)


def is_missing(rows: DataFrame, name: str) -> Column:
    """Return whether a value is null or, in a floating-point column, NaN."""
    value = column(name)
    is_float = isinstance(rows.schema[name].dataType, DoubleType | FloatType)
    return value.isNull() | isnan(value) if is_float else value.isNull()
