"""Helpers for applying vectorized functions to a text column in bounded-size chunks."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from gaugeworks.functions.basic import ColumnOrName, column
from gaugeworks.workspace import scratch_name

CHUNK_BYTES = 2**17


def map_texts(
    text: ColumnOrName,
    data_type: str,
    mapper_factory: Callable[[], Callable[[list[str]], Sequence]],
) -> Column:
    """Map each text to one value using an Arrow UDF.

    ``mapper_factory`` runs once per task and returns the function applied to each chunk. Null
    texts are passed as empty strings.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(data_type))

    @arrow_udf(data_type)
    def map_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mapper = mapper_factory()
        for batch in batches:
            results = [
                mapper(decode_texts(batch[chunk])) for chunk in _split_batch(batch)
            ]
            yield pa.concat_arrays([pa.array(values, arrow_type) for values in results])

    # Mark the UDF nondeterministic so the optimizer cannot inline it in a filter and run it twice.
    return map_udf.asNondeterministic()(column(text).cast("string"))


def flat_map_texts(
    df: DataFrame,
    passthrough_cols: Sequence[str],
    schema: str,
    mapper_factory: Callable[[], Callable[[pa.RecordBatch], Sequence]],
) -> DataFrame:
    """Map each row of a DataFrame with a ``text`` column to zero or more output rows.

    The output has ``passthrough_cols`` followed by the columns in ``schema``. For each chunk, the
    mapper returns the input row index of each output row, then one array per column in ``schema``.
    """
    output_schema = StructType(
        [*(df.schema[name] for name in passthrough_cols), *StructType.fromDDL(schema)]
    )
    arrow_schema = to_arrow_schema(output_schema)

    def flat_map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mapper = mapper_factory()
        for batch in batches:
            for chunk in _split_batch(batch["text"]):
                row_indices, *values = mapper(batch[chunk])
                if len(row_indices):
                    passthrough_arrays = (
                        batch[chunk].select(passthrough_cols).take(row_indices).columns
                    )
                    yield pa.record_batch(
                        [*passthrough_arrays, *values], schema=arrow_schema
                    )

    return df.mapInArrow(flat_map_batches, output_schema)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any with the same names."""
    temp_col = scratch_name("record")
    struct_df = df.withColumn(temp_col, struct_col)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode as UTF-8, mapping nulls to ``''`` and invalid bytes to replacement characters."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return [text.decode(errors="replace") if text else "" for text in encoded]


def unnest(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a list array's flattened values and zero-based offsets, including the end offset."""
    offsets = lists.offsets.to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), offsets - offsets[0]


def to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Group consecutive values into lists of the given sizes."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), values
    )


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _split_batch(texts: pa.Array) -> list[slice]:
    """Split a batch into row slices of about ``CHUNK_BYTES`` to keep intermediate arrays small."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 64
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // CHUNK_BYTES)) + 1
    return [
        slice(a, b)
        for a, b in zip([0, *boundaries.tolist()], [*boundaries.tolist(), len(texts)])
    ]
