"""Image transformations and statistics.

Each image is a single ``grid`` value: an array of rows, top to bottom, each holding its pixels left
to right, packed as ``0xRRGGBB``. Transformations are array expressions on that value, so they can
be chained without a shuffle. Images are exploded to one row per pixel only when needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    col,
    get,
    posexplode,
    posexplode_outer,
    reverse,
    shiftright,
    sin,
    sqrt,
    transform,
)

from gaugeworks.functions.arrays import array_slice, array_stride
from gaugeworks.functions.basic import ColumnOrName, column
from gaugeworks.operators.profile import variance

_CHANNEL_SHIFTS = {"red": 16, "green": 8, "blue": 0}
_MAX_BRIGHTNESS = 255
_INDEX_RANGE = 2**48


def flip_vertical(grid: ColumnOrName) -> Column:
    """Flip the image vertically."""
    return reverse(column(grid))


def mirror(grid: ColumnOrName) -> Column:
    """Flip the image horizontally."""
    return transform(column(grid), reverse)


def crop(grid: ColumnOrName, top: int, bottom: int, left: int, right: int) -> Column:
    """Crop to a rectangle clipped to the image bounds. ``bottom`` and ``right`` are exclusive."""
    return transform(
        array_slice(grid, top, bottom), lambda row: array_slice(row, left, right)
    )


def downsample(grid: ColumnOrName, step: int = 2) -> Column:
    """Keep every ``step``-th row and column, without averaging."""
    return array_stride(grid, step, step)


def with_size(images_df: DataFrame) -> DataFrame:
    """Add the ``height`` and ``width`` of each grid."""
    return images_df.withColumns(
        {"height": array_size("grid"), "width": array_size(get("grid", 0))}
    )


def to_pixels(images_df: DataFrame) -> DataFrame:
    """Explode ``grid`` to ``y``, ``x``, ``red``, ``green`` and ``blue``, keeping other columns."""
    other_cols = [column(name) for name in images_df.columns if name != "grid"]
    channel_cols = [
        shiftright("pixel", shift).bitwiseAND(_MAX_BRIGHTNESS).alias(name)
        for name, shift in _CHANNEL_SHIFTS.items()
    ]
    return (
        images_df.select(*other_cols, posexplode_outer("grid").alias("y", "line"))
        .select(*other_cols, "y", posexplode("line").alias("x", "pixel"))
        .select(*other_cols, "y", "x", *channel_cols)
    )


def compute_image_statistics(images_df: DataFrame, key: str) -> DataFrame:
    """Compute brightness statistics per image, indexing samples by y, then x, then channel.

    Each image's samples are aggregated within its task, so only one row per image is shuffled.
    """
    pixels_df = to_pixels(with_size(images_df.select(column(key), "grid")))
    samples_df = pixels_df.select(
        "*", posexplode(array(*_CHANNEL_SHIFTS)).alias("channel", "sample")
    )
    sample = col("sample")
    pixel_index = col("y").cast("long") * col("width") + col("x")
    sample_index = pixel_index * len(_CHANNEL_SHIFTS) + col("channel")

    def argmin(value: Column) -> Column:
        return F.min(value * _INDEX_RANGE + sample_index) % _INDEX_RANGE

    return samples_df.groupBy(column(key), "height", "width").agg(
        F.sum(sample).alias("total"),
        avg(sample).alias("mean"),
        variance(sample).alias("variance"),
        sqrt(variance(sample)).alias("std"),
        F.min(sample).alias("minimum"),
        F.max(sample).alias("maximum"),
        argmin(sample).alias("min_index"),
        argmin(_MAX_BRIGHTNESS - sample).alias("max_index"),
        avg(sin(sample)).alias("mean_sine"),
    )
