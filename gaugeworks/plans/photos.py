"""Jobs that build pixel tables and previews from camera images."""

import logging
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from gaugeworks.operators.images import downsample, mirror, to_pixels, with_size
from gaugeworks.sources.files import shorten_long_file_name, write_files
from gaugeworks.sources.images import (
    decode_bmp_files,
    encode_png,
    is_bmp,
    read_image_folder,
    rgb_bytes,
)
from gaugeworks.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

ImageTransform = Callable[[Column], Column]
PREVIEW_TRANSFORMS = (mirror, downsample)


def report_rejected_files(files: DataFrame, path: str) -> int:
    """Write a CSV report of files rejected as invalid images and return their count."""
    count = VersionedTable(files.sparkSession, path).replace(files, "csv")
    log.info("%d files are no photos; they are listed in %s", count, path)
    return count


def build_pixel_table(files: DataFrame, rejected_path: str) -> DataFrame:
    """Decode BMP ``content`` into one row per pixel, listing other files in ``rejected_path``."""
    report_rejected_files(
        files.filter(~is_bmp("content")).drop("content"), rejected_path
    )
    return to_pixels(with_size(decode_bmp_files(files)))


def build_pixel_table_from_folder(
    spark: SparkSession, folder: str, rejected_path: str
) -> DataFrame:
    """Like :func:`build_pixel_table`, but for a directory tree of BMP, JPEG, PNG and GIF files."""
    images = read_image_folder(spark, folder)
    report_rejected_files(
        images.filter(col("grid").isNull()).drop("grid"), rejected_path
    )
    return to_pixels(with_size(images))


def make_previews(
    images: DataFrame,
    output_dir: str,
    edits: Sequence[ImageTransform] = PREVIEW_TRANSFORMS,
) -> DataFrame:
    """Apply ``edits`` in order and write each result to ``<output_dir>/previews/<path>.png``.

    Invalid images are listed in ``<output_dir>/rejected``. Returns each preview's
    ``height``, ``width`` and raw ``pixels``.
    """
    transformed_grid = reduce(
        lambda grid, transform: transform(grid), edits, col("grid")
    )
    previews = with_size(images.withColumn("grid", transformed_grid))
    files = previews.withColumns(
        {"pixels": rgb_bytes("grid"), "content": encode_png("grid")}
    )
    target_path = shorten_long_file_name(concat("path", lit(".png")), ".png")
    written = write_files(files.drop("grid"), f"{output_dir}/previews", target_path)
    is_valid_image = col("height").isNotNull()
    id_cols = [name for name in images.columns if name != "grid"]
    report_rejected_files(
        written.filter(~is_valid_image).select(*id_cols), f"{output_dir}/rejected"
    )
    return written.filter(is_valid_image)
