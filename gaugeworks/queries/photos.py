"""Queries on the BMP photos in ``photo_files``: pixels, transformations, statistics and previews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, explode, lit

from gaugeworks.operators import images
from gaugeworks.plans.photos import make_previews, build_pixel_table
from gaugeworks.sources.images import decode_bmp_files
from gaugeworks.sources.tables import read_table
from gaugeworks.workspace import scratch_path


def read_photo_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pixels of each photo and report files that cannot be decoded.

    To read a folder, including JPEGs, use :func:`gaugeworks.plans.photos.build_pixel_table_from_folder`.
    """
    files_df = read_table(spark, data_dir, "photo_files")
    return build_pixel_table(files_df, scratch_path(spark, "rejected")).drop("path")


def flip_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pixels of a vertical flip and a horizontal flip of each photo."""
    flips = create_map(
        lit("vertical"),
        images.flip_vertical("grid"),
        lit("mirror"),
        images.mirror("grid"),
    )
    exploded_flips = explode(flips).alias("direction", "grid")
    return images.to_pixels(
        _read_images(spark, data_dir).select("photo_id", exploded_flips)
    )


def crop_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pixels in rows 50 to 149 and columns 150 to 279, clipped to each photo's bounds."""
    cropped = images.crop("grid", top=50, bottom=150, left=150, right=280).alias("grid")
    return images.to_pixels(_read_images(spark, data_dir).select("photo_id", cropped))


def downsample_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each photo by a factor of two and return its pixels."""
    downsampled = images.downsample("grid", 2).alias("grid")
    return images.to_pixels(
        _read_images(spark, data_dir).select("photo_id", downsampled)
    )


def photo_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each photo's brightness statistics across all pixels and channels."""
    return images.compute_image_statistics(_read_images(spark, data_dir), "photo_id")


def edit_photo_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a mirrored, half-size PNG preview of each photo and return the preview pixels."""
    return make_previews(_read_images(spark, data_dir), scratch_path(spark, "previews"))


def _read_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_bmp_files(read_table(spark, data_dir, "photo_files"))
