"""Convert between image files and the pixel grids used by :mod:`gaugeworks.operators.images`."""

import struct
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    lit,
    octet_length,
    substr,
    substring,
)

from gaugeworks.functions.basic import ColumnOrName, column
from gaugeworks.functions.text import matches, md5_fingerprint
from gaugeworks.operators.joins import lookup_join
from gaugeworks.operators.ordering import union_all
from gaugeworks.sources.files import (
    is_visible_to_spark,
    list_tree,
    location_prefix,
    read_files,
    percent_decode,
    write_files,
)
from gaugeworks.workspace import materialize, scratch_path

_GRID_TYPE = "array<array<int>>"
_BMP_HEADER_BYTES = 54
_COMPRESSED_NAME_PATTERN = r"(?i)\.(?:jpe?g|png|gif)\z"
_COMPRESSED_GLOB = "*.{[jJ][pP][gG],[jJ][pP][eE][gG],[pP][nN][gG],[gG][iI][fF]}"


def decode_bmp_files(files_df: DataFrame) -> DataFrame:
    """Replace ``content`` with ``grid``: null unless it is a complete uncompressed 24-bit BMP."""

    def decode_batch(contents: pa.Array) -> pa.Array:
        return _images_to_grids(map(_decode_bmp_pixels, contents.to_pylist()))

    return files_df.withColumn("grid", _make_decoder_udf(decode_batch)("content")).drop(
        "content"
    )


def is_bmp(content: ColumnOrName) -> Column:
    """Check whether :func:`decode_bmp_files` can decode a file, using only its header and size."""

    def validate_headers(headers: pa.Array, sizes: pa.Array) -> pa.Array:
        layouts = map(_parse_bmp_header, headers.to_pylist(), sizes.to_pylist())
        return pa.array([layout is not None for layout in layouts], pa.bool_())

    header = substring(column(content), 1, _BMP_HEADER_BYTES)
    return arrow_udf(validate_headers, "boolean")(header, octet_length(column(content)))


def read_image_folder(spark: SparkSession, root: str) -> DataFrame:
    """Return ``path`` and ``grid`` for every file under ``root``; ``grid`` is null if undecodable.

    Files with a JPEG, PNG or GIF extension use Spark's image source; all others are tried as BMP.
    """
    paths_df = list_tree(spark, root).filter(~col("is_folder")).select("path")
    paths_df = paths_df.repartition(spark.sparkContext.defaultParallelism, "path")
    is_compressed = matches("path", _COMPRESSED_NAME_PATTERN)
    decoded_dfs = [_read_with_image_source(spark, root)]
    hidden_df = paths_df.filter(is_compressed & ~is_visible_to_spark(col("path")))
    if not hidden_df.isEmpty():
        decoded_dfs.append(_read_hidden_images(hidden_df, root))
    decoded_dfs.append(
        decode_bmp_files(read_files(paths_df.filter(~is_compressed), root, col("path")))
    )
    images_df = materialize(union_all(decoded_dfs))
    empty_files_df = paths_df.filter(is_compressed).join(
        images_df.select("path"), "path", "left_anti"
    )
    return union_all([images_df, empty_files_df])


def rgb_bytes(grid: ColumnOrName) -> Column:
    """Encode a pixel grid as interleaved RGB bytes in row-major order, without padding."""
    return _make_encoder_udf(np.ndarray.tobytes)(column(grid))


def encode_png(grid: ColumnOrName) -> Column:
    """Encode a pixel grid as PNG bytes."""
    return _make_encoder_udf(_encode_png_bytes)(column(grid))


def _read_with_image_source(spark: SparkSession, root: str) -> DataFrame:
    def decode_batch(images: pa.Array) -> pa.Array:
        return _images_to_grids(map(_decode_image_source_pixels, images.to_pylist()))

    options = {"recursiveFileLookup": "true", "pathGlobFilter": _COMPRESSED_GLOB}
    images_df = spark.read.format("image").options(**options).load(root)
    location = percent_decode(col("_metadata.file_path"))
    relative_path = substr(location, lit(len(location_prefix(spark, root)) + 1))
    return images_df.select(
        relative_path.alias("path"),
        _make_decoder_udf(decode_batch)("image").alias("grid"),
    )


def _read_hidden_images(paths_df: DataFrame, root: str) -> DataFrame:
    """Decode hidden files, which Spark's readers skip, from copies in the shared scratch folder."""
    scratch_dir = scratch_path(paths_df.sparkSession, "images")
    copy_names_df = paths_df.withColumn(
        "copy", concat(md5_fingerprint("path"), lit(".jpg"))
    )
    files_df = read_files(copy_names_df, root, col("path"))
    copies_df = write_files(files_df, scratch_dir, col("copy"))
    images_df = _read_with_image_source(
        paths_df.sparkSession, scratch_dir
    ).withColumnRenamed("path", "copy")
    return lookup_join(images_df, copies_df, ["copy"], "inner").drop("copy")


def _make_decoder_udf(decode: Callable[[pa.Array], pa.Array]) -> Callable[..., Column]:
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on the result.
    return arrow_udf(decode, _GRID_TYPE).asNondeterministic()


def _make_encoder_udf(encode: Callable[[np.ndarray], bytes]) -> Callable[..., Column]:
    def encode_batch(grids: pa.Array) -> pa.Array:
        encoded = [
            None if rgb is None else encode(rgb) for rgb in _grids_to_images(grids)
        ]
        return pa.array(encoded, pa.binary())

    return arrow_udf(encode_batch, "binary")


def _decode_bmp_pixels(content: bytes | None) -> np.ndarray | None:
    """Decode a BMP file to a (height, width, 3) BGR array, top row first."""
    layout = content and _parse_bmp_header(content, len(content))
    if not layout:
        return None
    offset, stride, width, height = layout
    padded = np.frombuffer(content, np.uint8, stride * abs(height), offset).reshape(
        -1, stride
    )
    pixels = padded[:, : width * 3].reshape(-1, width, 3)
    return pixels[::-1] if height > 0 else pixels


def _parse_bmp_header(
    content: bytes | None, size: int | None
) -> tuple[int, int, int, int] | None:
    """Return a BMP's pixel offset, row stride, width and height; None if invalid or unsupported."""
    if content is None or size < 26 or content[:2] != b"BM":
        return None
    offset, header_size = struct.unpack_from("<II", content, 10)
    if header_size == 12:
        width, height, planes, bits, compression = (
            *struct.unpack_from("<HHHH", content, 18),
            0,
        )
    elif header_size >= 40 and size >= _BMP_HEADER_BYTES:
        width, height, planes, bits, compression = struct.unpack_from(
            "<iiHHI", content, 18
        )
    else:
        return None
    if (planes, bits, compression) != (1, 24, 0) or width <= 0 or height == 0:
        return None
    stride = (width * 3 + 3) // 4 * 4
    is_complete = 14 + header_size <= offset <= size - stride * abs(height)
    return (offset, stride, width, height) if is_complete else None


def _decode_image_source_pixels(image: dict) -> np.ndarray | None:
    if image["height"] <= 0:
        return None
    pixels = np.frombuffer(image["data"], np.uint8).reshape(
        image["height"], image["width"], -1
    )
    return pixels.repeat(3, axis=2) if image["nChannels"] == 1 else pixels[:, :, :3]


def _images_to_grids(images: Iterable[np.ndarray | None]) -> pa.Array:
    """Pack BGR images into a nested Arrow array of pixel grids."""
    heights = [0]
    widths = [0]
    pixels = [np.empty(0, np.int32)]
    for image in images:
        heights.append(0 if image is None else len(image))
        if image is not None:
            blue, green, red = np.moveaxis(image.astype(np.int32), 2, 0)
            widths += [image.shape[1]] * len(image)
            pixels.append((red << 16 | green << 8 | blue).ravel())
    rows = pa.ListArray.from_arrays(np.cumsum(widths), pa.array(np.concatenate(pixels)))
    null_mask = pa.array(np.array(heights[1:]) == 0)
    return pa.ListArray.from_arrays(np.cumsum(heights), rows, mask=null_mask)


def _grids_to_images(grids: pa.Array) -> Iterator[np.ndarray | None]:
    """Yield a (height, width, 3) RGB array for each grid, or None for a null or empty grid."""
    for grid in grids:
        packed = (
            grid.values.flatten().to_numpy() if grid.is_valid else np.empty(0, np.int32)
        )
        samples = np.stack([packed >> 16, packed >> 8, packed], axis=1).astype(np.uint8)
        yield samples.reshape(len(grid), -1, 3) if len(packed) else None


def _encode_png_bytes(rgb: np.ndarray) -> bytes:
    def build_chunk(tag: bytes, data: bytes) -> bytes:
        return len(data).to_bytes(4) + tag + data + zlib.crc32(tag + data).to_bytes(4)

    height, width, _ = rgb.shape
    header = struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0)
    scanlines = np.pad(rgb.reshape(height, -1), ((0, 0), (1, 0))).tobytes()
    body = build_chunk(b"IHDR", header) + build_chunk(b"IDAT", zlib.compress(scanlines))
    return b"\x89PNG\r\n\x1a\n" + body + build_chunk(b"IEND", b"")
