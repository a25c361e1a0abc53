"""Tests for photo queries against NumPy slicing. Truncated and unsupported files are synthetic."""

import struct

import numpy as np
import pandas as pd
import pytest

from gaugeworks.plans.photos import make_previews, build_pixel_table_from_folder
from gaugeworks.queries import photos
from gaugeworks.sources.images import read_image_folder
from gaugeworks.sources.versioned import VersionedTable
from tests.helpers import assert_same_rows

RNG = np.random.default_rng(10)
IMAGES = [
    RNG.integers(0, 256, (*size, 3)) for size in [(1, 1), (4, 6), (5, 3), (53, 155)]
]


def encode_bmp(image: np.ndarray, top_down: bool = False, bits: int = 24) -> bytes:
    height, width, _ = image.shape
    scanlines = [
        bytes(row[:, ::-1].ravel().tolist()) + bytes(width % 4) for row in image
    ]
    pixel_data = b"".join(scanlines if top_down else reversed(scanlines))
    info_header = struct.pack(
        "<IiiHH24x", 40, width, -height if top_down else height, 1, bits
    )
    return (
        b"BM"
        + struct.pack("<I4xI", 54 + len(pixel_data), 54)
        + info_header
        + pixel_data
    )


def pixel_rows(image: np.ndarray, *key) -> list[tuple]:
    return [(*key, y, x, *image[y, x].tolist()) for y, x in np.ndindex(image.shape[:2])]


def transformed_pixel_rows(transform, *key) -> list[tuple]:
    return [
        row
        for n, image in enumerate(IMAGES)
        for row in pixel_rows(transform(image), n, *key)
    ]


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    contents = [encode_bmp(image, top_down=n == 2) for n, image in enumerate(IMAGES)]
    contents += [None, b"", b"BM is how this note begins" * 5]
    contents += [contents[1][:-1], encode_bmp(IMAGES[1], bits=8)]
    paths = [f"day {n % 2}/_shot{n}.bmp" for n in range(len(contents))]
    data_dir = tmp_path_factory.mktemp("photos")
    pdf = pd.DataFrame(
        {"photo_id": range(len(paths)), "path": paths, "content": contents}
    )
    pdf.to_parquet(data_dir / "photo_files.parquet")
    return str(data_dir)


def test_read_photo_pixels(spark, data):
    expected = [
        row
        for n, img in enumerate(IMAGES)
        for row in pixel_rows(img, n, *img.shape[:2])
    ]
    assert_same_rows(photos.read_photo_pixels(spark, data), expected)


def test_flip_crop_and_downsample(spark, data):
    expected_flips = transformed_pixel_rows(
        lambda img: img[::-1], "vertical"
    ) + transformed_pixel_rows(lambda img: img[:, ::-1], "mirror")
    assert_same_rows(photos.flip_photos(spark, data), expected_flips)
    assert_same_rows(
        photos.crop_photos(spark, data),
        transformed_pixel_rows(lambda img: img[50:150, 150:280]),
    )
    assert_same_rows(
        photos.downsample_photos(spark, data),
        transformed_pixel_rows(lambda img: img[::2, ::2]),
    )


def test_photo_statistics_match_numpy(spark, data):
    agg_funcs = [np.sum, np.mean, np.var, np.std, np.min, np.max, np.argmin, np.argmax]
    expected = [
        (
            n,
            *img.shape[:2],
            *(func(img).item() for func in agg_funcs),
            np.sin(img).mean().item(),
        )
        for n, img in enumerate(IMAGES)
    ]
    assert_same_rows(photos.photo_statistics(spark, data), expected)


def test_previews_are_mirrored_and_downsampled(spark, data):
    previews = [image[:, ::-1][::2, ::2] for image in IMAGES]
    expected = [
        (n, *img.shape[:2], bytes(img.ravel().tolist()))
        for n, img in enumerate(previews)
    ]
    assert_same_rows(photos.edit_photo_folder(spark, data).drop("path"), expected)


def test_preview_files_round_trip_losslessly(spark, tmp_path):
    (tmp_path / "in").mkdir()
    files = {
        "a +%.bmp": encode_bmp(IMAGES[1]),
        "_b": encode_bmp(IMAGES[2]),
        "c.jpg": b"",
    }
    for name, content in files.items():
        (tmp_path / "in" / name).write_bytes(content)
    make_previews(read_image_folder(spark, f"{tmp_path}/in"), str(tmp_path), edits=[])
    assert_same_rows(VersionedTable(spark, f"{tmp_path}/rejected").read(), [("c.jpg",)])
    pixels_df = build_pixel_table_from_folder(
        spark, f"{tmp_path}/previews", f"{tmp_path}/none"
    )
    expected = pixel_rows(IMAGES[1], "a +%.bmp.png") + pixel_rows(IMAGES[2], "_b.png")
    assert_same_rows(pixels_df.drop("height", "width"), expected)


def test_jpeg_files_are_decoded(spark, tmp_path):
    jvm = spark._jvm
    image = jvm.java.awt.image.BufferedImage(4, 2, 1)
    for y, x in np.ndindex(2, 4):
        image.setRGB(x, y, 0xC86432)
    jvm.javax.imageio.ImageIO.write(
        image, "jpg", jvm.java.io.File(f"{tmp_path}/shot.JPG")
    )
    (tmp_path / "note.jpeg").write_text("no image")
    rejected_path = f"{tmp_path}-rejected"
    pixels_pdf = build_pixel_table_from_folder(
        spark, str(tmp_path), rejected_path
    ).toPandas()
    assert len(pixels_pdf) == 8
    assert np.allclose(pixels_pdf[["red", "green", "blue"]], [200, 100, 50], atol=3)
    assert_same_rows(VersionedTable(spark, rejected_path).read(), [("note.jpeg",)])


def test_pixel_counts_match_dimensions_on_sample_data(spark, medium_data):
    grouped = photos.read_photo_pixels(spark, medium_data).groupBy(
        "photo_id", "height", "width"
    )
    pixel_counts = grouped.count().collect()
    assert pixel_counts and all(
        count == height * width for _, height, width, count in pixel_counts
    )
