"""Queries for column selection, reshaping, string splitting, filtering and sorting."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from gaugeworks.functions import text
from gaugeworks.functions.basic import null_as_false
from gaugeworks.operators import columns
from gaugeworks.operators.filters import (
    filter_compound,
    filter_contains,
    filter_not_contains,
)
from gaugeworks.operators.ordering import (
    collect_column,
    collect_pages,
    prefilter_top_n,
    head_rows,
    sort_with_row_number,
    top_n_per_group,
)
from gaugeworks.operators.reshape import melt_long
from gaugeworks.plans.measurements import (
    COMPOUND_DELIMITERS,
    HEADERS,
    PATH_SEPARATOR,
    feature,
    number,
)
from gaugeworks.plans.training.matrix import SPARES
from gaugeworks.sources.tables import read_table

_COMPOUND_PATTERN = "|".join(COMPOUND_DELIMITERS)
_EXPORT_KEYS = ["file_name", "last_write_time"]


def conform_training_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop, rename, add and reorder training matrix columns to match a target schema."""
    output_columns = [
        "row_id",
        "label",
        "input_03",
        "input_02",
        "input_34",
        "input_99",
        "source_path",
    ]
    return (
        read_table(spark, data_dir, "training_matrix")
        .transform(columns.drop_columns, [*SPARES, 2])
        .transform(columns.rename_columns, {"path": "source_path", "target_1": "label"})
        .transform(columns.add_constant_columns, {"version": "V1", "input_34": 0.0})
        .transform(columns.align_columns, [*output_columns, "version"])
    )


def melt_training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the training matrix to long format, keeping missing values."""
    long_df = melt_long(
        read_table(spark, data_dir, "training_matrix"), ["row_id", "path"]
    )
    return long_df.select("row_id", "column_name", "path", "value")


def split_file_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each distinct file path into its components.

    Returns the full split, up to three splits from each end, the folder and the base name.
    """
    path = col("file_name")
    component_names = ["drive", "top_folder", "machine", "rest"]
    paths_df = read_table(spark, data_dir, "measurements").select(path).distinct()
    return paths_df.select(
        path,
        text.split_limit(path, PATH_SEPARATOR).alias("pieces"),
        *text.split_to_columns(path, PATH_SEPARATOR, component_names, splits=3),
        text.rsplit_limit(path, PATH_SEPARATOR, 3).alias("right_pieces"),
        text.folder_name(path, PATH_SEPARATOR).alias("folder"),
        text.base_name(path, PATH_SEPARATOR).alias("base_name"),
    )


def concat_and_slice_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each measurement's first three headers and take a substring of the first."""
    return read_table(spark, data_dir, "measurements").select(
        "row_order",
        text.concat_columns(HEADERS[:3], ",").alias("joined"),
        text.slice_string("header_1", 1, 4).alias("sliced"),
    )


def filter_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to vertical deck and sweep settings, trims outside the Nq modes, and small slopes."""
    deck_conditions = [
        col("header_5") == "y",
        col("header_1").rlike("Deck|Sweep"),
        ~text.matches("value", _COMPOUND_PATTERN),
    ]
    trim_conditions = [
        col("header_3").isin("ScaleTrim", "WarpTrim"),
        ~null_as_false(col("header_2").startswith("Nq")),
    ]
    slope_conditions = [col("header_5").endswith("/dV"), number() < 0.02]
    df = read_table(spark, data_dir, "measurements").select(
        "row_order", *HEADERS, "value"
    )
    return filter_compound(df, deck_conditions, trim_conditions, slope_conditions)


def list_compound_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the compound values (sizes and lists) that are excluded from model inputs.

    Use this to check that no valid setting is filtered out.
    """
    compound_df = filter_contains(
        read_table(spark, data_dir, "measurements"), "value", _COMPOUND_PATTERN
    )
    return compound_df.select("row_order", feature(), "value")


def cast_measurement_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast non-compound values to double without cleaning, so NaN and overflow stay visible."""
    scalar_df = filter_not_contains(
        read_table(spark, data_dir, "measurements"), "value", _COMPOUND_PATTERN
    )
    return columns.cast_column(
        scalar_df.select("row_order", "value"), "value", "double", strict=False
    )


def collect_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each export's ``header_3`` values into an ordered array and a search string."""
    raw_df = read_table(spark, data_dir, "measurements")
    return _to_search_terms(
        collect_column(raw_df, _EXPORT_KEYS, "header_3", "row_order")
    )


def collect_search_term_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect search terms in pages of at most 1,000 to support exports of any size."""
    raw_df = read_table(spark, data_dir, "measurements")
    return _to_search_terms(
        collect_pages(raw_df, _EXPORT_KEYS, "header_3", "row_order", page_size=1000)
    )


def fingerprint_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MD5 hash of each document's full text."""
    documents_df = read_table(spark, data_dir, "documents")
    return documents_df.select("doc_id", text.md5_fingerprint("text").alias("md5"))


def sort_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each measurement a global row number, ordered by descending numeric value."""
    values_df = read_table(spark, data_dir, "measurements").select(
        "row_order", number()
    )
    return sort_with_row_number(values_df, _descending_order())


def top_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five tuning runs with the highest ``target_1``."""
    runs_df = read_table(spark, data_dir, "training_matrix").select(
        "row_id", "path", "target_1"
    )
    return head_rows(runs_df.dropna(subset="target_1"), [desc("target_1"), "row_id"], 5)


def top_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest readings per feature, with their source files."""
    raw_df = read_table(spark, data_dir, "measurements")
    values_df = raw_df.select(feature(), "row_order", "file_name", number())
    candidates_df = prefilter_top_n(values_df, ["feature"], "number", "row_order", 5)
    top_df = top_n_per_group(candidates_df, ["feature"], _descending_order(), 5)
    return top_df.select("feature", "position", "row_order", "file_name", "number")


def _to_search_terms(collected_df: DataFrame) -> DataFrame:
    terms_df = collected_df.withColumnRenamed("items", "terms")
    return terms_df.withColumn("search_string", text.join_array("terms", "|"))


def _descending_order() -> list[Column]:
    """Return sort keys for descending ``number``; adding 0 normalizes -0.0 so it ties with 0.0."""
    return [(col("number") + 0.0).desc_nulls_last(), col("row_order")]
