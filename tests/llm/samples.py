"""Synthetic text and small DataFrames for the corpus tests."""

import random
from itertools import combinations

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gaugeworks.workspace import create_local_df

# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "digest",
    "score",
    "count",
    "first",
    "key",
    "size",
    "_salt",
    "_slot",
    "a.b",
)


def random_prose(num_words: int, seed: object) -> str:
    """Generate deterministic random words that are unlikely to overlap between seeds."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(num_words)
    )


def replace_words(text: str, positions, suffix: object = "") -> str:
    """Replace the words at the given positions with placeholder tokens."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"zz{position}x{suffix}"
    return " ".join(words)


def make_documents(spark: SparkSession, rows) -> DataFrame:
    return create_local_df(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def brute_force_components(items: list, has_edge) -> list[int]:
    """Label each item with the lowest index in its connected component, by brute force."""
    labels = list(range(len(items)))
    for a, b in combinations(range(len(items)), 2):
        if labels[a] != labels[b] and has_edge(items[a], items[b]):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels
