"""Build document keys that handle duplicate or null IDs, and join decisions on those keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, xxhash64

from gaugeworks.functions.basic import column
from gaugeworks.operators.joins import sparse_lookup_join, split_by_bloom_filter

DOCUMENT_KEY_COLUMNS = ("doc_id", "digest")


def add_document_keys(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    """Return ``doc_id``, ``digest`` (the text hash), ``text`` and the original ``row``.

    The input columns are packed into a struct to avoid name collisions with intermediate columns.
    """
    content = column(text).cast("string")
    return docs.select(
        column(id_column).alias("doc_id"),
        xxhash64(content).alias("digest"),
        content.alias("text"),
        struct("*").alias("row"),
    )


def zero_redundant_digests(keyed_docs: DataFrame) -> DataFrame:
    """Set the digest to zero where the ID alone uniquely identifies the document.

    Digests are incompressible, which matters when a document explodes into hundreds of small rows.
    """
    duplicate_ids = keyed_docs.groupBy("doc_id").count().filter("count > 1")
    possible_duplicates, unique_docs = split_by_bloom_filter(
        keyed_docs, duplicate_ids, "doc_id"
    )
    return unique_docs.withColumn("digest", lit(0).cast("long")).union(
        possible_duplicates
    )


def document_sort_key() -> Column:
    """Return a sort key that orders documents by ID (nulls last), then by text digest."""
    return struct(col("doc_id").isNull().alias("unnamed"), *DOCUMENT_KEY_COLUMNS)


def join_decisions(
    keyed_docs: DataFrame, decisions: DataFrame, how: str = "left"
) -> DataFrame:
    """Join decisions (at most one row per document), shuffling as little text as possible."""
    return sparse_lookup_join(keyed_docs, decisions, DOCUMENT_KEY_COLUMNS, how)
