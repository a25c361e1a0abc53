"""Queries that run the corpus operators with production settings on tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    ifnull,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from gaugeworks.llm.contamination import find_contamination
from gaugeworks.llm.language import fit_language_model, identify_language
from gaugeworks.llm.license_templates import MENTION
from gaugeworks.llm.licenses import scan_licenses
from gaugeworks.llm.main_text import extract_main_text
from gaugeworks.llm.neighbours import nearest_neighbours
from gaugeworks.llm.packing import pack_documents
from gaugeworks.llm.passages import remove_repeated_passages
from gaugeworks.llm.personal_data import COMMON_RECOGNIZERS, find_personal_data
from gaugeworks.llm.simhash import group_near_duplicates
from gaugeworks.llm.tokens import count_tokens, tokenizer_path
from gaugeworks.sources.tables import read_table

# The same vocabulary in two formats. The ranks format encodes three times as fast and has no
# special tokens, which suits training data: a literal special token must not end a document.
VOCABULARY = "byte_bpe_50k.json"
VOCABULARY_AS_RANKS = "byte_bpe_50k.tiktoken"
CONTEXT_TOKENS = 1024
QUERY_ID_STEP = 50


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` third from model training."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = _read_documents(spark, sf_dir, "lang").withColumn("held_out", is_held_out)
    model = fit_language_model(docs.filter(~col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages found in earlier documents and report per-document deduplication stats."""
    return remove_repeated_passages(_read_documents(spark, sf_dir)).select(
        "doc_id",
        (col("repeated_words") > 0).alias("has_repeats"),
        "repeated_words",
        "removed_words",
        "text",
        _format_structs("removed_spans", "start", "end").alias("removed_spans"),
        array_join(transform("paragraph_classes", _to_hex), ",").alias(
            "paragraph_classes"
        ),
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's explicitly named licenses (the base set) and all detected licenses."""
    mentions = F.filter("licenses", lambda match: match["confidence"] == MENTION)

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    return scan_licenses(_read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        size(mentions).cast("long").alias("n_base"),
        array_min(mentions["start_word"]).alias("first_word"),
        array_max(mentions["start_word"]).alias("last_word"),
        format_labels(mentions).alias("base_labels"),
        format_labels(col("licenses")).alias("labels"),
        ifnull(array_max("licenses.confidence"), lit(0.0)).alias("score"),
    )


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document's tokens to positions in training sequences of the allowed lengths."""
    vocabulary_path = tokenizer_path(VOCABULARY_AS_RANKS)
    return pack_documents(count_tokens(_read_documents(spark, sf_dir), vocabulary_path))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context length."""
    return count_tokens(
        _read_documents(spark, sf_dir), tokenizer_path(VOCABULARY)
    ).select(
        "doc_id",
        ifnull(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(_read_documents(spark, sf_dir))
    return groups.withColumn("fingerprint", _to_hex(col("fingerprint")))


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_table(spark, sf_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pair each document with the benchmark items it copies, including the alignment score."""
    return find_contamination(
        _read_documents(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    )


def similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each query (every 50th id), excluding self-matches."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % QUERY_ID_STEP == 0), k=5
    )


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report all PII spans per document, plus counts and a digest for the four common kinds."""
    common_kinds = [recognizer.kind for recognizer in COMMON_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("personal_data", lambda span: span["kind"].isin(*kinds))

    return find_personal_data(_read_documents(spark, sf_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in common_kinds
        ),
        sha2(
            _format_structs(filter_spans(*common_kinds), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_structs("personal_data", "kind", "start", "end").alias("spans"),
    )


def _read_documents(spark: SparkSession, sf_dir: str, *extra_columns: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents").select(
        "doc_id", "text", *extra_columns
    )


def _format_structs(records: Column | str, *fields: str) -> Column:
    """Format an array of structs as a string of comma-separated, colon-delimited records."""
    formatted = transform(
        records, lambda record: concat_ws(":", *(record[name] for name in fields))
    )
    return array_join(formatted, ",")


def _to_hex(number: Column) -> Column:
    return lower(lpad(F.hex(number), 16, "0"))
