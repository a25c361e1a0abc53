"""Multi-pattern substring search against a large table of terms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    col,
    collect_set,
    explode,
    least,
    left,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    size,
    substring,
    xxhash64,
)

from gaugeworks.functions.basic import column, first_match, null_as_false
from gaugeworks.operators.joins import lookup_join, estimate_hash_table_bytes
from gaugeworks.workspace import checkpoint_with_metrics, materialize

# Each term is indexed by its prefix, using the largest of these widths that fits the term.
_ANCHOR_WIDTHS = (16, 8, 4, 2, 1)
# Seeking to a UTF-8 character offset takes linear time, so texts are first split into chunks.
_CHUNK_LENGTH = 64


def flag_containing(df: DataFrame, text_col: str, terms: DataFrame) -> DataFrame:
    """Add a ``matched`` flag for texts that contain at least one term as a literal substring.

    To avoid a cross join, the n-grams at each offset of each distinct text are looked up in a
    prefix index to get candidate term lengths. Substrings of those lengths are then joined to the
    full terms. The cost is linear in the total text length.

    Args:
        terms: DataFrame with a single string column. Null and empty terms are ignored.
    """
    terms = terms.toDF("term").filter(col("term") != "").distinct()
    length = F.length("term")
    terms = terms.withColumn(
        "width", first_match((length >= w, w) for w in _ANCHOR_WIDTHS)
    )
    terms, metrics = checkpoint_with_metrics(
        terms, size=estimate_hash_table_bytes(terms), widths=collect_set("width")
    )
    prefix_index = terms.groupBy(xxhash64(left("term", "width")).alias("anchor")).agg(
        collect_set(length).alias("lengths")
    )
    chunks = regexp_extract_all("text", lit(f"(?s).{{1,{_CHUNK_LENGTH}}}"), 0)
    texts = (
        df.select(column(text_col).alias("text")).filter(col("text") != "").distinct()
    )
    texts = materialize(
        texts.select(monotonically_increasing_id(), chunks).toDF("id", "chunks")
    )
    prefix_matches = lookup_join(
        _hash_ngrams(texts, metrics["widths"]), prefix_index, ["anchor"], "inner"
    )
    # A sort-merge join buffers one text and streams its candidate offsets, however many there are.
    candidates = (
        prefix_matches.join(texts.hint("merge"), "id")
        .withColumn("length", explode("lengths"))
        .select("id", _chunk_substring(col("offset"), col("length")).alias("term"))
    )
    term_matches = lookup_join(
        candidates, terms, ["term"], "left_semi", lookup_bytes=metrics["size"]
    )
    matched_texts = texts.join(
        term_matches.select("id").distinct(), "id", "left_semi"
    ).select(array_join("chunks", "").alias(text_col), lit(True).alias("matched"))
    return lookup_join(df, matched_texts, [text_col]).withColumn(
        "matched", null_as_false(col("matched"))
    )


def _chunk_substring(offset: Column, length: Column) -> Column:
    """Extract ``length`` characters from ``chunks``, starting at 1-based ``offset`` in ``chunk``."""
    num_chunks = ceil((offset - 1 + length) / _CHUNK_LENGTH).cast("int")
    joined = array_join(F.slice("chunks", col("chunk") + 1, num_chunks), "")
    return substring(joined, offset, length)


def _hash_ngrams(texts: DataFrame, widths: list[int]) -> DataFrame:
    """Hash the character n-grams at every offset of each text, for each prefix width."""
    with_overlap = _chunk_substring(lit(1), lit(_CHUNK_LENGTH + max(_ANCHOR_WIDTHS)))
    offsets = sequence(lit(1), least(F.length("part"), lit(_CHUNK_LENGTH)))
    hashes = [
        xxhash64(substring("part", col("offset"), lit(width))) for width in widths
    ]
    return (
        texts.withColumn("chunk", explode(sequence(lit(0), size("chunks") - 1)))
        .select("id", "chunk", with_overlap.alias("part"))
        .withColumn("offset", explode(offsets))
        .withColumn("anchor", explode(array(*hashes).cast("array<bigint>")))
        .drop("part")
    )
