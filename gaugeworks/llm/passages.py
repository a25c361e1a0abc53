"""Deduplicate passages across documents using paragraph-level MinHash LSH.

Each long paragraph is assigned one bucket per band of its MinHash signature. Candidates that share
a bucket are verified by exact Jaccard similarity and clustered with connected components. Each
cluster is kept in its first document and removed from all others.

Consecutive short lines are merged into *blocks*, which are bucketed and verified like paragraphs.
A block may include a heading or a sign-off, so matches involving a block are trimmed to the range
from the first shared shingle to the last.

A duplicate passage may also be embedded in a paragraph or span many short ones. To detect these, a
sliding window of the minimum passage length is applied to each text, with a single minimum hash
(the minimizer) as its only band. Adjacent windows usually share a minimizer and are grouped into
one *segment*. Windows are compared for exact matches only when different segments share a bucket.

Paragraphs and segments are both *units*, keyed by the hash of their words. Texts are re-read for
the few units that collide, which avoids storing or shuffling shingles for the whole corpus.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    first,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from gaugeworks.functions.basic import quote_identifier
from gaugeworks.llm.batches import (
    decode_texts,
    flat_map_texts,
    to_list_array,
    concat_ranges,
    unnest,
)
from gaugeworks.llm.components import connected_components
from gaugeworks.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    join_decisions,
    add_document_keys,
    document_sort_key,
    zero_redundant_digests,
)
from gaugeworks.llm.minhash import Banding, link_similar_sets
from gaugeworks.llm.spans import total_span_length, remove_word_spans, merge_spans
from gaugeworks.llm.words import TokenizedTexts, build_case_folding_table
from gaugeworks.operators.joins import lookup_join, with_group_aggregates
from gaugeworks.operators.ordering import union_all
from gaugeworks.workspace import materialize, scratch_name


@dataclass(frozen=True)
class PassageSettings:
    """Thresholds for detecting duplicate passages.

    Attributes:
        least_words: minimum length, in words, of a paragraph, block or shared word sequence.
        shingle_words: number of words per shingle; paragraphs are compared as shingle sets.
        similarity: minimum Jaccard similarity for two paragraphs to count as duplicates.
        recall: probability of detecting a pair at the similarity threshold; used to tune the bands.
    """

    least_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    recall: float = 0.999

    def __post_init__(self):
        if not 1 <= self.shingle_words <= self.least_words:
            raise ValueError("A shingle must have between one and least_words words")

    @property
    def anchor_words(self) -> int:
        """N-gram length for window minimizers, long enough to make chance matches rare."""
        return max(self.shingle_words, self.least_words * 2 // 5)


class _TextUnits(NamedTuple):
    starts: np.ndarray
    ends: np.ndarray
    keys: np.ndarray


def remove_repeated_passages(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    settings: PassageSettings = PassageSettings(),
) -> DataFrame:
    """Remove passages that also appear in a document with a smaller id.

    Each line is treated as a paragraph, and consecutive short lines are compared as a block.
    Matching ignores case and punctuation. All rows are preserved, with these columns added:

    - ``removed_spans``: removed word ranges, as zero-based positions in the original text;
    - ``removed_words``: total number of words removed;
    - ``repeated_words``: number of words shared with any other document, whether removed or not;
    - ``paragraph_classes``: ids of the paragraph clusters shared with other documents.

    Null, empty and short texts are unchanged, as are repeats within a single document. Rows with
    the same id and text count as one document and get the same result. Null ids sort last, and
    different texts with the same id are ordered by hash.
    """
    keyed_docs = zero_redundant_digests(add_document_keys(docs, id_column, text))
    spans = coalesce("removed_spans", array())
    result_columns = {
        text: coalesce(
            remove_word_spans(when(size(spans) > 0, col("text")), spans), "text"
        ),
        "removed_spans": spans,
        "removed_words": total_span_length(spans),
        "repeated_words": coalesce("repeated_words", lit(0)),
        "paragraph_classes": coalesce("paragraph_classes", array()),
    }
    struct_name = scratch_name("results")
    result_struct = struct(
        *(value.alias(field) for field, value in result_columns.items())
    ).alias(struct_name)
    joined = join_decisions(
        keyed_docs, _compute_dedup_decisions(keyed_docs.drop("row"), settings)
    ).select("row.*", result_struct)
    output_columns = {
        field: col(f"{struct_name}.{quote_identifier(field)}")
        for field in result_columns
    }
    return joined.withColumns(output_columns).drop(struct_name)


def _compute_dedup_decisions(texts: DataFrame, settings: PassageSettings) -> DataFrame:
    """Return one row of deduplication results per document that shares a passage with another."""
    units = materialize(_bucket_units(texts, settings))
    paragraphs = units.filter("is_paragraph")
    segments = materialize(_find_shared_segments(units.filter("NOT is_paragraph")))
    first_doc = F.min(document_sort_key()).alias("first")
    unique_paragraphs = paragraphs.groupBy("key").agg(
        first_doc, count("*"), first("buckets")
    )
    unique_paragraphs = materialize(
        unique_paragraphs.toDF("key", "first", "copies", "buckets")
    )
    candidates = materialize(_find_candidate_paragraphs(unique_paragraphs))

    candidate_keys = candidates.select(
        explode(array("pivot", "key")).alias("key")
    ).distinct()
    keys_by_doc = (
        unique_paragraphs.join(candidate_keys, "key", "left_semi")
        .select("key", "first")
        .union(segments.filter("mixed").groupBy("key").agg(first_doc))
        .groupBy(*(col("first")[name].alias(name) for name in DOCUMENT_KEY_COLUMNS))
        .agg(collect_list("key").alias("keys"))
    )
    unit_hashes = _read_units(join_decisions(texts, keys_by_doc, "inner"), settings)
    # Deduplicate, since the input may contain any number of rows for the same document.
    unit_hashes = materialize(unit_hashes.dropDuplicates(["key", "start"]))

    shingle_sets = unit_hashes.filter("is_paragraph").selectExpr(
        "key", "array_distinct(hashes) AS shingles"
    )
    roots = connected_components(
        link_similar_sets(candidates, shingle_sets, settings.similarity)
    )
    clustered = lookup_join(
        paragraphs.filter("NOT is_block"), roots.toDF("key", "root"), ["key"]
    )
    block_matches = _find_block_matches(
        paragraphs.drop("buckets"), roots, unit_hashes, settings
    )
    windows = (
        unit_hashes.filter("NOT is_paragraph")
        .select("*", posexplode("hashes").alias("shift", "cluster"))
        .withColumn("start", col("start") + col("shift"))
        .withColumn("end", col("start") + settings.least_words)
    )
    whole_units = union_all([clustered, segments]).withColumn(
        "cluster", coalesce("root", "key")
    )
    columns = [*DOCUMENT_KEY_COLUMNS, "is_paragraph", "start", "end", "cluster"]
    return _resolve_clusters(
        materialize(union_all([whole_units, windows, block_matches]).select(columns))
    )


def _find_block_matches(
    units: DataFrame,
    roots: DataFrame,
    unit_hashes: DataFrame,
    settings: PassageSettings,
) -> DataFrame:
    """Return units in clusters containing a block, trimmed to their range of shared shingles."""
    members = roots.union(roots.select("root", "root").distinct()).toDF("key", "root")
    blocks = units.filter("is_block").select("key")
    block_clusters = (
        lookup_join(blocks, members, ["key"], "inner").select("root").distinct()
    )
    members = lookup_join(members, block_clusters, ["root"], "left_semi")
    shingles = (
        materialize(
            lookup_join(unit_hashes.select("key", "hashes"), members, ["key"], "inner")
        )
        .select("key", "root", posexplode("hashes").alias("shift", "shingle"))
        .withColumn("shingle", xxhash64("root", "shingle"))
    )
    shared_ranges = (
        with_group_aggregates(shingles, "shingle", low=F.min("key"), high=F.max("key"))
        .filter("low < high")
        .groupBy("key", "root")
        .agg(F.min("shift").alias("first"), F.max("shift").alias("last"))
    )
    return lookup_join(units, shared_ranges, ["key"], "inner").selectExpr(
        *DOCUMENT_KEY_COLUMNS,
        "false AS is_paragraph",
        "start + first AS start",
        f"start + last + {settings.shingle_words} AS end",
        "xxhash64(root) AS cluster",
    )


def _find_shared_segments(segments: DataFrame) -> DataFrame:
    """Return segments in buckets shared across documents; ``mixed`` flags multi-key buckets."""
    doc_hash = xxhash64(*DOCUMENT_KEY_COLUMNS)
    bucketed = with_group_aggregates(
        segments.withColumn("bucket", col("buckets")[0]).drop("buckets"),
        "bucket",
        low_document=F.min(doc_hash),
        high_document=F.max(doc_hash),
        low_key=F.min("key"),
        high_key=F.max("key"),
    )
    return bucketed.filter("low_document < high_document").selectExpr(
        *DOCUMENT_KEY_COLUMNS,
        "is_paragraph",
        "start",
        "end",
        "key",
        "low_key < high_key AS mixed",
    )


def _find_candidate_paragraphs(unique_paragraphs: DataFrame) -> DataFrame:
    """Pair each ``key`` with the ``pivot`` (most frequent paragraph) of each of its buckets."""
    members = unique_paragraphs.select(
        "key", "copies", explode("buckets").alias("bucket")
    )
    ranked = with_group_aggregates(
        members, "bucket", best=F.max(struct("copies", "key"))
    )
    return (
        ranked.selectExpr("best.key AS pivot", "key").filter("pivot != key").distinct()
    )


def _resolve_clusters(occurrences: DataFrame) -> DataFrame:
    """Keep each cluster in its first document and aggregate the spans to remove per document."""
    sort_key = document_sort_key()
    span = struct("start", "end")
    ranked = with_group_aggregates(
        occurrences, "cluster", first=F.min(sort_key), last=F.max(sort_key)
    )
    spans = (
        ranked.filter(col("first") != col("last"))
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(
            collect_list(when(sort_key != col("first"), span)).alias("removed"),
            collect_list(when(sort_key == col("first"), span)).alias("kept"),
            collect_set(when(col("is_paragraph"), col("cluster"))).alias("classes"),
        )
    )
    return spans.select(
        *DOCUMENT_KEY_COLUMNS,
        merge_spans(col("removed")).alias("removed_spans"),
        total_span_length(merge_spans(concat("removed", "kept"))).alias(
            "repeated_words"
        ),
        sort_array("classes").alias("paragraph_classes"),
    )


def _bucket_units(texts: DataFrame, settings: PassageSettings) -> DataFrame:
    """Return all units with their LSH buckets: one per band for a paragraph, one for a segment."""
    banding = Banding.tuned(settings.similarity, settings.recall)

    def make_mapper():
        folding_table = build_case_folding_table()

        def assign_buckets(batch: pa.RecordBatch) -> tuple:
            words = TokenizedTexts(decode_texts(batch["text"]), folding_table)
            paragraphs = _split_paragraphs(words, settings)
            segments, minimizers = _find_minimizer_segments(words, settings)
            band_buckets = banding.buckets(
                *_hash_ngrams(words, paragraphs, settings.shingle_words)
            )
            units, is_paragraph = _concat_units(paragraphs, segments)
            buckets = to_list_array(
                np.append(band_buckets, minimizers),
                np.where(is_paragraph, banding.bands, 1),
            )
            start_lines, end_lines = np.searchsorted(
                words.line_bounds(), [units.starts, units.ends]
            )
            return (
                *_locate_units(words, units),
                is_paragraph,
                buckets,
                is_paragraph & (end_lines - start_lines > 1),
            )

        return assign_buckets

    schema = (
        "start int, end int, key bigint, is_paragraph boolean, buckets array<bigint>"
    )
    return flat_map_texts(
        texts, DOCUMENT_KEY_COLUMNS, f"{schema}, is_block boolean", make_mapper
    )


def _read_units(texts: DataFrame, settings: PassageSettings) -> DataFrame:
    """Extract the units listed in each row's ``keys``: paragraphs once, segments per occurrence.

    ``hashes`` contains shingle hashes for a paragraph and window hashes for a segment.
    """

    def make_mapper():
        folding_table = build_case_folding_table()

        def extract_units(batch: pa.RecordBatch) -> tuple:
            words = TokenizedTexts(decode_texts(batch["text"]), folding_table)
            segments, _ = _find_minimizer_segments(words, settings)
            units, is_paragraph = _concat_units(
                _split_paragraphs(words, settings), segments
            )
            keys, offsets = unnest(batch["keys"])
            # Add the row index to each key so that it only matches units in the same row.
            requested_keys = keys + np.repeat(np.arange(len(batch)), np.diff(offsets))
            available_keys = units.keys + words.owners[units.starts]
            keep_mask = ~is_paragraph
            keep_mask[np.unique(available_keys, return_index=True)[1]] = True
            keep_mask &= np.isin(available_keys, requested_keys)
            units, is_paragraph = (
                _TextUnits(*(field[keep_mask] for field in units)),
                is_paragraph[keep_mask],
            )
            ngram_size = np.where(
                is_paragraph, settings.shingle_words, settings.least_words
            )
            return (
                *_locate_units(words, units),
                is_paragraph,
                to_list_array(*_hash_ngrams(words, units, ngram_size)),
            )

        return extract_units

    schema = (
        "start int, end int, key bigint, is_paragraph boolean, hashes array<bigint>"
    )
    return flat_map_texts(texts, DOCUMENT_KEY_COLUMNS, schema, make_mapper)


def _split_paragraphs(words: TokenizedTexts, settings: PassageSettings) -> _TextUnits:
    """Return paragraph units: long lines first, followed by blocks of short lines."""
    bounds = words.line_bounds()
    is_long = np.diff(bounds) >= settings.least_words
    lines = np.stack([bounds[:-1], bounds[1:]])
    blocks = _merge_short_lines(words, *lines[:, ~is_long], settings.least_words)
    starts, ends = np.hstack([lines[:, is_long], blocks])
    # Invert the hash so that a paragraph and a segment with the same words get different keys.
    return _TextUnits(starts, ends, ~words.hash_ranges(starts, ends))


def _merge_short_lines(
    words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray, min_words: int
) -> np.ndarray:
    """Merge adjacent lines into blocks of at least ``min_words`` words; return starts and ends.

    A remainder too short to form its own block is appended to the preceding block.
    """
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] != ends[:-1]) | (np.diff(words.owners[starts]) > 0)
    run_lengths = np.diff(np.flatnonzero(is_boundary))
    run_starts, run_ends = np.repeat(
        [starts[is_boundary[:-1]], ends[is_boundary[1:]]], run_lengths, axis=1
    ).tolist()
    blocks, start = [], 0
    for end, run_start, run_end in zip(ends.tolist(), run_starts, run_ends):
        start = max(start, run_start)
        if end - start >= min_words and not 0 < run_end - end < min_words:
            blocks.append((start, end))
            start = end
    return np.array(blocks, np.int64).reshape(-1, 2).T


def _find_minimizer_segments(
    words: TokenizedTexts, settings: PassageSettings
) -> tuple[_TextUnits, np.ndarray]:
    """Return segments of consecutive windows sharing a minimizer, and each segment's minimizer."""
    anchor_starts = np.arange(max(len(words.hashes) - settings.anchor_words + 1, 0))
    minimizers = words.hash_ranges(anchor_starts, anchor_starts + settings.anchor_words)
    covered = 1
    anchors_per_window = settings.least_words - settings.anchor_words + 1
    while step := min(covered, anchors_per_window - covered):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step
    window_starts = words.ngram_starts(settings.least_words)
    minimizers = minimizers[window_starts]
    row_indices = words.owners[window_starts]
    is_boundary = np.ones(len(window_starts) + 1, bool)
    is_boundary[1:-1] = (minimizers[1:] != minimizers[:-1]) | (
        row_indices[1:] != row_indices[:-1]
    )
    starts = window_starts[is_boundary[:-1]]
    ends = window_starts[is_boundary[1:]] + settings.least_words
    return (
        _TextUnits(starts, ends, words.hash_ranges(starts, ends)),
        minimizers[is_boundary[:-1]],
    )


def _concat_units(
    paragraphs: _TextUnits, segments: _TextUnits
) -> tuple[_TextUnits, np.ndarray]:
    units = _TextUnits(*map(np.append, paragraphs, segments))
    return units, np.arange(len(units.keys)) < len(paragraphs.keys)


def _hash_ngrams(
    words: TokenizedTexts, units: _TextUnits, ngram_size: int | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word n-gram hashes of all units and the number of n-grams per unit."""
    counts = units.ends - units.starts - ngram_size + 1
    starts = concat_ranges(units.starts, counts)
    ends = concat_ranges(units.starts + ngram_size, counts)
    return words.hash_ranges(starts, ends), counts


def _locate_units(words: TokenizedTexts, units: _TextUnits) -> tuple[np.ndarray, ...]:
    """Return each unit's row index, start and end word offsets within that row, and key."""
    row_indices = words.owners[units.starts]
    return (
        row_indices,
        units.starts - words.bounds[row_indices],
        units.ends - words.bounds[row_indices],
        units.keys,
    )
