"""Detect exact and edited copies of benchmark items in training documents.

The items' word n-grams serve as *seeds*. A corpus scan extracts the passages around seed hits.
Passages are joined to items on seed, and each pair is scored with Smith-Waterman alignment, so
substitutions, insertions and deletions only lower the score. Common seeds are treated like rare
ones, because an item that leaked in many variants has only common seeds. A cheap upper bound on the
score avoids aligning coincidental hits.

Seed rarity matters only for items short enough to be common phrases. It is based on a seed's number
of distinct contexts rather than its number of occurrences, and requires a separate scan.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_distinct,
    arrays_zip,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    when,
)

from gaugeworks.llm.batches import (
    decode_texts,
    flat_map_texts,
    to_list_array,
    concat_ranges,
    unnest,
)
from gaugeworks.llm.bloom import broadcast_filter, probe_filter
from gaugeworks.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    join_decisions,
    add_document_keys,
)
from gaugeworks.llm.words import TokenizedTexts, build_case_folding_table
from gaugeworks.operators.joins import lookup_join
from gaugeworks.workspace import checkpoint, checkpoint_with_metrics, materialize

MATCH, MISMATCH, GAP = 2, -1, -1


@dataclass(frozen=True)
class ContaminationSettings:
    """Thresholds for selecting candidates and accepting alignments as matches.

    Attributes:
        seed_words: consecutive words a match must share with the item. Shorter items never match.
        rare_in_items: a seed found in more items than this is shared text. If an item's shared text
            is a *template*, a match must also include some item-specific words.
        rare_contexts: maximum number of distinct contexts for a seed to be rare.
        rare_contexts_per_document: the same limit per corpus document. The higher limit applies.
        common_seeds: an item too short for this many seeds is treated as a common phrase and never
            matches unless one of its seeds is rare.
        least_score: minimum alignment score, as a fraction of a perfect score.
        least_words: a match must also score at least this many matching words, or the whole item.
        enough_words: a score of this many matching words is sufficient regardless of item length.
        template_share: shared text is a template if it has fewer than ``enough_words`` words and
            covers less than this fraction of the item. Otherwise it can match on its own.
    """

    seed_words: int = 4
    rare_in_items: int = 10
    rare_contexts: int = 100
    rare_contexts_per_document: float = 1e-6
    common_seeds: int = 3
    least_score: float = 0.5
    least_words: int = 8
    enough_words: int = 40
    template_share: float = 0.75


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    settings: ContaminationSettings = ContaminationSettings(),
) -> DataFrame:
    """Return one row per document and matching ``benchmark`` item (``item_id``, ``text``).

    The output has ``doc_id``, ``item_id``, ``score`` (1 for a full copy) and the best alignment's
    ``start_word`` and ``end_word`` (zero-based, end-exclusive). Ties go to the earliest alignment.
    Matching ignores case and punctuation. Null and empty texts on either side never match.
    Duplicate rows count once, IDs may be null, and other columns are ignored.
    """
    return _find_benchmark_matches(
        add_document_keys(docs, id_column, text), benchmark, settings
    ).drop("digest")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    settings: ContaminationSettings = ContaminationSettings(),
) -> DataFrame:
    """Drop rows whose text matches a benchmark item. Keep the rest as is, including duplicates."""
    keyed_docs = add_document_keys(docs, id_column, text)
    contaminated = (
        _find_benchmark_matches(keyed_docs, benchmark, settings)
        .select(*DOCUMENT_KEY_COLUMNS)
        .distinct()
    )
    return join_decisions(keyed_docs, contaminated, "left_anti").select("row.*")


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its start and end positions in the passage.

    Only one row of the scoring matrix is stored. Each cell packs the score into its high 32 bits
    and the start position into its low 32 bits, so taking the max tracks both without a traceback.
    """
    score_scale = 2**32
    initial_row = np.arange(len(passage) + 1)
    gap_penalties = initial_row * GAP * score_scale
    row = initial_row.copy()
    best = (0, 0, 0)
    for word in item:
        diagonal = row[:-1] + np.where(
            passage == word, MATCH * score_scale, MISMATCH * score_scale
        )
        row[1:] = np.maximum(
            np.maximum(diagonal, row[1:] + GAP * score_scale), initial_row[1:]
        )
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        end = int((row >> 32).argmax())
        score, start = divmod(int(row[end]), score_scale)
        if (score, -end) > (best[0], -best[2]):
            best = score, start, end
    return best


def alignment_upper_bound(item: np.ndarray, passage: np.ndarray) -> int:
    """Upper-bound the :func:`smith_waterman` score by treating any word in the item as a match."""
    word_scores = np.where(np.isin(passage, item), MATCH, max(MISMATCH, GAP))
    prefix_sums = np.append(0, np.cumsum(word_scores))
    return int((prefix_sums - np.minimum.accumulate(prefix_sums)).max())


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, settings: ContaminationSettings
) -> DataFrame:
    items_with_ids, metrics = checkpoint_with_metrics(
        _prepare_benchmark_items(benchmark, settings.seed_words),
        longest=F.max(size("item_words")),
        seeds=F.sum(size("seeds")),
        phrases=count_if(_is_phrase(settings)),
    )
    items = checkpoint(items_with_ids.drop("item_id").dropDuplicates(["item"]))
    texts = docs.drop("row")
    max_seeds = metrics["seeds"] or 0
    margin = metrics["longest"] or 0
    items = checkpoint(_with_templates(items, settings))
    seeds = _explode_item_seeds(items)
    if metrics["phrases"]:
        common_seeds = _find_common_seeds(texts, items, max_seeds, settings)
        seeds = checkpoint(seeds.join(common_seeds, ["item", "seed"], "left_anti"))
    seed_filter = broadcast_filter(seeds.select("seed"), max_seeds)
    doc_passages = materialize(
        _extract_passages(texts, seed_filter, margin, settings.seed_words)
    )
    passages = materialize(
        doc_passages.drop(*DOCUMENT_KEY_COLUMNS, "offset").dropDuplicates(["passage"])
    )

    pairs = _find_candidate_pairs(passages, seeds)
    pairs = pairs.join(passages.select("passage", "words"), "passage")
    pairs = lookup_join(
        pairs, items.select("item", "item_words", "template"), ["item"], "inner"
    )
    matches = lookup_join(
        doc_passages.select(*DOCUMENT_KEY_COLUMNS, "passage", "offset"),
        _align_pairs(pairs, settings),
        ["passage"],
        "inner",
    )
    matches = lookup_join(
        matches, items_with_ids.select("item", "item_id").distinct(), ["item"], "inner"
    )
    sort_key = (
        "struct(-score AS loss, offset + start AS start_word, offset + end AS end_word)"
    )
    best_matches = matches.groupBy(*DOCUMENT_KEY_COLUMNS, "item_id").agg(
        expr(f"min({sort_key}) AS best")
    )
    return best_matches.selectExpr(
        *DOCUMENT_KEY_COLUMNS,
        "item_id",
        "-best.loss AS score",
        "best.start_word",
        "best.end_word",
    )


def _prepare_benchmark_items(benchmark: DataFrame, seed_words: int) -> DataFrame:
    """Return the content hash, word hashes and ordered seeds of each item with at least one seed."""

    def make_tokenizer():
        folding_table = build_case_folding_table()

        def tokenize_batch(batch: pa.RecordBatch) -> tuple:
            words = TokenizedTexts(decode_texts(batch["text"]), folding_table)
            rows = np.flatnonzero(np.diff(words.bounds) >= seed_words)
            starts = words.bounds[rows]
            word_counts = np.diff(words.bounds)[rows]
            positions = words.ngram_starts(seed_words)
            return (
                rows,
                words.hash_ranges(starts, starts + word_counts),
                to_list_array(
                    words.hashes[concat_ranges(starts, word_counts)], word_counts
                ),
                to_list_array(
                    words.hash_ranges(positions, positions + seed_words),
                    word_counts - seed_words + 1,
                ),
            )

        return tokenize_batch

    texts = benchmark.select("item_id", col("text").cast("string"))
    schema = "item bigint, item_words array<bigint>, seeds array<bigint>"
    return flat_map_texts(texts, ["item_id"], schema, make_tokenizer)


def _with_templates(items: DataFrame, settings: ContaminationSettings) -> DataFrame:
    """Add ``template_seeds`` and ``template``, which are null for an item without a template.

    In ``template``, item-specific word hashes are bitwise inverted so only shared words can match.
    """
    items_by_seed = items.select(
        explode(array_distinct("seeds")).alias("seed")
    ).groupBy("seed")
    shared_seeds = (
        items_by_seed.count()
        .filter(col("count") > settings.rare_in_items)
        .select("seed")
    )
    seed_positions = items.selectExpr(
        "item", "size(item_words) AS length", "posexplode(seeds) AS (place, seed)"
    )
    covered_positions = sequence("place", col("place") + settings.seed_words - 1)
    template_word_limit = least(
        col("length") * settings.template_share, lit(settings.enough_words)
    )
    templates = (
        lookup_join(seed_positions, shared_seeds, ["seed"], "left_semi")
        .groupBy("item", "length")
        .agg(
            collect_set("seed"),
            array_distinct(flatten(collect_list(covered_positions))),
        )
        .toDF("item", "length", "template_seeds", "places")
        .filter(size("places") < template_word_limit)
    )
    mask_expr = (
        "transform(item_words, (word, i) -> if(array_contains(places, i), word, ~word))"
    )
    template = when(col("places").isNotNull(), expr(mask_expr)).alias("template")
    return items.join(templates, "item", "left").select(
        *items.columns, "template_seeds", template
    )


def _explode_item_seeds(items: DataFrame) -> DataFrame:
    """Return one row per ``item`` and ``seed``; ``own`` flags seeds outside the item's template."""
    seeds = items.selectExpr(
        "item", "template_seeds", "explode(array_distinct(seeds)) AS seed"
    )
    return seeds.selectExpr(
        "item", "seed", "array_contains(template_seeds, seed) IS NOT TRUE AS own"
    )


def _is_phrase(settings: ContaminationSettings) -> Column:
    return size("item_words") - settings.seed_words + 1 < settings.common_seeds


def _find_common_seeds(
    texts: DataFrame, items: DataFrame, max_seeds: int, settings: ContaminationSettings
) -> DataFrame:
    """Return the ``(item, seed)`` pairs where the item is a short phrase and the seed is common."""
    seeds = items.filter(_is_phrase(settings)).select(
        "item", explode("seeds").alias("seed")
    )
    rarity = _flag_rare_seeds(
        texts, broadcast_filter(seeds.select("seed"), max_seeds), settings
    )
    return seeds.join(rarity.filter("NOT rare"), "seed", "left_semi")


def _flag_rare_seeds(
    texts: DataFrame, seed_filter: Broadcast, settings: ContaminationSettings
) -> DataFrame:
    """Return each ``seed`` found in the corpus with a ``rare`` flag based on its context count."""
    n = settings.seed_words

    def make_context_hasher():
        folding_table = build_case_folding_table()

        def hash_contexts(batch: pa.RecordBatch) -> tuple:
            words = TokenizedTexts(decode_texts(batch["text"]), folding_table)
            positions, seed_hashes = _find_candidate_seeds(words, n, seed_filter)
            rows = words.owners[positions]
            starts = np.maximum(positions - n, words.bounds[rows])
            ends = np.minimum(positions + 2 * n, words.bounds[rows + 1])
            return rows, seed_hashes, words.hash_ranges(starts, ends)

        return hash_contexts

    max_contexts = max(
        settings.rare_contexts, settings.rare_contexts_per_document * texts.count()
    )
    occurrences = flat_map_texts(
        texts.select("text"), [], "seed bigint, context bigint", make_context_hasher
    )
    return occurrences.groupBy("seed").agg(
        (approx_count_distinct("context", 0.1) <= max_contexts).alias("rare")
    )


def _find_candidate_seeds(
    words: TokenizedTexts, n: int, seed_filter: Broadcast
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of the n-grams that pass the Bloom filter."""
    positions = words.ngram_starts(n)
    hashes = words.hash_ranges(positions, positions + n)
    candidates = probe_filter(seed_filter, hashes)
    return positions[candidates], hashes[candidates]


def _extract_passages(
    texts: DataFrame, seed_filter: Broadcast, margin: int, n: int
) -> DataFrame:
    """Extract ``margin`` words on each side of every ``n``-word seed hit, merging nearby hits."""

    def make_extractor():
        folding_table = build_case_folding_table()

        def extract_batch(batch: pa.RecordBatch) -> tuple:
            words = TokenizedTexts(decode_texts(batch["text"]), folding_table)
            positions, seed_hashes = _find_candidate_seeds(words, n, seed_filter)
            hit_rows = words.owners[positions]
            is_boundary = np.ones(len(positions) + 1, bool)
            is_boundary[1:-1] = (np.diff(hit_rows) > 0) | (
                np.diff(positions) > 2 * margin
            )
            rows = hit_rows[is_boundary[:-1]]
            hit_counts = np.diff(np.flatnonzero(is_boundary))
            starts = np.maximum(
                positions[is_boundary[:-1]] - margin, words.bounds[rows]
            )
            ends = np.minimum(
                positions[is_boundary[1:]] + n + margin, words.bounds[rows + 1]
            )
            return (
                rows,
                starts - words.bounds[rows],
                words.hash_ranges(starts, ends),
                to_list_array(
                    words.hashes[concat_ranges(starts, ends - starts)], ends - starts
                ),
                to_list_array(seed_hashes, hit_counts),
                to_list_array(
                    (positions - np.repeat(starts, hit_counts)).astype(np.int32),
                    hit_counts,
                ),
            )

        return extract_batch

    schema = "offset bigint, passage bigint, words array<bigint>, seeds array<bigint>"
    return flat_map_texts(
        texts, DOCUMENT_KEY_COLUMNS, f"{schema}, places array<int>", make_extractor
    )


def _find_candidate_pairs(passages: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the passage-item pairs that share a seed.

    Each pair has its first and last hit positions, and ``own`` is true if any hit is item-specific.
    """
    hits = passages.select("passage", inline(arrays_zip("seeds", "places")))
    return (
        lookup_join(hits.toDF("passage", "seed", "place"), seeds, ["seed"], "inner")
        .groupBy("passage", "item")
        .agg(F.min("place"), F.max("place"), bool_or("own"))
        .toDF("passage", "item", "first", "last", "own")
    )


def _align_pairs(pairs: DataFrame, settings: ContaminationSettings) -> DataFrame:
    """Align candidate pairs and keep those that meet the score threshold.

    Only the part of the passage within one item length of its seed hits is aligned.
    """
    length = size("item_words")
    start = greatest(col("first") - length, lit(0))
    passage_slice = F.slice(
        "words", start + 1, col("last") + settings.seed_words + length - start
    )
    min_word_score = greatest(
        least(length * settings.least_score, lit(settings.enough_words)),
        least(length, lit(settings.least_words)),
    )
    template = coalesce(when(~col("own"), col("template")), array())
    aligned = pairs.select(
        "passage",
        "item",
        length.alias("length"),
        start.alias("skipped"),
        min_word_score.alias("needed"),
        _compute_alignment(
            col("item_words"), template, passage_slice, min_word_score * MATCH
        ).alias("best"),
    )
    length = col("length")
    word_score = col("best")[0] / MATCH
    return aligned.filter(word_score >= col("needed")).select(
        "passage",
        "item",
        (word_score / length).alias("score"),
        expr("skipped + best[1] AS start"),
        expr("skipped + best[2] AS end"),
    )


def _compute_alignment(
    item: Column, template: Column, passage: Column, min_score: Column
) -> Column:
    """Return the best alignment, or zeros if it cannot reach ``min_score`` or beat the template."""

    def align_pair(
        item: np.ndarray, template: np.ndarray, passage: np.ndarray, threshold: float
    ) -> tuple:
        if alignment_upper_bound(item, passage) < threshold:
            return 0, 0, 0
        alignment = smith_waterman(item, passage)
        return (
            alignment
            if alignment[0] > smith_waterman(template, passage)[0]
            else (0, 0, 0)
        )

    @arrow_udf("array<bigint>")
    def align(
        items: pa.Array, templates: pa.Array, passages: pa.Array, thresholds: pa.Array
    ) -> pa.Array:
        flattened = map(unnest, (items, templates, passages))
        sequences = [np.split(words, offsets[1:-1]) for words, offsets in flattened]
        return pa.array(
            list(map(align_pair, *sequences, thresholds.to_pylist())),
            pa.list_(pa.int64()),
        )

    # Mark the UDF nondeterministic so the optimizer does not duplicate it in the downstream filter.
    return align.asNondeterministic()(item, template, passage, min_score)
