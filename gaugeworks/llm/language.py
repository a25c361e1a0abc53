"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters are interleaved, with
one bit per language in each slot, so one lookup returns all languages that contain an n-gram. A
text's hits are counted per language and corrected for false positives, and the highest-scoring
language is predicted.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    explode,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from gaugeworks.functions.basic import column
from gaugeworks.llm.batches import (
    decode_texts,
    flat_map_texts,
    map_texts,
    with_struct_fields,
)
from gaugeworks.llm.bloom import collect_bitset
from gaugeworks.llm.words import code_points, build_case_folding_table
from gaugeworks.operators.joins import create_lookup_df, lookup_join
from gaugeworks.workspace import checkpoint, collect_small

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_SLOT_BITS = 20
_SLOTS = 2**_SLOT_BITS
# An n-gram's three slot indices are the top three 20-bit fields of its hash.
_SLOT_SHIFTS = (44, 24, 4)
_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_SAMPLING_BUCKETS = 2**40
_CHARS_AT_ONCE = 2**18


@dataclass(frozen=True)
class LanguageModel:
    """Bloom filters for up to ``MAX_LANGUAGES`` languages, using 1 MiB per eight languages.

    Attributes:
        languages: language labels, most common first. Ties are broken in this order.
        orders: the n-gram lengths.
        slices: bit ``i % 8`` of ``slices[i // 8, slot]`` belongs to language ``i``.
    """

    languages: tuple[str, ...]
    orders: tuple[int, ...]
    slices: np.ndarray

    def false_positive_rates(self) -> np.ndarray:
        """Return the expected false positive rate of each language's Bloom filter."""
        language_ids = range(len(self.languages))
        fill_ratios = [
            np.count_nonzero(self.slices[i // 8] & 1 << i % 8) / _SLOTS
            for i in language_ids
        ]
        return np.array(fill_ratios) ** len(_SLOT_SHIFTS)


def fit_language_model(
    docs: DataFrame,
    text: str = "text",
    label: str = "lang",
    *,
    texts_per_language: int = 4000,
    orders: tuple[int, ...] = (2, 3, 4),
    profile_size: int = 200_000,
    min_relative_frequency: float = 0.25,
) -> LanguageModel:
    """Fit per-language Bloom filters on the rows with a non-null text and label.

    Duplicate texts count once. If no rows qualify, the model has no languages.

    Args:
        texts_per_language: approximate sample size limit. Languages with more distinct texts are
            downsampled by text hash. Sampled texts are not truncated.
        profile_size: maximum number of n-grams per filter, enforced by requiring each n-gram to
            have a frequency of at least ``1 / profile_size`` in the language.
        min_relative_frequency: minimum ratio of an n-gram's frequency in the language to its
            highest frequency in any language. This excludes quotations and foreign boilerplate.
    """
    labelled = docs.select(*(column(name).cast("string") for name in (label, text)))
    labelled = labelled.toDF("label", "text").dropna()
    text_counts = labelled.groupBy("label").agg(approx_count_distinct("text"))
    text_counts = sorted(
        collect_small(text_counts, "languages", MAX_LANGUAGES),
        key=lambda r: (-r[1], r[0]),
    )
    quotas = [
        (
            name,
            language_id,
            int(_SAMPLING_BUCKETS * min(1, texts_per_language / text_count)),
        )
        for language_id, (name, text_count) in enumerate(text_counts)
    ]
    quotas = create_lookup_df(
        docs.sparkSession, quotas, "label string, language int, quota bigint"
    )
    is_sampled = pmod(xxhash64("text"), lit(_SAMPLING_BUCKETS)) < col("quota")
    sample = (
        labelled.join(quotas, "label")
        .filter(is_sampled)
        .select("language", "text")
        .distinct()
    )

    counts = checkpoint(_count_ngrams(sample, orders))
    totals = counts.groupBy("language").agg(F.sum("count").alias("total"))
    frequency = col("count") / col("total")
    profile_ngrams = (
        lookup_join(counts, totals, ["language"])
        .filter(frequency * profile_size >= 1)
        .withColumn("highest", F.max(frequency).over(Window.partitionBy("ngram")))
        .filter(frequency >= min_relative_frequency * col("highest"))
    )
    languages = tuple(name for name, _ in text_counts)
    return LanguageModel(
        languages, tuple(orders), _build_bloom_filters(profile_ngrams, len(languages))
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its ``score``.

    The score is the n-gram hit rate over the full text, corrected for false positives. Texts that
    are null or have no letters get ``und`` and 0, as do all texts if the model has no languages.
    Ties go to the language that was more common in training.
    """
    broadcast_slices = docs.sparkSession.sparkContext.broadcast(model.slices)
    languages = model.languages
    orders = model.orders
    fp_rates = model.false_positive_rates()

    def make_predictor():
        folding_table = build_case_folding_table(digits=False)

        def predict_batch(texts: list[str]) -> list[tuple[str, float]]:
            if not languages:
                return [(UNDETERMINED, 0.0)] * len(texts)
            hits, totals = _count_hits(
                texts, folding_table, orders, broadcast_slices.value
            )
            hit_rates = hits[:, : len(languages)] / np.maximum(totals, 1)[:, None]
            scores = np.clip(
                (hit_rates - fp_rates) / np.maximum(1 - fp_rates, 1e-9), 0, 1
            )
            return [
                (
                    (languages[best], score)
                    if any(map(str.isalpha, content))
                    else (UNDETERMINED, 0.0)
                )
                for content, best, score in zip(
                    texts, scores.argmax(1), scores.max(1).tolist()
                )
            ]

        return predict_batch

    return with_struct_fields(
        docs, map_texts(text, "lang_pred string, score double", make_predictor)
    )


def keep_known_languages(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    *,
    min_score: float = 0.25,
) -> DataFrame:
    """Keep rows whose text scores at least ``min_score`` for one of the model's languages.

    Retained rows are unchanged. Texts that are null or have no letters are always dropped. If the
    model has no languages, all other rows are kept.
    """
    if not model.languages:
        return docs.filter(column(text).cast("string").rlike(r"\p{L}"))
    packed = docs.select(struct("*").alias("row"), column(text).alias("text"))
    is_known = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    return identify_language(packed, model).filter(is_known).select("row.*")


def _hash_ngrams(
    texts: list[str], folding_table: np.ndarray, orders: tuple[int, ...]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield n-gram hashes and per-text n-gram counts in chunks of bounded size.

    N-grams never span words, but those of three or more characters may include word boundaries.
    """
    codepoints, starts = code_points(texts)
    max_order = max(orders)
    for chunk_start in range(0, len(codepoints), _CHARS_AT_ONCE):
        size = min(_CHARS_AT_ONCE, len(codepoints) - chunk_start)
        letters = np.pad(
            folding_table.take(
                codepoints[chunk_start : chunk_start + size + max_order]
            ),
            (0, max_order),
        )
        is_letter, hashes = letters != 0, np.full(size, _MULTIPLIER)
        for n in range(1, max_order + 1):
            hashes ^= hashes >> 32
            hashes ^= letters[n - 1 : n - 1 + size]
            hashes *= _MULTIPLIER
            if n in orders:
                letter_offsets = range(n) if n < 3 else range(1, n - 1)
                positions = np.flatnonzero(
                    np.all([is_letter[i : i + size] for i in letter_offsets], axis=0)
                )
                counts = np.diff(
                    np.searchsorted(positions, starts - chunk_start - letter_offsets[0])
                )
                yield hashes.take(positions).view(np.int64), counts


def _count_ngrams(sample: DataFrame, orders: tuple[int, ...]) -> DataFrame:
    def make_counter():
        folding_table = build_case_folding_table(digits=False)

        def count_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
            texts = decode_texts(batch["text"])
            languages = batch["language"].to_numpy()
            partial_counts = []
            for language in np.unique(languages):
                rows = np.flatnonzero(languages == language)
                for hashes, _ in _hash_ngrams(
                    [texts[row] for row in rows], folding_table, orders
                ):
                    ngrams, counts = np.unique(hashes, return_counts=True)
                    partial_counts.append(
                        (np.full(len(ngrams), rows[0]), ngrams, counts)
                    )
            return [np.concatenate(values) for values in zip(*partial_counts)]

        return count_batch

    sorted_sample = sample.sortWithinPartitions("language")
    counts = flat_map_texts(
        sorted_sample, ["language"], "ngram bigint, count bigint", make_counter
    )
    return counts.groupBy("language", "ngram").agg(F.sum("count").alias("count"))


def _build_bloom_filters(profile_ngrams: DataFrame, num_languages: int) -> np.ndarray:
    slots = array(
        *(shiftright("ngram", shift).bitwiseAND(_SLOTS - 1) for shift in _SLOT_SHIFTS)
    )
    language_slots = profile_ngrams.select("language", explode(slots).alias("slot"))
    bit_indices = language_slots.selectExpr(
        f"(language div 8 * {_SLOTS} + slot) * 8 + language % 8"
    )
    return (
        collect_bitset(bit_indices, -(-num_languages // 8) * _SLOTS * 8)
        .view(np.uint8)
        .reshape(-1, _SLOTS)
    )


def _count_hits(
    texts: list[str],
    folding_table: np.ndarray,
    orders: tuple[int, ...],
    slices: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's Bloom filter hit count per language and its total n-gram count."""
    mask_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    hits = np.zeros((len(texts), len(slices), 8))
    totals = np.zeros(len(texts))
    for hashes, counts in _hash_ngrams(texts, folding_table, orders):
        totals += counts
        row_offsets = np.repeat(np.arange(len(texts)) * 256, counts)
        slot_masks = [
            slices.take(hashes >> shift & _SLOTS - 1, axis=1) for shift in _SLOT_SHIFTS
        ]
        for slice_index, masks in enumerate(np.bitwise_and.reduce(slot_masks)):
            mask_counts = np.bincount(row_offsets + masks, minlength=256 * len(texts))
            hits[:, slice_index] += mask_counts.reshape(-1, 256) @ mask_bits
    return hits.reshape(len(texts), -1), totals
