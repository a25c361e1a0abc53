"""Detect near-duplicate documents using SimHash with pigeonhole blocking.

If two fingerprints are within Hamming distance d and their bits are split into d + 1 blocks, at
least one block matches exactly, so only fingerprints that share a block are compared. Oversized
buckets are split recursively on their remaining bits in the same way, which keeps buckets small
without missing any pairs. Identical fingerprints are deduplicated before comparison.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    ifnull,
    lit,
    size,
    xxhash64,
)

from gaugeworks.functions.basic import ColumnOrName
from gaugeworks.llm.batches import map_texts, unnest
from gaugeworks.llm.components import Pairs, connected_components, link_groups
from gaugeworks.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    join_decisions,
    add_document_keys,
    document_sort_key,
)
from gaugeworks.operators.joins import (
    create_lookup_df,
    lookup_join,
    estimate_hash_table_bytes,
)
from gaugeworks.operators.ordering import deduplicate_keep_first, union_all
from gaugeworks.workspace import checkpoint, checkpoint_with_metrics, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
BUCKET_SIZE = 512
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 2**15


def simhash(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash fingerprint of the full text as a signed 64-bit integer.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set
    in the XXH64 hash of more than half the shingles, counting duplicates. Text shorter than a
    shingle is treated as a single shingle. Null text or text with no words yields zero.
    """

    def compute_fingerprints(texts: list[str]) -> list[int]:
        return [_compute_fingerprint(doc_text, shingle_words) for doc_text in texts]

    return map_texts(text, "bigint", lambda: compute_fingerprints)


def group_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``group_size`` for each input row.

    Groups are the connected components formed by linking fingerprints within Hamming distance
    ``max_distance``. ``component_id`` is the group's smallest id (null only if all ids are null),
    and ``group_size`` is its row count. Null and empty texts all have fingerprint zero, so they
    are grouped together.
    """
    grouped = _assign_groups(
        add_document_keys(docs, id_column, text), shingle_words, max_distance
    )
    return grouped.select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id"), "group_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row from each group found by :func:`group_near_duplicates`.

    The row with the smallest id is kept, with nulls sorted last. Ties are broken by row contents,
    so the result does not depend on input order.
    """
    keyed_docs = add_document_keys(docs, id_column, text)
    is_canonical = col("stays")
    duplicate_keys = (
        _assign_groups(keyed_docs, shingle_words, max_distance)
        .filter(col("group_size") > 1)
        .groupBy(
            *DOCUMENT_KEY_COLUMNS, (document_sort_key() == col("first")).alias("stays")
        )
        .count()
        .filter(~is_canonical | (col("count") > 1))
    )
    duplicate_keys, metrics = checkpoint_with_metrics(
        duplicate_keys, repeated=count_if(is_canonical)
    )
    deduplicated = join_decisions(
        keyed_docs, duplicate_keys.select(*DOCUMENT_KEY_COLUMNS), "left_anti"
    )
    if metrics["repeated"]:
        tied_rows = join_decisions(
            keyed_docs,
            duplicate_keys.filter(is_canonical).select(*DOCUMENT_KEY_COLUMNS),
            "left_semi",
        )
        deduplicated = deduplicated.union(
            deduplicate_keep_first(
                tied_rows, DOCUMENT_KEY_COLUMNS, xxhash64(col("row").cast("string"))
            )
        )
    return deduplicated.select("row.*")


def link_close_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return edges ``(a, b)`` connecting all fingerprints at most ``max_distance`` bits apart."""
    spark = fingerprints.sparkSession
    bucket_keys = ["mask", "bits"]
    # A bucket with at most max_distance unmasked bits cannot be split, and does not need to be.
    bucket_size = max(bucket_size, 2**max_distance)
    pending = fingerprints.select("fingerprint", lit(0).cast("long").alias("shared"))
    masks, levels = [0], []
    while masks:
        mask_pairs = [
            (mask, child_mask)
            for mask in masks
            for child_mask in _extend_mask(mask, max_distance + 1)
        ]
        members = (
            checkpoint(pending.distinct())
            .join(
                create_lookup_df(spark, mask_pairs, "shared bigint, mask bigint"),
                "shared",
            )
            .selectExpr("fingerprint", "mask", "fingerprint & mask AS bits")
        )
        oversized = (
            members.groupBy(*bucket_keys)
            .count()
            .filter(col("count") > bucket_size)
            .select(*bucket_keys)
        )
        oversized, metrics = checkpoint_with_metrics(
            oversized,
            masks=collect_set("mask"),
            size=estimate_hash_table_bytes(oversized),
        )
        if masks := list(metrics["masks"]):
            join_oversized = partial(
                lookup_join,
                members,
                oversized,
                bucket_keys,
                lookup_bytes=metrics["size"],
            )
            pending = join_oversized("left_semi").selectExpr(
                "fingerprint", "mask AS shared"
            )
            members = join_oversized("left_anti")
        levels.append(members)
    buckets = (
        union_all(levels)
        .groupBy(*bucket_keys)
        .agg(collect_list("fingerprint").alias("members"))
    )
    return link_groups(
        buckets.filter(size("members") > 1), partial(_find_close_pairs, max_distance)
    )


def _assign_groups(
    keyed_docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's fingerprint along with its group's size and ``first`` document."""
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    df = materialize(keyed_docs.select(*DOCUMENT_KEY_COLUMNS, fingerprint))
    roots = connected_components(link_close_fingerprints(df, max_distance))
    df = lookup_join(df, roots.toDF("fingerprint", "root"), ["fingerprint"])
    df = df.withColumn("root", coalesce("root", "fingerprint"))
    groups = df.groupBy("root").agg(
        F.min(document_sort_key()).alias("first"), count("*").alias("group_size")
    )
    return lookup_join(df, groups.filter(col("group_size") > 1), ["root"]).withColumns(
        {
            "first": coalesce("first", document_sort_key()),
            "group_size": ifnull("group_size", lit(1)),
        }
    )


def _compute_fingerprint(text: str, shingle_words: int) -> int:
    words = text.encode().lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def _extend_mask(mask: int, num_blocks: int) -> list[int]:
    """Split the unmasked bits into blocks and return ``mask | block`` for each, as signed ints."""
    unmasked_bits = [
        bit
        for bit in (*(1 << position for position in range(63)), -(1 << 63))
        if not mask & bit
    ]
    return [mask | sum(unmasked_bits[i::num_blocks]) for i in range(num_blocks)]


def _find_close_pairs(max_distance: int, buckets: pa.ListArray) -> Iterator[Pairs]:
    """Yield each bucket's pairs within ``max_distance`` bits, comparing at increasing offsets."""
    members, offsets = unnest(buckets)
    bucket_ends = np.repeat(offsets[1:], np.diff(offsets))
    indices, step = np.arange(len(members)), 1
    while len(indices := indices[indices + step < bucket_ends[indices]]):
        left = members[indices]
        right = members[indices + step]
        is_close = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        yield left[is_close], right[is_close]
        step += 1
