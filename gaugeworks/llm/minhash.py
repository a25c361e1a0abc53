"""MinHash LSH banding and exact Jaccard verification of candidate sets."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from gaugeworks.llm.batches import unnest
from gaugeworks.llm.components import Pairs, link_groups
from gaugeworks.llm.words import mix64
from gaugeworks.operators.joins import lookup_join
from gaugeworks.workspace import materialize

BLOCK_SHINGLES = 50_000

_MAX_CELLS_PER_BATCH = 2**22
# Minimum weight of a set when sizing blocks. This also bounds the number of sets per block.
_MIN_SET_WEIGHT = 50


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters. Sets collide if all ``rows`` MinHash values match in any band."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, threshold: float, recall: float, max_hashes: int = 64) -> "Banding":
        """Return the most selective banding that achieves ``recall`` at the Jaccard threshold."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if (banding := cls(bands, rows)).collision_chance(threshold) >= recall:
                    return banding
        raise ValueError(
            f"{max_hashes} hashes cannot give a recall of {recall} at {threshold}"
        )

    def collision_chance(self, jaccard: float) -> float:
        return 1 - (1 - jaccard**self.rows) ** self.bands

    def buckets(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return one bucket id per set and band, given concatenated non-empty sets of hashes."""
        buckets = np.zeros((self.bands, len(sizes)), np.uint64)
        if len(sizes):
            hashes = shingles.astype(np.uint32)
            offsets = np.cumsum(sizes) - sizes
            seeds = mix64(np.arange(1, self.bands * self.rows + 1, dtype=np.uint64))
            for row_seeds in seeds.reshape(self.rows, self.bands):
                multipliers = row_seeds.astype(np.uint32) | 1
                minima = np.array(
                    [np.minimum.reduceat(hashes * m, offsets) for m in multipliers]
                )
                buckets = mix64(buckets + row_seeds[:, None] + minima)
        return buckets.T.view(np.int64)


def link_similar_sets(
    candidates: DataFrame,
    sets: DataFrame,
    threshold: float,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return edges ``(a, b)`` connecting each group's sets with Jaccard index >= ``threshold``.

    Each set is first compared with its group's pivot, which resolves large clusters of
    near-duplicates in linear time. Sets that do not match the pivot are then compared with the rest
    of the group, using pairs of bounded-size blocks that can be spread over any number of tasks.

    Args:
        candidates: distinct pairs of a group's ``pivot`` and the ``key`` of another member.
        sets: one row per ``key``, with its distinct ``shingles``.
    """
    by_key = candidates.union(candidates.select("pivot", "pivot")).groupBy("key")
    members = materialize(
        sets.join(by_key.agg(collect_set("pivot").alias("pivots")), "key")
    )
    members = members.select("key", "shingles", explode("pivots").alias("pivot"))
    pivots = members.filter("key = pivot").selectExpr(
        "pivot", "shingles AS pivot_shingles"
    )
    overlap = size(array_intersect("shingles", "pivot_shingles"))
    jaccard = overlap / (size("shingles") + size("pivot_shingles") - overlap)
    compared = materialize(
        lookup_join(members.filter("key != pivot"), pivots, ["pivot"], "inner").select(
            *members.columns,
            (jaccard >= threshold).alias("settled"),
            greatest(size("shingles"), lit(_MIN_SET_WEIGHT)).alias("weight"),
        )
    )
    tiles = _assign_tiles(compared, block_shingles).groupBy("pivot", "tile")
    tiles = tiles.agg(collect_list(struct("key", "shingles")).alias("members"))
    edges = link_groups(
        tiles.filter(size("members") > 1), partial(_find_similar_pairs, threshold)
    )
    return edges.union(compared.filter("settled").select("pivot", "key"))


def _assign_tiles(compared: DataFrame, block_shingles: int) -> DataFrame:
    """Hash each set to a block and replicate it to that block's tiles (block pairs).

    Every tile includes at least one block of sets that did not match the pivot.
    """
    matched = col("settled")
    weight = col("weight")

    def n_blocks(condition):
        return ceil(F.sum(when(condition, weight).otherwise(0)) / block_shingles)

    group_sizes = compared.groupBy("pivot").agg(
        n_blocks(~matched).alias("open"),
        n_blocks(matched).alias("closed"),
        count("*").alias("sets"),
    )
    block_expr = (
        "if(settled, open + pmod(xxhash64(key), closed), pmod(xxhash64(key), open))"
    )
    partner_expr = "explode(sequence(0, open + if(settled, 0, closed) - 1))"
    return (
        lookup_join(
            compared, group_sizes.filter("open > 0 AND sets > 1"), ["pivot"], "inner"
        )
        .selectExpr("*", f"{block_expr} AS own", f"{partner_expr} AS partner")
        .withColumn("tile", sort_array(array("own", "partner")))
    )


def _find_similar_pairs(threshold: float, tiles: pa.ListArray) -> Iterator[Pairs]:
    for tile in tiles:
        keys, sets = tile.values.flatten()
        shingles, offsets = unnest(sets)
        sizes = np.diff(offsets)
        overlap = _intersection_sizes(shingles, sizes)
        left, right = np.nonzero(np.triu(overlap >= np.floor(threshold * sizes), 1))
        overlap = overlap[left, right]
        is_similar = overlap / (sizes[left] + sizes[right] - overlap) >= threshold
        yield keys.to_numpy()[left[is_similar]], keys.to_numpy()[right[is_similar]]


def _intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes as the incidence matrix times its transpose.

    Only the off-diagonal entries are valid.
    """
    order = np.argsort(shingles)
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[order]
    is_duplicate = np.append(False, shingles[order][1:] == shingles[order][:-1])
    is_shared = is_duplicate | np.append(is_duplicate[1:], False)
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~is_duplicate[is_shared]) - 1
    overlap = np.zeros((len(sizes), len(sizes)), np.int32)
    n_cols = columns.max(initial=-1) + 1
    chunk_size = math.ceil(_MAX_CELLS_PER_BATCH / len(sizes))
    for start in range(0, n_cols, chunk_size):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        incidence = np.zeros((len(sizes), min(chunk_size, n_cols - start)), np.float32)
        incidence[set_ids[chunk], columns[chunk] - start] = 1
        overlap += (incidence @ incidence.T).astype(np.int32)
    return overlap
