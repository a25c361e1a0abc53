"""Bloom filter of 64-bit hashes, built with Spark to prefilter rows before an exact join."""

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, shiftright

# Allocate at least this many bits per hash, then clamp the size to between 128 KiB and 32 MiB.
_BITS_PER_HASH = 32
_SIZE_RANGE = (2**20, 2**28)
_SHIFTS = (0, 18, 36)


def broadcast_filter(hashes_df: DataFrame, expected_count: int) -> Broadcast:
    """Build and broadcast a Bloom filter from one column of about ``expected_count`` hashes."""
    num_bits = int(
        np.clip(2 ** (_BITS_PER_HASH * expected_count).bit_length(), *_SIZE_RANGE)
    )
    bit_indices = array(
        *(shiftright("hash", shift).bitwiseAND(num_bits - 1) for shift in _SHIFTS)
    )
    bitset = collect_bitset(
        hashes_df.toDF("hash").select(explode(bit_indices)), num_bits
    )
    return hashes_df.sparkSession.sparkContext.broadcast(bitset)


def probe_filter(bloom_filter: Broadcast, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be in the filter."""
    bitset = bloom_filter.value
    candidate_indices = np.arange(len(hashes))
    for shift in _SHIFTS:
        bit_indices = hashes >> shift & 64 * len(bitset) - 1
        hits = np.flatnonzero(bitset[bit_indices >> 6] >> (bit_indices & 63) & 1)
        candidate_indices = candidate_indices[hits]
        hashes = hashes[hits]
    return candidate_indices


def collect_bitset(bit_indices_df: DataFrame, num_bits: int) -> np.ndarray:
    """Build a bitset from one column of bit indices, collecting only the aggregated 64-bit words."""
    words = (
        bit_indices_df.toDF("bit")
        .groupBy(expr("int(bit div 64) AS place"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits"))
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, "<i8")
    bitset[words["place"].to_numpy()] = words["bits"].to_numpy()
    return bitset
