"""Locality-sensitive hashing (LSH) with Gaussian projections and query-directed multi-probe search.

Each hash function quantizes a random projection into equal-width bins. The Gaussian distribution
is 2-stable, so the collision probability of two vectors depends only on their Euclidean distance
(Datar et al.). Each table combines several bin indices into a bucket key. A neighbour outside the
query's bucket most likely lies just across the bin boundaries closest to the query, so those
buckets are probed next (Lv et al.).
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

MAX_HASH_FUNCTIONS = 32

_WIDTH_PER_DISTANCE = 3
_MIN_WIDTH = 0.05


@dataclass(frozen=True)
class HashFamily:
    """Hash tables of an LSH index over unit vectors, with the number of probes per table.

    With zero hash functions, all vectors of the same dimension share a bucket, so search is exact.
    """

    tables: int = 8
    probes: int = 32
    functions: int = 10
    width: float = 3.0
    seed: int = 0

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each table."""
        projections, weights, base_keys = self._project(unit_vectors)
        return base_keys + (np.floor(projections).astype(np.int64) * weights).sum(
            axis=0
        )

    def probed_buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the buckets to probe per vector and table: its own first, then by lowest cost."""
        *_, final_probes = self._probe_sequences(unit_vectors)
        return final_probes

    def fitted(
        self, pairs: list[tuple[np.ndarray, np.ndarray]], recall: float
    ) -> "HashFamily":
        """Return the hash family with the smallest buckets that still meets the target recall.

        Args:
            pairs: for each vector dimension, a query matrix and a row-aligned matrix holding one
                true neighbour per query.
        """
        if not pairs:
            return self
        distances = np.concatenate([np.linalg.norm(a - b, axis=1) for a, b in pairs])
        width = max(
            _WIDTH_PER_DISTANCE * float(np.quantile(distances, recall)), _MIN_WIDTH
        )
        full_family = replace(self, functions=MAX_HASH_FUNCTIONS, width=width)
        hit_counts = np.zeros(MAX_HASH_FUNCTIONS + 1)
        for queries, neighbours in pairs:
            for num_functions, probes in enumerate(
                full_family._probe_sequences(queries)
            ):
                neighbour_buckets = replace(
                    full_family, functions=num_functions
                ).buckets(neighbours)
                hit_counts[num_functions] += (
                    (probes == neighbour_buckets[:, :, None]).any(axis=(1, 2)).sum()
                )
        meets_recall = np.minimum.accumulate(hit_counts) >= recall * len(distances)
        return replace(full_family, functions=int(meets_recall.sum()) - 1)

    def _project(
        self, unit_vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the projections, plus the weights and base keys used to compute bucket keys.

        Projections are measured in bin widths and have shape (functions, vectors, tables). A bucket
        key is the table's base key plus a randomly weighted sum of bin indices, so moving to an
        adjacent bin changes the key by that function's weight. Adding hash functions leaves the
        existing ones unchanged.
        """
        dimension = unit_vectors.shape[1]
        rng = np.random.default_rng([self.seed, dimension])
        directions = rng.standard_normal((MAX_HASH_FUNCTIONS, dimension, self.tables))[
            : self.functions
        ]
        offsets = rng.random((MAX_HASH_FUNCTIONS, 1, self.tables))[: self.functions]
        keys = rng.integers(-(2**63), 2**63, (MAX_HASH_FUNCTIONS + 1, 1, self.tables))
        return (
            unit_vectors @ directions / self.width + offsets,
            keys[: self.functions],
            keys[-1],
        )

    def _probe_sequences(self, unit_vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the probe sequences for the first 0, 1, 2, ... hash functions, each sorted by cost.

        A perturbed bucket's cost is the sum of squared distances to the bin boundaries it crosses.
        Costs are additive, so pruning to the lowest-cost probes after each function is exact.
        """
        projections, weights, base_keys = self._project(unit_vectors)
        keys = np.broadcast_to(
            base_keys[:, :, None], (len(unit_vectors), self.tables, 1)
        )
        costs = np.zeros(keys.shape)
        yield keys
        for projection, weight in zip(projections[..., None], weights[..., None]):
            bin_index = np.floor(projection)
            keys, bin_offset = (
                keys + bin_index.astype(np.int64) * weight,
                projection - bin_index,
            )
            keys = np.concatenate([keys, keys - weight, keys + weight], axis=2)
            costs = np.concatenate(
                [costs, costs + bin_offset**2, costs + (1 - bin_offset) ** 2], axis=2
            )
            best_indices = np.argsort(costs, axis=2, kind="stable")[:, :, : self.probes]
            keys, costs = (
                np.take_along_axis(values, best_indices, axis=2)
                for values in (keys, costs)
            )
            yield keys


EXHAUSTIVE = HashFamily(tables=1, probes=1, functions=0)
