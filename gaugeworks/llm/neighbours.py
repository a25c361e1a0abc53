"""Approximate nearest neighbour search by cosine similarity, using multiprobe p-stable LSH.

Vectors are normalized before hashing, since maximizing cosine similarity on unit vectors minimizes
Euclidean distance. Every row is indexed in each hash table, and queries are joined to the buckets
they probe. Exact similarities are computed per bucket and the top results merged across tables.

Both inputs need ``vec_id`` and ``embedding`` columns; others are ignored. A row is dropped if its
id is null or its vector is null, zero, or has a null or non-finite component. Only vectors of the
same dimension are compared. Results are deduplicated by id, keeping the highest score.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    concat,
    count_if,
    desc,
    explode,
    expr,
    ifnull,
    lit,
    size,
    struct,
    xxhash64,
)

from gaugeworks.llm.batches import to_list_array, unnest
from gaugeworks.llm.stable_hashing import EXHAUSTIVE, HashFamily
from gaugeworks.operators.joins import lookup_join
from gaugeworks.operators.ordering import top_n_per_group
from gaugeworks.workspace import checkpoint, materialize

BLOCK_ROWS = 1024
SAMPLE_QUERIES = 200
TARGET_RECALL = 0.96

_HASH_BATCH_SIZE = 1024
_PAIR_BATCH_SIZE = 2048
# Well above the rounding difference between two double-precision computations of a cosine.
_ROUNDING_TOLERANCE = 1e-9


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 5, family: HashFamily | None = None
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``. The score is the exact
    cosine similarity in double precision, with ties broken by ascending id. Rows with the query's
    own id are excluded. A query with fewer than ``k`` candidates in its buckets falls back to exact
    search, so it returns fewer than ``k`` neighbours only if no more exist.

    Args:
        family: the hash family to use; defaults to the result of :func:`fit_hash_family`.
    """
    family = family or fit_hash_family(vectors, queries, k)
    found = checkpoint(_search(vectors, queries, k, family))
    complete = found.filter(col("rank") == k).select("query_id")
    incomplete = queries.join(
        complete, col("vec_id") == complete["query_id"], "left_anti"
    )
    incomplete = checkpoint(_with_buckets(incomplete, EXHAUSTIVE.buckets))
    if incomplete.isEmpty():
        return found
    return found.join(complete, "query_id", "left_semi").union(
        exact_neighbours(vectors, incomplete, k)
    )


def exact_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Return the exact ``k`` nearest neighbours using a blockwise brute-force search."""
    return _search(vectors, queries, k, EXHAUSTIVE)


def fit_hash_family(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    *,
    recall: float = TARGET_RECALL,
    sample_queries: int = SAMPLE_QUERIES,
    family: HashFamily = HashFamily(),
) -> HashFamily:
    """Tune the slot width and number of hash functions to reach the target recall on this data.

    Ground truth comes from an exact search for up to ``sample_queries`` queries, sampled by id
    hash. Only their vectors and those of their ``k`` neighbours are collected to the driver.
    """
    valid_queries = _with_buckets(queries, EXHAUSTIVE.buckets)
    sample = valid_queries.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
    sample = checkpoint(sample.orderBy(xxhash64("vec_id")).limit(sample_queries))
    truth = exact_neighbours(vectors, sample, k).join(
        sample.toDF("query_id", "query"), "query_id"
    )
    pairs = (
        lookup_join(vectors.select("vec_id", "embedding"), truth, ["vec_id"], "inner")
        .filter(size("query") == size("embedding"))
        .groupBy("query_id", "vec_id")
        .agg(F.max(concat("query", "embedding")).cast("array<double>").alias("both"))
        .toArrow()["both"]
    )
    halves = [
        np.hsplit(matrix, 2)
        for _, matrix in _group_by_dimension(pairs.combine_chunks())
    ]
    return family.fitted(
        [(_normalize_vectors(a), _normalize_vectors(b)) for a, b in halves], recall
    )


def measure_recall(found: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Return one row with the ``recall`` of ``found``, which is null if ground truth is empty."""
    hits = found.select("query_id", "vec_id", lit(1).alias("hit"))
    joined = ground_truth.join(hits, ["query_id", "vec_id"], "left")
    return joined.agg(avg(ifnull("hit", lit(0))).alias("recall"))


def _search(
    vectors: DataFrame, queries: DataFrame, k: int, family: HashFamily
) -> DataFrame:
    members = materialize(_with_buckets(vectors, family.buckets))
    probes = materialize(_with_buckets(queries, family.probed_buckets))
    scored = _build_tiles(members, probes).mapInArrow(
        partial(_top_k_per_batch, k), "query_id bigint, vec_id bigint, score double"
    )
    deduplicated = scored.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    top_k = top_n_per_group(deduplicated, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k.select("query_id", col("position").alias("rank"), "vec_id", "score")


def _with_buckets(
    rows: DataFrame, bucket_fn: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Drop invalid rows and add ``buckets`` by applying ``bucket_fn`` to the normalized vectors."""
    rows = rows.select(col("vec_id").cast("long"), "embedding").dropna()

    def add_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _HASH_BATCH_SIZE):
                chunk = batch.slice(start, _HASH_BATCH_SIZE)
                for valid_idx, matrix in _group_by_dimension(chunk["embedding"]):
                    buckets = bucket_fn(_normalize_vectors(matrix))
                    lists = to_list_array(
                        buckets.ravel(), np.full(len(valid_idx), buckets[0].size)
                    )
                    yield chunk.take(valid_idx).append_column("buckets", lists)

    return rows.mapInArrow(
        add_buckets, f"{rows.schema.toNullable().toDDL()}, buckets array<bigint>"
    )


def _build_tiles(members: DataFrame, probes: DataFrame) -> DataFrame:
    """Pair each block of ``queries`` with each block of ``members`` in the same bucket.

    Skewed buckets are split into blocks on both sides, so tile size does not grow with bucket size.
    """

    def explode_buckets(df: DataFrame, is_query: bool) -> DataFrame:
        # File path and row index are stable across task retries and distinguish duplicate rows.
        salt = xxhash64("_metadata.file_path", "_metadata.row_index").alias("serial")
        row = struct("vec_id", "embedding").alias("row")
        bucket = explode("buckets").alias("bucket")
        return df.select(row, salt, lit(is_query).alias("is_query"), bucket)

    rows = explode_buckets(members, False).union(explode_buckets(probes, True))
    sizes = rows.groupBy("bucket").agg(
        ceil(count_if("is_query") / BLOCK_ROWS).alias("query_blocks"),
        ceil(count_if(~col("is_query")) / BLOCK_ROWS).alias("member_blocks"),
    )
    salted = lookup_join(
        rows, sizes.filter("query_blocks * member_blocks > 0"), ["bucket"], "inner"
    )
    salted = salted.selectExpr(
        "*",
        "pmod(serial, if(is_query, query_blocks, member_blocks)) AS own",
        "explode(sequence(0, if(is_query, member_blocks, query_blocks) - 1)) AS other",
    )
    tile = expr(
        "if(is_query, own * member_blocks + other, other * member_blocks + own)"
    )
    return (
        salted.select("bucket", tile.alias("tile"), "is_query", "row")
        .repartition("bucket", "tile")
        .groupBy("bucket", "tile")
        .agg(
            expr("collect_list(row) FILTER (WHERE is_query) AS queries"),
            expr("collect_list(row) FILTER (WHERE NOT is_query) AS members"),
        )
        .filter("size(queries) > 0 AND size(members) > 0")
        .select("queries", "members")
    )


def _top_k_per_batch(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` candidates per query, merged across all tiles in each batch."""
    for batch in batches:
        tiles = zip(batch["queries"], batch["members"])
        results = [
            _top_k_per_tile(k, queries.values, members.values)
            for queries, members in tiles
        ]
        columns = [np.concatenate(chunks) for chunks in zip(*results)]
        yield pa.record_batch(columns, ["query_id", "vec_id", "score"]).take(
            _top_k_indices(k, *columns)
        )


def _top_k_per_tile(
    k: int, queries: pa.StructArray, members: pa.StructArray
) -> list[np.ndarray]:
    """Return query ids, member ids and cosine similarities for each query's ``k`` nearest members.

    Matrix multiplication is fast, but its rounding depends on a pair's position, so duplicate
    vectors would not tie. It is only used for pruning; the remaining pairs are rescored one by one.
    """
    query_ids, left, left_norms = _unpack_block(queries)
    ids, right, right_norms = _unpack_block(members)
    # Among duplicate vectors only the smallest ids can rank. Keep k + 1, as one may be the query's.
    _, duplicate_groups = np.unique(
        right.view(f"V{right[0].nbytes}").ravel(), return_inverse=True
    )
    candidate_idx = np.sort(
        _top_k_indices(k + 1, duplicate_groups, ids, np.zeros(len(ids)))
    )
    ids = ids[candidate_idx]
    right = right[candidate_idx]
    right_norms = right_norms[candidate_idx]

    approx = (left / left_norms[:, None]) @ (right / right_norms[:, None]).T
    approx[query_ids[:, None] == ids] = -np.inf
    id_starts = np.flatnonzero(_flag_run_starts(ids))
    per_id = (
        np.maximum.reduceat(approx, id_starts, axis=1)
        if len(id_starts) < len(ids)
        else approx
    )
    kth = -min(k, len(id_starts))
    cutoff = (
        np.maximum(np.partition(per_id, kth, axis=1)[:, [kth]], -1)
        - _ROUNDING_TOLERANCE
    )
    rows, columns = np.divmod(np.flatnonzero(approx >= cutoff), len(ids))

    products = np.empty(len(rows))
    for start in range(0, len(rows), _PAIR_BATCH_SIZE):
        chunk = slice(start, start + _PAIR_BATCH_SIZE)
        products[chunk] = np.einsum(
            "ik,ik->i", left[rows[chunk]], right[columns[chunk]]
        )
    scored = (
        query_ids[rows],
        ids[columns],
        products / (left_norms[rows] * right_norms[columns]),
    )
    top_k = _top_k_indices(k, *scored) if len(rows) > k * len(left) else slice(None)
    return [values[top_k] for values in scored]


def _top_k_indices(
    k: int, groups: np.ndarray, ids: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """Return indices of each group's top ``k`` distinct ids, by max score, then ascending id."""
    order = np.lexsort((-scores, ids, groups))
    order = order[_flag_run_starts(groups[order]) | _flag_run_starts(ids[order])]
    order = order[np.lexsort((-scores[order], groups[order]))]
    return order[
        np.arange(len(order)) - np.searchsorted(groups[order], groups[order]) < k
    ]


def _flag_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    return np.append(True, values[1:] != values[:-1])[: len(values)]


def _unpack_block(rows: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's ids, rescaled vectors and their norms, sorted by ascending id."""
    ids, embeddings = rows.flatten()
    order = np.argsort(ids.to_numpy())
    matrix = _rescale_vectors(
        embeddings.flatten().to_numpy().reshape(len(ids), -1)[order]
    )
    return ids.to_numpy()[order], matrix, np.sqrt(np.einsum("ik,ik->i", matrix, matrix))


def _group_by_dimension(
    embeddings: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and matrix of the finite, non-zero vectors of each dimension."""
    values, offsets = unnest(embeddings)
    for dimension in np.unique(np.diff(offsets)):
        rows = np.flatnonzero(np.diff(offsets) == dimension)
        matrix = values[offsets[rows, None] + np.arange(dimension)].astype(float)
        is_valid = np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)
        if is_valid.any():
            yield rows[is_valid], matrix[is_valid]


def _rescale_vectors(matrix: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two to avoid overflow without changing cosine similarity."""
    matrix = matrix.astype(float)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalize_vectors(matrix: np.ndarray) -> np.ndarray:
    matrix = _rescale_vectors(matrix)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 0.5)
