"""Best-fit-decreasing packing of documents into training sequences of several allowed lengths.

Document chunks are placed longest first, each into the open sequence with the least free space
that fits it. If none fits, a new sequence is opened at the length with the lowest cost per token
that can hold the chunk. Finally, each sequence is shrunk to the cheapest length that fits it.

Chunks of equal length are interchangeable, so planning needs only a histogram of chunk lengths,
whose size is bounded by the maximum sequence length. Spark counts and ranks the chunks and joins
them to their slots in the plan. The result matches a single global best-fit pass, regardless of
corpus size or partitioning.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    desc,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from gaugeworks.functions.basic import column
from gaugeworks.operators.joins import create_lookup_df
from gaugeworks.operators.ordering import sort_with_row_number
from gaugeworks.workspace import collect_small, materialize

CAPACITIES = (512, 1024, 2048, 4096, 8192)

_PLAN_SCHEMA = (
    "slot_tokens bigint, first_rank bigint, per_sequence bigint, first_offset bigint, "
    "first_sequence bigint, sequences bigint, capacity bigint"
)


class _Slot(NamedTuple):
    """A run of ``per_sequence`` equal-length, consecutively ranked chunks in a batch's layout."""

    tokens: int
    first_rank: int
    per_sequence: int
    offset: int


class _Batch(NamedTuple):
    """Consecutive sequences with the same layout. Batches sort by free space (``room``)."""

    room: int
    first_sequence: int
    sequences: int
    used: int
    slots: tuple[_Slot, ...]

    def fill(
        self, n_seqs: int, n_tokens: int, first_rank: int, per_sequence: int
    ) -> "_Batch":
        """Return the first ``n_seqs`` sequences with ``per_sequence`` chunks added to each."""
        slots = (*self.slots, _Slot(n_tokens, first_rank, per_sequence, self.used))
        n_added = n_tokens * per_sequence
        return _Batch(
            self.room - n_added, self.first_sequence, n_seqs, self.used + n_added, slots
        )

    def after(self, n_seqs: int) -> "_Batch":
        """Return the batch without its first ``n_seqs`` sequences."""
        slots = tuple(
            slot._replace(first_rank=slot.first_rank + n_seqs * slot.per_sequence)
            for slot in self.slots
        )
        first_sequence = self.first_sequence + n_seqs
        remaining = self.sequences - n_seqs
        return _Batch(self.room, first_sequence, remaining, self.used, slots)


def sequence_costs(
    capacities: Sequence[int] = CAPACITIES,
    overhead: float = 128,
    attention_tokens: float = 24_576,
) -> dict[int, float]:
    """Return the training cost of one sequence of each length, in per-token dense-layer units.

    Args:
        overhead: the fixed cost per sequence.
        attention_tokens: the length at which attention costs as much as the dense layers.
    """
    return {size: overhead + size + size**2 / attention_tokens for size in capacities}


def pack_documents(
    docs: DataFrame,
    id_column: str = "doc_id",
    length_column: str = "n_tokens",
    costs: Mapping[int, float] | None = None,
) -> DataFrame:
    """Pack all document tokens into sequences and return one row per chunk.

    Only documents exceeding the maximum sequence length are split, into full sequences plus a
    remainder. A chunk covers ``n_tokens`` tokens of ``doc_id`` starting at ``token_start``. It is
    placed at ``offset`` in sequence ``sequence_id``, whose final length is ``capacity``. Chunks of
    equal length are placed in ascending id order, and best-fit ties go to the earliest sequence.

    Duplicate rows are packed separately, and ids may be null. A row with a null, zero or negative
    length produces one empty chunk with no sequence. Other columns are ignored.

    Args:
        costs: the cost of one sequence of each allowed length; defaults to :func:`sequence_costs`.
    """
    costs = sequence_costs() if costs is None else costs
    if not costs or min(costs) < 1:
        raise ValueError("Give at least one sequence length, and only positive ones")
    max_length = max(costs)
    doc_sizes = materialize(
        docs.select(
            column(id_column).alias("doc_id"),
            greatest(column(length_column).cast("long"), lit(0)).alias("size"),
            # Tiebreaker that lets the sort spread duplicate rows across tasks.
            monotonically_increasing_id().alias("serial"),
        )
    )
    chunks = doc_sizes.selectExpr(
        "*",
        f"explode(sequence(0L, greatest(size - 1, 0), {max_length})) AS token_start",
    ).withColumn("n_tokens", expr(f"least(size - token_start, {max_length})"))
    histogram = dict(
        collect_small(chunks.groupBy("n_tokens").count(), "lengths", max_length + 1)
    )
    plan = create_lookup_df(
        docs.sparkSession, _plan_best_fit(histogram, costs), _PLAN_SCHEMA
    )

    sort_keys = [desc("n_tokens"), asc_nulls_last("doc_id"), "token_start", "serial"]
    ranked = sort_with_row_number(chunks.drop("size"), sort_keys, "rank", start=0)
    in_slot = "rank - first_rank BETWEEN 0 AND sequences * per_sequence - 1"
    return ranked.join(
        plan, expr(f"n_tokens = slot_tokens AND {in_slot}"), "left"
    ).selectExpr(
        "doc_id",
        "token_start",
        "n_tokens",
        "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * n_tokens AS offset",
        "capacity",
    )


def list_sequences(chunks: DataFrame) -> DataFrame:
    """Group :func:`pack_documents` output by sequence, with ordered ``pieces`` and ``padding``."""
    chunk = struct("offset", "doc_id", "token_start", "n_tokens")
    sequences = chunks.filter("sequence_id IS NOT NULL").groupBy(
        "sequence_id", "capacity"
    )
    return sequences.agg(
        sort_array(collect_list(chunk)).alias("pieces"),
        (col("capacity") - F.sum("n_tokens")).alias("padding"),
    )


def _plan_best_fit(
    histogram: Mapping[int, int], costs: Mapping[int, float]
) -> Iterator[tuple]:
    """Plan best-fit packing in batches of sequences, adding at most three per chunk length."""
    batches: list[_Batch] = []
    rank = next_sequence_id = 0
    for n_tokens in sorted(filter(None, histogram), reverse=True):
        remaining = histogram[n_tokens]
        while remaining:
            best_fit_idx = bisect_left(batches, (n_tokens,))
            if best_fit_idx < len(batches):
                batch = batches.pop(best_fit_idx)
            else:
                size = min(
                    (costs[size] / size, size) for size in costs if size >= n_tokens
                )[1]
                batch = _Batch(
                    size, next_sequence_id, -(-remaining // (size // n_tokens)), 0, ()
                )
                next_sequence_id += batch.sequences
            # After receiving a chunk, a sequence remains the best fit until no more chunks fit.
            per_sequence = min(batch.room // n_tokens, remaining)
            n_seqs = min(batch.sequences, remaining // per_sequence)
            insort(batches, batch.fill(n_seqs, n_tokens, rank, per_sequence))
            if n_seqs < batch.sequences:
                insort(batches, batch.after(n_seqs))
            rank = rank + n_seqs * per_sequence
            remaining = remaining - n_seqs * per_sequence

    for batch in batches:
        capacity = min((costs[size], size) for size in costs if size >= batch.used)[1]
        for slot in batch.slots:
            yield *slot, batch.first_sequence, batch.sequences, capacity
