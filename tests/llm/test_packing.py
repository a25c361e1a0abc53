import random

import pytest
import tokenizers

from gaugeworks.llm import queries
from gaugeworks.llm.packing import CAPACITIES, list_sequences, pack_documents
from gaugeworks.llm.tokens import tokenizer_path
from gaugeworks.workspace import create_local_df
from tests.helpers import assert_same_rows
from tests.llm.samples import read_table_rows, with_conflicting_columns

COSTS = {8: 12.0, 16: 19.0, 32: 45.0}


def pack(spark, rows, costs=COSTS):
    lengths_df = with_conflicting_columns(
        create_local_df(spark, rows, "doc_id bigint, n_tokens bigint")
    )
    return pack_documents(lengths_df.repartition(3), costs=costs)


def reference_pack(rows, costs):
    max_capacity = max(costs)
    pieces = [
        (d, start, min(max_capacity, n - start))
        for d, n in rows
        for start in range(0, n, max_capacity)
    ]
    capacities, used, placements = [], [], []
    for doc_id, start, size in sorted(pieces, key=lambda piece: (-piece[2], piece)):
        candidates = [
            (c - u, n)
            for n, (c, u) in enumerate(zip(capacities, used))
            if c - u >= size
        ]
        if not candidates:
            capacities.append(
                min((c for c in costs if c >= size), key=lambda c: costs[c] / c)
            )
            used.append(0)
        sequence_id = min(candidates)[1] if candidates else len(used) - 1
        placements.append((doc_id, start, size, sequence_id, used[sequence_id]))
        used[sequence_id] += size
    return [
        (*p, min((c for c in costs if c >= used[p[3]]), key=costs.get))
        for p in placements
    ]


@pytest.mark.parametrize("sizes", [range(1, 80), (1, 2, 3, 5, 11, 17)])
def test_matches_sequential_best_fit_decreasing(spark, many_partitions, sizes):
    rows = list(enumerate(random.Random(2).choices(sizes, k=600))) + [(7, 3)] * 300
    assert_same_rows(pack(spark, rows), reference_pack(rows, COSTS))


def test_worked_example_with_edge_case_rows(spark):
    rows = [(1, 52), (2, 10), (None, 10), (3, 7), (4, 0), (5, None), (6, -3)]
    unassigned_rows = [(doc_id, 0, 0, None, None, None) for doc_id in (4, 5, 6)]
    assert_same_rows(
        pack(spark, rows),
        [
            (1, 0, 32, 0, 0, 32),
            (1, 32, 20, 1, 0, 32),
            (2, 0, 10, 1, 20, 32),
            (None, 0, 10, 2, 0, 16),
            (3, 0, 7, 3, 0, 8),
            *unassigned_rows,
        ],
    )


def test_packs_all_corpus_tokens_with_low_padding(spark, medium_data):
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path(queries.VOCABULARY))
    docs = read_table_rows(medium_data, "documents")
    pieces_df = queries.packed_documents(spark, medium_data)
    expected = [(row["doc_id"], len(tokenizer.encode(row["text"]))) for row in docs]
    assert_same_rows(pieces_df.groupBy("doc_id").sum("n_tokens"), expected)
    sequences = list_sequences(pieces_df).collect()
    for sequence in sequences:
        end_offsets = [piece.offset + piece.n_tokens for piece in sequence.pieces]
        assert [piece.offset for piece in sequence.pieces] == [0, *end_offsets[:-1]]
        assert sequence.capacity == min(
            size for size in CAPACITIES if size >= end_offsets[-1]
        )
    assert sum(s.padding for s in sequences) < 0.01 * sum(s.capacity for s in sequences)


def test_handles_empty_input_and_rejects_empty_costs(spark):
    assert pack(spark, []).collect() == []
    with pytest.raises(ValueError):
        pack(spark, [(1, 1)], {})
