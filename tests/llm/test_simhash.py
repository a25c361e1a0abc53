import random
import re

import pytest
import xxhash

from gaugeworks.llm import queries
from gaugeworks.llm.components import connected_components
from gaugeworks.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    link_close_fingerprints,
)
from gaugeworks.workspace import create_local_df
from tests.helpers import assert_same_rows
from tests.llm.samples import (
    brute_force_components,
    make_documents,
    replace_words,
    random_prose,
    read_table_rows,
    with_conflicting_columns,
)

LONG_TEXT = random_prose(70_000, "long")
EDGE_CASE_ROWS = [
    (9, LONG_TEXT),
    (3, replace_words(LONG_TEXT, [5])),
    (4, "One Two"),
    (4, "One Two"),
    (None, "one\ttwo"),
    (4, "Étude a b"),
    (5, "étude a b"),
    (6, None),
    (7, ""),
    (8, " \n"),
    (None, "nameless"),
]


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def close(a, b, distance=2):
    return ((a ^ b) % 2**64).bit_count() <= distance


def test_groups_match_brute_force(spark, small_data):
    rows = sorted(
        read_table_rows(small_data, "documents"), key=lambda row: row["doc_id"]
    )
    fingerprints = [reference_fingerprint(row["text"]) for row in rows]
    roots = brute_force_components(fingerprints, close)
    assert len(set(roots)) < len(rows)
    expected = [
        (row["doc_id"], f"{fingerprint:016x}", rows[root]["doc_id"], roots.count(root))
        for row, fingerprint, root in zip(rows, fingerprints, roots)
    ]
    assert_same_rows(queries.near_duplicate_groups(spark, small_data), expected)


@pytest.mark.parametrize("distance", [0, 2])
def test_splitting_oversized_buckets_preserves_components(spark, distance):
    rng = random.Random(3)
    base_fingerprint = rng.getrandbits(64)
    variable_bits = [63, *rng.sample(range(63), 19)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(variable_bits, rng.randint(2, 6)))
        for _ in range(400)
    )
    fingerprints = sorted({(base_fingerprint ^ mask) - 2**63 for mask in flip_masks})
    fingerprints_df = create_local_df(
        spark, [(value,) for value in fingerprints * 2], "fingerprint bigint"
    )
    components_df = connected_components(
        link_close_fingerprints(fingerprints_df, distance, bucket_size=8)
    )
    roots = brute_force_components(fingerprints, lambda a, b: close(a, b, distance))
    assert dict(components_df.collect()) == {
        a: fingerprints[root]
        for a, root in zip(fingerprints, roots)
        if a != fingerprints[root]
    }


def test_groups_edge_case_rows(spark):
    actual = group_near_duplicates(
        with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))
    ).collect()
    expected_components = [3, 3, 4, 4, 4, 4, 5, 6, 6, 6, None]
    assert_same_rows(
        [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual],
        [
            (doc_id, reference_fingerprint(text), c)
            for (doc_id, text), c in zip(EDGE_CASE_ROWS, expected_components)
        ],
    )


def test_deduplication_keeps_one_row_per_group(spark, no_broadcast):
    docs = with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_same_rows(deduplicated_df, [docs.collect()[i] for i in (1, 2, 5, 6, 7, 10)])


def test_empty_input(spark):
    assert group_near_duplicates(make_documents(spark, [])).collect() == []
