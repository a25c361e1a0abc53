import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeworks.llm import queries
from gaugeworks.llm.contamination import (
    drop_contaminated,
    find_contamination,
    alignment_upper_bound,
    smith_waterman,
)
from gaugeworks.workspace import create_local_df
from tests.helpers import assert_same_rows
from tests.llm.samples import (
    make_documents,
    replace_words,
    random_prose,
    read_table_rows,
    with_conflicting_columns,
)

ITEM = random_prose(30, "item")
LONG_ITEM = random_prose(200, "long item")
WORDS = st.lists(st.integers(0, 3), min_size=1, max_size=12)


def make_benchmark(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "item_id bigint, text string")
    )


def reference_alignment_score(item, passage):
    scores = [[0] * (len(passage) + 1) for _ in range(len(item) + 1)]
    for i, item_word in enumerate(item):
        for j, passage_word in enumerate(passage):
            diagonal_score = scores[i][j] + (2 if item_word == passage_word else -1)
            scores[i + 1][j + 1] = max(
                0, diagonal_score, scores[i][j + 1] - 1, scores[i + 1][j] - 1
            )
    return max(map(max, scores))


@settings(deadline=None)
@given(WORDS, WORDS)
def test_smith_waterman_matches_reference_implementation(item, passage):
    score, start, end = smith_waterman(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )


@settings(deadline=None)
@given(WORDS, WORDS)
def test_alignment_score_never_exceeds_upper_bound(item, passage):
    assert alignment_upper_bound(
        np.array(item), np.array(passage)
    ) >= reference_alignment_score(item, passage)


def test_finds_all_verbatim_copies_in_corpus(spark, medium_data):
    def read_normalized_texts(table, key):
        rows = read_table_rows(medium_data, table)
        return {
            r[key]: " ".join(["", *re.findall(r"\w+", r["text"].lower()), ""])
            for r in rows
        }

    docs = read_normalized_texts("documents", "doc_id")
    items = read_normalized_texts("benchmark", "item_id")
    expected = {
        (d, i) for d, text in docs.items() for i, item in items.items() if item in text
    }
    matches = queries.benchmark_leaks(spark, medium_data).collect()
    assert expected and {row[:2] for row in matches if row.score == 1} == expected
    for row in matches:
        item, passage = items[row.item_id].split(), docs[row.doc_id].split()
        assert row.score == reference_alignment_score(item, passage) / 2 / len(item)


def test_handles_edited_copies_and_edge_case_rows(spark, no_broadcast):
    words = ITEM.split()
    rows = [
        (
            1,
            f"{random_prose(60_000, 'filler')} {ITEM.upper().replace(' ', ', ')} and {ITEM}",
        ),
        (2, replace_words(ITEM, range(4, 29, 5))),
        (2, replace_words(ITEM, range(4, 29, 5))),
        (None, " ".join([*words[:10], "some", "added", *words[10:20], *words[21:]])),
        (3, " ".join(LONG_ITEM.split()[100:150])),
        (2, "a clean text under a contaminated id"),
        (4, " ".join(words[:7])),
        (5, " ".join(reversed(words))),
        (6, "too short"),
        (6, "too short"),
        (None, ""),
        (7, None),
    ]
    items = [
        (10, ITEM),
        (10, ITEM),
        (None, LONG_ITEM),
        (11, "too short"),
        (12, None),
        (13, ""),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    items = make_benchmark(spark, items)
    assert_same_rows(
        find_contamination(docs, items),
        [
            (1, 10, 1.0, 60_000, 60_030),
            (2, 10, 45 / 60, 0, 30),
            (None, 10, 55 / 60, 0, 31),
            (3, None, 0.25, 0, 50),
        ],
    )
    assert_same_rows(drop_contaminated(docs, items), docs.collect()[5:])


def test_finds_widely_leaked_item_but_ignores_shared_template(spark):
    template = random_prose(12, "template")
    items = [
        (0, ITEM),
        *((n, f"{template} {random_prose(6, n)}") for n in range(1, 20)),
    ]
    leaks = [
        (n, f"{random_prose(5, -n)} {replace_words(ITEM, [5, 17])}")
        for n in range(1, 60)
    ]
    docs = make_documents(spark, [*leaks, (100, template), (101, items[7][1])])
    matches = find_contamination(docs, make_benchmark(spark, items)).select(
        "doc_id", "item_id"
    )
    assert_same_rows(matches, [*((doc_id, 0) for doc_id, _ in leaks), (101, 7)])


def test_finds_frequent_edited_copies_but_ignores_common_phrase(spark):
    other_item = random_prose(30, "other")
    edited_item = replace_words(ITEM, range(4, 29, 5))
    same_edit_docs = [(n, f"{random_prose(5, n)} {edited_item}") for n in range(400)]
    distinct_edit_docs = [
        (n, replace_words(other_item, range(0, 30, 7), n)) for n in range(400, 800)
    ]
    common_phrase_docs = [
        (n, f"{random_prose(5, n)} at the end of {random_prose(5, -n)}")
        for n in range(800, 1200)
    ]
    docs = make_documents(
        spark, same_edit_docs + distinct_edit_docs + common_phrase_docs
    )
    matches = find_contamination(
        docs, make_benchmark(spark, enumerate([ITEM, other_item, "at the end of"]))
    )
    assert_same_rows(
        matches.select("doc_id", "item_id"), [(n, n // 400) for n in range(800)]
    )


def test_finds_many_distinct_variants_with_few_matching_seeds(spark):
    # Synthetic edits: the first set keeps six non-adjacent seed n-grams, the second only one.
    scattered_seed_docs = [
        (n, replace_words(ITEM, range(4, 30, 5), n)) for n in range(400)
    ]
    single_seed_docs = [
        (n, replace_words(ITEM, range(4, 30, 4), n)) for n in range(400, 800)
    ]
    clean_docs = [(800, f"{' '.join(ITEM.split()[:4])} {random_prose(26, 'clean')}")]
    docs = make_documents(spark, scattered_seed_docs + single_seed_docs + clean_docs)
    items = make_benchmark(spark, [(1, ITEM)])
    assert_same_rows(
        find_contamination(docs, items).select("doc_id", "score"),
        [
            (n, reference_alignment_score(ITEM.split(), text.split()) / 60)
            for n, text in scattered_seed_docs + single_seed_docs
        ],
    )
    assert_same_rows(drop_contaminated(docs, items), clean_docs)


def test_finds_copies_from_seeds_shared_by_many_items(spark):
    template = random_prose(12, "template")
    passage_items = [(n, f"{LONG_ITEM} {random_prose(15, n)}") for n in range(11)]
    variants = [(n, replace_words(ITEM, [7, 15, 22], n)) for n in range(20, 32)]
    questions = [(n, f"{template} {random_prose(6, n)}") for n in range(40, 52)]
    # Synthetic edits that leave no seed n-gram to distinguish the items within a group.
    copies = [
        (1, LONG_ITEM, passage_items),
        (2, replace_words(ITEM, [7, 15, 22], "other"), variants),
        (3, replace_words(questions[0][1], [12, 15]), questions[:1]),
    ]
    docs = make_documents(spark, [*(copy[:2] for copy in copies), (4, template)])
    items = make_benchmark(spark, passage_items + variants + questions)
    assert_same_rows(
        find_contamination(docs, items).select("doc_id", "item_id", "score"),
        [
            (
                doc_id,
                item_id,
                reference_alignment_score(item.split(), text.split())
                / 2
                / len(item.split()),
            )
            for doc_id, text, expected_items in copies
            for item_id, item in expected_items
        ],
    )
    assert_same_rows(drop_contaminated(docs, items), [(4, template)])


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        find_contamination(
            make_documents(spark, []), make_benchmark(spark, [(1, ITEM)])
        ).collect()
        == []
    )
    clean_docs = drop_contaminated(
        make_documents(spark, [(1, ITEM)]), make_benchmark(spark, [])
    )
    assert clean_docs.collect() == [(1, ITEM)]
