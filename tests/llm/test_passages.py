import random
import re
from collections import namedtuple
from itertools import groupby

import numpy as np
import pytest

from gaugeworks.llm import queries
from gaugeworks.llm.components import connected_components
from gaugeworks.llm.minhash import Banding, link_similar_sets
from gaugeworks.llm.passages import remove_repeated_passages
from gaugeworks.workspace import create_local_df
from tests.helpers import assert_same_rows
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    brute_force_components,
    make_documents,
    replace_words,
    random_prose,
    read_table_rows,
    with_conflicting_columns,
)

Unit = namedtuple("Unit", "doc places is_block shingles")


def similar(a, b):
    return len(a & b) / len(a | b) >= 0.8


def get_comparison_ranges(line_lengths):
    """Yield (word range, is_block) from per-line word counts. A block is made of short lines."""
    end = 0
    for is_short, run in groupby(line_lengths, lambda size: size < 50):
        run, start = list(run), end
        for line_index, size in enumerate(run):
            end = end + size
            remaining = sum(run[line_index + 1 :])
            if end - start >= 50 and (remaining == 0 or remaining >= 50):
                yield range(start, end), is_short
                start = end


def brute_force_removed_words(rows):
    """Return the word positions to remove from each document. Rows must be sorted by ID."""
    removed = {doc_id: set() for doc_id, _ in rows}
    first_doc_by_ngram = {}
    units = []
    for doc_id, text in rows:
        lines = [re.findall(r"[^\W_]+", line) for line in text.lower().split("\n")]
        words = [word for line in lines for word in line]
        for positions, is_block in get_comparison_ranges(map(len, lines)):
            shingles = [hash(tuple(words[i : i + 5])) for i in positions[:-4]]
            units.append(Unit(doc_id, positions, is_block, shingles))
        for start in range(len(words) - 49):
            if (
                first_doc_by_ngram.setdefault(tuple(words[start : start + 50]), doc_id)
                != doc_id
            ):
                removed[doc_id].update(range(start, start + 50))
    component_ids = brute_force_components(
        [set(unit.shingles) for unit in units], similar
    )
    for (doc_id, positions, is_block, shingles), component_id in zip(
        units, component_ids
    ):
        cluster = [
            unit
            for unit, other_id in zip(units, component_ids)
            if other_id == component_id
        ]
        if not is_block and any(
            unit.doc < doc_id and not unit.is_block for unit in cluster
        ):
            removed[doc_id].update(positions)
        elif cluster[0].doc != doc_id:
            other_shingles = {
                shingle
                for unit in cluster
                if unit.shingles != shingles
                for shingle in unit.shingles
            }
            shared_positions = [
                pos
                for pos, shingle in zip(positions, shingles)
                if shingle in other_shingles
            ]
            removed[doc_id].update(
                range(shared_positions[0], shared_positions[-1] + 5)
                if shared_positions
                else ()
            )
    return removed


def test_removed_words_match_brute_force(spark, small_data):
    rows = sorted(
        (row["doc_id"], row["text"]) for row in read_table_rows(small_data, "documents")
    )
    expected = brute_force_removed_words(rows)
    texts = dict(rows)
    actual = queries.documents_without_repeats(spark, small_data).collect()
    assert len(actual) == len(rows) and any(expected.values())
    for row in actual:
        spans = [
            map(int, span.split(":")) for span in row.removed_spans.split(",") if span
        ]
        assert {pos for span in spans for pos in range(*span)} == expected[row.doc_id]
        words = enumerate(re.findall(r"[^\W_]+", texts[row.doc_id]))
        retained_words = [
            word for pos, word in words if pos not in expected[row.doc_id]
        ]
        assert re.findall(r"[^\W_]+", row.text) == retained_words


def test_removes_only_long_passages_duplicated_across_documents(spark, no_broadcast):
    paragraph = random_prose(90, "paragraph")
    pasted_text = random_prose(50, "pasted")
    short_text = random_prose(49, "short")
    long_text = random_prose(60_000, "huge")
    repeated_text = random_prose(70, "twice")
    cases = [
        (1, f"Intro.\n{paragraph}\nso {pasted_text} on", None),
        (1, f"Intro.\n{paragraph}\nso {pasted_text} on", None),
        (2, f"Before.\n{replace_words(paragraph, [45])}.\nAfter.", "Before.\nAfter."),
        # Below the similarity threshold for document 1, but linked transitively via document 2.
        (3, replace_words(paragraph, [25, 45]), ""),
        (
            4,
            f"Mine, {pasted_text.upper().replace(' ', chr(10), 3)}! Mine too",
            "Mine,\nMine too",
        ),
        (5, f"{short_text}\n{repeated_text}\n{repeated_text}", None),
        (6, f"other {short_text}", None),
        (7, long_text, None),
        (8, f"own words\n{long_text}", "own words\n"),
        (8, "the same id with another text", None),
        (None, f"{pasted_text} {random_prose(30, 0)}", random_prose(30, 0)),
        (9, "", None),
        (10, None, None),
    ]
    docs = with_conflicting_columns(make_documents(spark, [case[:2] for case in cases]))
    actual = remove_repeated_passages(docs).collect()
    assert_same_rows(
        [(row.doc_id, row.text) for row in actual],
        [
            (doc_id, text if expected is None else expected)
            for doc_id, text, expected in cases
        ],
    )
    assert all(row[name] == "mine" for row in actual for name in CONFLICTING_COLUMNS)
    by_id = {row.doc_id: row for row in actual}
    assert (by_id[1].removed_words, by_id[1].repeated_words) == (0, 140)
    assert (by_id[2].removed_spans, by_id[10].removed_spans) == ([(1, 91)], [])
    assert (
        by_id[3].paragraph_classes
        == by_id[2].paragraph_classes
        == by_id[1].paragraph_classes
    )
    assert len(by_id[3].paragraph_classes) == 1 and by_id[5].repeated_words == 0


def test_removes_near_duplicate_passage_spanning_short_lines(spark):
    def wrap_text(text, words_per_line):
        words = text.split()
        return "\n".join(
            " ".join(words[i : i + words_per_line])
            for i in range(0, len(words), words_per_line)
        )

    # Synthetic near-duplicates with the middle word replaced.
    passage_a = random_prose(90, "one")
    passage_b = random_prose(90, "other")
    cases = [
        (1, wrap_text(passage_a, 45), wrap_text(passage_a, 45)),
        (2, wrap_text(replace_words(passage_a, [45], 2), 45), ""),
        (3, replace_words(passage_a, [45], 3), ""),
        (4, passage_b, passage_b),
        (
            5,
            f"Before.\n{wrap_text(replace_words(passage_b, [45]), 10)}\nAfter.",
            "Before.\nAfter.",
        ),
        *(
            (doc_id, half, half)
            for doc_id, half in enumerate(wrap_text(passage_a, 45).split("\n"), 6)
        ),
    ]
    result_df = remove_repeated_passages(
        make_documents(spark, [case[:2] for case in cases]).coalesce(1)
    )
    assert_same_rows(
        result_df.select("doc_id", "text"),
        [(doc_id, expected) for doc_id, _, expected in cases],
    )


def test_duplicate_rows_do_not_fan_out(spark):
    paragraph = random_prose(90, "paragraph")
    docs = make_documents(
        spark, [(1, paragraph), (2, replace_words(paragraph, [45]))] * 5000
    )
    counts_df = (
        remove_repeated_passages(docs).groupBy("doc_id", "removed_words").count()
    )
    assert_same_rows(counts_df, [(1, 0, 5000), (2, 90, 5000)])


def test_tiled_verification_of_large_group_matches_brute_force(spark):
    rng = random.Random(5)
    sets = [set(range(60))]
    while len(sets) < 150:
        sets.append(rng.choice(sets) ^ set(rng.sample(range(120), rng.randint(5, 19))))
    shingles_df = create_local_df(
        spark, enumerate(map(list, sets)), "key bigint, shingles array<bigint>"
    )
    candidates_df = create_local_df(
        spark, [(0, key) for key in range(1, 150)], "pivot bigint, key bigint"
    )
    components_df = connected_components(
        link_similar_sets(candidates_df, shingles_df, 0.8, block_shingles=900)
    )
    expected = {
        key: root
        for key, root in enumerate(brute_force_components(sets, similar))
        if key != root
    }
    assert 20 < len(expected) < 140 and dict(components_df.collect()) == expected


def test_tuned_banding_meets_target_recall():
    banding = Banding.tuned(0.8, 0.999)
    assert banding == Banding(bands=14, rows=4)
    shingles = np.random.default_rng(0).integers(0, 2**63, (3000, 100))
    sizes = np.full(len(shingles), 90)
    a, b = (
        banding.buckets(part.ravel(), sizes)
        for part in (shingles[:, :90], shingles[:, 10:])
    )
    assert (a == b).any(axis=1).mean() > 0.997
    assert (a == b).mean() == pytest.approx(0.8**4, abs=0.01)


def test_empty_input(spark):
    assert remove_repeated_passages(make_documents(spark, [])).collect() == []
