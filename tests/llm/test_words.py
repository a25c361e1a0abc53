import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from gaugeworks.llm.spans import total_span_length, merge_spans
from gaugeworks.llm.words import TokenizedTexts, build_case_folding_table
from tests.helpers import evaluate_expression

FOLDING_TABLE = build_case_folding_table()


@settings(deadline=None)
@given(st.lists(st.text("abAÉé1 .\n字", max_size=12), min_size=1, max_size=4))
def test_word_offsets_and_hashes_match_regex_tokenization(texts):
    words = TokenizedTexts(texts, FOLDING_TABLE)
    matches = [
        (n, m)
        for n, text in enumerate(texts)
        for m in re.finditer("字|[abAÉé1]+", text)
    ]
    assert list(zip(words.owners, words.offsets())) == [
        (n, match.start()) for n, match in matches
    ]
    lowercase_words = [match[0].lower() for _, match in matches]
    assert (
        len(set(lowercase_words))
        == len(set(words.hashes))
        == len(set(zip(lowercase_words, words.hashes)))
    )


def test_ngram_hash_is_position_independent_and_order_sensitive():
    def hash_bigram(text, start):
        return TokenizedTexts([text], FOLDING_TABLE).hash_ranges(
            np.array([start]), np.array([start + 2])
        )[0]

    assert (
        hash_bigram("red fox", 0)
        == hash_bigram("The quick RED, fox ran", 2)
        != hash_bigram("fox red", 0)
    )


def test_merges_overlapping_and_adjacent_spans(spark):
    span_lists = [[(5, 7), (0, 9), (9, 10), (12, 13)], []]
    data_type = "array<struct<start: int, end: int>>"
    assert evaluate_expression(spark, merge_spans(col("v")), span_lists, data_type) == [
        [(0, 10), (12, 13)],
        [],
    ]
    assert evaluate_expression(
        spark, total_span_length(merge_spans(col("v"))), span_lists, data_type
    ) == [11, 0]
