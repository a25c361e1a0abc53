import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeworks.llm import queries
from gaugeworks.llm.personal_data import (
    COMMON_RECOGNIZERS,
    find_personal_data,
    mask_personal_data,
)
from tests.llm.samples import make_documents, read_table_rows, with_conflicting_columns

# All addresses, numbers and tokens in this file are synthetic test data.
MASKING_CASES = {
    "Écrivez à a.b+c@mail.example.org.": "Écrivez à <EMAIL>.",
    "host 10.0.0.255, not 10.0.0.256": "host <IP>, not 10.0.0.256",
    "4111 1111 1111 1111 but not 4111 1111 1111 1112": "<CARD> but not 4111 1111 1111 1112",
    "4111111111111111 5555555555554444": "<CARD_NUMBER> <CARD_NUMBER>",
    "+1 (202) 555-0100 192.168.100.200": "<PHONE_NUMBER> <IP>",
    "ring +44 20 7946 0000 or +1 2": "ring <PHONE> or +1 2",
    "phone: 030 5550 1234": "phone: <LOCAL_PHONE>",
    "scores 030 5550 1234": None,
    "to GB82 WEST 1234 5698 7654 32 today": "to <IBAN> today",
    "to GB83WEST12345698765433": None,
    "number 123-45-6789": "number <SSN>",
    "order 123-45-6789, or 000-45-6789": None,
    "at 2001:db8::8a2e:370:7334 since 12:30:45": "at <IPV6> since 12:30:45",
    'token = "0a1b2c3d4e5f60718293a4b5"': 'token = "<SECRET>"',
    "revision 0a1b2c3d4e5f60718293a4b5": None,
    "root@10.1.2.3": "<EMAIL>",
    "a" * 300_000 + " " + "7" * 300_000 + ".1.1.1 @": None,
    "": None,
    None: None,
}
TEXT_FRAGMENTS = [
    *"@.-+ (a0é",
    "25",
    "256",
    "a@b",
    "1.2.",
    "4111111111111111",
    "+1 202",
    "555",
]


def is_luhn_valid(digits):
    doubled = "".join(str(int(d) * (1 + i % 2)) for i, d in enumerate(reversed(digits)))
    return sum(map(int, doubled)) % 10 == 0


def reference_spans(text):
    def extract_digits(match):
        return re.sub("[^0-9]", "", match)

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        ("ip", r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda m: 13 <= len(extract_digits(m)) <= 19
            and is_luhn_valid(extract_digits(m)),
        ),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    ]
    return [
        (kind, *m.span())
        for kind, pattern, is_valid in rules
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@settings(deadline=None, max_examples=1500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_linear_time_patterns_match_reference(text):
    actual = [
        span[:3] for recognizer in COMMON_RECOGNIZERS for span in recognizer.find(text)
    ]
    assert actual == reference_spans(text)


def test_corpus_counts_and_digests_match_reference(spark, medium_data):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(medium_data, "documents")
    }
    actual = queries.document_personal_data(spark, medium_data).collect()
    assert len(actual) == len(texts) and any("secret" in row.spans for row in actual)
    for row in actual:
        spans = reference_spans(texts[row.doc_id])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        kinds = [kind for kind, *_ in spans]
        assert row[1:5] == tuple(map(kinds.count, ("email", "ip", "card", "phone")))
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans)


def test_masking(spark):
    docs = with_conflicting_columns(
        make_documents(spark, [(None, text) for text in [*MASKING_CASES] * 2])
    )
    masked_df = mask_personal_data(docs)
    assert masked_df.dtypes == docs.dtypes
    assert [row.text for row in masked_df.collect()] == [
        masked or original for original, masked in MASKING_CASES.items()
    ] * 2


def test_context_words_adjust_score(spark):
    texts = ["𝔘 1.2.3.4", "server 1.2.3.4", "version 1.2.3.4", None]
    actual = find_personal_data(make_documents(spark, enumerate(texts))).collect()
    expected = [[("ip", 2, 9, 0.7)], [("ip", 7, 14, 1.0)], [("ip", 8, 15, 0.5)], []]
    assert [row.personal_data for row in actual] == expected


@pytest.mark.parametrize("operator", [find_personal_data, mask_personal_data])
def test_empty_input(spark, operator):
    assert operator(make_documents(spark, [])).collect() == []
