from pathlib import Path

import numpy as np
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeworks.llm import queries
from gaugeworks.llm.tokens import (
    Encoder,
    count_tokens,
    load_encoder,
    count_tokens_chunked,
    tokenizer_path,
)
from tests.helpers import assert_same_rows
from tests.llm.samples import (
    make_documents,
    random_prose,
    read_table_rows,
    with_conflicting_columns,
)

TOKENIZER_FILES = (
    "byte_bpe_50k.json",
    "word_bpe_49k.json",
    "piece_bpe_32k.model",
    "byte_bpe_50k.tiktoken",
)
TEXT_FRAGMENTS = [*"a \n'7=é字𝔘", "ab", " \n", "'s", "ll", "<|endoftext|>", " the"]
RUNS = st.tuples(
    st.sampled_from(TEXT_FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 7, 40, 150])
)
TEXTS = st.lists(RUNS, min_size=20, max_size=80).map(
    lambda runs: "".join(fragment * n for fragment, n in runs)
)


@pytest.fixture(scope="module", params=TOKENIZER_FILES)
def encoder(request):
    path = Path(tokenizer_path(request.param))
    return load_encoder(path.read_bytes(), path.suffix)


def reference_token_counter(name):
    if name.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(
            model_file=tokenizer_path(name)
        )
        return lambda text: len(processor.encode(text))
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path(name))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@settings(deadline=None, max_examples=150)
@given(text=TEXTS, chunk=st.integers(60, 300), overlap=st.integers(1, 59))
def test_chunked_count_matches_full_text_count(encoder, text, chunk, overlap):
    assert count_tokens_chunked(text, encoder, chunk, overlap) == encoder.count(text)


@pytest.fixture(scope="module")
def both_counts():
    path = Path(tokenizer_path(queries.VOCABULARY))
    return load_encoder(path.read_bytes(), path.suffix).count, reference_token_counter(
        path.name
    )


@settings(deadline=None, max_examples=1000)
@given(
    text=st.lists(
        st.sampled_from([*TEXT_FRAGMENTS, *"\t\r\x1c\x85\xa0\u180e\u3000"])
    ).map("".join)
)
def test_per_word_count_matches_reference_tokenizer(both_counts, text):
    encoder_count, reference_count = both_counts
    assert encoder_count(text) == reference_count(text)


@pytest.mark.parametrize(
    "text", [random_prose(3000, "text"), "字é" * 9000], ids=["prose", "unspaced"]
)
def test_expands_small_overlap_with_bounded_chunk_size(encoder, text):
    chunk_lengths = []
    spy_encoder = encoder._replace(
        locate=lambda chunk: chunk_lengths.append(len(chunk)) or encoder.locate(chunk)
    )
    assert count_tokens_chunked(text, spy_encoder, 1000, 4) == encoder.count(text)
    assert len(chunk_lengths) > 2 * len(text) / 1000 and max(chunk_lengths) < 1300


def test_falls_back_to_full_text_when_chunks_never_align():
    def locate(text):
        return np.arange(len(text)), np.arange(len(text))

    assert count_tokens_chunked("x" * 1000, Encoder(len, locate), 100, 10) == 1000


def test_corpus_counts_match_reference_tokenizer(spark, small_data):
    count = reference_token_counter(queries.VOCABULARY)
    expected = [
        (
            row["doc_id"],
            len(row["text"].encode()),
            count(row["text"]),
            count(row["text"]) > 1024,
        )
        for row in read_table_rows(small_data, "documents")
    ]
    assert_same_rows(queries.document_token_counts(spark, small_data), expected)


@pytest.mark.parametrize("name", [TOKENIZER_FILES[0], TOKENIZER_FILES[2]])
def test_edge_case_rows(spark, name):
    rows = [(1, None), (2, ""), (None, "a<|endoftext|>b"), (3, "é"), (3, "é")]
    rows.append((4, random_prose(40_000, 0)))
    counts_df = count_tokens(
        with_conflicting_columns(make_documents(spark, rows)), tokenizer_path(name)
    )
    count = reference_token_counter(name)
    assert_same_rows(
        counts_df.select("doc_id", "n_tokens"),
        [(doc_id, count(text or "")) for doc_id, text in rows],
    )
    assert count_tokens(make_documents(spark, []), tokenizer_path(name)).collect() == []
