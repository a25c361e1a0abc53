"""Exact token counts for texts of any length, using overlapping chunks.

A tokenizer needs around 100 bytes of memory per character, so long texts are encoded in
overlapping chunks. Tokens are unreliable near a chunk's edges but correct in its interior.
Adjacent chunks are merged where both produce the same tokens at the same offsets over a span
longer than any special token or pre-tokenizer lookahead. That boundary is stable because:

- the pre-tokenizer regex has no lookbehind, so two scans that agree there agree from there on;
- a token sequence is a valid BPE encoding if and only if every adjacent pair is the encoding of
  its own text, and after the merge every adjacent pair comes from one of two valid encodings.

If no such span exists, the overlap is doubled. Once it covers the chunk, the chunk size is doubled.
"""

import base64
import os
import re
from collections.abc import Callable, Iterable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame

from gaugeworks.llm.batches import map_texts

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256
MAX_VOCABULARY_BYTES = 64 * 2**20

# Pre-tokenizer regex for byte-level vocabularies that contain only merge ranks.
RANKS_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_LOOK_AHEAD = 16
_MAX_CACHED_CHARS = 2**22
_UP_TO_WORD_END = re.compile(r"\s*+\S++(?:[^\S \n]\s*+\S*+)*+|\s++")


class Encoder(NamedTuple):
    """The tokenizer interface required for chunked counting.

    Attributes:
        count: returns the number of tokens in a text.
        locate: returns the starting character offset and an integer ID for each token in a text.
        reach: the maximum distance, in characters, at which a chunk edge affects pre-tokenization.
    """

    count: Callable[[str], int]
    locate: Callable[[str], tuple[np.ndarray, np.ndarray]]
    reach: int = _LOOK_AHEAD


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def count_tokens(
    df: DataFrame,
    vocab_path: str,
    text_col: str = "text",
    *,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Add an ``n_tokens`` column with each text's token count, or 0 for null or empty text.

    No BOS or EOS token is added, and truncation and padding are disabled.

    Args:
        vocab_path: a local BPE vocabulary file: ``.json`` for tokenizers, ``.model`` for
            sentencepiece or ``.tiktoken``. It is broadcast, so executors need no local copy.
    """
    if not 0 < overlap_chars < chunk_chars:
        raise ValueError("The overlap must be positive and shorter than a chunk")
    path = Path(vocab_path)
    if (
        path.suffix not in _ENCODER_LOADERS
        or path.stat().st_size > MAX_VOCABULARY_BYTES
    ):
        raise ValueError(
            f"Not a vocabulary file of at most {MAX_VOCABULARY_BYTES} bytes: {path}"
        )
    content = df.sparkSession.sparkContext.broadcast(path.read_bytes())
    suffix = path.suffix

    def make_batch_counter():
        encoder = load_encoder(content.value, suffix)
        return lambda texts: [
            count_tokens_chunked(t, encoder, chunk_chars, overlap_chars) for t in texts
        ]

    return df.withColumn("n_tokens", map_texts(text_col, "bigint", make_batch_counter))


def load_encoder(content: bytes, suffix: str) -> Encoder:
    """Load an encoder from a vocabulary file's contents, choosing the format by file extension."""
    return _ENCODER_LOADERS[suffix](content)


def count_tokens_chunked(
    text: str, encoder: Encoder, chunk_chars: int, overlap_chars: int
) -> int:
    """Count the tokens in a text by encoding it in chunks."""
    while len(text) > chunk_chars:
        total = _try_count_chunked(text, encoder, chunk_chars, overlap_chars)
        if total is not None:
            return total
        chunk_chars *= 2
    return encoder.count(text)


def _try_count_chunked(
    text: str, encoder: Encoder, chunk_chars: int, overlap_chars: int
) -> int | None:
    """Return the token count, or None if no overlap aligns two adjacent chunks of this size."""

    def encode_chunk(start: int, end: int) -> np.ndarray:
        offsets, ids = encoder.locate(text[start:end])
        return np.column_stack([offsets + start, ids])

    # ``left`` holds the tokens after the last merge boundary; ``total`` counts those before it.
    total, left = 0, encode_chunk(0, chunk_chars)
    for chunk_edge in range(chunk_chars, len(text), chunk_chars):
        overlap = overlap_chars
        start_idx = len(left)
        boundary = None
        while boundary is None:
            if start_idx == 0:
                return None
            # Start on a token boundary to keep both chunks aligned within long repeated sequences.
            start_idx = min(
                start_idx - 1, int(np.searchsorted(left[:, 0], chunk_edge - overlap))
            )
            right = encode_chunk(int(left[start_idx, 0]), chunk_edge + chunk_chars)
            boundary = _find_common_boundary(left[start_idx:], right, 2 * encoder.reach)
            overlap *= 2
        total = total + start_idx + boundary[0]
        left = right[boundary[1] :]
    return total + len(left)


def _find_common_boundary(
    left: np.ndarray, right: np.ndarray, span: int
) -> tuple[int, int] | None:
    """Return both start indices of the first shared token run covering ``span`` characters."""
    offsets, left_indices, right_indices = np.intersect1d(
        left[:, 0],
        right[: np.searchsorted(right[:, 0], left[-1, 0]), 0],
        return_indices=True,
    )
    ends = np.searchsorted(left[:, 0], offsets + span) + 2
    for i, j, end in zip(left_indices.tolist(), right_indices.tolist(), ends.tolist()):
        if end <= len(left) and np.array_equal(left[i:end], right[j : j + end - i]):
            return i, j
    return None


def _load_json_encoder(content: bytes) -> Encoder:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def count_batch(texts: list[str]) -> Iterable[int]:
        return map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))

    def locate(text: str) -> tuple[np.ndarray, np.ndarray]:
        encoding = tokenizer.encode(text, add_special_tokens=False)
        is_word_start = np.diff(np.array(encoding.word_ids, int), prepend=-1) != 0
        offsets = np.array([start for start, _ in encoding.offsets], int)
        return offsets, 2 * np.array(encoding.ids, int) + is_word_start

    added_lengths = [
        len(token.content) for token in tokenizer.get_added_tokens_decoder().values()
    ]
    can_cache = _splits_at_word_ends(tokenizer)
    count = (
        _make_cached_counter(count_batch)
        if can_cache
        else lambda text: sum(count_batch([text]))
    )
    return Encoder(count, locate, max([_LOOK_AHEAD, *added_lengths]))


def _splits_at_word_ends(tokenizer: tokenizers.Tokenizer) -> bool:
    """Check if whitespace after a word is always a stable boundary, as in plain byte-level BPE."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.rstrip or re.search(r"\s", token.content) for token in added_tokens
        )
    )


def _make_cached_counter(
    count_batch: Callable[[list[str]], Iterable[int]],
) -> Callable[[str], int]:
    """Build a token counter that caches counts per word and tokenizes only cache misses."""
    cache: dict[str, int] = {}
    cached_chars = 0

    def count(text: str) -> int:
        nonlocal cache, cached_chars
        if cached_chars > _MAX_CACHED_CHARS:
            cache, cached_chars = {}, 0
        words = _UP_TO_WORD_END.findall(text)
        uncached_words = list(set(words).difference(cache))
        cache.update(zip(uncached_words, count_batch(uncached_words)))
        cached_chars += sum(map(len, uncached_words))
        return sum(map(cache.__getitem__, words))

    return count


def _load_sentencepiece_encoder(content: bytes) -> Encoder:
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)

    def locate(text: str) -> tuple[np.ndarray, np.ndarray]:
        encoding = processor.encode(text, out_type="offset_mapping")
        offsets = np.array([start for start, _ in encoding["offsets"]], int)
        return offsets, np.array(encoding["ids"], int)

    return Encoder(lambda text: len(processor.encode(text)), locate)


def _load_tiktoken_encoder(content: bytes) -> Encoder:
    lines = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
    encoding = tiktoken.Encoding(
        "ranks", pat_str=RANKS_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    byte_lengths = np.zeros(max(ranks.values()) + 1, int)
    byte_lengths[list(ranks.values())] = list(map(len, ranks))

    def locate(text: str) -> tuple[np.ndarray, np.ndarray]:
        ids = np.array(encoding.encode_ordinary(text), int)
        byte_to_char = (
            np.cumsum(np.frombuffer(text.encode(), np.uint8) >> 6 != 0b10) - 1
        )
        return byte_to_char[np.cumsum(byte_lengths[ids]) - byte_lengths[ids]], ids

    return Encoder(lambda text: len(encoding.encode_ordinary(text)), locate)


_ENCODER_LOADERS = {
    ".json": _load_json_encoder,
    ".model": _load_sentencepiece_encoder,
    ".tiktoken": _load_tiktoken_encoder,
}
