"""Vectorized 64-bit hashing of words and n-grams over batches of texts.

A word is a case-insensitive run of letters, combining marks and digits. In Chinese and Japanese
scripts, which are written without spaces, each character is treated as a word.
"""

import sys
import unicodedata

import numpy as np

# Hiragana and Katakana through the CJK Unified Ideographs.
_CJK_RANGE = (0x3040, 0x9FFF)
_LAST_MARK_CODE_POINT = 0x1E94A
_HASH_BASE = 0x9E3779B97F4A7C15


def build_case_folding_table(digits: bool = True) -> np.ndarray:
    """Build a code point lookup table that maps word characters to lowercase and others to zero."""
    points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = points.view("U1")
    is_word_char = (
        np.strings.isalnum(characters) if digits else np.strings.isalpha(characters)
    )
    non_word = np.flatnonzero(~is_word_char[: _LAST_MARK_CODE_POINT + 1]).tolist()
    is_word_char[
        [point for point in non_word if unicodedata.category(chr(point))[0] == "M"]
    ] = True
    uppercase = np.flatnonzero(np.strings.isupper(characters)).tolist()
    points[uppercase] = [ord(chr(point).lower()[0]) for point in uppercase]
    return points * is_word_char


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts into one code point array, with a newline before and after each text.

    Returns the array and the start offset of each text, followed by the total length.
    """
    points = np.frombuffer("\n".join(["", *texts, ""]).encode("utf-32-le"), np.uint32)
    return points, np.cumsum([1, *(len(text) + 1 for text in texts)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


class RangeHasher:
    """Computes a position-independent rolling hash of any range of a sequence in constant time."""

    def __init__(self, values: np.ndarray):
        powers = np.cumprod(np.full(len(values) + 1, _HASH_BASE, np.uint64))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[:-1], out=self._sums[1:])
        # These multipliers normalize a range's position: shift it to the end, then to the start.
        self._to_end = powers[::-1]
        self._to_start = np.uint64(pow(_HASH_BASE, -len(values), 2**64))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sums = (self._sums[ends] - self._sums[starts]) * self._to_end[starts]
        return mix64(sums * self._to_start).view(np.int64)


class TokenizedTexts:
    """A batch of texts split into words, which are indexed consecutively across the batch.

    Attributes:
        hashes: the hash of each word.
        bounds: the index of each text's first word, followed by the total word count.
        owners: the index of the text that each word belongs to.
        hash_ranges: hashes word sequences, given arrays of start and end word indices.
    """

    def __init__(self, texts: list[str], folding_table: np.ndarray):
        self._points, self._text_starts = code_points(texts)
        folded = folding_table.take(self._points)
        in_word = folded != 0
        in_non_cjk_word = in_word & (
            (folded < _CJK_RANGE[0]) | (folded > _CJK_RANGE[1])
        )
        is_boundary = ~(in_non_cjk_word[:-1] & in_non_cjk_word[1:])
        self._starts = np.flatnonzero(in_word[1:] & is_boundary) + 1
        self.hashes = RangeHasher(folded)(
            self._starts, np.flatnonzero(in_word[:-1] & is_boundary) + 1
        )
        self.bounds = np.searchsorted(self._starts, self._text_starts)
        self.owners = np.repeat(np.arange(len(texts)), np.diff(self.bounds))
        self.hash_ranges = RangeHasher(self.hashes.view(np.uint64))

    def ngram_starts(self, n: int) -> np.ndarray:
        """Return the starting word index of each n-gram that lies within a single text."""
        return np.flatnonzero(
            np.arange(len(self.owners)) + n <= self.bounds[1:][self.owners]
        )

    def line_bounds(self) -> np.ndarray:
        """Return the first word index of each line with words, followed by the total word count."""
        return np.unique(
            np.searchsorted(self._starts, np.flatnonzero(self._points == ord("\n")))
        )

    def offsets(self) -> np.ndarray:
        """Return the character offset of each word within its own text."""
        return self._starts - self._text_starts[self.owners]
