"""Detect and mask personal data (PII) and secrets.

For each kind of data, a regex finds candidate spans, a validator such as a checksum confirms them,
and nearby context words raise or lower the confidence score. All patterns run in linear time.
"""

import ipaddress
import re
import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, when

from gaugeworks.functions.basic import column
from gaugeworks.llm.batches import map_texts

MIN_SCORE = 0.5
CONTEXT_CHARS = 48
SUPPORT, DOUBT = 0.3, 0.2

_SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint, score: double>>"


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one kind of personal data.

    Attributes:
        pattern: regex for candidate spans, matched left to right without overlaps.
        confirm: validates a candidate's text; invalid candidates are dropped, not shortened.
        score: base score of a validated span, before context adjustments.
        supporting, doubting: space-separated context words that raise or lower the score.
        prefix_chars: if set, at least one of these characters must precede the match, and the span
            extends left over all of them. Matching this prefix in the regex would rescan it from
            every position.
        telltale: Spark-compatible prefilter regex that must match every text containing a span.
    """

    kind: str
    pattern: str
    confirm: Callable[[str], bool]
    score: float
    supporting: str = ""
    doubting: str = ""
    prefix_chars: str = ""
    telltale: str = "[0-9@]"

    def find(self, text: str) -> Iterator[Span]:
        min_start = 0
        for match in re.finditer(self.pattern, text):
            start, end = match.span()
            if self.prefix_chars:
                start = min_start + len(text[min_start:start].rstrip(self.prefix_chars))
                min_start = end if start < match.start() else start
                if min_start == start:
                    continue
            if self.confirm(text[start:end]):
                yield Span(
                    self.kind, start, end, self._score_in_context(text, start, end)
                )

    def _score_in_context(self, text: str, start: int, end: int) -> float:
        context = f"{text[max(start - CONTEXT_CHARS, 0) : start]} {text[end : end + CONTEXT_CHARS]}"
        words = set(re.findall(r"[^\W\d_]+", context.lower()))
        boost = SUPPORT * (not words.isdisjoint(self.supporting.split()))
        penalty = DOUBT * (not words.isdisjoint(self.doubting.split()))
        return round(min(max(self.score + boost - penalty, 0), 1), 6)


def passes_luhn(number: str) -> bool:
    """Return whether the number has 13 to 19 digits and a valid Luhn check digit."""
    digits = _digits(number)[::-1]
    if not 13 <= len(digits) <= 19:
        return False
    weighted = (int(digit) * (1 + index % 2) for index, digit in enumerate(digits))
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Return whether the account number has a valid IBAN length and ISO 7064 check digits."""
    compact = account.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ipv4(address: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in address.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(address: str) -> bool:
    try:
        return ipaddress.IPv6Address(address) is not None and len(_digits(address)) >= 3
    except ValueError:
        return False


def _is_phone(number: str) -> bool:
    return 9 <= len(_digits(number)) <= 15


def _is_social_security_number(number: str) -> bool:
    area, group, serial = map(int, number.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _looks_random(token: str) -> bool:
    return (
        len(re.findall("[0-9][A-Za-z]|[A-Za-z][0-9]", token)) >= 3
        and len(set(token)) >= 10
    )


_CARD_WORDS = "card credit debit visa mastercard amex payment karte carte tarjeta"
_PHONE_WORDS = "phone telephone tel mobile call fax telefon téléphone teléfono"
_HOST_WORDS = "ip address host server client login"
_CATALOG_WORDS = "isbn ean order invoice serial tracking"

# Broad patterns for the four common kinds. Their scores meet the default threshold in any context.
COMMON_RECOGNIZERS = (
    Recognizer(
        "email",
        r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        bool,
        0.9,
        "email mail contact mailto correo courriel",
        prefix_chars=string.ascii_letters + string.digits + "._%+-",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ipv4,
        0.7,
        _HOST_WORDS,
        "version release",
    ),
    Recognizer(
        "card", r"[0-9](?:[ -]?[0-9])++", passes_luhn, 0.8, _CARD_WORDS, _CATALOG_WORDS
    ),
    Recognizer("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, 0.7, _PHONE_WORDS),
)
# Stricter patterns that also detect card or phone numbers adjacent to another number, plus less
# common kinds. Those scoring below the default threshold require a supporting context word.
FURTHER_RECOGNIZERS = (
    Recognizer(
        "card_number",
        r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9])",
        passes_luhn,
        0.6,
        _CARD_WORDS,
        _CATALOG_WORDS,
    ),
    Recognizer(
        "phone_number",
        r"(?:\+[0-9]{1,3} ?)?\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        _is_phone,
        0.6,
        _PHONE_WORDS,
        _CATALOG_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w.+-])[0-9]{2,5}(?:[ ./-][0-9]{2,8}){1,4}(?!\w)",
        _is_phone,
        0.3,
        _PHONE_WORDS,
        _CATALOG_WORDS,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7} [A-Z0-9]{0,3}[0-9])\b",
        passes_mod_97,
        0.8,
        "iban account bank transfer konto compte cuenta",
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _is_social_security_number,
        0.5,
        "ssn social security taxpayer",
        _CATALOG_WORDS,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])",
        _is_ipv6,
        0.6,
        _HOST_WORDS,
    ),
    Recognizer(
        "secret",
        r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+",
        _looks_random,
        0.3,
        "token key apikey secret password passwd bearer credential",
        "commit checksum digest",
    ),
)
RECOGNIZERS = COMMON_RECOGNIZERS + FURTHER_RECOGNIZERS


def find_personal_data(
    docs: DataFrame,
    text: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    least_score: float = MIN_SCORE,
) -> DataFrame:
    """Add a ``personal_data`` array with each span's ``kind``, ``start``, ``end`` and ``score``.

    Offsets are code point positions in the full text, with an exclusive end. Spans are ordered by
    recognizer, then by start. Spans of different kinds may overlap, but an identical range is
    reported only for the first kind that detects it. Null or empty text yields an empty array.
    """

    def detect_batch(texts: list[str]) -> list[list[Span]]:
        return [_detect_spans(doc_text, recognizers, least_score) for doc_text in texts]

    candidate_text = _prefilter_text(text, recognizers)
    return docs.withColumn(
        "personal_data", map_texts(candidate_text, _SPANS_TYPE, lambda: detect_batch)
    )


def mask_personal_data(
    docs: DataFrame,
    text: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    least_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each span found by :func:`find_personal_data` with a placeholder like ``<EMAIL>``.

    Overlapping spans are merged into one placeholder, labelled with the kind of the earliest span.
    All rows are preserved. Texts with no spans, including null and empty ones, are unchanged.
    """

    def mask_batch(texts: list[str]) -> list[str | None]:
        return [
            _mask_spans(doc_text, _detect_spans(doc_text, recognizers, least_score))
            for doc_text in texts
        ]

    masked = map_texts(_prefilter_text(text, recognizers), "string", lambda: mask_batch)
    return docs.withColumn(text, coalesce(masked, column(text)))


def _prefilter_text(text: str, recognizers: Sequence[Recognizer]) -> Column:
    """Null out texts that cannot contain a span, to avoid sending them from the JVM to Python."""
    prefilter_pattern = "|".join(
        sorted({recognizer.telltale for recognizer in recognizers})
    )
    return when(column(text).rlike(prefilter_pattern), column(text))


def _detect_spans(
    text: str, recognizers: Sequence[Recognizer], least_score: float
) -> list[Span]:
    spans_by_range = {}
    for recognizer in recognizers if text else ():
        for span in recognizer.find(text):
            if span.score >= least_score:
                spans_by_range.setdefault((span.start, span.end), span)
    return list(spans_by_range.values())


def _mask_spans(text: str, spans: list[Span]) -> str | None:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]]) if spans else None
