"""Utilities for arrays of half-open ``(start, end)`` spans within a text."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    get,
    ifnull,
    lit,
    sort_array,
    struct,
    zip_with,
)

from gaugeworks.functions.basic import bind
from gaugeworks.llm.batches import decode_texts
from gaugeworks.llm.words import TokenizedTexts, build_case_folding_table


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans into a sorted array of disjoint spans.

    Starts and ends are sorted independently; a gap occurs where a start exceeds the previous end.
    """

    def merge_sorted_bounds(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: ifnull(start > get(ends, i - 1), lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: ifnull(end < get(starts, i + 1), lit(True))
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    starts = sort_array(spans["start"])
    ends = sort_array(spans["end"])
    return bind(struct(starts.alias("starts"), ends.alias("ends")), merge_sorted_bounds)


def total_span_length(spans: Column) -> Column:
    """Return the total length of the spans, which must not overlap."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span["end"] - span["start"]
    )


def remove_word_spans(text: Column, spans: Column) -> Column:
    """Remove already merged word spans and their trailing punctuation from the text.

    If a span in the middle of the text contains line breaks, one is preserved. Null text returns
    null.
    """

    @arrow_udf("string")
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        folding_table = build_case_folding_table()
        for texts, span_lists in batches:
            results = [
                (
                    _remove_spans(
                        doc_text,
                        TokenizedTexts([doc_text], folding_table).offsets().tolist(),
                        doc_spans,
                    )
                    if doc_text
                    else None
                )
                for doc_text, doc_spans in zip(
                    decode_texts(texts), span_lists.to_pylist()
                )
            ]
            yield pa.array(results, pa.string())

    return remove_spans_udf(text, spans)


def _remove_spans(text: str, offsets: list[int], spans: list[dict]) -> str:
    offsets = [0, *offsets[1:], len(text)]
    parts, cursor = [], 0
    for span in spans:
        start = offsets[span["start"]]
        end = offsets[span["end"]]
        prefix = text[cursor:start]
        if (
            prefix
            and end < len(text)
            and "\n" in text[start:end]
            and not prefix.endswith("\n")
        ):
            prefix = prefix.rstrip(" ") + "\n"
        parts.append(prefix)
        cursor = end
    return "".join([*parts, text[cursor:]])
