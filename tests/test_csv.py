"""Tests for CSV reading and writing. Malformed files and encoding edge cases are synthetic."""

import csv
import gzip
import io
import random
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, transform

from gaugeworks.functions import csv_text
from gaugeworks.sources import csv_pieces
from gaugeworks.sources.csv_files import (
    export_csv,
    parse_csv_contents,
    read_csv_inferred,
    write_csv_per_group,
)
from gaugeworks.sources.csv_pieces import BLOCK_BYTES_SETTING
from gaugeworks.sources.ordered_csv import read_ordered_csv
from gaugeworks.workspace import create_local_df
from tests.helpers import assert_same_rows, evaluate_expression, settings

EDGE_CASE_VALUES = ["plain", " padded ", 'a "q", b', "two\nlines", "cr\r\nlf"]
EDGE_CASE_VALUES += ["back\\slash", "é𝄞", "\n\n", "#"]
FILES_SCHEMA = "n int, path string, content binary"
SMALL_BLOCK_SETTINGS = {BLOCK_BYTES_SETTING: 400}


def random_text(rng: random.Random, length: int) -> str:
    tokens = ["x", "é", " ", ",", '"', '""', "\n", "\r\n", "\\"]
    return "".join(rng.choices(tokens, [6, 1, 1, 2, 2, 1, 3, 1, 1], k=length))


def standard_records(body: str) -> list[list[str]] | None:
    """The records according to the standard reader, or None if a quote stays open."""
    *records, last = csv.reader(io.StringIO(body + "\nend", newline=""))
    return [record for record in records if record] if last == ["end"] else None


def has_text_after_closing_quote(body: str) -> bool:
    try:
        list(csv.reader(io.StringIO(body, newline=""), strict=True))
    except csv.Error:
        return True
    return False


def pad_record(record: list[str], width: int) -> list:
    return [field or None for field in record + [""] * width][:width]


def parse(spark, contents: list):
    files_df = create_local_df(spark, enumerate(contents), "file int, content binary")
    return parse_csv_contents(files_df, ["a", "b", "c"]).collect()


def test_parsing_matches_stdlib_csv_reader(spark):
    rng = random.Random(4)
    bodies = [random_text(rng, rng.randrange(25)) for _ in range(1500)]
    parsed = parse(spark, [f"a,b,c\n{body}".encode() for body in bodies])
    expected, malformed_ids = [], set()
    for file_id, records in enumerate(map(standard_records, bodies)):
        if records is None or any(len(record) > 3 for record in records):
            malformed_ids.add(file_id)
        elif has_text_after_closing_quote(bodies[file_id]):
            malformed_ids.add(file_id)
        else:
            expected += [
                (file_id, None, n, *pad_record(record, 3))
                for n, record in enumerate(records)
            ]
    assert {row.file for row in parsed if row.problem} == malformed_ids
    assert_same_rows([row for row in parsed if row.row_no is not None], expected)


def test_detects_encoding_per_file(spark):
    text, bom = "a,b,c\ncafé,x\ry", b"\xef\xbb\xbf"
    contents = [text.encode(), bom + text.encode(), bom + text.encode("latin-1")]
    parsed = parse(spark, [*contents, text.encode() + b",\xff"])
    rows = [(row.a, row.b, row.c) for row in parsed if row.row_no == 0]
    assert rows == [("café", "x\ry", None)] * 3 + [("cafÃ©", "x\ry", "ÿ")]


def test_malformed_files_report_error_reason(spark):
    cases = {
        None: "no content",
        b"": "first record",
        b"a,b,c,d\n": "first record",
        b'a,b,c\n1,"open\n2': "stays open",
        b'a,b,c\n"1"2': "continues after",
        b"a,b,c\n1,2,3,": "more than 3",
    }
    *error_rows, header_only = parse(spark, [*cases, b'\r\n"a",b,c'])
    for row, reason in zip(error_rows, cases.values(), strict=True):
        assert reason in row.problem
    assert (header_only.problem, header_only.row_no) == (None, None)


def test_large_fields_and_files_are_not_truncated(spark):
    field = 'x""\n' * 200_000
    rows = parse(spark, [(f'a,b,c\n"{field}"\n' + "1,2,3\n" * 30_000).encode()])
    assert len(rows) == 30_002 and rows[1].a == field.replace('""', '"')


def test_row_positions_are_independent_of_split_boundaries(spark, tmp_path):
    rng = random.Random(5)
    bodies = {"regular": "".join(f'{n},"é,{n}"\r\n' for n in range(300)), "empty": ""}
    while len(bodies) < 5:
        if standard_records(body := random_text(rng, 1500)):
            bodies[f"random{len(bodies)}"] = body
    for name, body in bodies.items():
        encoding = "latin-1" if name == "random2" else "utf-8-sig"
        (tmp_path / name).write_bytes(f"A,B\n{body}".encode(encoding))
    with settings(spark, SMALL_BLOCK_SETTINGS):
        rows = (
            read_ordered_csv(spark, str(tmp_path), ["a", "b"])
            .rows.drop("row_order")
            .collect()
        )
    expected = [
        (name, position, *pad_record(record, 2))
        for name, body in bodies.items()
        for position, record in enumerate(standard_records(body))
    ]
    assert_same_rows(
        [(row.file.rpartition("/")[2], *row[1:]) for row in rows], expected
    )


def test_rejects_only_files_with_oversized_records(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_pieces, "LONGEST_RECORD_BYTES", 50)
    for name, body in {
        "fine": "1",
        "line": "x" * 200,
        "quoted": '"' + "x\n" * 100 + '"',
    }.items():
        (tmp_path / name).write_text(f"a\n{body}\n2\n")
    with settings(spark, {BLOCK_BYTES_SETTING: 20}):
        df, rejected_df = read_ordered_csv(spark, str(tmp_path), ["a"])
    assert_same_rows(df.select("file", "a"), [("fine", "1"), ("fine", "2")])
    assert_same_rows(
        rejected_df,
        [(name, csv_pieces.RECORD_TOO_LONG_ERROR) for name in ("line", "quoted")],
    )


def test_resolves_columns_from_each_file_header(spark, tmp_path):
    (tmp_path / "1.csv").write_text("FileName,extra,Value\nf,x,007\n")
    (tmp_path / "2.csv").write_text('reading,"file name"\nNA,g\n')
    aliases = {"value": "reading"}
    df = read_ordered_csv(
        spark, str(tmp_path), ["file_name", "value"], aliases, ["NA"]
    ).rows
    sorted_rows = sorted(df.drop("file", "position").collect())
    assert [row[1:] for row in sorted_rows] == [("f", "007"), ("g", None)]
    with pytest.raises(ValueError, match="2.csv: it has no column extra"):
        read_ordered_csv(spark, str(tmp_path), ["extra"]).all_rows()


def test_every_file_is_either_read_or_reported(spark, tmp_path):
    marker_files = ["_SUCCESS", ".a.txt.crc", ".123.pending"]
    for name in ["a.txt", "_b.txt", ".c.txt", *marker_files]:
        (tmp_path / name).write_text(f"a\n{name}\n\n")
    (tmp_path / "cut.csv").write_text('a\n1\n"open\n2\n')
    (tmp_path / "more.txt").mkdir()
    df, rejected_df = read_ordered_csv(spark, str(tmp_path), ["a"])
    assert [row.a for row in df.orderBy("row_order").collect()] == [
        ".c.txt",
        "_b.txt",
        "a.txt",
    ]
    assert_same_rows(
        rejected_df, [("cut.csv", "a quote stays open"), ("more.txt", "it is a folder")]
    )
    assert (
        read_ordered_csv(spark, str(tmp_path), ["a"], suffix=".txt").all_rows().count()
        == 3
    )


def test_writes_one_sorted_file_per_group_with_skewed_keys(
    spark, tmp_path, many_partitions
):
    rows = [
        ("hot" if n % 5 else f"g{n % 3}", -n, EDGE_CASE_VALUES[n % 9])
        for n in range(900)
    ]
    df = create_local_df(spark, rows, "name string, n int, text string")
    write_csv_per_group(df, str(tmp_path), col("name"), "n", ["n", "text"])
    assert sorted(path.name for path in tmp_path.iterdir()) == ["g0", "g1", "g2", "hot"]
    for path in tmp_path.iterdir():
        expected = [
            [str(n), text] for name, n, text in sorted(rows) if name == path.name
        ]
        assert standard_records(path.read_bytes().decode()) == [
            ["n", "text"],
            *expected,
        ]


def test_export_round_trips_and_replaces_previous_export(spark, tmp_path):
    rows = [(text, 0.1 * 10.0**-n, n) for n, text in enumerate(EDGE_CASE_VALUES)]
    df = create_local_df(spark, rows, "text string, x double, n int")
    first = export_csv(df, str(tmp_path), index="n")
    assert_same_rows(
        read_csv_inferred(spark, first.folders()), [(n, t, x) for t, x, n in rows]
    )
    second = export_csv(df, str(tmp_path), index="n", with_index=False)
    assert_same_rows(
        read_csv_inferred(spark, second.folders()), [row[:2] for row in rows]
    )


def test_unquoted_lines_are_counted_in_bulk(monkeypatch):
    pattern_spy = Mock(wraps=csv_pieces._NEXT_RECORD)
    monkeypatch.setattr(csv_pieces, "_NEXT_RECORD", pattern_spy)
    lines = b"1,2\n" * 500 + b'3,"4\n5"\n' + b"6,7\r\n" * 500
    assert csv_pieces._find_record_ends(lines + b'"8\n', 0, 10_000) == (
        1001,
        4,
        len(lines),
        True,
    )
    assert pattern_spy.match.call_count == 3


def test_split_parser_matches_column_expression_parser(spark):
    rng, bodies = random.Random(11), []
    fields = [
        "",
        "x",
        " é",
        "NA",
        "007",
        '""',
        'a"b',
        '"a""b"',
        '"a,\r\n\nb"',
        '"a"b"',
        "\\",
    ]
    fields += ["\ufeff", "x\ry", '"long enough\0 to be scanned, in bulk"', "one,more"]
    for _ in range(1500):
        widths = rng.choices([3, 2], [15, 1], k=rng.randrange(4))
        lines = ["a,b,c", *(",".join(rng.choices(fields, k=width)) for width in widths)]
        line_sep = rng.choice(["\n", "\r\n", "\n\r\n\n"])
        bodies.append(
            line_sep.join(lines) + rng.choice(["", "\n", "\n\n", "\r\n", "\r"])
        )
    parse_expr = transform(csv_text.split_records("v"), csv_text.split_fields)
    for body, (_, *records) in zip(
        bodies, evaluate_expression(spark, parse_expr, bodies), strict=True
    ):
        count, columns = csv_pieces._parse_split(body.encode("utf-8-sig"), [2, 0, 1])
        expected = [
            [(record + [None] * 2)[index] for record in records] for index in (2, 0, 1)
        ]
        assert (count, [column.to_pylist() for column in columns]) == (
            len(records),
            expected,
        )
