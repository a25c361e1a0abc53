"""Write copies of the source tables with extra edge cases. All added values are synthetic."""

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gaugeworks.plans.measurements import HEADERS
from gaugeworks.plans.training.matrix import INPUTS, TARGETS

TEXTS = [
    "",
    " ",
    "\t x\n",
    "a,b",
    '"q"',
    'a"b',
    "two\nlines",
    "cr\rx",
    "crlf\r\n",
    "é𝄞",
    "\\",
]
TEXTS += [
    "a\\b\\",
    "None",
    "NA",
    "%41",
    "it's",
    "a/b",
    "..",
    "y" * 300,
    "\xa0p",
    "`",
    "*[a]:?",
]
NUMBERS = [
    "-0",
    "0",
    "1e150",
    "-1e150",
    "5e-324",
    " 1 ",
    "1.",
    ".5e+1",
    "1e",
    "1_0",
    "1f",
]
TIMES = [
    "2024-03-10 02:30:00",
    "0001-01-01 00:00:00",
    "2024-02-30 00:00:00",
    "2024-01-01 00:00:60",
]
ARCHIVE_TIMES = [
    "20240310_023000",
    "00010101_000000_",
    "99991231_235959",
    "20240101_0000",
    None,
]
DOUBLES = [math.nan, math.inf, -math.inf, -0.0, 0.0, None]
VECTORS = [None, [], [None] * 8, [math.inf, -0.0, 0, 1, 1, None, math.nan, -1], [1] * 3]

HEADER = b"id,name,amount,booked_on"
FILE_CONTENTS = [
    b"\xef\xbb\xbf",
    b"\n\n" + HEADER,
    HEADER + b" \n",
    HEADER
    + b'\n""\n \n,,,\nab,c"d,"1,,2",0001-01-01\r\nx\ry,\x00,\xc2\xa0 5 ,2024-02-30',
    HEADER + b'\r\n1,"a\r\n\r\nb",+1.5,9999-12-31\r\n',
    HEADER + b'\n1,\xed\xa0\x80\x85,"NA",1582-10-10\n',
    HEADER + b"\n1,a,1,2024-01-01,\n",
    HEADER + b'\n1,"a""',
]


def write_edge_case_tables(source_dir: str, target_dir: Path) -> str:
    tables = {
        path.stem: pq.read_table(path)
        for path in sorted(Path(source_dir).glob("*.parquet"))
    }
    rows_by_table = {name: table.to_pylist() for name, table in tables.items()}
    rng = random.Random(1)
    _add_edge_case_rows(rows_by_table, rng)
    for name, columns, values, probability in [
        ("measurements", ["file_name"], [*TEXTS, "a.alg", "a", "a.csv"], 0.02),
        ("measurements", [*HEADERS, "value", "last_write_time"], [*TEXTS, None], 0.01),
        ("measurements", ["value"], NUMBERS, 0.03),
        ("measurements", ["last_write_time"], TIMES, 0.01),
        ("training_matrix", ["path"], TEXTS, 0.2),
        ("training_matrix", [*INPUTS, *TARGETS], DOUBLES, 0.004),
        ("book_calls", ["title", "new_title"], [*TEXTS, None], 0.3),
        ("book_calls", ["pages", "new_pages"], [0, 1, None, 2**63 - 1], 0.6),
        ("spec_limits", ["lower_limit", "upper_limit"], DOUBLES, 0.3),
        ("embeddings", ["embedding"], VECTORS, 0.1),
        ("documents", ["text"], [*TEXTS, None], 0.2),
        (
            "lineitem",
            ["l_linenumber", "l_quantity", "l_returnflag", "l_shipdate"],
            [None],
            0.02,
        ),
    ]:
        for row in rows_by_table[name]:
            row.update(
                {c: rng.choice(values) for c in columns if rng.random() < probability}
            )
    for name, table in tables.items():
        rng.shuffle(rows_by_table[name])
        pq.write_table(
            pa.Table.from_pylist(rows_by_table[name], table.schema),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)


def write_empty_tables(source_dir: str, target_dir: Path) -> str:
    """Copy the small config tables unchanged and write all other tables with zero rows."""
    for path in Path(source_dir).glob("*.parquet"):
        table = pq.read_table(path)
        is_config_table = path.stem.startswith(("feature_", "model_", "spec_", "feed_"))
        pq.write_table(
            table if is_config_table else table.slice(0, 0), target_dir / path.name
        )
    return str(target_dir)


def _add_edge_case_rows(
    rows_by_table: dict[str, list[dict]], rng: random.Random
) -> None:
    uploads = [
        {
            "upload_id": 10**6 + i,
            "env": rng.choice(["prod", " PROD\n", "qa", ""]),
            "feed": rng.choice(
                ["launch list", "unit_tree", "price.floors", "rebates", None]
            ),
            "bucket": rng.choice(TEXTS),
            "object_key": rng.choice([*TEXTS, "a/", "/a", "a+b/c+%2B"]),
            "archive_path": rng.choice(TEXTS),
            "archive_time": rng.choice(ARCHIVE_TIMES),
            "content": rng.choice(FILE_CONTENTS),
        }
        for i in range(120)
    ]
    for upload in uploads[::10]:
        upload["content"] = HEADER + b'\n"a"b,c'
    rows_by_table["uploads"] += uploads + uploads[:20]
    rows_by_table["feature_rules"] += [
        {"rule_no": -1, "label": "never", "header_1_in": []},
        {
            "rule_no": 0,
            "label": "odd",
            "header_1_in": [None, "None"],
            "header_2_prefixes": [""],
        },
    ]
    rows_by_table["model_manifest"] += [
        {"line_no": -1, "model_name": "deck_c", "inputs": None, "outputs": "ignored"},
        {"line_no": 100, "model_name": "", "inputs": ",", "outputs": '"q" x,,"q" x'},
        {"line_no": 101, "model_name": "unregistered", "inputs": "a", "outputs": "b"},
    ]
    coefficients = {"intercepts": [1.0, 2.0, 3.0], "weights": [[2.0, 1.0]] * 3}
    rows_by_table["model_versions"] += [
        {"model_name": "", "version": 1, "stage": "production", **coefficients},
        {"model_name": "deck_b", "version": 7, "stage": "production", **coefficients},
    ]
    paths = [
        ".txt",
        ".h/.x.crc",
        "a:b/c*[d].txt",
        "q%20 .txt",
        "_SUCCESS",
        "k=v/a",
        "y" * 255,
    ]
    rows_by_table["photo_files"] += [
        {"photo_id": -n, "path": path} for n, path in enumerate(paths, 1)
    ]
