import pytest

from gaugeworks.llm import queries
from gaugeworks.llm.license_templates import one_of, optional, replaceable
from gaugeworks.llm.licenses import Automaton, scan_licenses, split_words
from gaugeworks.llm.queries_sql import NAMED_LICENSES_SQL
from tests.helpers import assert_matches_sql
from tests.llm.samples import make_documents, random_prose, with_conflicting_columns

# The copyright holder is fictitious.
BSD_LICENSE_TEXT = """
 * Redistribution and use in source and binary forms, with or without modification, are permitted
 * provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice, this list of
 *    conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice, this list of
 *    conditions and the following disclaimer in the documentation and/or other materials provided
 *    with the distribution. {}
 * THIS SOFTWARE IS PROVIDED BY THE EXAMPLE CLUB "AS IS" AND ANY WARRANTIES ARE DISCLAIMED.
"""
BSD_THIRD_CLAUSE = """(c) Neither the name of the Example Club nor the names of its contributors may be
used to endorse or promote products derived from this software without specific prior written
permission."""
EXPECTED_LABELS = {
    "This work is licensed under the GNU General Public License, version 3.": "gpl,gpl-3.0",
    "Licensed under CC BY-NC 4.0. All rights reserved.": "all-rights-reserved,cc-by,cc-by-nc-4.0",
    "Available under a Creative Commons Attribution-ShareAlike 3.0 License": "cc-by-sa-3.0",
    "Released under the terms of the Apache Licence v2.0": "apache-2.0",
    "The MIT\n_license_ or cc by cc by, but not the MIT licenses or MİT license": "cc-by,mit",
    "mit license and apache licenseé": "",
    BSD_LICENSE_TEXT.format(""): "bsd-2-clause",
    BSD_LICENSE_TEXT.format(BSD_THIRD_CLAUSE): "bsd-3-clause",
    BSD_LICENSE_TEXT.format("").replace("are permitted", "are not permitted"): "",
    f"{random_prose(80_000, 0)} gnu general public license": "gpl",
    "": "",
    None: "",
}


def find_matches(markup, text):
    return list(Automaton.compile(markup).find(split_words(text)))


def test_optional_and_replaceable_regions():
    markup = f"a {optional('b ' + optional('c'))} {one_of('d e', 'f')} {replaceable('x', 2)} z"
    for text in ("a f z", "A, b: d e z", "a b c f one two z"):
        assert find_matches(markup, text) == [(0, len(text.split()))]
    for text in ("a c f z", "a d z", "a f one two three z", "a b z", "a f"):
        assert find_matches(markup, text) == []
    assert find_matches(f"a {optional('a')}", "a a a") == [(0, 2), (1, 3), (2, 3)]
    assert find_matches('<<var;name="who";original="a >> b";match=".+">> z', "x z") == [
        (0, 2),
        (1, 2),
    ]


@pytest.mark.parametrize(
    "markup", ["", optional("a"), "a <<endOptional>>", "a <<beginOptional>>"]
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        Automaton.compile(markup)


def test_corpus_named_licenses_match_sql(spark, medium_data):
    licenses_df = queries.document_licenses(spark, medium_data)
    assert_matches_sql(
        licenses_df.drop("labels", "score"), NAMED_LICENSES_SQL, medium_data
    )


def test_labels_notices_full_texts_and_edge_case_rows(spark, tmp_path):
    rows = [*enumerate(EXPECTED_LABELS), (None, "cc by"), (None, "cc by")]
    with_conflicting_columns(make_documents(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    licenses_df = queries.document_licenses(spark, str(tmp_path))
    assert_matches_sql(
        licenses_df.drop("labels", "score"), NAMED_LICENSES_SQL, str(tmp_path)
    )
    rows_with_id = licenses_df.dropna(subset="doc_id").orderBy("doc_id").collect()
    assert [row.labels for row in rows_with_id] == list(EXPECTED_LABELS.values())
    assert [rows_with_id[i].score for i in (0, 4, 6, -1)] == [0.9, 0.5, 1.0, 0.0]


def test_preserves_input_columns_and_handles_empty_input(spark):
    docs = with_conflicting_columns(make_documents(spark, [(1, "see the MIT license")]))
    assert scan_licenses(docs).collect() == [(*docs.first(), 4, [("mit", 0.5, 2, 4)])]
    assert scan_licenses(make_documents(spark, [])).collect() == []
