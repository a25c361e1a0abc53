import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col

from gaugeworks.llm import language, queries
from gaugeworks.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_language,
    keep_known_languages,
)
from gaugeworks.workspace import create_local_df
from tests.llm.samples import make_documents, read_table_rows, with_conflicting_columns

LABELLED_TEXTS = [
    ("the weather is nice and the children are playing with their friends", "en"),
    ("where would you like to go this evening", "en"),
    ("das Wetter ist schön und die Kinder spielen mit ihren Freunden", "de"),
    ("погода хорошая и дети играют со своими друзьями", "ru"),
    ("unlabelled", None),
    (None, "fr"),
]


def fit(spark, rows, **options):
    return fit_language_model(
        create_local_df(spark, rows, "text string, lang string"), **options
    )


def predict(spark, model, texts):
    predictions_df = identify_language(
        with_conflicting_columns(make_documents(spark, enumerate(texts))), model
    )
    return [
        (row.lang_pred, row.score) for row in predictions_df.orderBy("doc_id").collect()
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark, LABELLED_TEXTS)


def test_predicts_language_of_held_out_documents(spark, medium_data):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(medium_data, "documents")
    }
    rows = queries.document_languages(spark, medium_data).collect()
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )


def test_edge_case_texts(spark, model):
    assert model.languages == ("en", "de", "ru")
    german_with_english_prefix = "the children " * 50 + "die Kinder spielen " * 40_000
    texts = [
        None,
        "",
        "12 + 3!",
        "́",
        "ДЕТИ играют",
        german_with_english_prefix,
        "字",
        "字",
    ]
    predictions = predict(spark, model, texts)
    assert predictions[:4] == [("und", 0.0)] * 4
    assert predictions[4] == ("ru", 1.0) and predictions[5][0] == "de"
    assert predictions[6:] == [("en", 0.0)] * 2


def test_score_corrects_for_false_positives(spark, model):
    noise = (np.random.default_rng(0).random(model.slices.shape) < 0.9).astype(np.uint8)
    saturated_model = LanguageModel(model.languages, model.orders, model.slices | noise)
    text = (
        LABELLED_TEXTS[2][0] + " qzx vbnq xxkj wqpz jjyq zzkv qqwx ppzk yyxq kkzj" * 2
    )
    assert saturated_model.false_positive_rates()[0] > 0.7
    [(lang, score)] = predict(spark, saturated_model, [text])
    assert lang == "de" and score < 0.7


def test_supports_language_bitmask_wider_than_one_byte(spark):
    rng = random.Random(0)
    alphabets = {
        f"l{n:02}": [chr(0x4E00 + 5 * n + i) for i in range(5)] for n in range(11)
    }
    rows = [
        ("".join(rng.choices(letters, k=400)), lang)
        for lang, letters in alphabets.items()
    ]
    predictions = predict(spark, fit(spark, rows), [text[::-1] for text, _ in rows])
    assert [lang for lang, _ in predictions] == list(alphabets)


def test_sampling_is_invariant_to_duplicates_and_partitioning(spark, small_data):
    docs = spark.read.parquet(f"{small_data}/documents.parquet")
    duplicated_df = docs.union(docs.filter(col("doc_id") < 50)).repartition(5)
    expected, actual = (
        fit_language_model(df, texts_per_language=20) for df in (docs, duplicated_df)
    )
    assert expected.languages == actual.languages and np.array_equal(
        expected.slices, actual.slices
    )


def test_filter_keeps_known_language_rows_unchanged(spark, model):
    rows = [(1, "the children"), (1, "the children"), (None, "die Kinder")]
    docs = with_conflicting_columns(
        make_documents(spark, [*rows, (2, "qzx vbq"), (3, None), (4, "42")])
    )
    assert keep_known_languages(docs, model).collect() == docs.collect()[:3]


def test_empty_training_set_and_empty_input(spark, model):
    empty_model = fit(spark, [])
    assert predict(spark, empty_model, ["words"]) == [("und", 0.0)]
    docs = make_documents(spark, [(1, "words"), (2, "42"), (3, None)])
    assert keep_known_languages(docs, empty_model).collect() == [(1, "words")]
    assert predict(spark, model, []) == []


def test_chunking_does_not_change_scores(spark, model, monkeypatch):
    texts = ["the children spielen qzx", "", "погода ist schön und nice", "friends" * 9]
    expected = predict(spark, model, texts)
    monkeypatch.setattr(language, "_CHARS_AT_ONCE", 3)
    assert predict(spark, model, texts) == expected
