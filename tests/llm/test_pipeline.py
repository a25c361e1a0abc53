import corpus_pipeline
from gaugeworks.workspace import create_local_df, materialize
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    replace_words,
    random_prose,
    with_conflicting_columns,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def write_data_dir(spark, data_dir, doc_rows, benchmark_rows):
    create_local_df(spark, doc_rows, SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    benchmark_df = create_local_df(spark, benchmark_rows, "item_id bigint, text string")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    long_text = random_prose(30_000, "long")
    benchmark_text = random_prose(25, "item")
    texts = [
        (1, long_text),
        (2, replace_words(long_text, [7])),
        (3, f"{random_prose(40, 3)} {benchmark_text}"),
        # The email address is synthetic.
        (4, f"{random_prose(40, 4)} someone@example.org"),
        (5, random_prose(40, 5)),
        (5, random_prose(40, 5)),
        (6, None),
        (7, ""),
        (8, "1 2 3"),
        (None, random_prose(40, 9)),
    ]
    rows = [(doc_id, text, "xx", None, None) for doc_id, text in texts]
    rows += [
        (10, random_prose(40, 10), None, "web", 0),
        (11, "совсем другой язык", None, "web", 0),
    ]
    data_dir = write_data_dir(spark, tmp_path, rows, [(1, benchmark_text)])

    docs = with_conflicting_columns(spark.read.parquet(f"{data_dir}/documents.parquet"))
    expected_ids_by_stage = [
        [0, 1, 2, 3, 4, 5, 5, 10],
        [0, 1, 3, 4, 5, 10],
        [0, 1, 4, 5, 10],
        [0, 1, 4, 5, 10],
    ]
    for (_, stage), expected_ids in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        input_docs, docs = docs, materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_docs.dtypes
        assert sorted(row.doc_id or 0 for row in docs.collect()) == expected_ids
    masked_row = docs.filter("doc_id = 4").first()
    assert (
        masked_row.text == f"{random_prose(40, 4)} <EMAIL>"
        and masked_row.n_chars == len(masked_row.text)
    )
    assert all(masked_row[name] == "mine" for name in CONFLICTING_COLUMNS)

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).collect()
    assert {row.doc_id or 0 for row in pieces} == set(expected_ids_by_stage[-1])
    assert set(corpus_pipeline.run(spark, data_dir).collect()) == set(pieces)


def test_downstream_stages_handle_null_and_empty_text(spark, tmp_path):
    rows = [(1, None, None, None, None), (2, "", None, None, None)]
    data_dir = write_data_dir(spark, tmp_path, rows, [(None, None)])
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    counts = [
        len(stage(spark, docs, data_dir).collect())
        for _, stage in corpus_pipeline.STAGES
    ]
    assert counts == [0, 1, 2, 2, 2]


def test_rerun_reuses_completed_stage_outputs(spark, tmp_path, monkeypatch):
    data_dir = write_data_dir(
        spark, tmp_path, [(1, random_prose(9, 1), "xx", None, None)], []
    )
    first_run = corpus_pipeline.write_stages(
        spark, data_dir, f"{tmp_path}/out"
    ).collect()
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    second_run = corpus_pipeline.write_stages(
        spark, data_dir, f"{tmp_path}/out"
    ).collect()
    assert len(first_run) == 1 and second_run == first_run


def test_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [], [])).collect()
        == []
    )
