"""Tests for versioned tables, file I/O, the shared workspace and JDBC loads."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from gaugeworks import workspace
from gaugeworks.sources import files, versioned
from gaugeworks.sources.commits import CommitLog, ConcurrentWriteError
from gaugeworks.sources.jdbc import (
    SUCCESS_STATUS,
    Database,
    DatabaseError,
    get_session_database,
)
from gaugeworks.sources.versioned import VersionedTable
from gaugeworks.workspace import create_local_df, scratch_name
from tests.helpers import assert_same_rows

BOOKS = [(1, 'It\'s "é"\n𝄞 '), (2, None), (3, "x" * 40_000), (4, ""), (None, "no id")]


def ids(table: VersionedTable) -> list[int]:
    return sorted(row.id for row in table.read().collect())


def test_table_supports_idempotent_create_append_and_self_overwrite(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    assert table.create("id bigint") and ids(table) == []
    assert table.append(spark.range(2)) == 2
    assert not table.create("other string")
    assert table.append(spark.range(1)) == 1 and ids(table) == [0, 0, 1]
    snapshot_df = table.read()
    snapshot_folders = table.folders()
    table.replace(table.read().filter("id > 0"))
    assert ids(table) == [1] and snapshot_df.count() == 3
    assert table.superseded_folders() == snapshot_folders


def test_failed_write_preserves_existing_data(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(3))
    failing_col = (
        when(col("id") < 90, col("id")).otherwise(raise_error("lost")).alias("id")
    )
    with pytest.raises(PySparkException):
        table.replace(spark.range(100).select(failing_col))
    with pytest.raises(ValueError, match="holds"):
        table.append(spark.range(1).toDF("other"))
    assert ids(table) == [0, 1, 2]


def test_compaction_preserves_rows_and_skips_large_segments(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_SEGMENTS", 3)
    table = VersionedTable(spark, str(tmp_path))
    for size in (50, 1, 0, 2):
        table.append(spark.range(size, numPartitions=1), progress={"size": size})
    largest_segment = table.folders()[0]
    ids_before = ids(table)
    table.compact()
    assert len(table.folders()) == 2 and largest_segment in table.folders()
    assert ids(table) == ids_before and table.progress() == {"size": 2}


def test_commit_log_rejects_overwrite(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    for version in range(1, 7):
        log.write(version, {"text": f"é{version}"})
        assert log.latest() == (version, {"text": f"é{version}"})
    with pytest.raises(ConcurrentWriteError):
        log.write(6, {})


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_temporary_results_cleans_up_only_files_created_in_scope(spark):
    existing_df = workspace.materialize(spark.range(1))
    with workspace.temporary_results(spark):
        (temp_df,) = workspace.run_concurrently(
            lambda: workspace.materialize(spark.range(2))
        )
        assert temp_df.count() == 2
    assert not any(Path(urlparse(file).path).exists() for file in temp_df.inputFiles())
    assert existing_df.count() == 1


def test_listings_include_empty_and_hidden_files(spark, tmp_path):
    contents = {
        "_a.txt": b"",
        ".b.txt": b"1",
        "C.TXT": b"22",
        "d.txt/é %20:[x].txt": b"333",
    }
    df = create_local_df(spark, contents.items(), "path string, content binary")
    files.write_files(df, str(tmp_path), col("path"))
    (tmp_path / "d.txt" / "empty").mkdir()
    expected_dirs = [("d.txt", True, None), ("d.txt/empty", True, None)]
    expected_files = [(path, False, len(content)) for path, content in contents.items()]
    assert_same_rows(
        files.list_tree(spark, str(tmp_path)), expected_dirs + expected_files
    )
    txt_files_df = files.list_by_suffix(spark, str(tmp_path), ".txt")
    assert_same_rows(txt_files_df, [("_a.txt", 0), (".b.txt", 1)])


def test_file_io_prevents_path_traversal(spark, tmp_path):
    (tmp_path / "root").mkdir()
    (tmp_path / "root" / "in.gz").write_bytes(b"as it is")
    (tmp_path / "out").write_bytes(b"outside")
    paths = [("in.gz",), ("../out",), ("missing",), ("x" * 300,), (".",), (None,)]
    root = str(tmp_path / "root")
    files_df = files.read_files(
        create_local_df(spark, paths, "path string"), root, col("path")
    )
    assert [row.content for row in files_df.collect()] == [b"as it is", *[None] * 5]
    with pytest.raises(PySparkException, match="Not a path below"):
        files.write_files(files_df, root, lit("../out"))


def test_database_append_and_replace_preserve_text(spark):
    database = get_session_database(spark)
    table = scratch_name("books")
    books_df = create_local_df(spark, BOOKS, "id bigint, title string")
    assert (
        database.append(books_df, table)
        == database.append(books_df, table)
        == len(BOOKS)
    )
    assert_same_rows(database.read(table, split_on="id"), BOOKS * 2)
    assert database.replace(books_df, table) == SUCCESS_STATUS
    assert_same_rows(database.read(table), BOOKS)
    assert database.read(table).filter("title = ''").orderBy("title").first().id == 4


def test_database_loads_preserve_constraints_and_are_atomic(spark):
    database = get_session_database(spark)
    table = scratch_name("checked")
    database.execute(f'CREATE TABLE {table} ("id" BIGINT CHECK ("id" < 5))')
    assert "constraint" in database.replace(spark.range(9), table)
    assert database.replace(spark.range(2), table) == SUCCESS_STATUS
    for load in (database.append, database.publish):
        with pytest.raises(DatabaseError):
            load(spark.range(9), table)
        assert database.read(table).count() == 2
    assert database.publish(spark.range(3, 4), table) == 1
    assert_same_rows(database.read(table), [(3,)])


def test_task_retry_does_not_duplicate_database_rows(spark, monkeypatch):
    database = get_session_database(spark)
    table = scratch_name("repeated")
    original_write = Database._write
    pending_retries = [True]

    def duplicate_first_write(self, df, table_name):
        original_write(self, df, table_name)
        if not df.isEmpty() and pending_retries and pending_retries.pop():
            original_write(self, df, table_name)

    monkeypatch.setattr(Database, "_write", duplicate_first_write)
    database.append(spark.range(3), table)
    assert not pending_retries and database.read(table).count() == 3


def test_database_errors_redact_secrets(spark):
    # The JDBC URL and credentials are dummy test values.
    database = Database(
        spark, "jdbc:derby:memory:swordfish;password=swordfish", {"token": "abc1"}
    )
    message = database.replace(spark.range(1), "t")
    assert "***" in message and "swordfish" not in message + repr(database)


def test_key_lookup_prunes_segments_by_key_range(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), key="id")
    for start in (0, 10, 20):
        table.append(spark.range(start, start + 5, numPartitions=1))
    table.append(spark.range(0))
    new_rows_df = table.without_known(spark.range(13, 17))
    assert_same_rows(new_rows_df, [(15,), (16,)])
    assert len(new_rows_df.inputFiles()) == 1
