"""Tests for column pruning when reading exports."""

import pytest

from gaugeworks.plans.measurements import EXPORT_COLUMNS, read_exports
from gaugeworks.sources.csv_files import format_header_line


@pytest.mark.parametrize("short_record", ["", "7\n"])
def test_unselected_columns_are_pruned_but_required_in_header(
    spark, tmp_path, capsys, short_record
):
    records = '"1,5",e,d,c,b,a,noon,run\n,e,d,c,b,a,noon,\n' + short_record
    (tmp_path / "a.txt").write_text(format_header_line(EXPORT_COLUMNS[::-1]) + records)
    (tmp_path / "b.txt").write_text("file_name,value\nrun,2\n")
    df, rejected_df = read_exports(spark, str(tmp_path), ".txt", ["file_name", "value"])
    expected = [(0, "run", "1,5"), (1, "", None)] + [(2, "", "7")] * bool(short_record)
    assert sorted(df.collect()) == expected
    assert rejected_df.collect() == [("b.txt", "it has no column last_write_time")]
    df.explain()
    plan = capsys.readouterr().out
    assert "field_1" in plan and "field_2" not in plan
