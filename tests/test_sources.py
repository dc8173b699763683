"""Sources and sinks on small files written by the tests (all rows invented here)."""

import os

from quillstat.sources import latest_version, read_latest, write_version
from quillstat.sources.csv_files import read_csv_folder


def test_csv_folder_aligns_columns_by_header(spark, tmp_path):
    folder = tmp_path / "exports"
    os.makedirs(folder)
    (folder / "a.csv").write_text('id,name,note\n1,x,"a, b"\n2,,\nid,name,note\n')
    (folder / "b.csv").write_text("name,id\ny,3\n")
    got = read_csv_folder(spark, str(folder), ["id", "name", "note"]).orderBy("source_file", "line_no").collect()
    rows = [tuple(r) for r in got]
    assert rows == [
        ("1", "x", "a, b", "a.csv", 2),
        ("2", None, None, "a.csv", 3),
        ("id", "name", "note", "a.csv", 4),
        ("3", "y", None, "b.csv", 2),
    ]


def test_versions_replace_without_overwriting(spark, tmp_path):
    location = str(tmp_path / "table")
    first = write_version(spark.range(3), location)
    second = write_version(spark.range(5), location)
    assert first != second and latest_version(spark, location) == second
    assert read_latest(spark, location).count() == 5
    assert spark.read.parquet(first).count() == 3
