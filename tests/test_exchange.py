"""CSV exchange with other tools, output locations, and streams that stopped before a commit."""

import collections
import csv
import random

import pyarrow as pa
import pytest

from quillstat.plans import sales
from quillstat.sources.csv_files import _assemble, import_csv, read_csv, read_csv_folder, write_csv_table
from quillstat.sources.tables import is_inside
from quillstat.streaming.sales import by_hour_stream


def test_csv_of_other_tools_reads_back_unchanged(spark, tmp_path):
    names = [f"c{i}" for i in range(100)]
    rows = [['The "Big", One', " outer blanks ", "5", *["x"] * 97], ["a", "b,c", "6", *["y"] * 97]]
    with open(tmp_path / "export.csv", "w", newline="") as file:
        csv.writer(file).writerows([names, *rows])
    chosen = ["c0", "c1", "c2", "c99"]
    expected = sorted([r[0], r[1], r[2], r[99]] for r in rows)
    found = read_csv_folder(spark, str(tmp_path), chosen).select(*chosen)
    assert sorted(map(list, found.collect())) == expected
    schema = ", ".join(f"{n} string" for n in names)
    found = read_csv(spark, str(tmp_path), spark.createDataFrame([], schema).schema).select(*chosen)
    assert sorted(map(list, found.collect())) == expected


@pytest.fixture
def short_splits(spark):
    """Splits so short that most records cross one, and some fields span several."""
    settings = {"spark.sql.files.maxPartitionBytes": "40", "spark.sql.files.openCostInBytes": "0"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_line_breaks_in_fields_survive_short_splits(spark, short_splits, tmp_path, ending):
    rng = random.Random(len(ending))
    parts = ["a", "é", " ", ",", '"', "\n", "\r\n", "\\", "'", "\t", '""', "\n\n", "x" * 30]
    folder, expected = tmp_path / "in", collections.Counter()
    folder.mkdir()
    for name in ("one.csv", "two + 100%.csv"):
        rows = [[str(i), "".join(rng.choices(parts, k=rng.randrange(9))), rng.choice(("", "end"))] for i in range(25)]
        rows.append(["25", "line\n" * 40 + '"', ""])
        with open(folder / name, "w", newline="", encoding="utf-8") as file:
            csv.writer(file, lineterminator=ending).writerows([["id", "text\nand more", "c"], *rows])
        expected.update((int(a), b or None, c or None, name) for a, b, c in rows)
    found = read_csv_folder(spark, str(folder), ["id", "text\nand more", "c"]).collect()
    assert collections.Counter((int(r[0]), *r[1:4]) for r in found) == expected
    assert len({(r["source_file"], r["line_no"]) for r in found}) == len(found)
    schema = spark.createDataFrame([], "c string, id int, `text\nand more` string").schema
    again = import_csv(spark, str(folder), str(tmp_path / "out"), schema).collect()
    assert collections.Counter(map(tuple, again)) == collections.Counter((c, a, b) for (a, b, c, _), n in expected.items() for _ in range(n))


def test_records_leave_a_worker_in_small_parts():
    n, line = 400, "x" * 50_000
    columns = {"value": [line] * n, "_file": ["f"] * n, "_block": [0] * n, "before": [0] * n, "odd": [0] * n, "origin": [None] * n}
    parts = list(_assemble(False)(iter([pa.RecordBatch.from_pydict(columns)])))
    assert [v for part in parts for v in part["_line"].to_pylist()] == list(range(1, n + 1))
    assert max(part.nbytes for part in parts) < 3_000_000


def test_records_of_one_line_are_passed_on_without_a_copy():
    n = 1000
    columns = {"value": ['1,"a, b"'] * n, "_file": ["f"] * n, "_block": [0] * n, "before": [0] * n, "odd": [0] * n, "origin": [None] * n}
    lines = pa.RecordBatch.from_pydict(columns)
    parts = [part for part in _assemble(False)(iter([lines])) if part.num_rows]
    assert sum(part.num_rows for part in parts) == n
    assert {part["_record"].buffers()[2].address for part in parts} == {lines["value"].buffers()[2].address}


def test_other_tools_can_read_what_is_written(spark, tmp_path):
    rows = [(1, " x ", None), (2, 'say "a, b"\r\nor c', "\\"), (3, None, "é"), (4, "\t", "'")]
    written = write_csv_table(spark.createDataFrame(rows, "id long, `the, text` string, c string").repartition(3), str(tmp_path / "t"))
    found = set()
    for part in (tmp_path / "t").glob("*/part-*"):
        with open(part, newline="", encoding="utf-8") as file:
            header, *records = csv.reader(file)
            assert header == ["id", "the, text", "c"]
            found |= {(int(a), b or None, c or None) for a, b, c in records}
    assert found == set(rows) and written.startswith(str(tmp_path))
    empty = spark.createDataFrame([], "id long, c string")
    write_csv_table(empty, str(tmp_path / "none"))
    assert "".join(p.read_text() for p in (tmp_path / "none").glob("*/part-*")) == "id,c\n"
    assert import_csv(spark, str(tmp_path / "none" / "*"), str(tmp_path / "again"), empty.schema).count() == 0


def test_a_file_without_a_declared_column_is_refused(spark, tmp_path):
    (tmp_path / "a.csv").write_text("\ufeffid,name\n1,x\n\n,\n")
    schema = spark.createDataFrame([], "name string, id int").schema
    assert [tuple(r) for r in read_csv(spark, str(tmp_path), schema).collect()] == [("x", 1), (None, None), (None, None)]
    with pytest.raises(ValueError, match="has no column other"):
        read_csv(spark, str(tmp_path), spark.createDataFrame([], "id int, other string").schema)


@pytest.mark.parametrize(("path", "inside"), [("/d/t.parquet", True), ("file:///d/t.parquet/x", True), ("/d/t_clean", False), ("/d/t.parquet2", False)])
def test_output_inside_input(path, inside):
    assert is_inside(path, "/d/t.parquet") is inside


def test_stream_resumes_when_the_last_commit_is_missing(spark, data_dir, tmp_path):
    lines = spark.read.schema(sales.LINES_SCHEMA).parquet(f"{data_dir}/sf0.001/order_lines.parquet")
    lines.repartition(2).write.parquet(str(tmp_path / "batches"))
    first = by_hour_stream(spark, str(tmp_path / "batches"), str(tmp_path / "state")).collect()
    commits = tmp_path / "state" / "checkpoint" / "commits"
    last = max((p for p in commits.iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
    last.unlink()
    (commits / f".{last.name}.crc").unlink(missing_ok=True)
    assert by_hour_stream(spark, str(tmp_path / "batches"), str(tmp_path / "state")).collect() == first
