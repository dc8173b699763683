"""Streaming and incremental jobs: the final state equals the batch analysis, a restart resumes
at the first unapplied batch, and replaying applied batches changes nothing."""

import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quillstat.plans import epidemic, housing, sales
from quillstat.streaming import epidemic as epi_stream
from quillstat.streaming import housing as housing_stream
from quillstat.streaming import sales as sales_stream
from tests.compare import compare


def write_batches(table_file, folder, n, first, last):
    table = pq.read_table(table_file)
    cuts = [table.num_rows * i * i // (n * n) for i in range(n + 1)]
    os.makedirs(folder, exist_ok=True)
    base = time.time() - 1000
    for i in range(first, last):
        path = os.path.join(folder, f"batch-{i:03d}.parquet")
        pq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]), path)
        os.utime(path, (base + i, base + i))


def stream_twice(tmp_path, source, job, n=5):
    """Apply the first batches, stop, add the rest and resume with the same state."""
    folder, state = str(tmp_path / "batches"), str(tmp_path / "state")
    write_batches(source, folder, n, 0, 2)
    job(folder, state)
    write_batches(source, folder, n, 2, n)
    return job(folder, state)


def test_global_daily_stream(spark, sf01, tmp_path):
    got = stream_twice(tmp_path, f"{sf01}/covid_deaths.parquet", lambda f, s: epi_stream.global_daily_stream(spark, f, s))
    compare(got, epidemic.GLOBAL_DAILY_SQL, sf01)


def test_running_vaccinations_stream(spark, sf01, tmp_path):
    deaths = epidemic.read_deaths(spark, sf01)
    got = stream_twice(
        tmp_path,
        f"{sf01}/covid_vaccinations.parquet",
        lambda f, s: epi_stream.running_vaccinations_stream(spark, deaths, f, s),
    )
    compare(got, epidemic.RUNNING_VACCINATIONS_SQL, sf01)


def test_deaths_upsert_and_replay(spark, sf01, tmp_path):
    def job(f, s):
        return epi_stream.deaths_upsert(spark, f, s)

    got = stream_twice(tmp_path, f"{sf01}/covid_deaths.parquet", job)
    compare(got, epidemic.TYPED_DEATHS_SQL, sf01)
    again = job(str(tmp_path / "batches"), str(tmp_path / "state"))
    compare(again, epidemic.TYPED_DEATHS_SQL, sf01)


def test_the_later_row_of_a_batch_wins(spark, tmp_path):
    rows = [("a", f"{i % 3}", float(i)) for i in range(40)]
    table = pa.table({"location": [r[0] for r in rows], "total_deaths": [r[1] for r in rows], "total_cases": [r[2] for r in rows]})
    os.makedirs(tmp_path / "batches")
    pq.write_table(table, tmp_path / "batches" / "one.parquet")
    found = epi_stream.deaths_upsert(spark, str(tmp_path / "batches"), str(tmp_path / "state")).collect()
    assert [(r["location"], r["total_cases"], r["total_deaths"]) for r in found] == [("a", 39.0, 0)]


@pytest.mark.parametrize(
    "job, sql",
    [
        (sales_stream.by_hour_stream, sales.BY_HOUR_SQL),
        (sales_stream.by_month_stream, sales.BY_MONTH_SQL),
        (sales_stream.top_pairs_stream, sales.TOP_PAIRS_SQL),
    ],
)
def test_sales_streams(spark, sf01, tmp_path, job, sql):
    got = stream_twice(tmp_path, f"{sf01}/order_lines.parquet", lambda f, s: job(spark, f, s))
    compare(got, sql, sf01)


def test_a_backlog_of_many_files_takes_few_micro_batches(spark, tmp_path):
    fields = {"product": "Lamp", "quantity_ordered": "1", "price_each": "2", "order_date": "01/01/19 00:00", "purchase_address": "1 A St, B, CA 90001"}
    rows = pa.Table.from_pylist([{"order_id": str(i // 2), **fields, "source_file": "a.csv", "line_no": i + 2} for i in range(20)])
    pq.write_table(rows, tmp_path / "lines.parquet")
    folder, state = str(tmp_path / "batches"), str(tmp_path / "state")
    write_batches(tmp_path / "lines.parquet", folder, 15, 0, 15)
    found = sales_stream.top_pairs_stream(spark, folder, state).collect()
    assert [tuple(r)[-1] for r in found] == [10]
    assert spark.read.parquet(f"{state}/lines").select("_batch").distinct().count() <= 6


def test_housing_dedupe_stream(spark, sf01, tmp_path):
    got = stream_twice(tmp_path, f"{sf01}/housing_sales.parquet", lambda f, s: housing_stream.dedupe_stream(spark, f, s))
    compare(got, housing.DEDUPED_SQL, sf01)


def test_housing_clean_incremental(spark, sf01, tmp_path):
    got = stream_twice(
        tmp_path, f"{sf01}/housing_sales.parquet", lambda f, s: housing_stream.clean_incremental(spark, f, s)
    )
    compare(got, housing.CLEAN_SQL, sf01)
