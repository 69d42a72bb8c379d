"""Streaming jobs over a feed that arrives in several files, with a restart."""

from __future__ import annotations

import os
import shutil
import time
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfcast.operators.quality import deduplicate
from shelfcast.operators.upsert import merge_batch, read_current
from shelfcast.operators.versioned import read_versioned, write_version
from shelfcast.plans import streams
from shelfcast.sources.feeds import PAIR
from shelfcast.streaming.aggregates import late_lines, publish, sales_stream, weekly_units
from shelfcast.streaming.ingest import clean_table, start_ingest
from tests.conftest import assert_same_rows, tables_dir


@pytest.fixture()
def parts(work_dir):
    """The odd feed in loaded_at order, cut into three Parquet files."""
    table = pq.read_table(os.path.join(tables_dir("odd"), "transactions.parquet"))
    table = table.sort_by("loaded_at")
    folder = os.path.join(work_dir, "parts")
    os.makedirs(folder)
    step = -(-table.num_rows // 3)
    names = []
    for i in range(3):
        name = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(table.slice(i * step, step), name)
        names.append(name)
    return names


def _arrive(names, inbox):
    """Copy files into the inbox with strictly increasing modification times.

    The file source takes unseen files oldest first, so distinct times make
    the files arrive in the order given (copies made within one clock tick
    would otherwise tie).
    """
    os.makedirs(inbox, exist_ok=True)
    start = time.time()
    for i, n in enumerate(names):
        dest = shutil.copy(n, inbox)
        os.utime(dest, (start + i, start + i))


WEEKLY = {"keys": [*PAIR, "week_start"], "partition": "week_start"}


def test_weekly_sales_survive_a_restart(spark, parts, work_dir):
    inbox, table, ckpt = (os.path.join(work_dir, x) for x in ("inbox", "table", "ckpt"))

    def run():
        lines = sales_stream(spark, inbox, max_files_per_trigger=1)
        publish(weekly_units(lines), table, ckpt, **WEEKLY).awaitTermination()

    _arrive(parts[:2], inbox)
    run()
    _arrive(parts[2:], inbox)
    run()
    run()
    got = read_versioned(spark, table, "week_start")
    expected = weekly_units(spark.read.parquet(*parts)).select(*got.columns)
    assert_same_rows(got, expected.collect())


def test_an_update_writes_only_the_partitions_it_touches(spark, work_dir):
    def rows(*values):
        return spark.createDataFrame(values, "k string, week date, n long")

    def add(current, new):
        return current.unionByName(new).groupBy("k", "week").agg(F.sum("n").alias("n"))

    first, second = date(2022, 1, 3), date(2022, 1, 10)
    write_version(rows(("a", first, 1), ("a", second, 2), ("b", None, 3)), work_dir, 0, "week", add)
    for _ in range(2):  # an update that is run again replaces itself
        write_version(rows(("a", second, 5), ("c", None, 7)), work_dir, 1, "week", add)
    touched = {name for name in os.listdir(f"{work_dir}/version=1") if name.startswith("week=")}
    assert touched == {"week=2022-01-10", "week=__HIVE_DEFAULT_PARTITION__"}
    got = {tuple(r) for r in read_versioned(spark, work_dir, "week").collect()}
    assert got == {("a", first, 1), ("a", second, 7), ("b", None, 3), ("c", None, 7)}


def test_a_table_without_rows_is_read_back_empty(spark, work_dir):
    none = spark.createDataFrame([], "k string, week date, n long")
    write_version(none, work_dir, 0, "week", lambda current, new: current.unionByName(new))
    assert read_versioned(spark, work_dir, "week").schema == none.schema
    assert read_versioned(spark, work_dir, "week").count() == 0


def test_the_next_run_takes_only_new_files(spark, parts, work_dir):
    inbox = os.path.join(work_dir, "transactions.parquet")
    _arrive(parts[:2], inbox)
    jobs = [streams.streaming_weekly_sales, streams.streaming_deduplicated_ingest, streams.streaming_late_lines]
    for job in jobs:
        job(spark, work_dir).count()
    shutil.copy(parts[2], inbox)
    later = time.time() + 60
    os.utime(os.path.join(inbox, os.path.basename(parts[2])), (later, later))
    lines = spark.read.parquet(*parts)
    weekly, clean, late = (job(spark, work_dir) for job in jobs)
    assert_same_rows(weekly, weekly_units(lines).select(*weekly.columns).collect())
    assert_same_rows(clean, deduplicate(lines).select(*clean.columns).collect())
    assert_same_rows(late, late_lines(lines).select(*late.columns).collect())
    # The first run's versions are still there: the second run added its own.
    versions = {f.split("/version=")[1].split("/")[0] for f in late.inputFiles()}
    assert versions == {"1"}


def test_ingest_drops_repeats_across_batches_and_restarts(spark, parts, work_dir):
    inbox, table, ckpt = (os.path.join(work_dir, x) for x in ("inbox", "table", "ckpt"))
    _arrive(parts[:1], inbox)
    start_ingest(sales_stream(spark, inbox, max_files_per_trigger=1), table, ckpt).awaitTermination()
    _arrive(parts[1:], inbox)
    start_ingest(sales_stream(spark, inbox, max_files_per_trigger=1), table, ckpt).awaitTermination()
    got = clean_table(spark, table)
    expected = deduplicate(spark.read.parquet(*parts))
    assert_same_rows(got.select(*expected.columns), expected.collect())


def test_merging_a_batch_twice_counts_it_once(spark, work_dir):
    keys, sums = ["k"], ["q", "n"]
    table = os.path.join(work_dir, "weekly")
    first = spark.createDataFrame([("a", 1.0, 1), ("b", 2.0, 2)], "k string, q double, n long")
    batch = spark.createDataFrame([("b", 3.0, 1), ("c", 4.0, 4)], "k string, q double, n long")
    merge_batch(spark, table, "one", first, keys, sums, "k")
    merge_batch(spark, table, "two", batch, keys, sums, "k")
    merge_batch(spark, table, "two", batch, keys, sums, "k")
    got = {r.k: (r.q, r.n) for r in read_current(spark, table, "k").collect()}
    assert got == {"a": (1.0, 1), "b": (5.0, 3), "c": (4.0, 4)}
