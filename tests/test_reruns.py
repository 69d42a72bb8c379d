"""Jobs run again: on a feed that has changed, after a stop, and with other input types."""

from __future__ import annotations

import os
import shutil
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from shelfcast.functions.measures import quantity_or_zero
from shelfcast.operators.upsert import merge_batch, read_current
from shelfcast.plans import baseline, forecast, scoring
from shelfcast.sources.feeds import PAIR, load_transactions
from shelfcast.streaming.ingest import clean_table, ingest_batch
from tests.conftest import tables_dir


def _feed(folder: str, sf: str) -> None:
    for name in ("transactions", "test_transactions"):
        shutil.copyfile(f"{tables_dir(sf)}/{name}.parquet", f"{folder}/{name}.parquet")


def test_a_changed_feed_is_read_afresh(spark, work_dir):
    _feed(work_dir, "sf0.001")
    first = baseline.baseline_forecast(spark, work_dir).count()
    runs = [forecast.prepare_run(spark, work_dir, trees=1)]
    _feed(work_dir, "sf0.01")
    spark.catalog.refreshByPath(work_dir)
    again = baseline.baseline_forecast(spark, work_dir).count()
    runs.append(forecast.prepare_run(spark, work_dir, trees=1))
    assert again == baseline.baseline_units(spark, tables_dir("sf0.01")).count() > first
    assert runs[1].train_rows > 5 * runs[0].train_rows
    assert forecast.prepare_run(spark, work_dir, trees=1) is runs[1]


def test_baseline_runs_share_one_output_folder(spark, work_dir):
    _feed(work_dir, "sf0.001")
    files = [set(baseline.baseline_forecast(spark, work_dir).inputFiles()) for _ in range(2)]
    folders = [{os.path.dirname(f) for f in own} for own in files]
    assert folders[0] == folders[1] and len(folders[0]) == 1


def test_store_bias_ignores_the_row_cap(spark, monkeypatch):
    whole = sorted(map(tuple, scoring.store_forecast_bias(spark, tables_dir("sf0.001")).collect()))
    monkeypatch.setattr(baseline.baseline_units, "__defaults__", (*baseline.baseline_units.__defaults__[:-1], 50))
    assert sorted(map(tuple, scoring.store_forecast_bias(spark, tables_dir("sf0.001")).collect())) == whole


def _stopped(path: str) -> None:
    """What a write leaves behind when it stops halfway."""
    os.makedirs(f"{path}/_temporary/0")


def test_a_merge_restarts_after_a_stop(spark, work_dir):
    _stopped(f"{work_dir}/t/_merged_batches/entry=1")
    _stopped(f"{work_dir}/t/version=1")
    batch = spark.createDataFrame([("a", 1.0)], "key string, units double")
    for name in ("one", "one", "two"):
        merge_batch(spark, f"{work_dir}/t", name, batch, ["key"], ["units"], "key")
    assert read_current(spark, f"{work_dir}/t", "key").first()["units"] == 2.0


def test_ingestion_restarts_after_a_stop(spark, work_dir):
    _stopped(f"{work_dir}/t/batch=0")
    lines = spark.read.parquet(f"{tables_dir('sf0.001')}/transactions.parquet").limit(50)
    ingest_batch(lines, 0, f"{work_dir}/t")
    count = clean_table(spark, f"{work_dir}/t").count()
    ingest_batch(lines, 1, f"{work_dir}/t")
    assert clean_table(spark, f"{work_dir}/t").count() == count > 0


def test_a_run_restarts_after_a_stop(spark, work_dir):
    _feed(work_dir, "sf0.001")
    folder = forecast.prepare_run(spark, work_dir, trees=1).folder.removeprefix("file:")
    os.utime(f"{work_dir}/transactions.parquet", (1, 1))  # the same rows as a new file
    settings = (forecast.RUN_FORMAT, 1, forecast.LEARNING_RATE, True, forecast.MAX_LEAVES, *forecast.MODEL_SETTINGS, *forecast.FEATURES)
    stopped = f"{os.path.dirname(folder)}/shelfcast-run-{forecast.input_fingerprint(spark, work_dir, *settings)}"
    _stopped(f"{stopped}/{forecast.RUN_SUMMARY}")
    assert forecast.prepare_run(spark, work_dir, trees=1).folder.removeprefix("file:") == stopped != folder


@pytest.mark.parametrize(
    ("days", "date_format"),
    [
        (["2022-03-04", "2022-12-31"], None),
        (["04/03/2022", "31/12/2022"], "dd/MM/yyyy"),
        ([datetime(2022, 3, 4, 9, 30), datetime(2022, 12, 31, 23)], None),
        ([date(2022, 3, 4), date(2022, 12, 31)], None),
    ],
)
def test_dates_and_ids_of_any_type_load(spark, work_dir, days, date_format):
    rows = [(7, 8, day, k) for k, day in enumerate(days)]
    path = f"{work_dir}/feed.parquet"
    spark.createDataFrame(rows, [*PAIR, "transaction_date", "quantity"]).write.parquet(path)
    loaded = load_transactions(spark, path, date_format=date_format)
    assert [loaded.schema[c].dataType.typeName() for c in PAIR] == ["long", "long"]
    found = loaded.select("transaction_date", F.col("date").cast("date"), quantity_or_zero("quantity")).collect()
    assert sorted(map(tuple, found)) == [(date(2022, 3, 4), date(2022, 3, 4), 0.0), (date(2022, 12, 31), date(2022, 12, 31), 1.0)]
