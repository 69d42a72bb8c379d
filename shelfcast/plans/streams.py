"""Streaming jobs over the sales feed, and the merged weekly table.

Each streaming job reads the ``transactions`` table as a stream of lines,
runs until everything that has arrived is processed (``availableNow``), and
returns the published result table.  Checkpoints and results live in one
folder for each job and feed under the shared work root, so the next run takes
only the files that came since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.calendar import week_start
from shelfcast.functions.measures import quantity_or_zero
from shelfcast.operators.scoring import above_forecast, month_lines, weekly_actuals
from shelfcast.operators.upsert import merge_batch, read_current
from shelfcast.operators.versioned import read_versioned
from shelfcast.plans.baseline import uncapped_forecast, write_forecast
from shelfcast.plans.common import input_fingerprint, sales
from shelfcast.plans.scoring import FIRST_DAY, LAST_DAY
from shelfcast.session import is_written, job_folder, new_work_dir
from shelfcast.sources.feeds import PAIR, STORE, TRANSACTION_COLUMNS, table_path
from shelfcast.streaming.aggregates import (
    late_lines,
    pair_units,
    publish,
    recent_baseline_of,
    sales_stream,
    silences,
    weekly_number_units,
    weekly_units,
    with_eligibility,
)
from shelfcast.streaming.ingest import clean_table, start_ingest

WEEKLY_KEYS = [*PAIR, "week_start"]


def _stream_folder(spark: SparkSession, name: str, tables_dir: str, feed: str = "transactions") -> str:
    """The job's folder for this feed, which is known by its path and its oldest file.

    A feed that only receives files keeps its oldest one.  When that file is
    replaced, the feed is another one and the job starts afresh.
    """
    path = table_path(tables_dir, feed)
    files = spark.read.format("binaryFile").load(path)  # one row for each file; contents aren't read
    oldest = files.agg(F.min(F.struct("modificationTime", "path", "length"))).first()[0]
    return job_folder(spark, name, f"{path} {oldest}")


def _run(
    spark: SparkSession,
    name: str,
    tables_dir: str,
    aggregate: DataFrame,
    finish=None,
    keys: list[str] | None = None,
    partition: str | None = None,
) -> DataFrame:
    base = _stream_folder(spark, name, tables_dir)
    publish(aggregate, f"{base}/table", f"{base}/checkpoint", finish, keys=keys, partition=partition).awaitTermination()
    return read_versioned(spark, f"{base}/table", partition)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_stream(spark, table_path(tables_dir, "transactions"))


def streaming_weekly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly units and lines per pair, kept current as lines arrive."""
    weekly = weekly_units(_lines(spark, tables_dir))
    out = _run(spark, "stream-weekly-sales", tables_dir, weekly, keys=WEEKLY_KEYS, partition="week_start")
    return out.select(*WEEKLY_KEYS, "units", "lines")


def streaming_pair_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net units, lines and eligibility per pair, kept current as lines arrive."""
    out = _run(spark, "stream-pair-totals", tables_dir, pair_units(_lines(spark, tables_dir)), with_eligibility)
    return out.select(*PAIR, "total", "lines", "eligible")


def streaming_late_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, late lines and the longest load delay per sale week."""
    out = _run(spark, "stream-late-lines", tables_dir, late_lines(_lines(spark, tables_dir)))
    return out.select("week_start", "lines", "late_lines", "max_delay")


def streaming_baseline_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recent-average baseline of every pair, kept current as lines arrive."""
    out = _run(
        spark, "stream-baseline", tables_dir, weekly_number_units(_lines(spark, tables_dir)), recent_baseline_of
    )
    return out.select(*PAIR, "baseline")


def streaming_deduplicated_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed ingested into a clean table without double-loaded or re-sent lines."""
    base = _stream_folder(spark, "stream-ingest", tables_dir)
    query = start_ingest(_lines(spark, tables_dir), f"{base}/table", f"{base}/checkpoint")
    query.awaitTermination()
    return clean_table(spark, f"{base}/table").select(*TRANSACTION_COLUMNS)


def streaming_stock_alerts(
    spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """January pairs and weeks that have sold more than their forecast, kept current as lines arrive.

    The forecast is written once for each state of the sales history.  Every batch
    compares all units sold so far with it, so returns take an alert back.
    """
    feed = "test_transactions"
    name = f"stock-alerts-{input_fingerprint(spark, tables_dir)}"
    base = _stream_folder(spark, name, tables_dir, feed)
    if not is_written(spark, f"{base}/forecast"):
        write_forecast(uncapped_forecast(spark, tables_dir), f"{base}/forecast")
    forecast = spark.read.parquet(f"{base}/forecast").withColumnRenamed("quantidade", "forecast")
    lines = sales_stream(spark, table_path(tables_dir, feed), max_files_per_trigger=max_files_per_trigger)
    units = weekly_actuals(month_lines(lines, FIRST_DAY, LAST_DAY))
    publish(
        units, f"{base}/table", f"{base}/checkpoint", lambda sold: above_forecast(sold, forecast)
    ).awaitTermination()
    return read_versioned(spark, f"{base}/table")


def silent_stores(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Runs of 14 days or more without a line of a store, kept current as lines arrive.

    The stream keeps the days on which each store has a line, by month; a batch rewrites
    only the months it touches, however late its lines are.
    """
    lines = sales_stream(spark, table_path(tables_dir, "transactions"), max_files_per_trigger=max_files_per_trigger)
    days = lines.select(STORE, F.col("transaction_date").alias("day"), F.trunc("transaction_date", "month").alias("month"))
    kept = _run(spark, "stream-store-days", tables_dir, days, DataFrame.distinct, keys=[STORE, "day"], partition="month")
    return silences(kept)


def _weekly_batch(df: DataFrame) -> DataFrame:
    return df.groupBy(*PAIR, week_start("date").alias("week_start")).agg(
        F.sum(quantity_or_zero("quantity")).alias("quantity"), F.count(F.lit(1)).alias("lines")
    )


def upsert_weekly_sales(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Weekly table built from 2022 sales, then merged with the January 2023 batch.

    The January batch is merged twice, as a restarted job would: the second
    merge finds it in the ledger and changes nothing.
    """
    path = table or new_work_dir(spark, "weekly-table")
    keys, sums = WEEKLY_KEYS, ["quantity", "lines"]
    merge_batch(spark, path, "transactions", _weekly_batch(sales(spark, tables_dir)), keys, sums, "week_start")
    january = _weekly_batch(sales(spark, tables_dir, "test_transactions"))
    merge_batch(spark, path, "test_transactions", january, keys, sums, "week_start")
    merge_batch(spark, path, "test_transactions", january, keys, sums, "week_start")
    return read_current(spark, path, "week_start").select(*keys, "quantity", "lines")
