"""Jobs around the recent-average baseline and the no-model forecast.

The baseline forecast is the whole forecast with the model's weight at 0: sum
units per pair and week number, average each pair's recent weeks, keep pairs
with positive net sales, copy the rounded average to the five weeks of the
horizon and cap the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.horizon import (
    MAX_ROWS,
    UNITS_OUT,
    cap_rows,
    capped_units_forecast,
    expand_horizon,
    preview,
    rename_pair,
)
from shelfcast.operators.weekly import WEEK_START, forecast_pairs, latest_week, pair_statistics, weekly_sales
from shelfcast.functions.measures import to_units
from shelfcast.plans.common import statistics, weekly
from shelfcast.session import job_folder, new_work_dir
from shelfcast.sources.feeds import PAIR, load_transactions


def weekly_sales_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units per store, product and ISO week number (year ignored)."""
    return weekly(spark, tables_dir).select(*PAIR, "week", "quantity")


def latest_week_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The highest ISO week number in the history (one row)."""
    w = weekly(spark, tables_dir)
    return spark.range(1).select(latest_week(w).cast("int").alias("latest_week"))


def recent_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean weekly units of each pair over the last eight week numbers."""
    return (
        statistics(spark, tables_dir)
        .where(F.col("baseline").isNotNull())
        .select(*PAIR, "baseline")
    )


def history_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean weekly units of each pair over all its week numbers."""
    return statistics(spark, tables_dir).select(*PAIR, "mean_weekly", "weeks")


def pair_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net units and line count per pair over the whole history."""
    return statistics(spark, tables_dir).select(*PAIR, "total", "lines")


def eligible_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs with positive net units; has_baseline marks those that get a forecast."""
    return (
        statistics(spark, tables_dir)
        .where(F.col("total") > 0)
        .select(*PAIR, "total", F.col("baseline").isNotNull().alias("has_baseline"))
    )


def dormant_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible pairs without a recent week: no forecast unless the fallback is on."""
    return (
        statistics(spark, tables_dir)
        .where((F.col("total") > 0) & F.col("baseline").isNull())
        .select(*PAIR, "total", F.col("last_week").cast("int").alias("last_week"), "mean_weekly")
    )


def baseline_week_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recent baseline with weeks keyed by their Monday (multi-year safe)."""
    return (
        statistics(spark, tables_dir, kind=WEEK_START)
        .where(F.col("baseline").isNotNull())
        .select(*PAIR, "baseline")
    )


def baseline_units(
    spark: SparkSession,
    tables_dir: str,
    fallback: bool = False,
    max_rows: int | None = MAX_ROWS,
) -> DataFrame:
    """Capped weekly unit forecast from the baseline alone (not written)."""
    pairs = forecast_pairs(statistics(spark, tables_dir), fallback=fallback)
    return capped_units_forecast(pairs, "baseline", max_rows=max_rows)


def write_forecast(forecast: DataFrame, path: str) -> DataFrame:
    """Write the forecast as a Parquet folder, replacing earlier output, and read it back."""
    forecast.write.mode("overwrite").parquet(path)
    return forecast.sparkSession.read.parquet(path)


def baseline_forecast(
    spark: SparkSession, tables_dir: str, output_path: str | None = None
) -> DataFrame:
    """Five-week unit forecast per pair from the recent average, written to Parquet."""
    out = output_path or job_folder(spark, "baseline-forecast", tables_dir)
    return write_forecast(baseline_units(spark, tables_dir), out)


def feed_forecast(spark: SparkSession, path: str, date_format: str | None = None) -> DataFrame:
    """The baseline forecast of one sales feed in its stored types; ids keep theirs.

    ``date_format`` tells how a feed writes its days when they are text other than 2022-03-09.
    """
    rows = load_transactions(spark, path, date_format=date_format)
    pairs = forecast_pairs(pair_statistics(weekly_sales(rows, day="date")))
    return capped_units_forecast(pairs, "baseline")


def baseline_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baseline forecast that also covers dormant pairs with their all-history mean."""
    return baseline_units(spark, tables_dir, fallback=True)


def forecast_baselines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible pairs with a baseline, under forecast-file column names."""
    return rename_pair(forecast_pairs(statistics(spark, tables_dir))).select(
        "pdv", "produto", "baseline"
    )


def horizon_baselines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each forecast pair's unrounded baseline copied to weeks 1 to 5."""
    return expand_horizon(forecast_baselines(spark, tables_dir)).select(
        "semana", "pdv", "produto", "baseline"
    )


def baseline_to_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each forecast pair's baseline and its whole, non-negative units."""
    return forecast_baselines(spark, tables_dir).withColumn("units", to_units("baseline"))


def uncapped_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The baseline forecast before any row cap."""
    return baseline_units(spark, tables_dir, max_rows=None)


def cap_drop_zeros(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cap at exactly the non-zero row count: zero rows go, all others stay."""
    forecast = uncapped_forecast(spark, tables_dir)
    nonzero = forecast.where(F.col(UNITS_OUT) > 0).count()
    return cap_rows(forecast, nonzero)


def cap_truncate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cap at half the rows: zeros go, then rows are cut in (week, store, product) order."""
    forecast = uncapped_forecast(spark, tables_dir)
    return cap_rows(forecast, forecast.count() // 2)


def forecast_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First five rows of the baseline forecast."""
    return preview(baseline_units(spark, tables_dir))


def forecast_parquet_roundtrip(
    spark: SparkSession, tables_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write the baseline forecast twice to one folder and read back a single copy."""
    out = output_path or new_work_dir(spark, "forecast-roundtrip")
    forecast = baseline_units(spark, tables_dir)
    write_forecast(forecast, out)
    return write_forecast(forecast, out)
