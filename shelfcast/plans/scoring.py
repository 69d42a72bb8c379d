"""Jobs that score forecasts against the actual sales of January 2023.

Submitted forecast files are checked for format defects, scored by WMAPE
overall and per week, ranked per team, and explained by their worst pairs.
The baseline forecast built from 2022 is scored the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.measures import quantity_or_zero
from shelfcast.operators.scoring import (
    FILE,
    KEY,
    bias_by_store,
    file_forecasts,
    file_scores,
    file_week_scores,
    keyed_errors,
    month_lines,
    team_ranking,
    weekly_actuals,
    worst_pairs,
)
from shelfcast.plans.baseline import baseline_units
from shelfcast.plans.common import sales
from shelfcast.sources.feeds import PAIR, PRODUCT, STORE
from shelfcast.sources.masters import submissions

# The month the forecasts cover.
FIRST_DAY = "2023-01-01"
LAST_DAY = "2023-01-31"


def _january_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return month_lines(sales(spark, tables_dir, "test_transactions"), FIRST_DAY, LAST_DAY)


def january_weekly_actuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual units and lines per store, product and January week."""
    return weekly_actuals(_january_lines(spark, tables_dir)).select(
        "pdv", "produto", "semana", "actual", "lines"
    )


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    # A file belongs to one team: grouping on both keeps the aggregate hash-based.
    return submissions(spark, tables_dir).groupBy(FILE, "team").agg(
        F.min("submitted_at").alias("submitted_at")
    )


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    forecasts = file_forecasts(submissions(spark, tables_dir))
    actuals = january_weekly_actuals(spark, tables_dir)
    return file_scores(forecasts, actuals, _files(spark, tables_dir).select(FILE, "team"))


def score_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """WMAPE of every submitted file against the January actuals."""
    return _scored(spark, tables_dir).select(
        FILE, "team", "abs_error", "actual_total", "forecast_total", "wmape"
    )


def submission_week_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """WMAPE of every submitted file for each January week."""
    forecasts = file_forecasts(submissions(spark, tables_dir))
    actuals = january_weekly_actuals(spark, tables_dir)
    return file_week_scores(forecasts, actuals, _files(spark, tables_dir).select(FILE))


def team_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Teams ranked by the best WMAPE among their files."""
    submitted = _files(spark, tables_dir).select(FILE, "submitted_at")
    return team_ranking(_scored(spark, tables_dir), submitted).select(
        "team", "files", "best_submission", "wmape", "rank"
    )


def submission_worst_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten pairs with the largest January error of every submitted file."""
    forecasts = file_forecasts(submissions(spark, tables_dir))
    actuals = january_weekly_actuals(spark, tables_dir)
    return worst_pairs(forecasts, actuals, _files(spark, tables_dir).select(FILE))


def validate_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Format defects of every submitted file; defects are reported, never raised."""
    subs = submissions(spark, tables_dir)
    q = F.col("quantidade")
    basic = subs.groupBy(FILE).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~F.col("semana").between(1, 5)).alias("bad_week"),
        F.count_if(q.isNull()).alias("null_quantity"),
        F.count_if(F.coalesce(q < 0, F.lit(False))).alias("negative_quantity"),
    )
    distinct_lines = subs.groupBy(*subs.columns).count().groupBy(FILE).agg(F.count(F.lit(1)).alias("_distinct"))
    conflicts = (
        subs.where(F.col("semana").between(1, 5))
        .groupBy(FILE, *KEY)
        .agg((F.count_distinct(q) + F.max(q.isNull().cast("int"))).alias("_values"))
        .where(F.col("_values") > 1)
        .groupBy(FILE)
        .agg(F.count(F.lit(1)).alias("conflicting_keys"))
    )
    sold_pairs = sales(spark, tables_dir).select(
        F.col(STORE).alias("pdv"), F.col(PRODUCT).alias("produto")
    ).distinct()
    unknown = (
        subs.select(FILE, "pdv", "produto")
        .distinct()
        .join(sold_pairs, ["pdv", "produto"], "left_anti")
        .groupBy(FILE)
        .agg(F.count(F.lit(1)).alias("unknown_pairs"))
    )
    out = basic.join(distinct_lines, [FILE]).join(conflicts, [FILE], "left").join(unknown, [FILE], "left")
    out = out.select(
        FILE,
        "lines",
        "bad_week",
        "null_quantity",
        "negative_quantity",
        (F.col("lines") - F.col("_distinct")).alias("repeated_lines"),
        F.coalesce("conflicting_keys", F.lit(0)).cast("long").alias("conflicting_keys"),
        F.coalesce("unknown_pairs", F.lit(0)).cast("long").alias("unknown_pairs"),
    )
    counts = ["bad_week", "null_quantity", "negative_quantity", "repeated_lines", "conflicting_keys", "unknown_pairs"]
    valid = F.lit(True)
    for c in counts:
        valid = valid & (F.col(c) == 0)
    return out.withColumn("valid", valid)


def forecast_vs_january(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2022 baseline forecast scored week by week against January 2023."""
    forecast = baseline_units(spark, tables_dir)
    return keyed_errors(forecast, january_weekly_actuals(spark, tables_dir)).select(
        "semana", "forecast_total", "actual_total", "abs_error", "wmape"
    )


def new_pairs_in_january(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs selling in January 2023 without any 2022 sales line."""
    jan = _january_lines(spark, tables_dir).groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(quantity_or_zero("quantity")).alias("units"),
        F.min("transaction_date").alias("first_date"),
    )
    history = sales(spark, tables_dir).select(*PAIR).distinct()
    return (
        jan.join(history, PAIR, "left_anti")
        .select(F.col(STORE).alias("pdv"), F.col(PRODUCT).alias("produto"), "lines", "units", "first_date")
    )


def store_forecast_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store, how far the 2022 baseline forecast over- or under-shoots January 2023.

    All forecast rows count: the forecast file's row cap would drop whole weeks.
    """
    forecast = baseline_units(spark, tables_dir, max_rows=None)
    return bias_by_store(forecast, january_weekly_actuals(spark, tables_dir))
