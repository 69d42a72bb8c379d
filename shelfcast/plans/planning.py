"""Jobs for planning beyond one forecast file: backtests, later months, new listings and stock.

Weeks are keyed by their Monday here, so histories of several years stay apart.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.functions.measures import quantity_or_zero, to_units
from shelfcast.operators.horizon import HORIZON_WEEKS, UNITS_OUT, expand_horizon, rename_pair
from shelfcast.operators.series import every_week, fit_series, forecast_series
from shelfcast.operators.upsert import merge_batch, read_current
from shelfcast.operators.weekly import RECENT_WEEKS, WEEK_START, forecast_pairs, latest_week
from shelfcast.plans.baseline import write_forecast
from shelfcast.plans.common import input_fingerprint, sales, sales_lines, statistics, weekly
from shelfcast.plans.scoring import new_pairs_in_january
from shelfcast.session import broadcast_if_small, job_folder, reliable_checkpoint, spread, work_root
from shelfcast.sources.feeds import PAIR, PRODUCT, STORE
from shelfcast.sources.masters import stores

DATED_FORECAST = ["semana", "week_start", "pdv", "produto", UNITS_OUT]
QUARTER_WEEKS = 13
# Weeks of demand that stock must cover, and the share of past periods that it would have covered.
COVER_WEEKS = 5
SERVICE_PERCENT = 95
# Selling weeks in a row that make a stop suspicious, and the least units that count as selling.
STEADY_WEEKS = 4
LEAST_UNITS = 0.000001


def first_mondays(year: int, months: Sequence[int]) -> list[date]:
    """The first Monday of each month."""
    firsts = [date(year, m, 1) for m in months]
    return [d + timedelta(days=-d.weekday() % 7) for d in firsts]


def backtest_pairs(spark: SparkSession, tables_dir: str, origins: Sequence[date]) -> DataFrame:
    """(origin, week_ahead, forecast, actual) of each pair with history or outcome; null without a forecast.

    A pair-week is copied only to the origins that it is history or outcome of.
    One aggregation then holds a pair's forecast and its outcomes side by side.
    Pairs are dealt to tasks before that, so the copies never leave theirs.
    """
    week, origin, units = F.col("week"), F.col("origin"), F.col("quantity")
    ahead = range(1, HORIZON_WEEKS + 1)
    copies = spread(weekly(spark, tables_dir, WEEK_START), sales_lines(spark, tables_dir), PAIR).select(
        *PAIR, "week", "quantity", F.explode(F.array(*[F.lit(o) for o in origins])).alias("origin")
    ).where(week < F.date_add(origin, 7 * HORIZON_WEEKS))
    past = week < origin
    pairs = copies.groupBy("origin", *PAIR).agg(
        F.sum(F.when(past, units)).alias("total"),
        F.avg(F.when(past & (week >= F.date_sub(origin, 7 * RECENT_WEEKS)), units)).alias("baseline"),
        *[F.sum(F.when(week == F.date_add(origin, 7 * (k - 1)), units)).alias(f"_w{k}") for k in ahead],
    )
    forecast = F.when(F.col("total") > 0, to_units("baseline")).cast("double")
    outcomes = F.array(
        *[F.struct(F.lit(k).alias("week_ahead"), F.coalesce(f"_w{k}", F.lit(0.0)).alias("actual")) for k in ahead]
    )
    return pairs.select("origin", forecast.alias("forecast"), F.inline(outcomes))


def backtest_baseline(
    spark: SparkSession, tables_dir: str, origins: Sequence[date] | None = None
) -> DataFrame:
    """The recent-average forecast from past Mondays, scored on the five weeks after each."""
    origins = origins or first_mondays(2022, range(3, 12))
    scored = backtest_pairs(spark, tables_dir, origins).fillna(0.0, ["forecast"])
    # A row of zeros for each origin and week, so that those without sales are reported too.
    zeros = spark.createDataFrame(
        [(o, 0.0, k, 0.0) for o in origins for k in range(1, HORIZON_WEEKS + 1)],
        "origin date, forecast double, week_ahead int, actual double",
    )
    return (
        scored.unionByName(zeros)
        .groupBy("origin", "week_ahead")
        .agg(
            F.sum("forecast").alias("forecast_total"),
            F.sum("actual").alias("actual_total"),
            F.sum(F.abs(F.col("actual") - F.col("forecast"))).alias("abs_error"),
        )
        .withColumn("wmape", F.lit(100.0) * F.try_divide("abs_error", "actual_total"))
    )


def cold_start_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly units of products new in a store, from their baselines in similar stores.

    Stores of the same category count; where none sells the product, all stores do.
    Baselines are summed per product and category first, so no new pair meets its peers one by one.
    """
    categories = broadcast_if_small(stores(spark, tables_dir).select(F.col("store_id").alias("pdv"), "store_category"))
    peers = rename_pair(forecast_pairs(statistics(spark, tables_dir))).join(categories, ["pdv"], "left")
    similar = peers.groupBy("produto", "store_category").agg(
        F.count("baseline").alias("_n"), F.sum("baseline").alias("_sum")
    )
    anywhere = similar.groupBy("produto").agg(F.sum("_n").alias("_all_n"), F.sum("_sum").alias("_all_sum"))
    new = new_pairs_in_january(spark, tables_dir).select("pdv", "produto").join(categories, ["pdv"], "left")
    found = new.join(similar, ["produto", "store_category"], "left").join(anywhere, ["produto"], "left")
    count = F.coalesce("_n", "_all_n", F.lit(0))
    mean = F.coalesce("_sum", "_all_sum") / F.coalesce("_n", "_all_n")
    basis = F.when(F.col("_n").isNotNull(), "category").when(F.col("_all_n").isNotNull(), "all").otherwise("none")
    return found.select(
        "pdv",
        "produto",
        basis.alias("basis"),
        count.cast("long").alias("peers"),
        F.when(mean.isNotNull(), F.greatest(mean, F.lit(0.0))).alias("weekly_units"),
    )


def _daily(df: DataFrame) -> DataFrame:
    day = F.col("date").cast("date")
    return df.groupBy(*PAIR, day.alias("day"), F.trunc(day, "month").alias("month")).agg(
        F.sum(quantity_or_zero("quantity")).alias("quantity"), F.count(F.lit(1)).alias("lines")
    )


def roll_forward_forecast(
    spark: SparkSession, tables_dir: str, output_path: str | None = None
) -> DataFrame:
    """Add the new month's sales to the stored history and forecast the five weeks after it.

    The history is kept as daily sums by month and belongs to the ``transactions`` it
    began with; when those files change, a new one starts.  Each state of the new
    month's files is added once, so a rerun adds nothing and the month after is added
    to all months before it.  Weeks are counted back from the latest day, so each has
    seven days.
    """
    history = f"{work_root(spark)}/shelfcast-history-{input_fingerprint(spark, tables_dir)}"
    month = input_fingerprint(spark, tables_dir, feeds=["test_transactions"])
    for feed, entry in (("transactions", "transactions"), ("test_transactions", month)):
        batch = _daily(sales(spark, tables_dir, feed))
        merge_batch(spark, history, entry, batch, [*PAIR, "day", "month"], ["quantity", "lines"], "month")
    days = read_current(spark, history, "month")
    last = days.agg(F.max("day")).scalar()
    back = F.floor(F.datediff(last, F.col("day")) / 7)
    pairs = (
        days.groupBy(*PAIR, back.alias("_back"))
        .agg(F.sum("quantity").alias("quantity"))
        .groupBy(*PAIR)
        .agg(
            F.sum("quantity").alias("total"),
            F.avg(F.when(F.col("_back") < RECENT_WEEKS, F.col("quantity"))).alias("baseline"),
        )
    )
    rows = expand_horizon(rename_pair(forecast_pairs(pairs))).select(
        "semana",
        F.date_add(last, 7 * F.col("semana") - 6).alias("week_start"),
        "pdv",
        "produto",
        to_units("baseline").alias(UNITS_OUT),
    )
    return write_forecast(rows, output_path or job_folder(spark, "roll-forward", tables_dir))


def quarter_forecast(
    spark: SparkSession, tables_dir: str, weeks: int = QUARTER_WEEKS, output_path: str | None = None
) -> DataFrame:
    """Forecast ``weeks`` weeks after the latest, each forecast week feeding the next.

    The same model, learned without the table's last thirteen weeks, is scored on
    them.  Its WMAPE is written beside the forecast, in a folder ending in ``-summary``.
    """
    table = reliable_checkpoint(weekly(spark, tables_dir, WEEK_START).select(*PAIR, "week", "quantity"))
    out = (output_path or job_folder(spark, "quarter-forecast", tables_dir)).rstrip("/")
    first, last = table.agg(F.min("week"), F.max("week")).first()
    score = None
    if first is not None and first <= (cut := last - timedelta(weeks=QUARTER_WEEKS)):
        series = every_week(table.where(F.col("week") <= cut), last=F.lit(cut))
        guess = forecast_series(series, fit_series(series, span=(first, cut)), QUARTER_WEEKS, span=(first, cut)).select(
            *PAIR, F.col("week_start").alias("week"), to_units("forecast").cast("double").alias("forecast")
        )
        actual = table.where(F.col("week") > cut)
        both = actual.join(guess, [*PAIR, "week"], "full")
        a, f = F.coalesce("quantity", F.lit(0.0)), F.coalesce("forecast", F.lit(0.0))
        score = both.agg(F.lit(100.0) * F.try_divide(F.sum(F.abs(a - f)), F.sum(a))).first()[0]
    spark.createDataFrame([(QUARTER_WEEKS, score)], "weeks int, wmape double").write.mode("overwrite").parquet(f"{out}-summary")
    series = every_week(table, last=F.lit(last))
    rows = rename_pair(forecast_series(series, fit_series(series, span=(first, last)), weeks, span=(first, last)))
    return write_forecast(rows.withColumn(UNITS_OUT, to_units("forecast")).select(DATED_FORECAST), out)


def stock_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock that would have covered five weeks of demand in 95% of past periods, per pair."""
    order = Window.partitionBy(*PAIR).orderBy("week")
    demand = every_week(weekly(spark, tables_dir, WEEK_START)).select(
        *PAIR,
        "quantity",
        F.row_number().over(order).alias("_n"),
        F.sum("quantity").over(order.rowsBetween(1 - COVER_WEEKS, 0)).alias("_demand"),
    )
    # A pair's periods are as many as its weeks at most.  A short history is one period of all its weeks.
    pairs = demand.groupBy(*PAIR).agg(
        F.sum("quantity").alias("total"),
        F.collect_list(F.when(F.col("_n") >= COVER_WEEKS, F.col("_demand"))).alias("_whole"),
        F.max_by("_demand", "_n").alias("_latest"),
    ).where(F.col("total") > 0)
    periods = F.when(F.size("_whole") > 0, F.array_sort("_whole")).otherwise(F.array("_latest"))
    covered = F.ceil(F.size("_periods") * SERVICE_PERCENT / F.lit(100)).cast("int")
    targets = rename_pair(pairs.select(*PAIR, periods.alias("_periods"))).select(
        "pdv",
        "produto",
        F.size("_periods").cast("long").alias("periods"),
        F.greatest(F.element_at("_periods", covered), F.lit(0.0)).alias("target"),
    )
    forecast = rename_pair(forecast_pairs(statistics(spark, tables_dir))).select(
        "pdv", "produto", (to_units("baseline") * HORIZON_WEEKS).alias("_units")
    )
    return (
        targets.join(forecast, ["pdv", "produto"], "left")
        .withColumn("forecast_units", F.coalesce("_units", F.lit(0)).cast("long"))
        .withColumn("safety_stock", F.greatest(F.col("target") - F.col("forecast_units"), F.lit(0.0)))
        .drop("_units")
    )


def suspected_stockouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps in the sales of products that sold every week before, with the units probably lost.

    Only selling weeks are looked at: a gap is the distance to the next one.
    Weeks in which the whole store has no row don't count.
    """
    table = weekly(spark, tables_dir, WEEK_START)
    order = Window.partitionBy(*PAIR).orderBy("week")
    selling = table.where(F.col("quantity") > LEAST_UNITS).select(
        *PAIR,
        "week",
        F.lag("week", STEADY_WEEKS - 1).over(order).alias("_run_start"),
        F.lead("week").over(order).alias("_next"),
        F.avg("quantity").over(order.rowsBetween(1 - STEADY_WEEKS, 0)).alias("usual_units"),
    )
    gaps = (
        selling.where(F.datediff("week", "_run_start") == 7 * (STEADY_WEEKS - 1))
        .select(
            *PAIR,
            F.date_add("week", 7).alias("gap_start"),
            F.coalesce(F.date_sub("_next", 7), latest_week(table)).alias("gap_end"),
            F.col("_next").isNull().alias("open"),
            "usual_units",
        )
        .where(F.col("gap_start") <= F.col("gap_end"))
    )
    # One row for each store, holding at most every week of the history.
    trading = broadcast_if_small(table.groupBy(STORE).agg(F.collect_set("week").alias("_weeks")))
    within = F.filter("_weeks", lambda w: w.between(F.col("gap_start"), F.col("gap_end")))
    return (
        gaps.join(trading, [STORE])
        .withColumn("weeks", F.size(within).cast("long"))
        .where(F.col("weeks") > 0)
        .withColumn("lost_units", F.col("weeks") * F.col("usual_units"))
        .select(STORE, PRODUCT, "gap_start", "gap_end", "open", "weeks", "usual_units", "lost_units")
    )
