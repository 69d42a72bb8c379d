"""Forecasts by other methods: for products that sell rarely, at several levels that agree, and with a range."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.measures import to_units
from shelfcast.operators.horizon import HORIZON_WEEKS, UNITS_OUT, rename_pair
from shelfcast.operators.weekly import RECENT_WEEKS, WEEK_START, forecast_pairs, latest_week, pair_statistics
from shelfcast.plans.baseline import uncapped_forecast, write_forecast
from shelfcast.plans.common import input_fingerprint, sales_lines, statistics, weekly
from shelfcast.plans.planning import LEAST_UNITS, backtest_pairs, first_mondays
from shelfcast.plans.scoring import january_weekly_actuals
from shelfcast.session import broadcast_if_small, job_folder, read_written_parts, reliable_checkpoint, spread
from shelfcast.sources.feeds import PAIR, PRODUCT
from shelfcast.sources.masters import product_categories

# How far smoothed sizes and gaps move towards each new one.
SMOOTHING = 0.1
KEY = ["pdv", "produto"]
# The share of past errors below each end of a range, and the size of the summaries that tell
# them; ranks are then right within a fifth of a percent.
RANGE = {"low": 0.1, "high": 0.9}
SUMMARY_SIZE = 2000


def _january(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(pdv, produto, _sold): the units of the pair's January weeks with a row."""
    return january_weekly_actuals(spark, tables_dir).groupBy(*KEY).agg(F.collect_list("actual").alias("_sold"))


def _error(forecast: str) -> Column:
    """Absolute error over the horizon of one value for all weeks; weeks that aren't among ``_sold`` sold 0."""
    sold = F.coalesce("_sold", F.array().cast("array<double>"))
    held = F.aggregate(sold, F.lit(0.0), lambda total, x: total + F.abs(x - F.col(forecast)))
    return held + (HORIZON_WEEKS - F.size(sold)) * F.abs(F.col(forecast))


def intermittent_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly units from the smoothed size of a pair's sales and the smoothed gap between them.

    A pair's selling weeks travel as one row, at most one entry a week.  The error of
    this forecast and of the recent average over January stand beside it.
    """
    table = weekly(spark, tables_dir, WEEK_START)
    selling = F.when(F.col("quantity") > LEAST_UNITS, F.struct("week", "quantity"))
    pairs = (
        table.groupBy(*PAIR)
        .agg(F.sum("quantity").alias("_total"), F.array_sort(F.collect_list(selling)).alias("_sales"))
        .where((F.col("_total") > 0) & (F.size("_sales") > 0))
        .withColumn("_span", F.datediff(latest_week(table), F.col("_sales")[0]["week"]) / 7 + 1)
    )
    start = F.struct(
        F.col("_sales")[0]["quantity"].alias("size"),
        (F.col("_span") / F.size("_sales")).alias("gap"),
        F.col("_sales")[0]["week"].alias("week"),
    )

    def moved(state: Column, sale: Column) -> Column:
        gap = F.datediff(sale["week"], state["week"]) / 7
        return F.struct(
            (state["size"] + SMOOTHING * (sale["quantity"] - state["size"])).alias("size"),
            (state["gap"] + SMOOTHING * (gap - state["gap"])).alias("gap"),
            sale["week"].alias("week"),
        )

    smoothed = F.aggregate(F.slice("_sales", 2, F.size("_sales")), start, moved)
    recent = rename_pair(statistics(spark, tables_dir)).select(*KEY, "baseline")
    return (
        rename_pair(pairs.select(*PAIR, F.size("_sales").cast("long").alias("selling_weeks"), smoothed.alias("_state")))
        .join(recent, KEY, "left")
        .join(_january(spark, tables_dir), KEY, "left")
        .select(
            *KEY,
            "selling_weeks",
            F.col("_state.size").alias("size"),
            F.col("_state.gap").alias("gap"),
            (F.col("_state.size") / F.col("_state.gap")).alias("weekly_units"),
            F.greatest(F.coalesce("baseline", F.lit(0.0)), F.lit(0.0)).alias("baseline"),
            "_sold",
        )
        .withColumn("error", _error("weekly_units"))
        .withColumn("baseline_error", _error("baseline"))
        .drop("_sold")
    )


def reconciled_forecast(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Forecasts of pairs, categories and everything that add up, as close as can be to those made for each.

    Each level has its own recent average.  Deviations are weighed by the pairs' units, so
    the least-squares solution is a share for every level: the total moves a third of the
    way to its own average, categories and pairs take what is left in proportion.
    """
    categories = broadcast_if_small(product_categories(spark, tables_dir).withColumnRenamed("product_id", PRODUCT))
    table = weekly(spark, tables_dir).join(categories, [PRODUCT], "left")
    pairs = forecast_pairs(pair_statistics(table.drop("category"))).where("baseline > 0").join(categories, [PRODUCT], "left")
    pairs = rename_pair(pairs).select("category", *KEY, F.col("baseline").alias("base"))

    recent = table.where(F.col("week") > latest_week(table) - RECENT_WEEKS)
    by_week = recent.groupBy("category", "week").agg(F.sum("quantity").alias("quantity"))
    of_category = by_week.groupBy("category").agg(F.avg("quantity").alias("_own"))
    of_all = by_week.groupBy("week").agg(F.sum("quantity").alias("quantity")).agg(F.avg("quantity"))

    # One row for each category: its pairs' sum, its own average and their middle.
    sums = pairs.groupBy("category").agg(F.sum("base").alias("_sum"))
    levels = sums.join(of_category, sums["category"].eqNullSafe(of_category["category"])).select(
        sums["category"], "_sum", "_own", ((F.col("_sum") + F.col("_own")) / 2).alias("_middle")
    )
    total = levels.agg(F.sum("_sum").alias("_all"), F.sum("_middle").alias("_middles")).withColumn("_top", of_all.scalar())
    levels = levels.join(F.broadcast(total)).withColumn(  # one row
        "_units", F.col("_middle") + (F.col("_top") - F.col("_middles")) / 3 * F.col("_sum") / F.col("_all")
    )
    levels = reliable_checkpoint(levels)

    sold = january_weekly_actuals(spark, tables_dir).join(
        categories.withColumnRenamed(PRODUCT, "produto"), ["produto"], "left"
    )
    sold_category = sold.groupBy("category", "semana").agg(F.sum("actual").alias("actual"))
    sold_category = sold_category.groupBy(F.col("category").alias("_of")).agg(F.collect_list("actual").alias("_sold"))
    sold_all = sold.groupBy("semana").agg(F.sum("actual").alias("actual")).agg(F.collect_list("actual"))

    shares = broadcast_if_small(levels.select(F.col("category").alias("_of"), (F.col("_units") / F.col("_sum")).alias("_share")))
    none = F.lit(None).cast("string")
    rows = [
        pairs.join(shares, F.col("category").eqNullSafe(F.col("_of")))
        .join(_january(spark, tables_dir), KEY, "left")
        .select(F.lit("pair").alias("level"), "category", *KEY, "base", (F.col("base") * F.col("_share")).alias("units"), "_sold"),
        levels.join(sold_category, F.col("category").eqNullSafe(F.col("_of")), "left")
        .select(F.lit("category").alias("level"), "category", none.alias("pdv"), none.alias("produto"), F.col("_own").alias("base"), F.col("_units").alias("units"), "_sold"),
        levels.groupBy().agg(F.sum("_units").alias("units"), F.first("_top").alias("base")).where("units IS NOT NULL")
        .select(F.lit("all").alias("level"), none.alias("category"), none.alias("pdv"), none.alias("produto"), "base", "units", sold_all.scalar().alias("_sold")),
    ]
    out = rows[0].unionByName(rows[1]).unionByName(rows[2])
    out = out.withColumn("base_error", _error("base")).withColumn("error", _error("units")).drop("_sold")
    return write_forecast(out, output_path or job_folder(spark, "reconciled-forecast", tables_dir))


def _size_class(units: str) -> Column:
    """0, 1, 2-3, 4-7 and so on: the number of binary digits."""
    return F.when(F.col(units) > 0, F.length(F.bin(F.col(units).cast("long")))).otherwise(0).cast("int")


def summarise_errors(spark: SparkSession, tables_dir: str, origins: Sequence[date], folder: str) -> DataFrame:
    """Add the errors of forecasts from past dates to the summary in ``folder``, and return all of it.

    Each date has a part of its own with one small sketch for each size of forecast.  Parts
    already there are kept as they are, so a later month reads no old sales again.
    """
    known = read_written_parts(spark, folder, "origin")
    held = {str(row.origin) for row in known.select("origin").distinct().collect()} if known is not None else set()
    new = [o for o in origins if str(o) not in held]
    if new:
        errors = backtest_pairs(spark, tables_dir, new).where("forecast IS NOT NULL")
        sketches = reliable_checkpoint(
            errors.groupBy("origin", _size_class("forecast").alias("size_class")).agg(
                F.count(F.lit(1)).alias("errors"),
                F.kll_sketch_agg_double(F.col("actual") - F.col("forecast"), F.lit(SUMMARY_SIZE)).alias("sketch"),
            )
        )
        for origin in new:
            own = sketches.where(F.col("origin") == F.lit(origin)).drop("origin")
            own.coalesce(1).write.mode("overwrite").parquet(f"{folder}/origin={origin}")
    return read_written_parts(spark, folder, "origin", "size_class int, errors long, sketch binary, origin date")


def forecast_intervals(
    spark: SparkSession, tables_dir: str, origins: Sequence[date] | None = None, summary_path: str | None = None
) -> DataFrame:
    """The baseline forecast with a range that held 80% of past sales for forecasts of its size.

    The share of January's weeks whose units lie within their range is written to a folder
    ending in ``-coverage``, beside the summary of past errors.
    """
    folder = summary_path or job_folder(spark, f"past-errors-{input_fingerprint(spark, tables_dir)}", tables_dir)
    summary = summarise_errors(spark, tables_dir, origins or first_mondays(2022, range(3, 12)), folder)
    merged = summary.groupBy("size_class").agg(F.sum("errors").alias("errors"), F.kll_merge_agg_double("sketch").alias("_all"))
    # One row for each power of two that a forecast can reach.
    classes = F.broadcast(
        merged.select("size_class", "errors", *[F.kll_sketch_get_quantile_double("_all", F.lit(s)).alias(f"_{e}") for e, s in RANGE.items()])
    )
    rows = (
        uncapped_forecast(spark, tables_dir)
        .withColumn("size_class", _size_class(UNITS_OUT))
        .join(classes, ["size_class"], "left")
        .select(
            "semana",
            *KEY,
            UNITS_OUT,
            F.coalesce("errors", F.lit(0)).cast("long").alias("errors"),
            *[F.when(F.col(f"_{e}").isNotNull(), F.greatest(F.lit(0.0), F.col(UNITS_OUT) + F.col(f"_{e}"))).alias(e) for e in RANGE],
        )
    )
    sold = january_weekly_actuals(spark, tables_dir).select("semana", *KEY, "actual")
    inside = F.coalesce("actual", F.lit(0.0)).between(F.col("low"), F.col("high"))
    ranges = spread(rows.where("low IS NOT NULL"), sales_lines(spark, tables_dir), ["semana", *KEY])
    share = ranges.join(sold, ["semana", *KEY], "left").agg(
        F.count(F.lit(1)).alias("forecasts"), F.avg(inside.cast("double")).alias("share_within")
    )
    share.write.mode("overwrite").parquet(f"{folder}-coverage")
    return rows
