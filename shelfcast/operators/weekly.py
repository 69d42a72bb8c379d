"""Weekly sales per pair and the recent-average baseline.

A *pair* is one (store, product).  The baseline of a pair is the mean of its
weekly unit sums over the most recent week numbers, counting only weeks that
have rows (one sale of 8 in eight weeks gives 8, not 1).

Plan shape: the sales rows are reduced once to pair-weeks, and every per-pair
statistic -- totals, line counts, all-history mean, recent mean, last week -- is
computed in ONE further aggregation over the pair-weeks.  The latest week is a
scalar subquery, evaluated once and inlined as a literal.

A sum by pair and week has nearly as many groups as there are rows.  Where the number
of ``lines`` is given, both aggregations are dealt to as many tasks as the lines
need, so that no task holds more groups for more lines.  A hot pair is dealt by its weeks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.calendar import iso_week, week_start
from shelfcast.functions.measures import quantity_or_zero
from shelfcast.session import spread
from shelfcast.sources.feeds import PAIR

# Week keys: the ISO week number with the year ignored (the default, which merges
# weeks of different years) or the Monday that starts the week (multi-year safe).
ISO_WEEK = "iso_week"
WEEK_START = "week_start"

# Number of most recent weeks that make up the baseline.
RECENT_WEEKS = 8


def week_key(day: Column | str, kind: str = ISO_WEEK) -> Column:
    """The week a sale day belongs to, by the chosen key."""
    if kind == ISO_WEEK:
        return iso_week(day)
    if kind == WEEK_START:
        return week_start(day)
    raise ValueError(f"unknown week key {kind!r}")


def weekly_sales(
    sales: DataFrame,
    keys: Sequence[str] = PAIR,
    day: str = "transaction_date",
    quantity: str = "quantity",
    kind: str = ISO_WEEK,
    week_col: str = "week",
    lines: int | None = None,
) -> DataFrame:
    """Units per key and week, for every key-week having a row.

    quantity = sum of quantity with NULL and NaN as 0 (a key-week whose rows
    all lack a quantity still appears with 0); lines = row count.
    """
    rows = sales.select(*keys, week_key(day, kind).alias(week_col), quantity_or_zero(quantity).alias("quantity"))
    if lines is not None:
        rows = spread(rows, lines, [*keys, week_col])
    return rows.groupBy(*keys, week_col).agg(
        F.sum("quantity").alias("quantity"),
        F.count(F.lit(1)).alias("lines"),
    )


def latest_week(weekly: DataFrame, week_col: str = "week") -> Column:
    """Scalar subquery: the greatest week key of a weekly table."""
    return weekly.agg(F.max(week_col)).scalar()


def recent_condition(week: Column, latest: Column, kind: str, recent_weeks: int) -> Column:
    """Whether a week is among the ``recent_weeks`` latest week keys."""
    if kind == ISO_WEEK:
        return week > latest - F.lit(recent_weeks)
    return week > F.date_sub(latest, 7 * recent_weeks)


def pair_statistics(
    weekly: DataFrame,
    keys: Sequence[str] = PAIR,
    kind: str = ISO_WEEK,
    recent_weeks: int = RECENT_WEEKS,
    week_col: str = "week",
    lines: int | None = None,
    latest: Column | None = None,
) -> DataFrame:
    """Every per-pair figure the forecast needs, in one aggregation.

    total        net units over all rows (returns netted out)
    lines        rows
    weeks        pair-weeks with a row
    mean_weekly  mean weekly units over those weeks
    baseline     mean weekly units over the recent weeks; NULL without one
    last_week    greatest week key of the pair

    ``latest``, the greatest week key of all, saves summing the weeks again to find it.
    """
    latest = latest_week(weekly, week_col) if latest is None else latest
    recent = recent_condition(F.col(week_col), latest, kind, recent_weeks)
    rows = weekly if lines is None else spread(weekly, lines, keys)
    return rows.groupBy(*keys).agg(
        F.sum("quantity").alias("total"),
        F.sum("lines").alias("lines"),
        F.count(F.lit(1)).alias("weeks"),
        F.avg("quantity").alias("mean_weekly"),
        F.avg(F.when(recent, F.col("quantity"))).alias("baseline"),
        F.max(week_col).alias("last_week"),
    )


def forecast_pairs(stats: DataFrame, fallback: bool = False) -> DataFrame:
    """Pairs that get a forecast, with their baseline.

    A pair is eligible when its net total is strictly positive.  Without
    ``fallback`` only eligible pairs with a recent week are kept (dormant pairs
    get no forecast); with it, dormant pairs use their all-history mean.
    """
    eligible = stats.where(F.col("total") > 0)
    if fallback:
        return eligible.withColumn("baseline", F.coalesce("baseline", "mean_weekly"))
    return eligible.where(F.col("baseline").isNotNull())
