"""Scoring forecast files against actual sales.

A forecast file is scored over the union of its keys and all actual keys,
a missing side counting 0.  Materialising that union per file would pair
every file with every actual key, so the error is decomposed instead:

    sum over union |a - f| = sum over file keys |a - f|          (a = 0 off the actuals)
                           + sum over all actual keys |a|
                           - sum over file keys that are actual keys |a|

Only the file's own lines are joined with the actuals; the middle term is one
scalar per week.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.calendar import january_week
from shelfcast.functions.measures import quantity_or_zero
from shelfcast.operators.horizon import HORIZON_WEEKS
from shelfcast.operators.ordinal import global_ordinal, top_k_per_group
from shelfcast.session import reliable_checkpoint
from shelfcast.sources.feeds import PRODUCT, STORE

FILE = "submission_id"
KEY = ["semana", "pdv", "produto"]
PAIR_OUT = ["pdv", "produto"]


def month_lines(sales: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Sales rows dated from ``first_day`` to ``last_day`` inclusive."""
    d = F.col("transaction_date")
    return sales.where((d >= F.lit(first_day).cast("date")) & (d <= F.lit(last_day).cast("date")))


def weekly_actuals(lines: DataFrame) -> DataFrame:
    """Actual units and lines per (pdv, produto, semana) of one month's sales rows."""
    return lines.groupBy(
        F.col(STORE).alias("pdv"),
        F.col(PRODUCT).alias("produto"),
        january_week("transaction_date").alias("semana"),
    ).agg(F.sum(quantity_or_zero("quantity")).alias("actual"), F.count(F.lit(1)).alias("lines"))


def above_forecast(actuals: DataFrame, forecast: DataFrame, least: float = 0.000001) -> DataFrame:
    """Keys whose actual units exceed their forecast by more than ``least``; without a forecast it is 0."""
    joined = actuals.select(*KEY, "actual").join(forecast.select(*KEY, "forecast"), KEY, "left")
    return (
        joined.withColumn("forecast", F.coalesce("forecast", F.lit(0)).cast("long"))
        .withColumn("excess", F.col("actual") - F.col("forecast"))
        .where(F.col("excess") > least)
    )


def file_forecasts(submissions: DataFrame, weeks: int = HORIZON_WEEKS) -> DataFrame:
    """One forecast per (file, week, store, product).

    Lines outside weeks 1..``weeks`` are ignored; NULL quantities count 0;
    exact repeats collapse; a key with several different lines takes the
    largest quantity.
    """
    return (
        submissions.where(F.col("semana").between(1, weeks))
        .groupBy(FILE, *KEY)
        .agg(F.max(F.coalesce(F.col("quantidade"), F.lit(0)).cast("double")).alias("forecast"))
    )


def _file_terms(forecasts: DataFrame, actuals: DataFrame, group: Sequence[str]) -> DataFrame:
    joined = forecasts.join(actuals.select(*KEY, "actual"), KEY, "left")
    a = F.coalesce(F.col("actual"), F.lit(0.0))
    return joined.groupBy(*group).agg(
        F.sum(F.abs(a - F.col("forecast"))).alias("_own_error"),
        F.sum(F.abs(a)).alias("_matched_abs"),
        F.sum("forecast").alias("forecast_total"),
    )


def file_scores(forecasts: DataFrame, actuals: DataFrame, files: DataFrame) -> DataFrame:
    """abs_error, actual_total, forecast_total and WMAPE of every file.

    ``files`` lists every file (one row per submission_id, with its team).
    """
    # Both totals come from one aggregate job; its single row is inlined as literals.
    totals = actuals.agg(F.sum(F.abs("actual")).alias("all_abs"), F.sum("actual").alias("total")).first()
    all_abs = F.lit(float(totals["all_abs"] or 0.0))
    actual_total = F.lit(float(totals["total"] or 0.0))
    terms = _file_terms(forecasts, actuals, [FILE])
    out = files.join(terms, [FILE], "left")
    abs_error = F.coalesce("_own_error", F.lit(0.0)) + all_abs - F.coalesce("_matched_abs", F.lit(0.0))
    return out.select(
        FILE,
        "team",
        abs_error.alias("abs_error"),
        actual_total.alias("actual_total"),
        F.coalesce("forecast_total", F.lit(0.0)).alias("forecast_total"),
    ).withColumn("wmape", F.lit(100.0) * F.try_divide(F.col("abs_error"), F.col("actual_total")))


def file_week_scores(
    forecasts: DataFrame, actuals: DataFrame, files: DataFrame, weeks: int = HORIZON_WEEKS
) -> DataFrame:
    """abs_error, actual_total and WMAPE of every file for each week 1..``weeks``."""
    week_totals = actuals.groupBy("semana").agg(
        F.sum(F.abs("actual")).alias("_all_abs"), F.sum("actual").alias("actual_total")
    )
    grid = files.select(FILE).select(FILE, F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("semana"))
    terms = _file_terms(forecasts, actuals, [FILE, "semana"])
    # At most ``weeks`` rows of week totals: a bounded broadcast.
    out = grid.join(terms, [FILE, "semana"], "left").join(F.broadcast(week_totals), ["semana"], "left")
    abs_error = (
        F.coalesce("_own_error", F.lit(0.0))
        + F.coalesce("_all_abs", F.lit(0.0))
        - F.coalesce("_matched_abs", F.lit(0.0))
    )
    actual_total = F.coalesce("actual_total", F.lit(0.0))
    return out.select(
        FILE,
        "semana",
        abs_error.alias("abs_error"),
        actual_total.alias("actual_total"),
        (F.lit(100.0) * F.try_divide(abs_error, actual_total)).alias("wmape"),
    )


def team_ranking(scores: DataFrame, submitted: DataFrame) -> DataFrame:
    """Best file per team and a competition rank (equal scores share a rank).

    ``submitted`` gives submitted_at per file.
    """
    # One row per file, read three times below: materialised once in the work folder.
    s = reliable_checkpoint(scores.join(submitted, [FILE], "left"))
    files = s.groupBy("team").agg(F.count_distinct(FILE).alias("files"))
    scored = s.where(F.col("wmape").isNotNull())
    best = scored.groupBy("team").agg(
        F.min_by(F.struct(FILE, "wmape"), F.struct("wmape", "submitted_at", FILE)).alias("_best")
    ).select("team", F.col(f"_best.{FILE}").alias("best_submission"), F.col("_best.wmape").alias("wmape"))
    ordered = global_ordinal(best, ["wmape", "team"], "_ord")
    first_of_tie = ordered.groupBy("wmape").agg(F.min("_ord").alias("_first"))
    ranked = ordered.join(first_of_tie, ["wmape"]).withColumn("rank", (F.col("_first") + 1).cast("long"))
    return files.join(ranked.select("team", "best_submission", "wmape", "rank"), ["team"], "left")


def _pair_errors(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Absolute error over all weeks of every (file, pair) the file lists.

    The weeks of a pair are the union of the file's weeks and the pair's
    actual weeks (at most a few per pair), so the sum is taken directly.
    """
    file_pairs = forecasts.select(FILE, *PAIR_OUT).distinct()
    actual_side = file_pairs.join(actuals.select(*KEY, "actual"), PAIR_OUT)
    both = forecasts.select(FILE, *KEY, "forecast").join(actual_side, [FILE, *KEY], "full_outer")
    a = F.coalesce(F.col("actual"), F.lit(0.0))
    f = F.coalesce(F.col("forecast"), F.lit(0.0))
    return both.groupBy(FILE, *PAIR_OUT).agg(F.sum(F.abs(a - f)).alias("abs_error"))


# Ranks are searched in blocks of this many consecutive ranks (at least ``k``).
RANK_BLOCK = 1 << 20


def first_free_ranks(
    own_ranks: DataFrame, files: DataFrame, n_ranks: int, k: int, block: int = RANK_BLOCK
) -> DataFrame:
    """For every file, the ``k`` smallest ranks in 1..n_ranks not among its own ranks.

    Ranks are grouped in blocks of ``block``.  Per file only the blocks it
    touches are listed (at most n_ranks / block rows), and the free ranks
    before each block follow from them: a block the file does not touch is
    wholly free.  Own ranks are then ordered only inside the few blocks that
    supply the answer, so every window is bounded by the block size.
    """
    if block < k:
        raise ValueError("block must hold at least k ranks")

    def size(b: Column) -> Column:
        return F.least(F.lit(block), F.lit(n_ranks) - b * F.lit(block))

    own = own_ranks.withColumn("_b", F.floor((F.col("_r") - 1) / F.lit(block)))
    wb = Window.partitionBy(FILE).orderBy("_b")
    touched = (
        own.groupBy(FILE, "_b")
        .agg(F.count(F.lit(1)).alias("_own"))
        .withColumn("_free", size(F.col("_b")) - F.col("_own"))
        .withColumn("_i", F.row_number().over(wb) - 1)
        .withColumn(
            "_free_before",
            F.coalesce(F.sum("_free").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        )
        .withColumn("_before", F.col("_free_before") + (F.col("_b") - F.col("_i")) * F.lit(block))
    )

    # The first untouched block of each file and the free ranks before it.
    gap = touched.groupBy(FILE).agg(
        F.min(F.when(F.col("_b") != F.col("_i"), F.struct("_i", "_free_before"))).alias("_gap"),
        F.count(F.lit(1)).alias("_n"),
        F.sum("_free").alias("_all_free"),
    )
    first_gap = files.select(FILE).join(gap, [FILE], "left").select(
        FILE,
        F.coalesce(F.col("_gap._i"), F.col("_n"), F.lit(0)).alias("_m"),
        F.coalesce(F.col("_gap._free_before"), F.col("_all_free"), F.lit(0)).alias("_before"),
    )
    n_blocks = -(-n_ranks // block)
    start = F.col("_m") * F.lit(block)
    from_gap = first_gap.where((F.col("_m") < n_blocks) & (F.col("_before") < k)).select(
        FILE,
        F.explode(
            F.sequence(start + 1, start + F.least(F.lit(k) - F.col("_before"), size(F.col("_m"))))
        ).alias("_r"),
    )

    # Touched blocks that still supply free ranks: gaps between own ranks inside them.
    needed = touched.where((F.col("_before") < k) & (F.col("_free") > 0)).select(FILE, "_b", "_before")
    marks = own.join(needed, [FILE, "_b"]).select(FILE, "_b", "_before", "_r").unionByName(
        needed.select(FILE, "_b", "_before", (F.col("_b") * F.lit(block) + size(F.col("_b")) + 1).alias("_r"))
    )
    wr = Window.partitionBy(FILE, "_b").orderBy("_r")
    gaps = (
        marks.withColumn("_prev", F.coalesce(F.lag("_r").over(wr), F.col("_b") * F.lit(block)))
        .withColumn("_gap_free", F.greatest(F.col("_r") - F.col("_prev") - 1, F.lit(0)))
        .withColumn(
            "_gap_before",
            F.col("_before")
            + F.coalesce(F.sum("_gap_free").over(wr.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        )
        .where((F.col("_gap_before") < k) & (F.col("_gap_free") > 0))
    )
    take: Column = F.least(F.col("_gap_free"), F.lit(k) - F.col("_gap_before"))
    from_blocks = gaps.select(
        FILE, F.explode(F.sequence(F.col("_prev") + 1, F.col("_prev") + take)).alias("_r")
    )
    return from_gap.unionByName(from_blocks)


def worst_pairs(
    forecasts: DataFrame, actuals: DataFrame, files: DataFrame, k: int = 10, block: int = RANK_BLOCK
) -> DataFrame:
    """For every file, the ``k`` pairs with the largest absolute error over all weeks.

    Pairs of the file are scored directly.  A pair that sells but is absent
    from the file has error sum|a|, the same for every file, so all such
    pairs are ranked once globally; each file then takes the first ``k``
    global ranks that are not among its own pairs (``first_free_ranks``).
    No file is paired with every actual pair, and no file's pairs are
    ordered in one task.
    """
    pair_abs = actuals.groupBy(*PAIR_OUT).agg(F.sum(F.abs("actual")).alias("_pair_abs"))
    own = _pair_errors(forecasts, actuals)

    ranked = global_ordinal(
        pair_abs.withColumn("_neg", -F.col("_pair_abs")), ["_neg", *PAIR_OUT], "_ord"
    ).select(*PAIR_OUT, "_pair_abs", (F.col("_ord") + 1).alias("_r"))
    n_pairs = ranked.count()

    own_ranks = own.select(FILE, *PAIR_OUT).join(ranked.select(*PAIR_OUT, "_r"), PAIR_OUT).select(FILE, "_r")
    picks = first_free_ranks(own_ranks, files, n_pairs, k, block)
    absent = picks.join(ranked, ["_r"]).select(FILE, *PAIR_OUT, F.col("_pair_abs").alias("abs_error"))

    candidates = own.unionByName(absent)
    top = top_k_per_group(candidates, [FILE], [F.desc("abs_error"), F.asc("pdv"), F.asc("produto")], k)
    return top.select(FILE, F.col("rank").cast("int").alias("rank"), *PAIR_OUT, "abs_error")


def keyed_errors(forecast: DataFrame, actuals: DataFrame, weeks: int = HORIZON_WEEKS) -> DataFrame:
    """Per week: totals and WMAPE of one forecast over the union of its keys and the actual keys."""
    f = forecast.select(*KEY, F.col("quantidade").cast("double").alias("_f"))
    a = actuals.select(*KEY, F.col("actual").alias("_a"))
    both = f.join(a, KEY, "full_outer").select(
        "semana", F.coalesce("_f", F.lit(0.0)).alias("_f"), F.coalesce("_a", F.lit(0.0)).alias("_a")
    )
    per_week = both.groupBy("semana").agg(
        F.sum("_f").alias("forecast_total"),
        F.sum("_a").alias("actual_total"),
        F.sum(F.abs(F.col("_a") - F.col("_f"))).alias("abs_error"),
    )
    grid = forecast.sparkSession.range(1, weeks + 1).select(F.col("id").cast("int").alias("semana"))
    out = grid.join(per_week, ["semana"], "left")
    return out.select(
        "semana",
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ["forecast_total", "actual_total", "abs_error"]],
    ).withColumn("wmape", F.lit(100.0) * F.try_divide(F.col("abs_error"), F.col("actual_total")))


def bias_by_store(forecast: DataFrame, actuals: DataFrame) -> DataFrame:
    """Per store: forecast and actual units over the union of keys, signed bias and its share."""
    f = forecast.select(*KEY, F.col("quantidade").cast("double").alias("_f"))
    a = actuals.select(*KEY, F.col("actual").alias("_a"))
    both = f.join(a, KEY, "full_outer").select(
        "pdv", F.coalesce("_f", F.lit(0.0)).alias("_f"), F.coalesce("_a", F.lit(0.0)).alias("_a")
    )
    per_store = both.groupBy("pdv").agg(
        F.sum("_f").alias("forecast_total"),
        F.sum("_a").alias("actual_total"),
        F.sum(F.abs(F.col("_a") - F.col("_f"))).alias("abs_error"),
    )
    bias = F.col("forecast_total") - F.col("actual_total")
    return per_store.select(
        "pdv",
        "forecast_total",
        "actual_total",
        bias.alias("bias"),
        (F.lit(100.0) * F.try_divide(bias, F.col("actual_total"))).alias("bias_pct"),
        (F.lit(100.0) * F.try_divide(F.col("abs_error"), F.col("actual_total"))).alias("wmape"),
    )
