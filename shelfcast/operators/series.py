"""Weekly series without holes, and a model that forecasts them week by week.

The model is one linear regression for all pairs.  It sees a pair's last week,
its means over 4, 8 and 13 weeks, and how that level moves with the season.
A forecast of several weeks feeds each forecast week back as if it were sold;
this runs on one row per pair, thousands of pairs at a time, so the horizon adds
no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.calendar import WEEK_PERIOD, cyclic_cos, cyclic_sin, iso_week
from shelfcast.operators.weekly import latest_week
from shelfcast.sources.feeds import PAIR

# Spans of the means over earlier weeks; the longest is all the history a forecast needs.
SPANS = (1, 4, 8, 13)
LEVEL_SPAN = SPANS[-1]
SERIES_FEATURES = [*[f"mean_{n}" for n in SPANS], "level_sin", "level_cos"]
# Shrinks the weights of features that tell nearly the same.
REGULARISATION = 0.01


def every_week(weekly: DataFrame, keys: Sequence[str] = PAIR, last: Column | None = None) -> DataFrame:
    """Weekly units from each key's first week to ``last``, 0 in weeks without a row.

    ``weekly`` is keyed by the weeks' Mondays; ``last`` is the table's latest unless given.  Each row brings forth the empty
    weeks up to the key's next row, so the gaps are filled without a join.
    """
    following = F.lead("week").over(Window.partitionBy(*keys).orderBy("week"))
    end = F.coalesce("_next", F.date_add(latest_week(weekly) if last is None else last, 7))
    gap = (F.datediff(end, F.col("week")) / 7).cast("int")
    return (
        weekly.select(*keys, "week", "quantity", following.alias("_next"))
        .select(*keys, "week", "quantity", F.explode(F.sequence(F.lit(0), gap - 1)).alias("_i"))
        .select(
            *keys,
            F.date_add("week", F.col("_i") * 7).alias("week"),
            F.when(F.col("_i") == 0, F.col("quantity")).otherwise(0.0).alias("quantity"),
        )
    )


def _span(series: DataFrame) -> tuple[date | None, date | None]:
    return tuple(series.agg(F.min("week"), F.max("week")).first())


def fit_series(
    series: DataFrame, keys: Sequence[str] = PAIR, span: tuple[date | None, date | None] | None = None
) -> list[float]:
    """Weights of ``SERIES_FEATURES``, then the intercept, learned from all weeks with an earlier one.

    Without such weeks the forecast is the mean over the longest span.  ``span``, the first and
    the latest week of all series, saves a pass over them where it is known.
    """
    first, last = span or _span(series)
    if first == last:
        return [float(name == f"mean_{LEVEL_SPAN}") for name in SERIES_FEATURES] + [0.0]
    order = Window.partitionBy(*keys).orderBy("week")
    means = [F.avg("quantity").over(order.rowsBetween(-n, -1)).alias(f"mean_{n}") for n in SPANS]
    seen = series.select("week", "quantity", *means).where(F.col("mean_1").isNotNull())
    level, number = F.col(f"mean_{LEVEL_SPAN}"), iso_week("week")
    season = cyclic_sin(number, WEEK_PERIOD), cyclic_cos(number, WEEK_PERIOD)
    rows = seen.select(
        "quantity", *[f"mean_{n}" for n in SPANS], *[(level * s).alias(n) for s, n in zip(season, SERIES_FEATURES[-2:])]
    )
    vectors = VectorAssembler(inputCols=SERIES_FEATURES, outputCol="features").transform(rows)
    # The same least squares as LinearRegression's, without the second pass for its summary.
    model = GeneralizedLinearRegression(labelCol="quantity", regParam=REGULARISATION).fit(vectors)
    return [*(float(c) for c in model.coefficients), float(model.intercept)]


def _continued(sold: Sequence[np.ndarray], weights: Sequence[float], last: date, weeks: int) -> np.ndarray:
    """Forecasts of the weeks after ``last``, one line for each series, from its latest weeks up to ``LEVEL_SPAN``."""
    size = np.array([len(own) for own in sold])
    known = np.zeros((LEVEL_SPAN + weeks, len(size)))  # a line for each week, with the latest sold before the forecasts
    held = np.arange(LEVEL_SPAN) >= LEVEL_SPAN - size[:, None]
    known[:LEVEL_SPAN].T[held] = np.concatenate(sold)
    for ahead in range(weeks):
        end = LEVEL_SPAN + ahead
        means = [sum(known[end - n : end]) / np.minimum(n, size + ahead) for n in SPANS]
        angle = 2.0 * math.pi * (last + timedelta(days=7 * (ahead + 1))).isocalendar().week / WEEK_PERIOD
        columns = [*means, means[-1] * math.sin(angle), means[-1] * math.cos(angle)]
        known[end] = weights[-1] + sum(weight * column for weight, column in zip(weights, columns))
    return known[LEVEL_SPAN:].T


def forecast_series(
    series: DataFrame,
    weights: Sequence[float],
    weeks: int,
    keys: Sequence[str] = PAIR,
    span: tuple[date | None, date | None] | None = None,
) -> DataFrame:
    """(keys, semana, week_start, forecast) of the ``weeks`` weeks after the series' latest.

    Keys whose units over the whole series are not above 0 get none.  ``span`` is that of ``fit_series``.
    """
    _, last = span or _span(series)  # all series end with the same week
    recent = F.when(F.col("week") > F.date_sub(F.lit(last), 7 * LEVEL_SPAN), F.struct("week", "quantity"))
    pairs = (
        series.groupBy(*keys)
        .agg(F.sum("quantity").alias("_total"), F.array_sort(F.collect_list(recent)).alias("_recent"))
        .where(F.col("_total") > 0)
    )

    @F.pandas_udf("array<double>")
    def path(sold: pd.Series) -> pd.Series:
        return pd.Series(list(_continued(sold, weights, last, weeks)))

    return (
        pairs.select(*keys, F.posexplode(path(F.col("_recent")["quantity"])).alias("_i", "forecast"))
        .withColumn("semana", F.col("_i") + 1)
        .select(*keys, "semana", F.date_add(F.lit(last), F.col("semana") * 7).alias("week_start"), "forecast")
    )
