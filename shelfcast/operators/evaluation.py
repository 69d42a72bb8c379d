"""Holdout scoring: attach baselines, WMAPE of blends, choice of the blend weight.

The weight search scores all candidate weights in ONE aggregation over the
holdout (one sum of absolute errors per weight), so the holdout is read once
whatever the number of candidates; only one row of sums reaches the driver
side of the plan, where it is unpivoted into one row per weight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.measures import wmape
from shelfcast.sources.feeds import PAIR

# The candidate weights are k / WEIGHT_STEPS for k = 0..WEIGHT_STEPS: 0.0, 0.1, ..., 1.0.
WEIGHT_STEPS = 10
# The holdout month and the training months of the forecast.
HOLDOUT_MONTH = 12
TRAIN_MONTHS = (6, 11)
# Share of the training period, at its end in input order, left out of training.
TEST_FRACTION = 0.2


def candidate_weights(steps: int = WEIGHT_STEPS) -> list[float]:
    """0.0, 1/steps, ..., 1.0 as the nearest doubles."""
    return [k / steps for k in range(steps + 1)]


def attach_baseline(
    holdout: DataFrame, baselines: DataFrame, keys: Sequence[str] = PAIR, column: str = "baseline"
) -> DataFrame:
    """Add each row's pair baseline, 0 when the pair has none."""
    b = baselines.select(*keys, F.col(column).alias("_b"))
    return holdout.join(b, list(keys), "left").withColumn(
        column, F.coalesce(F.col("_b"), F.lit(0.0))
    ).drop("_b")


def weight_scores(
    holdout: DataFrame,
    actual: str = "actual",
    model: str = "model_forecast",
    baseline: str = "baseline",
    steps: int = WEIGHT_STEPS,
) -> DataFrame:
    """(weight, wmape) for every candidate weight of the blend model/baseline."""
    a, m, b = F.col(actual), F.col(model), F.col(baseline)
    weights = candidate_weights(steps)
    sums = holdout.agg(
        F.sum(a).alias("_actual"),
        *[
            F.sum(F.abs(a - (F.lit(w) * m + F.lit(1.0 - w) * b))).alias(f"_e{k}")
            for k, w in enumerate(weights)
        ],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(w).alias("weight"),
                (F.lit(100.0) * F.try_divide(F.col(f"_e{k}"), F.col("_actual"))).alias("wmape"),
            )
            for k, w in enumerate(weights)
        ]
    )
    return sums.select(F.inline(rows))


def best_weight(scores: DataFrame) -> DataFrame:
    """One row: the weight with the lowest non-null WMAPE; the smaller weight on ties.

    When every score is NULL the first candidate (0.0) wins with a NULL score.
    """
    return (
        scores.orderBy(F.asc_nulls_last("wmape"), F.asc("weight"))
        .limit(1)
        .select(F.col("weight").alias("best_weight"), "wmape")
    )


def holdout_scores(
    holdout: DataFrame, actual: str = "actual", forecasts: Sequence[str] = ("baseline",)
) -> DataFrame:
    """One row: holdout row count and the WMAPE of each forecast column."""
    return holdout.agg(
        F.count(F.lit(1)).alias("rows"), *[wmape(actual, f).alias(f"{f}_wmape") for f in forecasts]
    )


def error_by_group(
    holdout: DataFrame, group: Sequence[str], actual: str = "actual", forecast: str = "baseline"
) -> DataFrame:
    """Rows, actual units, absolute error and WMAPE per group."""
    a, f = F.col(actual), F.col(forecast)
    return holdout.groupBy(*group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(a).alias("actual"),
        F.sum(F.abs(a - f)).alias("abs_error"),
        wmape(a, f).alias("wmape"),
    )


def kth_smallest(df: DataFrame, column: str, k: int, bucket: int = 1 << 20) -> int:
    """The k-th smallest (1-based) value of a non-negative integer column.

    Values are counted in wide ranges, then those of the range that holds the
    k-th value in ranges of ``bucket`` values, and only the last range is sorted.
    So neither the running counts nor the sort grow with the table.
    """
    upto = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    rows, within = df.select(column), k
    for width in (bucket * bucket, bucket):
        place = F.floor(F.col(column) / F.lit(width))
        counts = rows.groupBy(place.alias("_b")).count().withColumn("_cum", F.sum("count").over(upto))
        hit = counts.where(F.col("_cum") >= within).orderBy("_b").first()
        if hit is None:
            raise ValueError(f"fewer than {k} rows")
        within -= hit["_cum"] - hit["count"]
        rows = rows.where(place == hit["_b"])
    return int(rows.orderBy(column).offset(within - 1).limit(1).first()[0])


def split_sizes(n: int, test_fraction: float = TEST_FRACTION) -> tuple[int, int]:
    """(train, unused) row counts of an ordered split of n rows: n - ceil(f * n) train.

    The product is rounded to 6 decimals before the ceiling, so 0.2 * 15 is 3,
    not the 3.0000000000000004 of binary floating point.
    """
    n_test = -(-int(round(test_fraction * n * 1_000_000)) // 1_000_000)
    n_test = min(max(n_test, 0), n)
    return n - n_test, n_test


def training_cutoff(candidates: DataFrame, position: str = "row_pos", test_fraction: float = TEST_FRACTION) -> int | None:
    """Largest position that trains: the first n - ceil(test_fraction * n) candidates do.

    Returns None when no candidate trains.
    """
    n_train, _ = split_sizes(candidates.count(), test_fraction)
    if n_train <= 0:
        return None
    return kth_smallest(candidates, position, n_train)
