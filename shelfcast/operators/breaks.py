"""Lasting changes of level in weekly series: the cheapest way to cut each series into runs."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.weekly import latest_week
from shelfcast.sources.feeds import PAIR

# Weeks that a level must last, what a cut costs in units of the series' variance times the
# logarithm of its length, and the share of all deviations below which costs count as equal.
LEAST_WEEKS = 4
CUT_COST = 3.0
EQUAL_COSTS = 1e-9


def best_cuts(series: np.ndarray) -> list[int]:
    """First weeks of the runs after the first; of equally cheap cuts the fewest, then the earliest.

    ``rest[c][i]`` is the least cost of the weeks from ``i`` on with ``c`` cuts.  Not cutting
    costs no more than the series' deviations, which bounds the number of cuts worth trying.
    """
    n = len(series)
    if n < 2 * LEAST_WEEKS or np.ptp(series) == 0:
        return []
    centred = series - series.mean()
    total = float(centred @ centred)
    a_cut = CUT_COST * total / n * np.log(n)
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred**2))
    length = np.arange(n + 1) - np.arange(n + 1)[:, None]
    deviations = squares - squares[:, None] - (sums - sums[:, None]) ** 2 / np.maximum(length, 1)
    deviations[length < LEAST_WEEKS] = np.inf
    rest = [deviations[:, n]]
    for _ in range(min(n // LEAST_WEEKS - 1, int(total / a_cut))):
        rest.append((deviations + a_cut + rest[-1]).min(axis=1))
    cheapest = min(r[0] for r in rest) + EQUAL_COSTS * total
    left = next(c for c, r in enumerate(rest) if r[0] <= cheapest)
    cuts, at, spent = [], 0, 0.0
    while left:
        left -= 1
        costs = spent + deviations[at] + a_cut
        after = int(np.argmax(costs + rest[left] <= cheapest))
        cuts.append(after)
        at, spent = after, costs[after]
    return cuts


def level_breaks(weekly: DataFrame, keys: Sequence[str] = PAIR) -> DataFrame:
    """(keys, week_start, level_before, level_after) for each cut of each key's series.

    ``weekly`` is keyed by the weeks' Mondays.  Weeks without a row, up to the latest of the
    table, sold 0.  A key's weeks travel as one row.
    """
    series = (
        weekly.groupBy(*keys)
        .agg(F.min("week").alias("_first"), F.collect_list(F.struct("week", "quantity")).alias("_weeks"))
        .select(
            *keys,
            "_first",
            (F.datediff(latest_week(weekly), "_first") / 7 + 1).cast("int").alias("_n"),
            F.transform("_weeks", lambda w: (F.datediff(w["week"], "_first") / 7).cast("int")).alias("_at"),
            F.col("_weeks.quantity").alias("_units"),
        )
    )

    @F.arrow_udf("array<struct<week: int, level_before: double, level_after: double>>")
    def cut(lengths: pa.Array, places: pa.Array, units: pa.Array) -> pa.Array:
        out = []
        for n, at, own in zip(lengths.to_pylist(), places, units):
            values = np.zeros(n)
            values[at.values.to_numpy()] = own.values.to_numpy()
            ends = [0, *best_cuts(values), n]
            levels = [float(values[a:b].mean()) for a, b in zip(ends, ends[1:])]
            out.append([{"week": w, "level_before": a, "level_after": b} for w, a, b in zip(ends[1:-1], levels, levels[1:])])
        return pa.array(out, pa.list_(pa.struct([("week", pa.int32()), ("level_before", pa.float64()), ("level_after", pa.float64())])))

    return series.select(*keys, "_first", F.inline(cut("_n", "_at", "_units"))).select(
        *keys, F.date_add("_first", F.col("week") * 7).alias("week_start"), "level_before", "level_after"
    )
