"""Rolling and lag features over each pair's ordered sales rows.

Frames count *rows* of the pair, not days or weeks.  All features share one
window specification, so Spark plans them as one exchange, one sort and one
``Window`` operator.

Hot pairs.  A window partition is processed by one task, so a pair holding a
large share of all rows would pin the job on one executor.  The rows of pairs
with more than ``chunk_rows`` rows are therefore range-partitioned by pair and
order, and each sorted range is cut into chunks of ``chunk_rows`` rows, however
thinly a pair is spread through the feed.  Every frame looks back at most ``LOOKBACK`` rows, so a chunk
is exact once it also sees the pair's last ``LOOKBACK`` rows before it (its
*halo*).  Halos are found without scanning the pair as a whole: the last
``LOOKBACK`` rows of every chunk (its tail) are kept, and each tail row is sent
to the following chunks whose halo it belongs to -- at most ``LOOKBACK`` of
them -- decided by ``lead`` over the tails.  Halo rows join their chunk's
window and are dropped afterwards.  Pairs below the threshold keep a single
partition and skip all of this.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.session import BROADCAST_MAX_ROWS, reliable_checkpoint

# Longest look-back of any feature: lag 12 and the 12-row past-only frame.
LOOKBACK = 12
ROLLING_MEANS = (4, 8, 12)
LAGS = (1, 2, 4, 8, 12)
# Epsilon added to the rolling mean in the momentum ratio.
MOMENTUM_EPSILON = 1e-5
# Rows of one pair above which the pair is split into chunks.
CHUNK_ROWS = 1_000_000

ROLLING_COLUMNS = [
    "rolling_mean_4",
    "rolling_std_4",
    "rolling_mean_8",
    "rolling_mean_12",
    "rolling_min_4",
    "rolling_max_4",
]
LAG_COLUMNS = [f"lag_{k}" for k in LAGS]
MOMENTUM = "lag1_div_mean4"
FEATURE_COLUMNS = ROLLING_COLUMNS + LAG_COLUMNS + [MOMENTUM]


def _frame(w, size: int, include_current: bool):
    return w.rowsBetween(-(size - 1), 0) if include_current else w.rowsBetween(-size, -1)


def _window_columns(q: Column, w, include_current: bool) -> dict[str, Column]:
    f4 = _frame(w, 4, include_current)
    cols = {
        "rolling_mean_4": F.avg(q).over(f4),
        "rolling_std_4": F.stddev_samp(q).over(f4),
        "rolling_mean_8": F.avg(q).over(_frame(w, 8, include_current)),
        "rolling_mean_12": F.avg(q).over(_frame(w, 12, include_current)),
        "rolling_min_4": F.min(q).over(f4),
        "rolling_max_4": F.max(q).over(f4),
    }
    for k in LAGS:
        cols[f"lag_{k}"] = F.lag(q, k).over(w)
    return cols


def _finish(df: DataFrame) -> DataFrame:
    """Momentum from the unfilled values, then every feature's NULL becomes 0."""
    momentum = F.coalesce(
        F.try_divide(F.col("lag_1"), F.col("rolling_mean_4") + F.lit(MOMENTUM_EPSILON)),
        F.lit(0.0),
    )
    df = df.withColumn(MOMENTUM, momentum)
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(0.0)) for c in ROLLING_COLUMNS + LAG_COLUMNS})


def in_chunks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, chunk_rows: int
) -> DataFrame | None:
    """``df`` with hot keys cut into chunks, or None when no key has over ``chunk_rows`` rows.

    Adds ``_chunk`` (NULL for the other keys) and ``_halo``: the rows, repeated from
    earlier chunks of the key, that only serve to complete a chunk's first frames.
    """
    hot = df.groupBy(*keys).count().where(F.col("count") > chunk_rows)
    hot_keys = hot.count()
    if not hot_keys:
        return None
    hot = hot.select(*keys)
    if hot_keys <= BROADCAST_MAX_ROWS:
        hot = F.broadcast(hot)
    # The id holds the range in its upper bits and the row's place in the range in the lower 33.
    place = F.monotonically_increasing_id()
    first = F.shiftleft(F.spark_partition_id().cast("long"), 33)
    chunked = (
        df.join(hot, list(keys), "left_semi")
        .repartitionByRange(*keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumn("_chunk", first + F.floor((place - first) / F.lit(chunk_rows)))
    )
    # Read twice below, and the bounds of the ranges come from a sample.
    chunked = reliable_checkpoint(chunked)

    tail_w = Window.partitionBy(*keys, "_chunk").orderBy(*[F.col(c).desc() for c in order])
    tails = (
        chunked.select(*keys, *order, value, "_chunk")
        .withColumn("_tail", F.row_number().over(tail_w))
        .where(F.col("_tail") <= LOOKBACK)
    )
    seq_w = Window.partitionBy(*keys).orderBy(*order)
    following = F.array(*[F.lead("_chunk", j).over(seq_w) for j in range(1, LOOKBACK + 1)])
    later = F.filter("_next", lambda c: c.isNotNull() & (c > F.col("_chunk")))
    halo = (
        tails.withColumn("_next", following)
        .withColumn("_target", F.explode(F.array_distinct(later)))
        .select(*keys, *order, value, F.col("_target").alias("_chunk"), F.lit(True).alias("_halo"))
    )
    others = df.join(hot, list(keys), "left_anti").withColumn("_chunk", F.lit(None).cast("long"))
    return others.unionByName(chunked).withColumn("_halo", F.lit(False)).unionByName(halo, allowMissingColumns=True)


def sequence_features(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str = "quantity",
    include_current: bool = True,
    chunk_rows: int | None = CHUNK_ROWS,
) -> DataFrame:
    """Add the rolling, lag and momentum features of ``value`` to every row.

    ``order`` must be unique within a key and end with an integer position
    column (``row_pos``).  NULL values are skipped by the rolling aggregates;
    a missing lag, deviation or ratio is 0.  With ``include_current`` the
    frame of size n is the row and its n - 1 predecessors; without it, the n
    rows before the row.  ``chunk_rows=None`` disables the hot-pair split.
    """
    q = F.col(value)
    rows = None if chunk_rows is None else in_chunks(df, keys, order, value, chunk_rows)
    if rows is None:
        w = Window.partitionBy(*keys).orderBy(*order)
        return _finish(df.withColumns(_window_columns(q, w, include_current)))
    w = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    out = rows.withColumns(_window_columns(q, w, include_current))
    return _finish(out.where(~F.col("_halo")).drop("_halo", "_chunk"))
