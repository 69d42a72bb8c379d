"""Positions in a total order, and per-group top-k, without a single task.

``global_ordinal`` numbers rows 0..n-1 in the order of some unique columns.
Rows are range-partitioned on the order (Spark samples the bounds), sorted
within each range, numbered locally, and shifted by the row count of the
ranges before them.  Only the per-range counts (one row per range) are
combined on one task; the rows stay spread over the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.session import reliable_checkpoint


def _default_ranges(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def global_ordinal(
    df: DataFrame,
    order: Sequence[str],
    name: str = "ordinal",
    ranges: int | None = None,
) -> DataFrame:
    """Add ``name``: the row's 0-based position when sorted by ``order`` ascending.

    ``order`` must be unique so that the numbering is deterministic.  The
    locally numbered ranges are checkpointed before their counts are taken,
    so both reads see the same rows even if an executor is lost.
    """
    n = ranges or _default_ranges(df)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    local = ranged.withColumn("_range", F.spark_partition_id()).withColumn(
        "_local",
        F.monotonically_increasing_id() - F.shiftleft(F.col("_range").cast("long"), 33),
    )
    local = reliable_checkpoint(local)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        local.groupBy("_range")
        .count()
        .select("_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    )
    # One row per range: the size is bounded by ``n``.
    return (
        local.join(F.broadcast(offsets), "_range")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_range", "_local", "_offset")
    )


def first_rows(df: DataFrame, order: Sequence[str], count: int) -> DataFrame:
    """The first ``count`` rows of ``df`` in ``order`` (unique), distributed."""
    return global_ordinal(df, order, "_ord").where(F.col("_ord") < count).drop("_ord")


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of every group in ``order`` (a total order), ranked 1..k.

    Spark plans ``row_number() <= k`` with a map-side group limit before the
    shuffle, so even a group holding a large share of the rows ships at most
    ``k`` rows per input partition.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
