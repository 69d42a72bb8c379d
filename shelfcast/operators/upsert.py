"""A stored table of additive sums kept current by merging batches into it.

A merge rewrites only the partitions that the batch touches: keys already
present add the batch's sums and counts, new keys are inserted.  A ledger
folder records which batch produced which version; its entry is written last,
after the version is complete.

Restart safety: if a merge stops before its ledger entry exists, the rerun
rebuilds the same version from the same inputs and overwrites it; once the
entry exists, merging that batch again is a no-op, so no batch counts twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.versioned import read_versioned, write_version
from shelfcast.session import read_written_parts

LEDGER = "_merged_batches"


def _ledger(spark: SparkSession, table: str) -> DataFrame | None:
    return read_written_parts(spark, f"{table}/{LEDGER}", "entry")


def current_version(spark: SparkSession, table: str) -> int | None:
    """Latest complete version of the table, or None before the first merge."""
    ledger = _ledger(spark, table)
    if ledger is None:
        return None
    return ledger.agg(F.max("version")).first()[0]


def read_current(spark: SparkSession, table: str, partition: str) -> DataFrame:
    """The table's rows after the last complete merge."""
    version = current_version(spark, table)
    if version is None:
        raise ValueError(f"{table} has no merged batch yet")
    return read_versioned(spark, table, partition, below=version + 1)


def merge_batch(
    spark: SparkSession,
    table: str,
    batch_id: str,
    batch: DataFrame,
    keys: Sequence[str],
    sums: Sequence[str],
    partition: str,
) -> int:
    """Merge an aggregated batch into the table; returns the version holding it.

    ``batch`` has one row per key with additive columns ``sums``; ``partition``
    is the key column that the table is stored by.
    """
    ledger = _ledger(spark, table)
    if ledger is not None:
        done = ledger.where(F.col("batch_id") == batch_id).select("version").first()
        if done is not None:
            return int(done[0])

    def add(current: DataFrame, new: DataFrame) -> DataFrame:
        return current.unionByName(new).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])

    version = (current_version(spark, table) or 0) + 1
    write_version(batch.select(*keys, *sums), table, version, partition, add)
    entry = spark.createDataFrame([(batch_id, version)], "batch_id string, version int")
    entry.write.mode("overwrite").parquet(f"{table}/{LEDGER}/entry={version}")
    return version
