"""Stored tables that are updated partition by partition.

Parquet has no in-place MERGE.  Each update therefore writes a new version
folder that holds only the partitions it touches, their current rows merged
with the new ones.  The table is the newest complete copy of every partition,
so an update costs what it touches, not the table's history, and readers
always find a whole table.  A version that stopped halfway has no
``_SUCCESS`` file; it is ignored, and overwritten when the update runs again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.session import is_written, matching_paths

VERSION = "version"
# An empty file with the table's columns, which also serves a table without rows.
COLUMNS = "_columns"
_NULL = "__HIVE_DEFAULT_PARTITION__"


def keep_columns(rows: DataFrame, table: str) -> None:
    """Store the columns of a table's rows when it is first written."""
    if not is_written(rows.sparkSession, f"{table}/{COLUMNS}"):
        rows.sparkSession.createDataFrame([], rows.schema).write.mode("overwrite").parquet(f"{table}/{COLUMNS}")


def kept_columns(spark: SparkSession, table: str) -> StructType:
    """The columns stored by ``keep_columns``."""
    if not is_written(spark, f"{table}/{COLUMNS}"):
        raise ValueError(f"{table} has not been written yet")
    return spark.read.parquet(f"{table}/{COLUMNS}").schema


def _newest(spark: SparkSession, table: str, partition: str | None, below: int | None) -> dict[str, str]:
    """The newest complete folder of each partition, by the partition's name."""
    done = {p.removesuffix("/_SUCCESS") for p in matching_paths(spark, f"{table}/{VERSION}=*/_SUCCESS")}
    version = {p: int(p.rsplit("=", 1)[1]) for p in done}
    if partition is None:
        found = [(p, "") for p in done]
    else:
        parts = matching_paths(spark, f"{table}/{VERSION}=*/{partition}=*")
        found = [tuple(p.rsplit("/", 1)) for p in parts if p.rsplit("/", 1)[0] in done]
    found = [(folder, name) for folder, name in found if below is None or version[folder] < below]
    return {name: f"{folder}/{name}".rstrip("/") for folder, name in sorted(found, key=lambda x: version[x[0]])}


def read_versioned(
    spark: SparkSession,
    table: str,
    partition: str | None = None,
    below: int | None = None,
    only: set[str] | None = None,
) -> DataFrame:
    """The table's rows, from versions under ``below`` and the partitions named in ``only``."""
    columns = kept_columns(spark, table)
    paths = [p for name, p in _newest(spark, table, partition, below).items() if only is None or name in only]
    if not paths:
        return spark.createDataFrame([], columns)
    return spark.read.schema(columns).option("basePath", table).parquet(*paths).select(columns.names)


def write_version(
    rows: DataFrame,
    table: str,
    version: int,
    partition: str | None = None,
    merge: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
) -> None:
    """Write ``rows`` as a version of the table; a version written again is replaced.

    Without ``partition`` the rows are the whole table.  With it, only the
    partitions that ``rows`` touch are written, with ``merge(current, rows)``.
    """
    spark = rows.sparkSession
    keep_columns(rows, table)
    path = f"{table}/{VERSION}={version}"
    if partition is None:
        rows.write.mode("overwrite").parquet(path)
        return
    rows = rows.persist()
    try:
        # One value for each partition touched, such as the weeks of a batch.
        values = rows.select(F.col(partition).cast("string")).distinct().collect()
        touched = {f"{partition}={_NULL if v is None else v}" for (v,) in values}
        merged = merge(read_versioned(spark, table, partition, version, touched), rows)
        merged.hint("rebalance", F.col(partition)).write.mode("overwrite").partitionBy(partition).parquet(path)
    finally:
        rows.unpersist()
