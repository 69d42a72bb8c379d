"""Shared table access for the jobs in ``shelfcast.plans``.

Every job takes ``(spark, tables_dir)``: a session and a folder holding the
Parquet tables (``transactions.parquet``, ``products.parquet`` ...).
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.weekly import ISO_WEEK, pair_statistics, week_key, weekly_sales
from shelfcast.sources.feeds import (
    load_positioned_transactions,
    load_transactions,
    read_table,
    table_path,
)


def sales(spark: SparkSession, tables_dir: str, name: str = "transactions") -> DataFrame:
    """The validated sales feed of a tables folder."""
    return load_transactions(spark, table_path(tables_dir, name))


def positioned_sales(
    spark: SparkSession, tables_dir: str, name: str = "transactions"
) -> DataFrame:
    """The validated sales feed with ``row_pos`` (input position)."""
    return load_positioned_transactions(spark, table_path(tables_dir, name))


def sales_lines(spark: SparkSession, tables_dir: str) -> int:
    """Lines of the sales feed, as its files' footers tell."""
    return read_table(spark, tables_dir, "transactions").count()


def weekly(spark: SparkSession, tables_dir: str, kind: str = ISO_WEEK) -> DataFrame:
    """Weekly units per pair of the sales feed, by the chosen week key."""
    return weekly_sales(sales(spark, tables_dir), day="date", kind=kind, lines=sales_lines(spark, tables_dir))


def statistics(spark: SparkSession, tables_dir: str, kind: str = ISO_WEEK) -> DataFrame:
    """Per-pair totals, means and recent baseline of the sales feed."""
    latest = sales(spark, tables_dir).agg(F.max(week_key("date", kind))).scalar()
    lines = sales_lines(spark, tables_dir)
    return pair_statistics(weekly(spark, tables_dir, kind), kind=kind, lines=lines, latest=latest)


def input_fingerprint(
    spark: SparkSession, tables_dir: str, *settings, feeds: Sequence[str] = ("transactions",)
) -> str:
    """Hash of the feeds' files (path, size, modification time) and the run settings."""
    files = sorted(f for name in feeds for f in spark.read.parquet(table_path(tables_dir, name)).inputFiles())
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    stats = []
    for name in files:
        path = jvm.org.apache.hadoop.fs.Path(name)
        status = path.getFileSystem(conf).getFileStatus(path)
        stats.append((name, int(status.getLen()), int(status.getModificationTime())))
    payload = json.dumps([stats, list(settings)], sort_keys=True)
    return hashlib.sha256(payload.encode()).hexdigest()[:20]
