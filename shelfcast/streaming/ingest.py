"""Continuous ingestion of the sales feed into a clean, repeat-free table.

The clean table is a Parquet folder with one sub-folder per micro-batch
(``batch=<id>``), partitioned by sale month.  For each batch the job keeps, per
group of lines equal in every column but ``loaded_at``, the earliest load time,
drops groups already present in earlier batches, and overwrites its own
sub-folder.  Equal lines share their sale month, so only the months of the
batch are read.  A replayed batch (after a restart) reads the same input and the
same earlier batches, so it rewrites identical rows: nothing is lost or
written twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.quality import LOAD_TIME, deduplicate
from shelfcast.operators.versioned import keep_columns, kept_columns
from shelfcast.session import read_written_parts

MONTH = "sale_month"


def _same(columns: list[str]) -> Column:
    return reduce(
        lambda acc, c: acc & F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")),
        columns[1:],
        F.col(f"new.{columns[0]}").eqNullSafe(F.col(f"old.{columns[0]}")),
    )


def _written(spark: SparkSession, table_path: str) -> DataFrame | None:
    columns = kept_columns(spark, table_path).add("batch", "long")
    return read_written_parts(spark, table_path, "batch", columns)


def ingest_batch(batch: DataFrame, batch_id: int, table_path: str) -> None:
    """Append one micro-batch's new sales to the clean table, idempotently."""
    spark = batch.sparkSession
    day = F.col("transaction_date")
    month = F.coalesce(F.year(day) * 100 + F.month(day), F.lit(0))
    fresh = deduplicate(batch).withColumn(MONTH, month).persist()
    try:
        keep_columns(fresh, table_path)
        keys = [c for c in fresh.columns if c != LOAD_TIME]
        new, written = fresh, _written(spark, table_path)
        if written is not None:
            months = [m for (m,) in fresh.select(MONTH).distinct().collect()]
            earlier = written.where((F.col("batch") < batch_id) & F.col(MONTH).isin(months)).select(*keys)
            new = fresh.alias("new").join(earlier.alias("old"), _same(keys), "left_anti")
        new.write.mode("overwrite").partitionBy(MONTH).parquet(f"{table_path}/batch={batch_id}")
    finally:
        fresh.unpersist()


def start_ingest(lines: DataFrame, table_path: str, checkpoint_path: str, available_now: bool = True):
    """Start the ingestion query over a stream of sales lines."""
    writer = (
        lines.writeStream.foreachBatch(lambda df, i: ingest_batch(df, i, table_path))
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def clean_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The clean table's rows, without the columns it is stored by."""
    written = _written(spark, table_path)
    if written is None:
        raise ValueError(f"{table_path} has no complete batch yet")
    return written.drop("batch", MONTH)
