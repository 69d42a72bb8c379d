"""Running aggregates of the sales feed with Structured Streaming.

Sales lines arrive as Parquet files.  Each job is a stateful streaming
aggregation: the running sums live in Spark's state store and are saved with
every micro-batch in the checkpoint folder, so a restarted query resumes from
the last committed batch -- lines are neither lost nor counted twice.  No
watermark is set: a line that arrives months late still updates its week.

Results are published by ``foreachBatch`` as versions of a stored table, one
for each batch, so readers always find a whole table.  Results that grow with
the history are stored by week: a batch hands on only the keys that changed
and rewrites only their weeks.  Small results are written whole.  A replayed
batch writes the same version again, so publication is idempotent.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.functions.calendar import iso_week, week_start
from shelfcast.functions.measures import quantity_or_zero
from shelfcast.operators.versioned import write_version
from shelfcast.operators.weekly import pair_statistics
from shelfcast.sources.feeds import PAIR, STORE, TRANSACTIONS_SCHEMA


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isFile())


def sales_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType = TRANSACTIONS_SCHEMA,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The sales feed as a stream of lines.

    ``path`` is a folder that receives Parquet files, or a single Parquet
    file (then its folder is watched for that file name only).
    """
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        folder, name = posixpath.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)


def weekly_units(lines: DataFrame) -> DataFrame:
    """Units and lines per pair and week (Monday)."""
    return lines.groupBy(*PAIR, week_start("transaction_date").alias("week_start")).agg(
        F.sum(quantity_or_zero("quantity")).alias("units"), F.count(F.lit(1)).alias("lines")
    )


def pair_units(lines: DataFrame) -> DataFrame:
    """Net units, lines and forecast eligibility per pair."""
    return lines.groupBy(*PAIR).agg(
        F.sum(quantity_or_zero("quantity")).alias("total"), F.count(F.lit(1)).alias("lines")
    )


def late_lines(lines: DataFrame, late_days: int = 1) -> DataFrame:
    """Lines, late lines and the longest delay per sale week."""
    delay = F.datediff(F.to_date("loaded_at"), F.col("transaction_date"))
    return lines.groupBy(week_start("transaction_date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(delay > late_days).alias("late_lines"),
        F.max(delay).cast("int").alias("max_delay"),
    )


def weekly_number_units(lines: DataFrame) -> DataFrame:
    """Units and lines per pair and ISO week number: the input of the baseline."""
    return lines.groupBy(*PAIR, iso_week("transaction_date").alias("week")).agg(
        F.sum(quantity_or_zero("quantity")).alias("quantity"), F.count(F.lit(1)).alias("lines")
    )


def recent_baseline_of(weekly: DataFrame) -> DataFrame:
    """The recent-average baseline from the complete weekly table."""
    return pair_statistics(weekly).where(F.col("baseline").isNotNull()).select(*PAIR, "baseline")


def with_eligibility(totals: DataFrame) -> DataFrame:
    return totals.withColumn("eligible", F.col("total") > 0)


def silences(days: DataFrame, least: int = 14) -> DataFrame:
    """Runs of at least ``least`` days without a row between or after the days of a store.

    ``days`` holds one row for each store and day; the last run ends with the latest day of all.
    """
    following = F.lead("day").over(Window.partitionBy(STORE).orderBy("day"))
    until = F.coalesce(F.date_sub("next_sale", 1), days.agg(F.max("day")).scalar())
    return (
        days.select(STORE, F.col("day").alias("last_sale"), following.alias("next_sale"))
        .withColumn("silent_days", F.datediff(until, "last_sale"))
        .where(F.col("silent_days") >= least)
    )


def _replace(keys: list[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Merge that takes the new row of every key that has one."""

    def merge(current: DataFrame, new: DataFrame) -> DataFrame:
        values = [c for c in new.columns if c not in keys]
        rows = current.withColumn("_new", F.lit(0)).unionByName(new.withColumn("_new", F.lit(1)))
        newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "_new").alias("_row"))
        return newest.select(*keys, "_row.*").select(new.columns)

    return merge


def publish(
    aggregate: DataFrame,
    table_path: str,
    checkpoint_path: str,
    finish: Callable[[DataFrame], DataFrame] | None = None,
    available_now: bool = True,
    keys: list[str] | None = None,
    partition: str | None = None,
):
    """Start the streaming aggregate; each batch writes a version of the result table.

    Returns the started query.  With ``available_now`` the query processes
    what has arrived and stops.  With ``partition``, one of the aggregate's
    ``keys``, a batch rewrites only the partitions whose keys changed.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        out = finish(batch) if finish is not None else batch
        write_version(out, table_path, batch_id, partition, _replace(keys) if keys else None)

    writer = (
        aggregate.writeStream.outputMode("update" if partition else "complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
