"""Reports on the sales feed: quality, masters coverage and sales breakdowns.

Every breakdown that needs a master attribute first aggregates the sales rows
to (entity, week) and only then joins the master, so the join sees one row
per entity-week instead of one per sale line.  Masters are broadcast only
after their row count has been checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.calendar import month_start, week_start
from shelfcast.functions.measures import clean_quantity, quantity_or_zero
from shelfcast.operators.ordinal import top_k_per_group
from shelfcast.operators.quality import (
    deduplicate,
    lines_and_units,
    missing_from_master,
    quality_report,
)
from shelfcast.plans.baseline import baseline_units
from shelfcast.plans.common import sales
from shelfcast.session import broadcast_if_small, new_work_dir
from shelfcast.sources.feeds import PAIR, PRODUCT, STORE, read_table
from shelfcast.sources.masters import product_categories, stores

MONEY = ["gross_value", "discount", "taxes", "net_value", "gross_profit"]


def transactions_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of missing, odd and negative quantities, repeats, stray dates and late loads."""
    return quality_report(read_table(spark, tables_dir, "transactions"))


def deduplicated_transactions(
    spark: SparkSession, tables_dir: str, output_path: str | None = None
) -> DataFrame:
    """The feed without double-loaded and re-sent lines, written to Parquet."""
    out = output_path or new_work_dir(spark, "deduplicated-transactions")
    clean = deduplicate(read_table(spark, tables_dir, "transactions"))
    clean.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def unknown_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products sold but missing from the product master."""
    units = lines_and_units(sales(spark, tables_dir), [PRODUCT], quantity_or_zero("quantity"))
    master = broadcast_if_small(read_table(spark, tables_dir, "products").select("product_id"))
    return missing_from_master(units, master, PRODUCT, "product_id").select(PRODUCT, "lines", "units")


def unknown_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores that sell but are missing from the store master."""
    units = lines_and_units(sales(spark, tables_dir), [STORE], quantity_or_zero("quantity"))
    master = broadcast_if_small(read_table(spark, tables_dir, "stores").select("store_id"))
    return missing_from_master(units, master, STORE, "store_id").select(STORE, "lines", "units")


def weekly_sales_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, net revenue and lines per product category and week (Monday)."""
    per_product = (
        sales(spark, tables_dir)
        .groupBy(PRODUCT, week_start("date").alias("week_start"))
        .agg(
            F.sum(quantity_or_zero("quantity")).alias("units"),
            F.sum("net_value").alias("net_value"),
            F.count(F.lit(1)).alias("lines"),
        )
    )
    cats = broadcast_if_small(product_categories(spark, tables_dir).withColumnRenamed("product_id", PRODUCT))
    return (
        per_product.join(cats, [PRODUCT], "left")
        .groupBy("category", "week_start")
        .agg(F.sum("units").alias("units"), F.sum("net_value").alias("net_value"), F.sum("lines").alias("lines"))
    )


def _store_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and lines per store and week, joined with the normalised store master."""
    per_store = (
        sales(spark, tables_dir)
        .groupBy(STORE, week_start("date").alias("week_start"))
        .agg(F.sum(quantity_or_zero("quantity")).alias("units"), F.count(F.lit(1)).alias("lines"))
    )
    master = broadcast_if_small(
        stores(spark, tables_dir).select(F.col("store_id").alias(STORE), "store_category", "premise_kind")
    )
    return per_store.join(master, [STORE], "left").withColumn(
        "premise_kind", F.coalesce("premise_kind", F.lit("unknown"))
    )


def store_category_weekly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, active stores and lines per normalised store category and week."""
    return _store_weeks(spark, tables_dir).groupBy("store_category", "week_start").agg(
        F.sum("units").alias("units"), F.count(F.lit(1)).alias("stores"), F.sum("lines").alias("lines")
    )


def premise_weekly_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly units of on-premise, off-premise and unknown stores, and the on-premise share."""
    weekly = _store_weeks(spark, tables_dir).groupBy("week_start").agg(
        *[
            F.coalesce(F.sum(F.when(F.col("premise_kind") == k, F.col("units"))), F.lit(0.0)).alias(f"{k}_units")
            for k in ("on", "off", "unknown")
        ]
    )
    return weekly.withColumn(
        "on_share", F.try_divide(F.col("on_units"), F.col("on_units") + F.col("off_units"))
    )


def pair_revenue_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, units and money totals per pair."""
    return sales(spark, tables_dir).groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(quantity_or_zero("quantity")).alias("units"),
        *[F.sum(c).alias(c) for c in MONEY],
    )


def top_products_per_store(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Each store's three best-selling products by net units."""
    units = sales(spark, tables_dir).groupBy(*PAIR).agg(F.sum(quantity_or_zero("quantity")).alias("units"))
    ranked = top_k_per_group(units, [STORE], [F.desc("units"), F.asc(PRODUCT)], k)
    return ranked.select(STORE, F.col("rank").cast("int").alias("rank"), PRODUCT, "units")


def category_forecast_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baseline forecast units and rows per product category and week."""
    forecast = baseline_units(spark, tables_dir)
    cats = broadcast_if_small(product_categories(spark, tables_dir).withColumnRenamed("product_id", "produto"))
    return (
        forecast.join(cats, ["produto"], "left")
        .groupBy("category", "semana")
        .agg(F.sum("quantidade").alias("units"), F.count(F.lit(1)).alias("pairs"))
    )


def monthly_revenue_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gross and net revenue, lines and units per store and accounting month."""
    return sales(spark, tables_dir).groupBy(STORE, "reference_date").agg(
        F.sum("gross_value").alias("gross_value"),
        F.sum("net_value").alias("net_value"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(quantity_or_zero("quantity")).alias("units"),
    )


def distributor_weekly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, lines and distinct stores per distributor and week."""
    per_store = (
        sales(spark, tables_dir)
        .groupBy("distributor_id", week_start("date").alias("week_start"), STORE)
        .agg(F.sum(quantity_or_zero("quantity")).alias("units"), F.count(F.lit(1)).alias("lines"))
    )
    return per_store.groupBy("distributor_id", "week_start").agg(
        F.sum("units").alias("units"), F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("stores")
    )


def approx_distinct_pairs(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct selling pairs and stores per month (HyperLogLog++)."""
    return (
        sales(spark, tables_dir)
        .groupBy(month_start("date").alias("month"))
        .agg(
            F.approx_count_distinct(F.struct(*PAIR), rsd).cast("double").alias("approx_pairs"),
            F.approx_count_distinct(STORE, rsd).cast("double").alias("approx_stores"),
        )
    )


def approx_quantity_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line quantity per category."""
    lines = sales(spark, tables_dir).where(clean_quantity("quantity").isNotNull())
    cats = broadcast_if_small(product_categories(spark, tables_dir).withColumnRenamed("product_id", PRODUCT))
    q = F.percentile_approx("quantity", [0.5, 0.9, 0.99], accuracy)
    return (
        lines.join(cats, [PRODUCT], "left")
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "category",
            "n",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )

