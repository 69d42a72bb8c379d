"""Product and store masters, and submitted forecast files.

Masters may list an entity twice as identical rows; every reader here returns
one row per id so that joins never multiply sales lines.  Copies are whole-row
duplicates, so ``distinct`` (a hash aggregate with a map-side step) removes
them without sorting the master.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.sources.feeds import read_table


def normalize_label(col: Column | str) -> Column:
    """Free-text label without surrounding white space, lower-cased; empty -> NULL."""
    c = F.col(col) if isinstance(col, str) else col
    v = F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
    return F.when(v == "", F.lit(None)).otherwise(v)


def products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product master, one row per product_id (copies of a product are identical rows)."""
    return read_table(spark, tables_dir, "products").distinct()


def product_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(product_id, category), one row per product."""
    return read_table(spark, tables_dir, "products").select("product_id", "category").distinct()


def stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store master, one row per store_id, with normalised category and premise.

    ``premise_kind`` is 'on', 'off' or 'unknown'.
    """
    raw = read_table(spark, tables_dir, "stores").distinct()
    premise = normalize_label("premise")
    return raw.select(
        "store_id",
        "premise",
        "zipcode",
        normalize_label("store_category").alias("store_category"),
        F.when(premise == "on premise", F.lit("on"))
        .when(premise == "off premise", F.lit("off"))
        .otherwise(F.lit("unknown"))
        .alias("premise_kind"),
    )


def submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submitted forecast files, one row per submitted line, as handed in."""
    return read_table(spark, tables_dir, "forecast_submissions")
