"""Jobs about what stores sell: prices, totals at all levels, substitutes, breaks and next listings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.functions.calendar import week_start
from shelfcast.functions.measures import clean_quantity, quantity_or_zero
from shelfcast.operators.affinity import best_unlisted, fit_affinity
from shelfcast.operators.breaks import level_breaks
from shelfcast.operators.encoding import codes_of, id_codes
from shelfcast.operators.weekly import WEEK_START
from shelfcast.plans.common import sales, statistics, weekly
from shelfcast.plans.planning import LEAST_UNITS, STEADY_WEEKS, suspected_stockouts
from shelfcast.plans.scoring import FIRST_DAY, LAST_DAY, new_pairs_in_january
from shelfcast.session import broadcast_if_small, job_folder, reliable_checkpoint, spread
from shelfcast.sources.feeds import PAIR, PRODUCT, STORE, read_table
from shelfcast.sources.masters import product_categories

LEVELS = {"store": STORE, "category": "category", "week": "week_start"}


def _categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return broadcast_if_small(product_categories(spark, tables_dir).withColumnRenamed("product_id", PRODUCT))


def price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each price charged in January beside the pair's last earlier price, however old.

    Lines are first reduced to one price for each pair and day, so the search for the
    earlier day sorts at most one row a day for any pair.
    """
    lines = sales(spark, tables_dir).unionByName(sales(spark, tables_dir, "test_transactions"))
    units, value = F.col("quantity"), clean_quantity("gross_value")
    days = (
        lines.where((units > 0) & (value > 0))
        .groupBy(*PAIR, F.col("date").cast("date").alias("date"))
        .agg((F.sum(value) / F.sum(units)).alias("price"))
    )
    earlier = Window.partitionBy(*PAIR).orderBy("date")
    change = F.lit(100.0) * (F.col("price") - F.col("previous_price")) / F.col("previous_price")
    return (
        days.where(F.col("date") <= LAST_DAY)
        .withColumn("previous_date", F.lag("date").over(earlier))
        .withColumn("previous_price", F.lag("price").over(earlier))
        .where(F.col("date") >= FIRST_DAY)
        .select(*PAIR, "date", "price", "previous_date", "previous_price", change.alias("change_pct"))
    )


def sales_at_all_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, revenue, lines and products for every choice among store, category and week.

    Lines are reduced to one row for each store, product and week, and these to one for each
    product of a store, of a week and of all.  Products are then counted as rows, and since a
    product has one category, totals without categories are sums of those with them.
    """
    base = (
        sales(spark, tables_dir)
        .groupBy(*PAIR, week_start("date").alias("week_start"))
        .agg(
            F.sum(quantity_or_zero("quantity")).alias("units"),
            F.sum("net_value").alias("net_value"),
            F.count(F.lit(1)).alias("lines"),
        )
        .join(_categories(spark, tables_dir), [PRODUCT], "left")
    )
    base = spread(base, read_table(spark, tables_dir, "transactions").count(), [PRODUCT])
    sums = [F.sum(c).alias(c) for c in ("units", "net_value", "lines")]
    of_stores = base.groupBy(PRODUCT, "category", STORE).agg(*sums)
    of_weeks = base.groupBy(PRODUCT, "category", "week_start").agg(*sums)
    products = {
        (STORE, "week_start"): base,
        (STORE,): of_stores,
        ("week_start",): of_weeks,
        (): of_weeks.groupBy(PRODUCT, "category").agg(*sums),
    }

    def level(totals: DataFrame, *chosen: str) -> DataFrame:
        name = "+".join(name for name, column in LEVELS.items() if column in chosen) or "all"
        columns = [c if c in chosen else F.lit(None).cast(base.schema[c].dataType).alias(c) for c in LEVELS.values()]
        return totals.where("lines > 0").select(
            F.lit(name).alias("level"), *columns, "units", "net_value", "lines", "products"
        )

    levels = []
    for keys, rows in products.items():
        by_category = rows.groupBy(*keys, "category").agg(*sums, F.count(F.lit(1)).alias("products"))
        whole = by_category.groupBy(*keys).agg(*sums, F.sum("products").alias("products"))
        levels += [level(by_category, *keys, "category"), level(whole, *keys)]
    return reduce(DataFrame.unionByName, levels)


def stockout_substitutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products of the same category that a store sold more of while one was suspected to be out of stock.

    A product's weeks in a store travel as one row, so a gap meets each possible
    substitute once, not once a week.
    """
    categories = _categories(spark, tables_dir)
    series = (
        weekly(spark, tables_dir, WEEK_START)
        .groupBy(*PAIR)
        .agg(F.collect_list(F.struct("week", "quantity")).alias("_weeks"))
        .join(categories, [PRODUCT])
        .select(STORE, "category", F.col(PRODUCT).alias("substitute_id"), "_weeks")
    )
    gaps = suspected_stockouts(spark, tables_dir).select(*PAIR, "gap_start", "gap_end", "weeks").join(categories, [PRODUCT])

    def between(first: Column, last: Column) -> Column:
        own = F.filter("_weeks", lambda w: w["week"].between(first, last))
        return F.aggregate(own, F.lit(0.0), lambda total, w: total + w["quantity"])

    before = between(F.date_sub("gap_start", 7 * STEADY_WEEKS), F.date_sub("gap_start", 7))
    return (
        gaps.join(series, [STORE, "category"])
        .where(F.col("substitute_id") != F.col(PRODUCT))
        .withColumn("usual_units", before / STEADY_WEEKS)
        .withColumn("gap_units", between(F.col("gap_start"), F.col("gap_end")))
        .withColumn("extra_units", F.col("gap_units") - F.col("weeks") * F.col("usual_units"))
        .where(F.col("extra_units") > LEAST_UNITS)
        .select(*PAIR, "gap_start", "gap_end", "substitute_id", "usual_units", "gap_units", "extra_units")
    )


def demand_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weeks in which a product's level in a store changed lastingly, with the levels around them."""
    return level_breaks(weekly(spark, tables_dir, WEEK_START))


def store_product_affinity(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Ten products each store should list next, by a factor model of what all stores sell.

    The model is saved, and beside it, in a folder ending in ``-report``, how many of January's
    new listings it names, next to recommending what most stores sell.
    """
    out = (output_path or job_folder(spark, "affinity", tables_dir)).rstrip("/")
    codes = reliable_checkpoint(id_codes(sales(spark, tables_dir)))
    stores, products = (
        broadcast_if_small(codes_of(codes, kind).select(F.col("id").alias(column), F.col("code").cast("int").alias(kind)))
        for kind, column in (("store", STORE), ("product", PRODUCT))
    )
    pairs = statistics(spark, tables_dir).select(*PAIR, (F.col("total") > 0).alias("sells"))
    pairs = reliable_checkpoint(pairs.join(stores, [STORE]).join(products, [PRODUCT]).select("store", "product", "sells"))
    sold = pairs.where("sells")
    # One row for each store, holding at most every product.
    listed = pairs.groupBy("store").agg(F.collect_list("product").alias("products"))
    if sold.isEmpty():
        return spark.createDataFrame([], "pdv string, rank int, produto string, score double")
    model = fit_affinity(sold)
    model.write().overwrite().save(out)

    popular = sold.groupBy(F.col("product").alias("id")).agg(F.array(F.count(F.lit(1)).cast("float")).alias("features"))
    anyone = sold.select(F.col("store").alias("id")).distinct().withColumn("features", F.array(F.lit(1.0).cast("float")))
    found = {
        "model": reliable_checkpoint(best_unlisted(model.userFactors, model.itemFactors, listed)),
        "popularity": best_unlisted(anyone, popular, listed),
    }
    named = {
        how: rows.join(stores, ["store"]).join(products, ["product"]).select(
            F.col(STORE).alias("pdv"), F.col("rank").cast("int").alias("rank"), F.col(PRODUCT).alias("produto"), "score"
        )
        for how, rows in found.items()
    }
    new = new_pairs_in_january(spark, tables_dir).select("pdv", "produto")
    hits = [rows.join(new, ["pdv", "produto"], "left_semi").count() for rows in named.values()]
    spark.createDataFrame([(new.count(), *hits)], "new_pairs long, named_by_model long, named_by_popularity long").write.mode(
        "overwrite"
    ).parquet(f"{out}-report")
    return named["model"]
