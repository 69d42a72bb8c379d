"""Approximate distinct counts and quantiles stay within their error bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from shelfcast.functions.calendar import month_start
from shelfcast.functions.measures import clean_quantity
from shelfcast.plans import reports
from shelfcast.plans.common import sales
from shelfcast.sources.masters import product_categories
from tests.conftest import tables_dir


def test_distinct_pairs_within_five_percent(spark):
    path = tables_dir("sf0.01")
    got = {r.month: r for r in reports.approx_distinct_pairs(spark, path).collect()}
    exact = (
        sales(spark, path)
        .groupBy(month_start("date").alias("month"))
        .agg(
            F.count_distinct("internal_store_id", "internal_product_id").alias("pairs"),
            F.count_distinct("internal_store_id").alias("stores"),
        )
        .collect()
    )
    assert len(got) == len(exact)
    for r in exact:
        assert abs(got[r.month].approx_pairs - r.pairs) <= 0.05 * r.pairs
        assert abs(got[r.month].approx_stores - r.stores) <= 0.05 * r.stores


def test_quantiles_within_rank_bounds(spark):
    path = tables_dir("odd")
    got = {r.category: r for r in reports.approx_quantity_quantiles(spark, path).collect()}
    lines = sales(spark, path).where(clean_quantity("quantity").isNotNull())
    cats = product_categories(spark, path).withColumnRenamed("product_id", "internal_product_id")
    values: dict = {}
    for r in lines.join(cats, ["internal_product_id"], "left").select("category", "quantity").collect():
        values.setdefault(r.category, []).append(r.quantity)
    assert set(got) == set(values)
    for cat, qs in values.items():
        n = len(qs)
        assert got[cat].n == n
        for f, v in [(0.5, got[cat].p50), (0.9, got[cat].p90), (0.99, got[cat].p99)]:
            below = sum(q < v for q in qs)
            at_or_below = sum(q <= v for q in qs)
            assert below <= math.ceil((f + 0.01) * n)
            assert at_or_below >= math.floor((f - 0.01) * n)
