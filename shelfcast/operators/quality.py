"""Defects of the raw sales feed and their removal.

Repeats are detected by grouping on every column (Spark groups NULL with NULL
and NaN with NaN).  ``deduplicate`` first deals the lines to as many tasks as they
need, since nearly every line is a group of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.session import spread

LOAD_TIME = "loaded_at"


def _counted(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def deduplicate(df: DataFrame, load_time: str = LOAD_TIME) -> DataFrame:
    """One row per group of rows equal in every column but the load time.

    The kept load time is the group's earliest.  Column order is preserved.
    """
    keys = [c for c in df.columns if c != load_time]
    exact = [c for c, kind in df.dtypes if c in keys and kind not in ("float", "double")]
    if exact:
        df = spread(df, df.count(), exact)
    return df.groupBy(*keys).agg(F.min(load_time).alias(load_time)).select(*df.columns)


def quality_report(
    raw: DataFrame, year: int = 2022, load_time: str = LOAD_TIME, late_days: int = 1
) -> DataFrame:
    """One row of defect counts of the raw feed (NaN quantities not yet cleaned).

    repeated_rows = rows - distinct rows; resent_rows = distinct rows minus
    distinct rows ignoring the load time.  The row-level counts come from one
    pass; both distinct counts come from one grouping, inlined as a scalar
    subquery.
    """
    q = F.col("quantity")
    finite = ~F.isnan(q) & (F.abs(q) != F.lit(float("inf")))
    counts = raw.agg(
        F.count(F.lit(1)).alias("rows"),
        _counted(q.isNull()).alias("null_quantity"),
        _counted(F.isnan(q)).alias("nan_quantity"),
        _counted(q == 0).alias("zero_quantity"),
        _counted(q < 0).alias("negative_quantity"),
        _counted(finite & (q != F.floor(q))).alias("fractional_quantity"),
        _counted(F.col("gross_value").isNull()).alias("null_value"),
        _counted(F.year("transaction_date") != year).alias("outside_year"),
        _counted(
            F.datediff(F.to_date(F.col(load_time)), F.col("transaction_date")) > late_days
        ).alias("late_rows"),
    )
    keys = [c for c in raw.columns if c != load_time]
    loads = raw.distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("_loads"))
    both = F.struct(F.coalesce(F.sum("_loads"), F.lit(0)).alias("rows"), F.count(F.lit(1)).alias("sales"))
    distinct = loads.agg(both).scalar()
    n_distinct, n_sales = distinct["rows"], distinct["sales"]
    return counts.select(
        "rows",
        "null_quantity",
        "nan_quantity",
        "zero_quantity",
        "negative_quantity",
        "fractional_quantity",
        "null_value",
        (F.col("rows") - n_distinct).alias("repeated_rows"),
        (n_distinct - n_sales).alias("resent_rows"),
        "outside_year",
        "late_rows",
    )


def missing_from_master(
    sales_units: DataFrame, master_ids: DataFrame, column: str, master_column: str
) -> DataFrame:
    """Rows of an aggregated sales table whose id is absent from a master."""
    master = master_ids.select(F.col(master_column).alias(column)).distinct()
    return sales_units.join(master, [column], "left_anti")


def lines_and_units(sales: DataFrame, keys: Sequence[str], units: Column) -> DataFrame:
    """Row count and summed units per key."""
    return sales.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(units).alias("units")
    )
