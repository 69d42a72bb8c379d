"""The model's feature table: label plus 22 features for every sales row.

Feature order is part of the model: codes, calendar, rolling, lags, momentum,
cyclic.  Windows run over each pair's whole history before any month filter,
so a June row's lags may come from May.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.calendar import (
    MONTH_PERIOD,
    WEEK_PERIOD,
    cyclic_cos,
    cyclic_sin,
    day_of_week,
    is_weekend,
    iso_week,
)
from shelfcast.functions.measures import quantity_or_zero
from shelfcast.operators.encoding import apply_codes
from shelfcast.operators.sequence import (
    CHUNK_ROWS,
    LAG_COLUMNS,
    MOMENTUM,
    ROLLING_COLUMNS,
    sequence_features,
)
from shelfcast.sources.feeds import PAIR, PRODUCT, STORE

CALENDAR_COLUMNS = ["week", "month", "day_of_week", "is_weekend"]
CYCLIC_COLUMNS = ["week_sin", "week_cos", "month_sin", "month_cos"]
CODE_COLUMNS = ["store_code", "product_code"]

# The 22 model features, in model order.
FEATURES = CODE_COLUMNS + CALENDAR_COLUMNS + ROLLING_COLUMNS + LAG_COLUMNS + [MOMENTUM] + CYCLIC_COLUMNS


def calendar_columns(day: Column | str) -> dict[str, Column]:
    """ISO week, month, calendar year, weekday (Monday 0) and weekend flag."""
    return {
        "week": iso_week(day),
        "month": F.month(day).cast("int"),
        "year": F.year(day).cast("int"),
        "day_of_week": day_of_week(day),
        "is_weekend": is_weekend(day),
    }


def cyclic_columns(week: Column | str, month: Column | str) -> dict[str, Column]:
    """Sine and cosine of the week (period 52) and month (period 12)."""
    return {
        "week_sin": cyclic_sin(week, WEEK_PERIOD),
        "week_cos": cyclic_cos(week, WEEK_PERIOD),
        "month_sin": cyclic_sin(month, MONTH_PERIOD),
        "month_cos": cyclic_cos(month, MONTH_PERIOD),
    }


def feature_table(
    sales: DataFrame,
    store_codes: DataFrame,
    product_codes: DataFrame,
    order: Sequence[str] = ("row_pos",),
    include_current: bool = True,
    chunk_rows: int | None = CHUNK_ROWS,
) -> DataFrame:
    """Label and the 22 features for every row of a positioned sales feed.

    ``sales`` needs row_pos, the pair ids, ``date`` (sale day) and quantity
    (NaN already NULL).  ``order`` orders each pair's rows (file order by
    default; ("sale_day", "row_pos") for sale-date order).
    """
    base = sales.select(
        "row_pos", *PAIR, F.col("date").cast("date").alias("sale_day"), "quantity"
    )
    seq = sequence_features(base, PAIR, list(order), "quantity", include_current, chunk_rows)
    cal = seq.withColumns(calendar_columns("sale_day")).withColumns(cyclic_columns("week", "month"))
    coded = apply_codes(cal, store_codes, STORE, "store_code")
    coded = apply_codes(coded, product_codes, PRODUCT, "product_code")
    return coded.select(
        "row_pos",
        *PAIR,
        F.col("sale_day").alias("transaction_date"),
        quantity_or_zero("quantity").alias("label"),
        *FEATURES,
    )
