"""From one value per pair to the forecast file.

The forecast holds the same value for every week of the horizon, so the pair
table is expanded with a single ``explode`` (no unions of copies).  Output rows
are capped: above the cap, zero-unit rows are dropped first; if still above,
the first rows in (week, store, product) order are kept, so later weeks are
cut first whatever their volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.measures import to_units
from shelfcast.operators.ordinal import first_rows
from shelfcast.sources.feeds import PRODUCT, STORE

# Weeks in the forecast horizon and the largest forecast file accepted.
HORIZON_WEEKS = 5
MAX_ROWS = 1_500_000

# Output column names of the forecast file: week, store, product and units.
WEEK_OUT = "semana"
STORE_OUT = "pdv"
PRODUCT_OUT = "produto"
UNITS_OUT = "quantidade"
FORECAST_ORDER = (WEEK_OUT, STORE_OUT, PRODUCT_OUT)


def rename_pair(df: DataFrame) -> DataFrame:
    """Store and product ids under their forecast-file names."""
    return df.withColumnsRenamed({STORE: STORE_OUT, PRODUCT: PRODUCT_OUT})


def expand_horizon(pairs: DataFrame, weeks: int = HORIZON_WEEKS) -> DataFrame:
    """One row per pair and week 1..``weeks``, carrying the pair's columns."""
    return pairs.select(
        F.explode(F.sequence(F.lit(1), F.lit(int(weeks)))).alias(WEEK_OUT), "*"
    )


def units_forecast(pairs: DataFrame, value: str, weeks: int = HORIZON_WEEKS) -> DataFrame:
    """Forecast rows (semana, pdv, produto, quantidade) from a per-pair value."""
    per_pair = rename_pair(pairs).select(
        STORE_OUT, PRODUCT_OUT, to_units(value).alias(UNITS_OUT)
    )
    return expand_horizon(per_pair, weeks).select(WEEK_OUT, STORE_OUT, PRODUCT_OUT, UNITS_OUT)


def capped_units_forecast(
    pairs: DataFrame,
    value: str,
    weeks: int = HORIZON_WEEKS,
    max_rows: int | None = MAX_ROWS,
) -> DataFrame:
    """Forecast rows from a per-pair value, with the row cap decided per pair.

    Every week of a pair carries the same units, so the cap's two counts and
    its cut are computed on the per-pair table instead of the expanded rows: ``full`` whole weeks of the
    non-zero pairs, then the first ``part`` pairs in (store, product) order
    for the next week.  The result equals ``cap_rows`` on the expanded rows.
    """
    per_pair = rename_pair(pairs).select(STORE_OUT, PRODUCT_OUT, to_units(value).alias(UNITS_OUT))
    cols = [WEEK_OUT, STORE_OUT, PRODUCT_OUT, UNITS_OUT]
    if max_rows is None:
        return expand_horizon(per_pair, weeks).select(*cols)
    counts = per_pair.agg(
        F.count(F.lit(1)).alias("pairs"), F.count_if(F.col(UNITS_OUT) > 0).alias("nonzero")
    ).first()
    if weeks * counts["pairs"] <= max_rows:
        return expand_horizon(per_pair, weeks).select(*cols)
    kept = per_pair.where(F.col(UNITS_OUT) > 0)
    if weeks * counts["nonzero"] <= max_rows:
        return expand_horizon(kept, weeks).select(*cols)
    full, part = divmod(max_rows, counts["nonzero"])
    head = first_rows(kept, [STORE_OUT, PRODUCT_OUT], part).select(
        F.lit(full + 1).alias(WEEK_OUT), STORE_OUT, PRODUCT_OUT, UNITS_OUT
    )
    if full == 0:
        return head
    rows = expand_horizon(kept, full).select(*cols)
    return rows.unionByName(head) if part else rows


def cap_rows(
    forecast: DataFrame,
    max_rows: int | None = MAX_ROWS,
    order: Sequence[str] = FORECAST_ORDER,
    units: str = UNITS_OUT,
) -> DataFrame:
    """Apply the row cap.

    Both counts come from one aggregation.  At or below the cap nothing
    changes (zero rows stay).  Above it, rows with 0 units go; if more than
    ``max_rows`` remain, the first ``max_rows`` in ``order`` are kept.
    """
    if max_rows is None:
        return forecast
    counts = forecast.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col(units) > 0).alias("nonzero")
    ).first()
    if counts["rows"] <= max_rows:
        return forecast
    kept = forecast.where(F.col(units) > 0)
    if counts["nonzero"] <= max_rows:
        return kept
    return first_rows(kept, order, max_rows)


def preview(forecast: DataFrame, n: int = 5, order: Sequence[str] = FORECAST_ORDER) -> DataFrame:
    """The first ``n`` forecast rows in (week, store, product) order."""
    return forecast.orderBy(*order).limit(n)
