"""Quantity cleaning, unit rounding, blending and the WMAPE metric."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_quantity(q: Column | str) -> Column:
    """Quantity with NaN turned into NULL.

    One NaN would poison every sum and mean it enters, so the feed's NaN
    quantities are treated exactly like missing ones.
    """
    q = _col(q).cast("double")
    return F.nanvl(q, F.lit(None).cast("double"))


def quantity_or_zero(q: Column | str) -> Column:
    """Quantity with NULL and NaN counted as 0: what sums and labels use."""
    return F.coalesce(clean_quantity(q), F.lit(0.0))


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator, NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def to_units(forecast: Column | str) -> Column:
    """Whole non-negative units: round half to even, then raise negatives to 0.

    0.5 -> 0, 1.5 -> 2, 2.5 -> 2, 3.5 -> 4, -0.6 -> 0.  A NULL forecast stays NULL.
    """
    f = _col(forecast).cast("double")
    return F.when(f.isNull(), F.lit(None)).otherwise(
        F.greatest(F.bround(f, 0), F.lit(0.0))
    ).cast("long")


def blend(model: Column | str, baseline: Column | str, weight: Column | float) -> Column:
    """Convex blend weight * model + (1 - weight) * baseline."""
    w = weight if isinstance(weight, Column) else F.lit(float(weight))
    return w * _col(model) + (F.lit(1.0) - w) * _col(baseline)


def wmape(actual: Column | str, forecast: Column | str) -> Column:
    """Aggregate: weighted mean absolute percentage error in percent.

    100 * sum|actual - forecast| / sum(actual).  The denominator is the signed
    sum, as the forecast's users score it; a zero sum gives NULL.
    """
    a = _col(actual).cast("double")
    f = _col(forecast).cast("double")
    return F.lit(100.0) * F.try_divide(F.sum(F.abs(a - f)), F.sum(a))
