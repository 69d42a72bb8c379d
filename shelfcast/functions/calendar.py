"""Calendar expressions on a sale day.

Weeks follow ISO 8601: they start on Monday and week 1 is the week holding the
year's first Thursday.  The forecast keys weeks by their *number* with the year
ignored, so 1-2 January 2022 (a Saturday and a Sunday) fall in week 52 together
with late December.  ``week_start`` is the multi-year alternative.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Periods of the cyclic encodings: 52 weeks and 12 months.  Week 53 is encoded
# with period 52 as well, so it lands on the same point as week 1.
WEEK_PERIOD = 52
MONTH_PERIOD = 12


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_week(day: Column | str) -> Column:
    """ISO week number, 1 to 53, of a date or timestamp."""
    return F.weekofyear(_col(day)).cast("int")


def week_start(day: Column | str) -> Column:
    """Date of the Monday that starts the ISO week of ``day``."""
    return F.date_trunc("week", _col(day)).cast("date")


def month_start(day: Column | str) -> Column:
    """First day of the calendar month of ``day``."""
    return F.trunc(_col(day).cast("date"), "month")


def day_of_week(day: Column | str) -> Column:
    """Day of week with Monday = 0 and Sunday = 6."""
    return F.weekday(_col(day)).cast("int")


def is_weekend(day: Column | str) -> Column:
    """1 on Saturday and Sunday, else 0."""
    return F.weekday(_col(day)).isin(5, 6).cast("int")


def cyclic_sin(value: Column | str, period: int) -> Column:
    """sin(2*pi*value/period)."""
    return F.sin(F.lit(2.0 * math.pi) * _col(value).cast("double") / F.lit(float(period)))


def cyclic_cos(value: Column | str, period: int) -> Column:
    """cos(2*pi*value/period)."""
    return F.cos(F.lit(2.0 * math.pi) * _col(value).cast("double") / F.lit(float(period)))


def january_week(day: Column | str) -> Column:
    """Forecast week of a day in a month: days 1-7 are week 1, ... 29-31 week 5."""
    return (F.floor((F.dayofmonth(_col(day)) - 1) / 7) + 1).cast("int")
