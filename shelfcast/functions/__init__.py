"""Column expressions used throughout the library (all JVM-side built-ins)."""

from shelfcast.functions.calendar import (
    cyclic_cos,
    cyclic_sin,
    day_of_week,
    is_weekend,
    iso_week,
    january_week,
    month_start,
    week_start,
)
from shelfcast.functions.measures import (
    blend,
    clean_quantity,
    quantity_or_zero,
    safe_ratio,
    to_units,
    wmape,
)

__all__ = [
    "blend",
    "clean_quantity",
    "cyclic_cos",
    "cyclic_sin",
    "day_of_week",
    "is_weekend",
    "iso_week",
    "january_week",
    "month_start",
    "quantity_or_zero",
    "safe_ratio",
    "to_units",
    "week_start",
    "wmape",
]
