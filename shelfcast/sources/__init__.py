"""Readers for the sales feed, the masters and submitted forecast files."""

from shelfcast.sources.feeds import (
    DATE_CANDIDATES,
    PAIR,
    PRODUCT,
    STORE,
    TRANSACTIONS_SCHEMA,
    load_positioned_transactions,
    load_transactions,
    read_positioned,
    read_table,
    resolve_date_column,
    table_path,
    with_sale_day,
)
from shelfcast.sources.masters import (
    normalize_label,
    product_categories,
    products,
    stores,
    submissions,
)

__all__ = [
    "DATE_CANDIDATES",
    "PAIR",
    "PRODUCT",
    "STORE",
    "TRANSACTIONS_SCHEMA",
    "load_positioned_transactions",
    "load_transactions",
    "normalize_label",
    "product_categories",
    "products",
    "read_positioned",
    "read_table",
    "resolve_date_column",
    "stores",
    "submissions",
    "table_path",
    "with_sale_day",
]
