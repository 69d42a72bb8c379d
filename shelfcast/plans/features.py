"""Jobs that load the feed and build the model's features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.encoding import apply_codes, codes_of, id_codes as fit_id_codes
from shelfcast.operators.features import FEATURES, calendar_columns, cyclic_columns, feature_table
from shelfcast.operators.horizon import rename_pair
from shelfcast.operators.sequence import (
    CHUNK_ROWS,
    FEATURE_COLUMNS,
    LAG_COLUMNS,
    MOMENTUM,
    ROLLING_COLUMNS,
    sequence_features,
)
from shelfcast.operators.weekly import forecast_pairs
from shelfcast.plans.common import input_fingerprint, positioned_sales, sales, statistics
from shelfcast.session import is_written, work_root
from shelfcast.sources.feeds import PAIR, PRODUCT, STORE, TRANSACTION_COLUMNS

# Raised when the kept feature table changes meaning.
FEATURES_FORMAT = 1


def resolve_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Input position, ids and the resolved sale day of every row of both sales feeds.

    Each feed is resolved by itself, and positions start at 0 in each.
    """
    history, january = (
        positioned_sales(spark, tables_dir, name).select(F.lit(name).alias("feed"), "row_pos", *PAIR, "date")
        for name in ("transactions", "test_transactions")
    )
    return history.unionByName(january)


def load_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed as read with its declared schema, NaN quantity as NULL, plus ``date``."""
    df = sales(spark, tables_dir)
    return df.select(*[c for c in TRANSACTION_COLUMNS if c in df.columns], "date")


def _distinct_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales(spark, tables_dir).select("transaction_date").distinct()


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar parts of every distinct sale day."""
    cols = calendar_columns("transaction_date")
    return _distinct_days(spark, tables_dir).select(
        "transaction_date", *[cols[c].alias(c) for c in ["week", "month", "year", "day_of_week", "is_weekend"]]
    )


def cyclic_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sine/cosine encodings of every distinct sale day's week and month."""
    cal = calendar_columns("transaction_date")
    cyc = cyclic_columns(cal["week"], cal["month"])
    return _distinct_days(spark, tables_dir).select(
        "transaction_date", *[cyc[c].alias(c) for c in ["week_sin", "week_cos", "month_sin", "month_cos"]]
    )


def id_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense codes of store and product ids, in text order."""
    return fit_id_codes(sales(spark, tables_dir))


def window_table(
    spark: SparkSession,
    tables_dir: str,
    include_current: bool = True,
    date_order: bool = False,
    chunk_rows: int | None = CHUNK_ROWS,
) -> DataFrame:
    df = positioned_sales(spark, tables_dir).select(
        "row_pos", *PAIR, F.col("date").cast("date").alias("sale_day"), "quantity"
    )
    order = ["sale_day", "row_pos"] if date_order else ["row_pos"]
    return sequence_features(df, PAIR, order, "quantity", include_current, chunk_rows)


def rolling_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling mean/deviation/min/max over each pair's last 4, 8 and 12 rows."""
    return window_table(spark, tables_dir).select("row_pos", *PAIR, *ROLLING_COLUMNS)


def lag_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity of each pair's 1st, 2nd, 4th, 8th and 12th preceding row."""
    return window_table(spark, tables_dir).select("row_pos", *PAIR, *LAG_COLUMNS)


def momentum_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Previous quantity over the 4-row rolling mean."""
    return window_table(spark, tables_dir).select("row_pos", MOMENTUM)


def rolling_past_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling features and momentum from preceding rows only."""
    return window_table(spark, tables_dir, include_current=False).select(
        "row_pos", *ROLLING_COLUMNS, MOMENTUM
    )


def features_date_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window features with each pair's rows in sale-date order."""
    return window_table(spark, tables_dir, date_order=True).select("row_pos", *FEATURE_COLUMNS)


def kept_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(kind, id, code) of the feed's ids, fitted once for each state of the feed."""
    path = f"{work_root(spark)}/shelfcast-codes-{input_fingerprint(spark, tables_dir)}"
    if not is_written(spark, path):
        fit_id_codes(sales(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def build_feature_table(spark: SparkSession, tables_dir: str, include_current: bool = True) -> DataFrame:
    """Label and the 22 model features of every sales row (not kept).

    ``include_current=False`` builds the rolling frames from preceding rows
    only, so no feature contains the row's own quantity (its label).
    """
    codes = kept_codes(spark, tables_dir)
    return feature_table(
        positioned_sales(spark, tables_dir),
        codes_of(codes, "store"),
        codes_of(codes, "product"),
        include_current=include_current,
    )


def kept_features(spark: SparkSession, tables_dir: str, include_current: bool = True) -> DataFrame:
    """The feature table as stored by month, built once for each state of the feed.

    Training and scoring read it, each only its own months and columns.
    """
    key = input_fingerprint(spark, tables_dir, FEATURES_FORMAT, include_current, *FEATURES)
    path = f"{work_root(spark)}/shelfcast-features-{key}"
    if is_written(spark, path):
        columns = spark.read.parquet(f"{path}-columns").schema
    else:
        table = build_feature_table(spark, tables_dir, include_current)
        columns = table.schema
        spark.createDataFrame([], columns).write.mode("overwrite").parquet(f"{path}-columns")
        table.hint("rebalance", F.col("month")).write.mode("overwrite").partitionBy("month").parquet(path)
    return spark.read.schema(columns).parquet(path).select(columns.names)


def feature_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table that training and scoring share."""
    return kept_features(spark, tables_dir)


def coded_forecast_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast pairs with baseline and the codes fitted on the whole history."""
    codes = kept_codes(spark, tables_dir)
    pairs = forecast_pairs(statistics(spark, tables_dir)).select(*PAIR, "baseline")
    coded = apply_codes(pairs, codes_of(codes, "store"), STORE, "store_code")
    return apply_codes(coded, codes_of(codes, "product"), PRODUCT, "product_code")


def apply_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of every forecast pair, fitted on the whole sales history."""
    coded = coded_forecast_pairs(spark, tables_dir)
    return rename_pair(coded).select("pdv", "produto", "store_code", "product_code")
