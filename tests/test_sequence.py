"""Window features: hand-computed values and the hot-pair split."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfcast.operators.sequence import FEATURE_COLUMNS, LOOKBACK, in_chunks, sequence_features
from shelfcast.plans.common import positioned_sales
from tests.conftest import rows_of, tables_dir


def _frame(spark, quantities, pair=("s1", "p1")):
    rows = [(pair[0], pair[1], i, q) for i, q in enumerate(quantities)]
    return spark.createDataFrame(
        rows, "internal_store_id string, internal_product_id string, row_pos long, quantity double"
    )


def _features(df, **kw):
    keys = ["internal_store_id", "internal_product_id"]
    out = sequence_features(df, keys, ["row_pos"], "quantity", **kw)
    return {r["row_pos"]: r for r in out.collect()}


def test_thirteen_rows(spark):
    got = _features(_frame(spark, [float(2 * i) for i in range(1, 14)]))
    r1, r2, r5, r13 = got[0], got[1], got[4], got[12]
    assert (r1.rolling_mean_4, r1.rolling_std_4, r1.lag_1, r1.lag1_div_mean4) == (2, 0, 0, 0)
    assert r2.rolling_mean_4 == 3 and r2.rolling_std_4 == pytest.approx(1.414214, abs=1e-6)
    assert r2.lag1_div_mean4 == pytest.approx(0.666664, abs=1e-6)
    assert (r5.rolling_mean_4, r5.rolling_min_4, r5.rolling_max_4, r5.rolling_mean_8) == (7, 4, 10, 6)
    assert (r5.lag_1, r5.lag_2, r5.lag_4, r5.lag_8) == (8, 6, 2, 0)
    assert r5.rolling_std_4 == pytest.approx(2.581989, abs=1e-6)
    assert (r13.rolling_mean_4, r13.rolling_mean_8, r13.rolling_mean_12) == (23, 19, 15)
    assert (r13.lag_1, r13.lag_2, r13.lag_4, r13.lag_8, r13.lag_12) == (24, 22, 18, 10, 2)
    assert r13.lag1_div_mean4 == pytest.approx(1.043478, abs=1e-6)


def test_past_only_frames(spark):
    got = _features(_frame(spark, [float(2 * i) for i in range(1, 14)]), include_current=False)
    assert got[0].rolling_mean_4 == 0
    assert got[4].rolling_mean_4 == 5


def test_missing_quantity_is_skipped(spark):
    got = _features(_frame(spark, [4.0, None, 8.0]))
    assert [got[i].rolling_mean_4 for i in range(3)] == [4, 4, 6]
    assert [got[i].rolling_std_4 for i in range(2)] == [0, 0]
    assert got[2].rolling_std_4 == pytest.approx(2.828427, abs=1e-6)
    assert [got[i].lag_1 for i in range(3)] == [0, 4, 0]


@pytest.mark.parametrize("include_current", [True, False])
@pytest.mark.parametrize("date_order", [False, True])
def test_hot_pair_split_is_exact(spark, include_current, date_order):
    df = positioned_sales(spark, tables_dir("odd")).select(
        "row_pos",
        "internal_store_id",
        "internal_product_id",
        F.col("date").cast("date").alias("sale_day"),
        "quantity",
    )
    keys = ["internal_store_id", "internal_product_id"]
    order = ["sale_day", "row_pos"] if date_order else ["row_pos"]
    cols = ["row_pos", *FEATURE_COLUMNS]
    whole = sequence_features(df, keys, order, "quantity", include_current, None).select(cols)
    split = sequence_features(df, keys, order, "quantity", include_current, 3).select(cols)
    assert rows_of(split.collect()) == rows_of(whole.collect())


def test_a_thinly_spread_pair_is_cut_by_its_own_rows(spark):
    # One row in fifty belongs to the hot pair; the others are all different pairs.
    pair = F.when(F.col("id") % 50 == 0, 0).otherwise(F.col("id")).cast("string")
    df = spark.range(200_000).select(
        F.lit("s").alias("internal_store_id"),
        pair.alias("internal_product_id"),
        F.col("id").alias("row_pos"),
        (F.col("id") % 7).cast("double").alias("quantity"),
    )
    keys = ["internal_store_id", "internal_product_id"]
    rows = in_chunks(df, keys, ["row_pos"], "quantity", 500).where("_chunk IS NOT NULL")
    chunks = rows.groupBy("_chunk").agg(F.count_if("_halo").alias("halo"), F.count_if(~F.col("_halo")).alias("own")).collect()
    assert sum(c.own for c in chunks) == 4000
    assert all(c.halo <= LOOKBACK and c.own <= 500 for c in chunks) and len(chunks) <= 16
    cols = ["row_pos", *FEATURE_COLUMNS]
    hot = F.col("internal_product_id") == "0"
    split, whole = (
        rows_of(sequence_features(df, keys, ["row_pos"], chunk_rows=n).where(hot).select(cols).collect()) for n in (500, None)
    )
    assert split == whole
