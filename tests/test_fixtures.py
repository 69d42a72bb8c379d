"""Hand-computed cases for the calendar, units, baseline, cap, blend and codes."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shelfcast.functions.measures import to_units
from shelfcast.operators.encoding import apply_codes, fit_codes
from shelfcast.operators.evaluation import best_weight, kth_smallest, split_sizes, weight_scores
from shelfcast.operators.features import calendar_columns, cyclic_columns
from shelfcast.operators.horizon import cap_rows, units_forecast
from shelfcast.operators.ordinal import global_ordinal, top_k_per_group
from shelfcast.operators.weekly import forecast_pairs, pair_statistics, weekly_sales
from shelfcast.sources.feeds import load_transactions, resolve_date_column

D = dt.date


def test_calendar_parts(spark):
    days = [D(2022, 1, 1), D(2022, 1, 2), D(2022, 1, 3), D(2020, 12, 31), D(1997, 12, 29)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = df.select("d", *[c.alias(n) for n, c in calendar_columns("d").items()]).collect()
    expected = {
        D(2022, 1, 1): (52, 1, 2022, 5, 1),
        D(2022, 1, 2): (52, 1, 2022, 6, 1),
        D(2022, 1, 3): (1, 1, 2022, 0, 0),
        D(2020, 12, 31): (53, 12, 2020, 3, 0),
        D(1997, 12, 29): (1, 12, 1997, 0, 0),
    }
    for r in got:
        assert (r.week, r.month, r.year, r.day_of_week, r.is_weekend) == expected[r.d]


def test_cyclic_week_53_equals_week_1(spark):
    df = spark.createDataFrame([(1, 1), (53, 1)], "w int, m int")
    rows = df.select(*[c.alias(n) for n, c in cyclic_columns("w", "m").items()]).collect()
    for r in rows:
        assert r.week_sin == pytest.approx(0.120537, abs=1e-6)
        assert r.week_cos == pytest.approx(0.992709, abs=1e-6)
        assert r.month_sin == pytest.approx(0.5, abs=1e-9)
        assert r.month_cos == pytest.approx(0.866025, abs=1e-6)


def test_units_round_half_to_even(spark):
    df = spark.createDataFrame([(v,) for v in [0.5, 1.5, 2.5, 3.5, -0.6, 10.5]], "v double")
    assert [r[0] for r in df.select(to_units("v")).collect()] == [0, 2, 2, 4, 0, 10]


# Made-up sales lines for one product in four stores.
SALES = [
    ("A", D(2022, 1, 1), 10.0),
    ("A", D(2022, 11, 6), 100.0),
    ("A", D(2022, 11, 7), 2.0),
    ("A", D(2022, 11, 8), 4.0),
    ("A", D(2022, 12, 30), 5.0),
    ("B", D(2022, 3, 1), 7.0),
    ("C", D(2022, 12, 5), 3.0),
    ("C", D(2022, 12, 6), -3.0),
    ("D", D(2022, 2, 1), 9.0),
    ("D", D(2022, 12, 12), -2.0),
]


def _fixture_forecast(spark, fallback=False):
    df = spark.createDataFrame(
        [(s, "P", d, q) for s, d, q in SALES],
        "internal_store_id string, internal_product_id string, transaction_date date, quantity double",
    )
    stats = pair_statistics(weekly_sales(df))
    return stats, units_forecast(forecast_pairs(stats, fallback), "baseline")


def test_baseline_and_eligibility(spark):
    stats, forecast = _fixture_forecast(spark)
    by_store = {r.internal_store_id: r for r in stats.collect()}
    assert by_store["A"].baseline == 10.5 and by_store["A"].total == 121
    assert by_store["B"].baseline is None
    assert by_store["C"].total == 0
    assert by_store["D"].baseline == -2 and by_store["D"].total == 7
    rows = forecast.collect()
    assert len(rows) == 10
    units = {(r.pdv, r.semana): r.quantidade for r in rows}
    assert all(units[("A", w)] == 10 for w in range(1, 6))
    assert all(units[("D", w)] == 0 for w in range(1, 6))


def test_fallback_covers_dormant_pairs(spark):
    _, forecast = _fixture_forecast(spark, fallback=True)
    units = {(r.pdv, r.semana): r.quantidade for r in forecast.collect()}
    assert units[("B", 1)] == 7 and len(units) == 15


@pytest.mark.parametrize("cap,expected", [(10, 10), (9, 5), (3, 3)])
def test_cap(spark, cap, expected):
    _, forecast = _fixture_forecast(spark)
    rows = cap_rows(forecast, cap).collect()
    assert len(rows) == expected
    if cap == 9:
        assert {r.pdv for r in rows} == {"A"}
    if cap == 3:
        assert sorted(r.semana for r in rows) == [1, 2, 3] and {r.pdv for r in rows} == {"A"}


@pytest.mark.parametrize(
    "actual,model,base,best,scores",
    [
        ([10.0, 20.0], [12.0, 24.0], [8.0, 16.0], 0.5, {0.0: 20.0, 0.4: 4.0, 0.5: 0.0, 1.0: 20.0}),
        ([10.0, 20.0], [0.0, 0.0], [0.0, 0.0], 0.0, {0.0: 100.0, 1.0: 100.0}),
        ([5.0, -5.0], [1.0, 1.0], [1.0, 1.0], 0.0, {0.0: None, 1.0: None}),
    ],
)
def test_weight_search(spark, actual, model, base, best, scores):
    df = spark.createDataFrame(
        list(zip(actual, model, base)), "actual double, model_forecast double, baseline double"
    )
    got = {r.weight: r.wmape for r in weight_scores(df).collect()}
    assert len(got) == 11
    for w, v in scores.items():
        assert got[w] == (None if v is None else pytest.approx(v, abs=1e-9))
    assert best_weight(weight_scores(df)).first().best_weight == best


@pytest.mark.parametrize("n,train", [(10, 8), (11, 8), (15, 12), (0, 0), (1, 0)])
def test_split_sizes(n, train):
    assert split_sizes(n)[0] == train


def test_kth_smallest(spark):
    df = spark.createDataFrame([(v,) for v in [40, 3, 17, 8, 99, 5]], "p long")
    assert [kth_smallest(df, "p", k, bucket=10) for k in range(1, 7)] == [3, 5, 8, 17, 40, 99]


def test_codes_follow_text_order_and_unseen_ids_fail(spark):
    df = spark.createDataFrame([("2",), ("10",), ("1",), ("10",)], "s string")
    codes = fit_codes(df, "s")
    assert {r.id: r.code for r in codes.collect()} == {"1": 0, "10": 1, "2": 2}
    with pytest.raises(Exception, match="no fitted code"):
        apply_codes(spark.createDataFrame([("3",)], "s string"), codes, "s", "code").collect()


def test_global_ordinal_over_many_ranges(spark):
    df = spark.range(0, 1000).select(((F.col("id") * 7919) % 1000).alias("k"))
    got = global_ordinal(df, ["k"], ranges=7).collect()
    assert all(r.k == r.ordinal for r in got) and len(got) == 1000


def test_top_k_per_group(spark):
    df = spark.createDataFrame(
        [("s", "p1", 5.0), ("s", "p2", 9.0), ("s", "p3", 9.0), ("s", "p4", -1.0), ("t", "p1", 1.0)],
        "g string, p string, u double",
    )
    got = top_k_per_group(df, ["g"], [F.desc("u"), F.asc("p")], 3).collect()
    assert [(r.g, r.rank, r.p) for r in sorted(got, key=lambda r: (r.g, r.rank))] == [
        ("s", 1, "p2"),
        ("s", 2, "p3"),
        ("s", 3, "p1"),
        ("t", 1, "p1"),
    ]


def test_date_column_resolution():
    assert resolve_date_column(["transaction_date", "reference_date"]) == "transaction_date"
    assert resolve_date_column(["reference_date"]) == "reference_date"
    with pytest.raises(ValueError):
        resolve_date_column(["quantity"])


def _write(spark, rows, schema, folder):
    path = os.path.join(folder, "feed.parquet")
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(path)
    return path


def test_loader_fails_on_missing_date_or_id(spark, work_dir):
    schema = "internal_store_id string, internal_product_id string, transaction_date date, quantity double"
    path = _write(spark, [("s", "p", None, 1.0)], schema, work_dir)
    with pytest.raises(Exception, match="sale date"):
        load_transactions(spark, path).collect()
    path = _write(spark, [(None, "p", D(2022, 1, 1), 1.0)], schema, os.path.join(work_dir, "b"))
    with pytest.raises(Exception, match="internal_store_id is missing"):
        load_transactions(spark, path).collect()


def test_loader_uses_reference_date_and_cleans_nan(spark, work_dir):
    schema = "internal_store_id string, internal_product_id string, reference_date date, quantity double"
    path = _write(spark, [("s", "p", D(2022, 3, 1), float("nan"))], schema, work_dir)
    row = load_transactions(spark, path).first()
    assert row.quantity is None and row.date == dt.datetime(2022, 3, 1)
    path = _write(spark, [("s", "p", D(2022, 3, 1), 1.0)], "internal_store_id string, internal_product_id string, d date, quantity double", os.path.join(work_dir, "c"))
    with pytest.raises(ValueError):
        load_transactions(spark, path)


@pytest.mark.parametrize("cap", [10, 9, 7, 5, 3, 2, 1, None])
def test_pair_level_cap_equals_row_cap(spark, cap):
    from shelfcast.operators.horizon import capped_units_forecast

    stats, forecast = _fixture_forecast(spark)
    pairs = forecast_pairs(stats, fallback=True)
    by_rows = cap_rows(units_forecast(pairs, "baseline"), cap)
    by_pairs = capped_units_forecast(pairs, "baseline", max_rows=cap)
    assert sorted(by_pairs.collect()) == sorted(by_rows.collect())
