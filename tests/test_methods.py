"""Reconciled forecasts against a least-squares solver, and forecast ranges against all past errors."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.plans import baseline, methods, planning, reference_sql
from shelfcast.session import matching_paths
from tests.conftest import duck, tables_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reconciled_forecasts_are_the_closest_that_add_up(spark, work_dir, folder):
    rows = methods.reconciled_forecast(spark, tables_dir(folder), f"{work_dir}/out").collect()
    pairs = [r for r in rows if r.level == "pair"]
    groups = {r.category: r for r in rows if r.level == "category"}
    (top,) = [r for r in rows if r.level == "all"]
    assert len(groups) == sum(r.level == "category" for r in rows) and {p.category for p in pairs} == set(groups)

    # One line for each row: which pairs it sums, weighed by their units.
    sums = [np.eye(len(pairs)), *[np.array([[p.category == c for p in pairs]], float) for c in groups], np.ones((1, len(pairs)))]
    lines = np.concatenate(sums)
    units = np.array([p.base for p in pairs])
    scale = 1 / np.sqrt(lines @ units)
    bases = np.array([*units, *[g.base for g in groups.values()], top.base])
    best = np.linalg.lstsq(lines * scale[:, None], bases * scale, rcond=None)[0]
    assert lines @ best == pytest.approx([r.units for r in [*pairs, *groups.values(), top]], rel=1e-6, abs=1e-6)

    con = duck(tables_dir(folder))
    own = con.sql(f"""
        WITH c AS (SELECT DISTINCT product_id, category FROM products),
        w AS (SELECT category, weekofyear(transaction_date) AS week,
                sum(CASE WHEN quantity IS NULL OR isnan(quantity) THEN 0.0 ELSE quantity END) AS q
              FROM transactions LEFT JOIN c ON product_id = internal_product_id GROUP BY ALL)
        SELECT category, avg(q) FROM w WHERE week > (SELECT max(week) FROM w) - 8 GROUP BY ALL""").fetchall()
    assert {c: g.base for c, g in groups.items()} == pytest.approx({c: v for c, v in own if c in groups})
    sold = dict(con.sql(f"SELECT semana, sum(actual) FROM ({reference_sql('january_weekly_actuals')}) GROUP BY ALL").fetchall())
    for value, error in ((top.base, top.base_error), (top.units, top.error)):
        assert error == pytest.approx(sum(abs(sold.get(k, 0) - value) for k in range(1, 6)))
    actual = {(p, r): [] for p, r in {(p.pdv, p.produto) for p in pairs}}
    for p, r, q in con.sql(f"SELECT pdv, produto, actual FROM ({reference_sql('january_weekly_actuals')})").fetchall():
        actual.get((p, r), []).append(q)
    for p in pairs:
        held = actual[p.pdv, p.produto]
        assert p.error == pytest.approx(sum(abs(q - p.units) for q in held) + (5 - len(held)) * abs(p.units))


def test_ranges_hold_the_stated_share_of_past_errors(spark, work_dir):
    origins = planning.first_mondays(2022, range(3, 12))
    rows = methods.forecast_intervals(spark, tables_dir("sf0.01"), summary_path=f"{work_dir}/errors").collect()
    errors = {}
    for r in planning.backtest_pairs(spark, tables_dir("sf0.01"), origins).where("forecast IS NOT NULL").collect():
        errors.setdefault(int(r.forecast).bit_length(), []).append(r.actual - r.forecast)
    forecast = baseline.uncapped_forecast(spark, tables_dir("sf0.01"))
    assert len(rows) == forecast.count() and {r.errors for r in rows} <= {0, *map(len, errors.values())}
    for units in {r.quantidade for r in rows}:
        row = next(r for r in rows if r.quantidade == units)
        own = np.array(errors.get(units.bit_length(), []))
        assert row.errors == len(own)
        for end, share in ((row.low, 0.1), (row.high, 0.9)):
            if not len(own):
                assert end is None
            elif end > 0:  # an end raised to 0 doesn't tell its error
                assert (own < end - units - 1e-9).sum() <= np.ceil((share + 0.01) * len(own))
                assert (own <= end - units + 1e-9).sum() >= np.floor((share - 0.01) * len(own))
    covered = spark.read.parquet(f"{work_dir}/errors-coverage").first()
    assert covered.forecasts == len(rows) and 0.6 < covered.share_within < 1


def test_a_later_month_is_added_to_the_past_errors(spark, work_dir):
    months = planning.first_mondays(2022, range(3, 6))
    methods.summarise_errors(spark, tables_dir("sf0.001"), months[:2], f"{work_dir}/errors")
    first = {p: spark.read.parquet(p).inputFiles() for p in matching_paths(spark, f"{work_dir}/errors/origin=*")}
    added = methods.summarise_errors(spark, tables_dir("sf0.001"), months, f"{work_dir}/errors")
    assert {p: spark.read.parquet(p).inputFiles() for p in first} == first and len(first) == 2
    whole = methods.summarise_errors(spark, tables_dir("sf0.001"), months, f"{work_dir}/whole")
    counts = [{tuple(r) for r in s.select("origin", "size_class", "errors").collect()} for s in (added, whole)]
    assert counts[0] == counts[1] and {r[0] for r in counts[0]} == set(months)
    assert isinstance(added.agg(F.max("origin")).first()[0], date)
