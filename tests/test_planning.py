"""Forecasts of several weeks, and the choice between models, by the laws they keep."""

from __future__ import annotations

import os
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from shelfcast import session
from shelfcast.operators.quality import deduplicate
from shelfcast.operators.series import every_week, fit_series, forecast_series
from shelfcast.plans import common, forecast, planning, reference_sql
from shelfcast.session import matching_paths
from tests.conftest import duck, tables_dir

FOLDER = "sf0.001"
MONDAY = date(2022, 1, 3)


def _weekly(spark, rows):
    """Rows of (store, product, week number, units)."""
    data = [(s, p, MONDAY + timedelta(weeks=w), float(q)) for s, p, w, q in rows]
    return spark.createDataFrame(data, "internal_store_id string, internal_product_id string, week date, quantity double")


def test_every_week_fills_gaps_up_to_the_last_week_of_all(spark):
    series = every_week(_weekly(spark, [("a", "x", 0, 5), ("a", "x", 3, 2), ("b", "x", 4, 1)]))
    got = {(r[0], (r.week - MONDAY).days // 7): r.quantity for r in series.collect()}
    assert got == {("a", 0): 5, ("a", 1): 0, ("a", 2): 0, ("a", 3): 2, ("a", 4): 0, ("b", 4): 1}


def test_steady_sales_are_forecast_on(spark):
    rows = [(s, "x", w, q) for s, q in (("a", 4), ("b", 20)) for w in range(30)] + [("c", "x", 29, -3)]
    series = every_week(_weekly(spark, rows))
    got = forecast_series(series, fit_series(series), 6).collect()
    assert {r[0] for r in got} == {"a", "b"} and len(got) == 12
    assert all(abs(r.forecast - {"a": 4, "b": 20}[r[0]]) < 1 for r in got)
    assert {(r.week_start - MONDAY).days // 7 - 29 - r.semana for r in got} == {0}


def test_one_week_of_history_is_repeated(spark):
    series = every_week(_weekly(spark, [("a", "x", 0, 5)]))
    assert [r.forecast for r in forecast_series(series, fit_series(series), 3).collect()] == [5.0, 5.0, 5.0]


def test_forecast_weeks_feed_the_next_ones(spark):
    series = every_week(_weekly(spark, [("a", "x", 0, 2), ("a", "x", 1, 8), ("a", "x", 2, 5), ("b", "x", 2, 6)]))
    weights = [0.5, 0.25, 0.0, 0.25, 0.0, 0.0, 1.0]  # the last week, the means over 4 and 13 weeks, and 1 more
    for known in ([2.0, 8.0, 5.0], [6.0]):
        store = "a" if len(known) > 1 else "b"
        got = [r.forecast for r in forecast_series(series, weights, 15).where(F.col("internal_store_id") == store).orderBy("semana").collect()]
        for value in got:
            means = [sum(known[-n:]) / len(known[-n:]) for n in (1, 4, 13)]
            assert value == pytest.approx(1.0 + 0.5 * means[0] + 0.25 * means[1] + 0.25 * means[2])
            known.append(value)


def test_a_fit_reads_the_series_once(spark):
    series = every_week(_weekly(spark, [("a", "x", w, w % 5) for w in range(30)]), last=F.lit(MONDAY + timedelta(weeks=29)))
    context = spark.sparkContext
    context.setJobGroup("one-pass", "fit")
    try:
        fit_series(series, span=(MONDAY, MONDAY + timedelta(weeks=29)))
        assert len(context.statusTracker().getJobIdsForGroup("one-pass")) <= 3  # shuffles are jobs of their own
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)


def test_more_lines_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 20)
    lines = spark.read.parquet(f"{tables_dir(FOLDER)}/transactions.parquet")
    least = lines.count() // 20
    assert least > spark.sparkContext.defaultParallelism
    assert planning.backtest_pairs(spark, tables_dir(FOLDER), [date(2022, 6, 6)]).rdd.getNumPartitions() >= least
    assert deduplicate(lines).rdd.getNumPartitions() >= least


def test_sums_by_week_and_pair_are_dealt_to_more_tasks_for_more_lines(spark, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 20)
    least = common.sales_lines(spark, tables_dir(FOLDER)) // 20
    assert least > spark.sparkContext.defaultParallelism
    assert common.weekly(spark, tables_dir(FOLDER)).rdd.getNumPartitions() >= least
    assert common.statistics(spark, tables_dir(FOLDER)).rdd.getNumPartitions() >= least


def test_a_shorter_horizon_gives_the_same_first_weeks(spark, work_dir):
    whole = planning.quarter_forecast(spark, tables_dir(FOLDER), output_path=f"{work_dir}/whole")
    short = planning.quarter_forecast(spark, tables_dir(FOLDER), weeks=4, output_path=f"{work_dir}/short")
    pairs = whole.select("pdv", "produto").distinct().count()
    assert pairs and whole.count() == 13 * pairs and short.count() == 4 * pairs
    assert whole.where("semana <= 4").exceptAll(short).isEmpty()
    assert spark.read.parquet(f"{work_dir}/whole-summary").first().wmape > 0


def test_a_rerun_adds_the_new_month_once(spark):
    first = planning.roll_forward_forecast(spark, tables_dir(FOLDER)).collect()
    assert sorted(planning.roll_forward_forecast(spark, tables_dir(FOLDER)).collect()) == sorted(first)


def test_each_new_month_is_added_to_those_before(spark, work_dir):
    """Made-up lines of a history and of two months, which arrive one after the other in the same place."""
    def lines(name, day, units):
        rows = [("a", "x", day, units)]
        schema = "internal_store_id string, internal_product_id string, transaction_date date, quantity double"
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{work_dir}/{name}.parquet")

    lines("transactions", date(2022, 12, 31), 9.0)
    lines("test_transactions", date(2023, 1, 25), 5.0)
    assert {r.quantidade for r in planning.roll_forward_forecast(spark, work_dir).collect()} == {7}
    lines("test_transactions", date(2023, 2, 10), 1.0)
    spark.catalog.refreshByPath(work_dir)
    for _ in range(2):
        rows = planning.roll_forward_forecast(spark, work_dir).collect()
        assert {r.quantidade for r in rows} == {5} and min(r.week_start for r in rows) == date(2023, 2, 11)


def test_the_chosen_settings_are_kept_and_trees_stay_within_their_leaves(spark):
    rows = forecast.tune_demand_model(spark, tables_dir(FOLDER), [(3, 0.05, 63), (2, 0.1, 7)]).collect()
    best = min(rows, key=lambda r: r.validation_wmape)
    assert [r.chosen for r in rows] == [r is best for r in rows]
    split = duck(tables_dir(FOLDER)).sql(reference_sql("ordered_split")).aggregate("count(*) FILTER (split = 'unused')")
    assert {r.validation_rows for r in rows} == {split.fetchall()[0][0]}
    run = forecast.chosen_run(spark, tables_dir(FOLDER))
    assert len(run.model.trees) == best.trees
    assert all(tree.leaves <= best.leaves for tree in run.model.trees)
