"""Breaks in demand, next listings and silent stores, against brute force on small data."""

from __future__ import annotations

import math
import random
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.operators import affinity
from shelfcast.operators.affinity import best_unlisted
from shelfcast.operators.breaks import best_cuts
from shelfcast.plans import assortment, planning, streams
from shelfcast.sources.feeds import PAIR, PRODUCT, STORE
from tests.conftest import tables_dir


def _cheapest(series: list[float]) -> tuple[int, ...]:
    n, mean = len(series), sum(series) / len(series)
    variance = sum((x - mean) ** 2 for x in series) / n
    costs = []
    for k in range(max(1, n // 4)):
        for cuts in combinations(range(4, n - 3), k):
            runs = [series[a:b] for a, b in zip((0, *cuts), (*cuts, n))]
            if not cuts or min(map(len, runs)) >= 4:
                within = sum(sum((x - sum(r) / len(r)) ** 2 for x in r) for r in runs)
                costs.append((within + 3 * variance * math.log(n) * k, cuts))
    least = min(costs)[0] + 1e-9 * n * variance
    return min((len(cuts), cuts) for cost, cuts in costs if cost <= least)[1]


def test_cuts_are_the_cheapest_of_all():
    rng = random.Random(8)
    found = 0
    for k in range(150):
        levels = [rng.choice([0, 1, 5, 20]) for _ in range(4)]
        series = [float(levels[i * 4 // 18] + rng.choice([0, 0, 1, k % 3])) for i in range(rng.randint(1, 18))]
        assert tuple(best_cuts(np.array(series))) == _cheapest(series), series
        found += bool(best_cuts(np.array(series)))
    assert found > 20 and best_cuts(np.full(30, 0.1)) == []


def test_breaks_tell_the_levels_around_them(spark):
    breaks = assortment.demand_breaks(spark, tables_dir("sf0.001"))
    series = planning.every_week(planning.weekly(spark, tables_dir("sf0.001"), planning.WEEK_START))
    weeks = {}
    for r in series.orderBy("week").collect():
        weeks.setdefault((r[0], r[1]), []).append((r.week, r.quantity))
    expected = set()
    for pair, own in weeks.items():
        values = np.array([q for _, q in own])
        ends = [0, *best_cuts(values), len(own)]
        for a, b, c in zip(ends, ends[1:], ends[2:]):
            expected.add((*pair, own[b][0], round(values[a:b].mean(), 6), round(values[b:c].mean(), 6)))
    got = {(*r[:3], round(r.level_before, 6), round(r.level_after, 6)) for r in breaks.collect()}
    assert got == expected and got


@pytest.mark.parametrize("block", [100_000, 7])
def test_the_best_unlisted_products_are_found_in_blocks(spark, monkeypatch, block):
    monkeypatch.setattr(affinity, "BLOCK_PRODUCTS", block)
    rng = np.random.default_rng(3)
    stores, products = rng.integers(-3, 4, (9, 2)).astype(float), rng.integers(-3, 4, (30, 2)).astype(float)
    listed = [sorted(rng.choice(30, size, replace=False).tolist()) for size in (0, 1, 5, 10, 20, 25, 28, 29, 30)]
    frames = [spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "id int, features array<float>") for x in (stores, products)]
    held = spark.createDataFrame(list(enumerate(listed)), "store int, products array<int>")
    got = {}
    for r in best_unlisted(*frames, held, most=4).orderBy("store", "rank").collect():
        got.setdefault(r.store, []).append((r.product, r.score))
    for k, own in enumerate(listed):
        best = sorted((-float(stores[k] @ products[p]), p) for p in range(30) if p not in own)[:4]
        assert got.get(k, []) == [(p, -score) for score, p in best]


def test_every_store_gets_products_it_does_not_list(spark, work_dir):
    rows = assortment.store_product_affinity(spark, tables_dir("sf0.001"), f"{work_dir}/model")
    pairs = planning.statistics(spark, tables_dir("sf0.001"))
    assert rows.join(pairs, (F.col("pdv") == F.col(STORE)) & (F.col("produto") == F.col(PRODUCT))).isEmpty()
    held = {}
    for r in pairs.select(*PAIR, "total").collect():
        held.setdefault(r[0], {})[r[1]] = r.total > 0
    sold = {p for own in held.values() for p, sells in own.items() if sells}
    candidates = {store: len(sold - set(own)) for store, own in held.items() if any(own.values())}
    by_store = {}
    for r in rows.orderBy("pdv", "rank").collect():
        by_store.setdefault(r.pdv, []).append(r)
    assert {store: len(own) for store, own in by_store.items()} == {s: min(10, n) for s, n in candidates.items() if n}
    for store, own in by_store.items():
        assert [r.rank for r in own] == list(range(1, len(own) + 1)) and len({r.produto for r in own}) == len(own)
        assert all(a.score >= b.score for a, b in zip(own, own[1:]))
    assert spark.read.parquet(f"{work_dir}/model-report").first().new_pairs > 0
    assert affinity.ALSModel.load(f"{work_dir}/model").rank == affinity.RANK


def test_late_lines_shorten_and_split_silences(spark, work_dir):
    """Made-up lines of two stores that arrive in three files, the last of them late."""
    feed = f"{work_dir}/transactions.parquet"

    def arrive(*lines):
        rows = [(s, date(2022, 1, 1) + timedelta(days=d)) for s, d in lines]
        spark.createDataFrame(rows, "internal_store_id string, transaction_date date").coalesce(1).write.mode("append").parquet(feed)

    def found():
        return {(r[0], (r[1] - date(2022, 1, 1)).days, r[2] and (r[2] - date(2022, 1, 1)).days, r[3]) for r in streams.silent_stores(spark, work_dir).collect()}

    arrive(("a", 0), ("a", 60), ("b", 10), ("b", 10))
    assert found() == {("a", 0, 60, 59), ("b", 10, None, 50)}
    arrive(("a", 20), ("b", 24), ("a", 75))
    assert found() == {("a", 0, 20, 19), ("a", 20, 60, 39), ("a", 60, 75, 14), ("b", 24, None, 51)}
    arrive(("a", 30), ("a", 46), ("a", 8), ("b", 62))
    assert found() == {("a", 30, 46, 15), ("b", 24, 62, 37)} | {("a", 60, 75, 14)}
    assert found() == {("a", 30, 46, 15), ("b", 24, 62, 37), ("a", 60, 75, 14)}


def test_rows_are_not_copied_to_the_levels(spark):
    levels = assortment.sales_at_all_levels(spark, tables_dir("sf0.001"))
    assert "Expand" not in levels._jdf.queryExecution().optimizedPlan().toString()
    assert levels.select("level").distinct().count() == 8
