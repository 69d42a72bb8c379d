"""The boosted-tree model and the jobs around it (small models for speed)."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from shelfcast.operators.features import FEATURES
from shelfcast.plans import baseline, features, forecast
from tests.conftest import rows_of, tables_dir

TREES = 5


def _planted(spark, n=600, seed=7):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        x = [float(rnd.randint(0, 20)) for _ in FEATURES]
        label = 3.0 * x[6] + (x[12] > 10) * 25.0
        rows.append((label, *x))
    schema = "label double, " + ", ".join(f"{c} double" for c in FEATURES)
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def small():
    return tables_dir("sf0.001")


def test_training_summary(spark, small):
    row = forecast.train_demand_model(spark, small, trees=TREES).first()
    assert row.feature_count == 22 and row.trees == TREES
    assert row.train_rows > 0 and row.unused_rows > 0


def test_blend_search_and_forecast_laws(spark, small):
    evaluation = forecast.holdout_evaluation(spark, small, trees=TREES).collect()
    assert len(evaluation) == 11 and sum(r.is_best for r in evaluation) == 1
    best = next(r for r in evaluation if r.is_best)
    assert best.wmape <= next(r for r in evaluation if r.weight == 1.0).wmape

    summary = forecast.forecast_run_summary(spark, small, trees=TREES).first()
    assert summary.best_weight == best.weight
    assert summary.blended_wmape <= summary.model_wmape + 1e-9

    rows = forecast.weekly_forecast(spark, small, trees=TREES)
    assert rows.where(F.col("quantidade") < 0).count() == 0
    per_pair = rows.groupBy("pdv", "produto").agg(
        F.count(F.lit(1)).alias("weeks"), F.count_distinct("quantidade").alias("values")
    )
    assert per_pair.where((F.col("weeks") != 5) | (F.col("values") != 1)).count() == 0
    assert rows.count() == summary.output_rows


def test_past_only_holdout_compares_two_runs(spark, small):
    row = forecast.holdout_past_only_wmape(spark, small, trees=TREES).first()
    summary = forecast.forecast_run_summary(spark, small, trees=TREES).first()
    assert row.model_wmape == pytest.approx(summary.model_wmape, rel=1e-9)
    assert row.leak_gap == pytest.approx(row.past_only_wmape - row.model_wmape, rel=1e-9, abs=1e-9)
    # The past-only run's rolling features are those of the past-only window job.
    past = forecast.prepare_run(spark, small, TREES, include_current=False).features
    standalone = features.rolling_past_only(spark, small).select("row_pos", "rolling_mean_4")
    joined = past.select("row_pos", F.col("rolling_mean_4").alias("kept")).join(standalone, "row_pos")
    assert joined.count() == past.count()
    differ = joined.where(~F.col("kept").eqNullSafe(F.col("rolling_mean_4"))).count()
    assert differ == 0


def test_weight_zero_equals_baseline_forecast(spark, small):
    at_zero = forecast.forecast_rows(spark, small, 0.0, trees=TREES)
    assert rows_of(at_zero.collect()) == rows_of(baseline.baseline_units(spark, small).collect())


def test_holdout_scores_every_december_row(spark, small):
    scored = forecast.score_holdout(spark, small, trees=TREES)
    assert scored.where(F.col("model_forecast").isNull()).count() == 0
    assert scored.count() == scored.select("row_pos").distinct().count()


def _grown(rows, leaves, least):
    """Leaf means of a tree grown one best split at a time, by trying all splits of all leaves."""

    def best(part):
        found = (0.0, None)
        total = sum(r[0] for r in part) ** 2 / len(part)
        for c in range(1, len(part[0])):
            for limit in sorted({r[c] for r in part}):
                sides = [r for r in part if r[c] <= limit], [r for r in part if r[c] > limit]
                if min(map(len, sides)) >= least:
                    gain = sum(sum(r[0] for r in s) ** 2 / len(s) for s in sides) - total
                    if gain > found[0] + 1e-6:
                        found = gain, sides
        return found

    parts = [(*best(rows), rows)]
    while len(parts) < leaves and max(p[0] for p in parts) > 0:
        split = max(parts, key=lambda p: p[0])
        parts.remove(split)
        parts += [(*best(side), side) for side in split[1]]
    return {r[1:]: sum(r[0] for r in part) / len(part) for _, _, part in parts for r in part}


@pytest.fixture()
def uneven(spark):
    rnd = random.Random(3)
    xs = [(float(rnd.randint(0, 9)), float(rnd.randint(0, 40)), float(rnd.choice([0, 0, 0, 5]))) for _ in range(500)]
    rows = [(a * b + (c > 0) * 90.0 + rnd.random(), a, b, c) for a, b, c in xs]
    return rows, spark.createDataFrame(rows, "label double, a double, b double, c double").repartition(3)
