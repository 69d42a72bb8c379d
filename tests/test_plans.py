"""Physical plans: one shuffle for all window features, pruned scans, no Python in the plan,
and results that do not depend on the number of shuffle partitions."""

from __future__ import annotations

import re

import pytest

from shelfcast.plans import baseline, evaluation, features, reports, scoring
from tests.conftest import assert_same_rows, tables_dir

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_features_share_one_exchange(spark):
    spark.catalog.clearCache()
    plan = plan_of(features.window_table(spark, tables_dir("sf0.001")))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert plan.count("Window [") == 1


def test_baseline_forecast_shuffles_twice_and_reads_four_columns(spark):
    # Plan a fresh computation: a table cached by an earlier job would be read instead.
    spark.catalog.clearCache()
    plan = plan_of(baseline.baseline_units(spark, tables_dir("sf0.001"), max_rows=None))
    # Lines of the scalar subquery's branch carry a ':' before their operator.
    main_path = [line for line in plan.splitlines() if ":" not in line.split("+-")[0]]
    assert sum("Exchange hashpartitioning" in line for line in main_path) == 2
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas and all("gross_value" not in s and "loaded_at" not in s for s in schemas)


@pytest.mark.parametrize(
    "job",
    [
        baseline.baseline_units,
        features.build_feature_table,
        evaluation.weight_scores_job,
        reports.weekly_sales_by_category,
        reports.transactions_quality_report,
        scoring.score_submissions,
        scoring.submission_worst_pairs,
    ],
)
def test_no_python_in_plans(spark, job):
    plan = plan_of(job(spark, tables_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize(
    "job", [baseline.baseline_forecast, features.rolling_features, scoring.submission_week_scores, features.id_codes]
)
def test_results_do_not_depend_on_partitioning(spark, job):
    path = tables_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = job(spark, path).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = job(spark, path)
        assert_same_rows(many, few)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_scoring_reads_only_its_month_of_the_kept_features(spark):
    kept = features.kept_features(spark, tables_dir("sf0.001"))
    plan = plan_of(kept.where("month = 12").select("row_pos", "label"))
    assert re.search(r"PartitionFilters: \[[^\]]*month#\d+ = 12", plan)
    assert "ReadSchema: struct<row_pos:bigint,label:double>" in plan
