"""The search for each file's best-ranked absent pairs, against brute force."""

from __future__ import annotations

import random

import pytest

from shelfcast.operators.scoring import first_free_ranks, worst_pairs, file_forecasts, weekly_actuals, month_lines
from shelfcast.plans import reference_sql
from shelfcast.plans.common import sales
from shelfcast.sources.masters import submissions
from tests.conftest import assert_same_rows, duck, tables_dir


@pytest.mark.parametrize("block", [10, 13, 64, 1 << 20])
def test_first_free_ranks_against_brute_force(spark, block):
    rnd = random.Random(block)
    n, k = 200, 10
    files = {
        1: set(range(1, 150)),  # covers the whole head
        2: set(rnd.sample(range(1, n + 1), 120)),
        3: set(),  # lists no selling pair
        4: set(range(1, n + 1)) - {7, 199},  # almost everything
        5: set(range(1, n + 1)),  # everything
    }
    own = spark.createDataFrame([(f, r) for f, rs in files.items() for r in rs], "submission_id long, _r long")
    listed = spark.createDataFrame([(f,) for f in files], "submission_id long")
    got = {}
    for row in first_free_ranks(own, listed, n, k, block).collect():
        got.setdefault(row.submission_id, []).append(row._r)
    for f, rs in files.items():
        expected = [r for r in range(1, n + 1) if r not in rs][:k]
        assert sorted(got.get(f, [])) == expected


def test_worst_pairs_with_small_blocks(spark):
    path = tables_dir("odd")
    subs = submissions(spark, path)
    jan = month_lines(sales(spark, path, "test_transactions"), "2023-01-01", "2023-01-31")
    actuals = weekly_actuals(jan)
    files = subs.select("submission_id").distinct()
    got = worst_pairs(file_forecasts(subs), actuals, files, block=16)
    assert_same_rows(got, duck(path).sql(reference_sql("submission_worst_pairs")))
