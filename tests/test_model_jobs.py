"""Forecast jobs of the trained model, with a model of a few trees."""

from __future__ import annotations

from shelfcast.plans import baseline, forecast
from tests.conftest import tables_dir

FOLDER = "sf0.001"


def _units(df) -> dict[tuple, int]:
    return {(r.semana, r.pdv, r.produto): r.quantidade for r in df.collect()}


def test_fixed_weight_lies_between_model_and_baseline(spark):
    model = _units(forecast.model_only_forecast(spark, tables_dir(FOLDER), trees=2))
    blend = _units(forecast.fixed_weight_forecast(spark, tables_dir(FOLDER), trees=2))
    recent = _units(baseline.baseline_units(spark, tables_dir(FOLDER)))
    assert model.keys() == blend.keys() == recent.keys() and model
    # Each of the three is rounded by at most half a unit; a model value of 0 may have been negative.
    assert all(abs(blend[k] - 0.7 * model[k] - 0.3 * recent[k]) <= 1 for k in model if model[k] > 0 and recent[k] > 0)


def test_a_stopped_fit_reads_its_trees_back(spark):
    row = forecast.resume_model_training(spark, tables_dir(FOLDER), trees=4, stop_after=3).first()
    assert (row.trees, row.resumed_trees) == (4, 3)
    assert row.model_wmape > 0
