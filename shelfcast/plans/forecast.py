"""The full forecast job and the jobs that share its trained model.

One run: build and keep the feature table, train the model on the first 80%
of the June-November rows, score the December holdout, choose the blend
weight that minimises holdout WMAPE, score each forecast pair's stand-in row,
blend with the baseline, expand to five weeks, cap and write.

The kept feature table and model live in folders under the shared work root
and are reused by other jobs with the same tables and settings, so each is
built once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.functions.measures import blend, to_units, wmape
from shelfcast.operators.boosting import (
    LEARNING_RATE,
    MAX_LEAVES,
    MODEL_SETTINGS,
    TREES,
    BoostedTrees,
    fit_model,
    load_model,
    predict,
)
from shelfcast.operators.evaluation import (
    HOLDOUT_MONTH,
    TRAIN_MONTHS,
    attach_baseline,
    best_weight,
    split_sizes,
    training_cutoff,
    weight_scores,
)
from shelfcast.operators.features import FEATURES
from shelfcast.operators.future import future_frame
from shelfcast.operators.horizon import MAX_ROWS, capped_units_forecast, expand_horizon, rename_pair
from shelfcast.operators.scoring import KEY
from shelfcast.plans.baseline import write_forecast
from shelfcast.plans.common import input_fingerprint, statistics
from shelfcast.plans.features import coded_forecast_pairs, kept_features
from shelfcast.plans.scoring import january_weekly_actuals
from shelfcast.session import is_written, job_folder, new_work_dir, work_root
from shelfcast.sources.feeds import PAIR

# Blend weight of the documented fixed blend: 70% model, 30% baseline.
FIXED_WEIGHT = 0.7
# Settings compared by default: trees, learning rate and most leaves of a tree.
CANDIDATES = [(TREES, LEARNING_RATE, MAX_LEAVES), (100, 0.1, 31)]


@dataclass
class Run:
    """Kept artefacts of one forecast run."""

    folder: str
    features: DataFrame
    cutoff: int | None
    model: BoostedTrees
    train_rows: int
    unused_rows: int


# Runs already loaded by this application, by folder; the folder's name follows the input.
_RUNS: dict[tuple, Run] = {}
SUMMARY_SCHEMA = "output_rows bigint, model_wmape double, blended_wmape double, best_weight double"
# Written last in a run folder: a run with this table is complete.
RUN_SUMMARY = "_run_summary"
# Bumped when the kept artefacts of a run change meaning.
RUN_FORMAT = 4


def training_rows(spark: SparkSession, tables_dir: str, include_current: bool = True):
    """Kept feature table and the rows that train: the first 80% of June-November.

    Returns (features, train, cutoff, train_rows, unused_rows).
    """
    features = kept_features(spark, tables_dir, include_current)
    candidates = features.where(F.col("month").between(*TRAIN_MONTHS))
    cutoff = training_cutoff(candidates.select("row_pos"))
    n_train, n_unused = split_sizes(candidates.count())
    train = candidates.where(F.lit(False) if cutoff is None else F.col("row_pos") <= cutoff)
    return features, train, cutoff, n_train, n_unused


def prepare_run(
    spark: SparkSession,
    tables_dir: str,
    trees: int = TREES,
    learning_rate: float = LEARNING_RATE,
    include_current: bool = True,
    leaves: int = MAX_LEAVES,
) -> Run:
    """Feature table and trained model of a run, built once per input and settings.

    The run's folder under the work root is named after a fingerprint of the
    sales files and the settings.  A folder whose run finished (its summary
    row is written last) is reused by any later job, in this process or
    another, instead of training again.  A fit that was stopped continues after
    its last finished tree.
    """
    settings = (RUN_FORMAT, trees, learning_rate, include_current, leaves, *MODEL_SETTINGS, *FEATURES)
    folder = f"{work_root(spark)}/shelfcast-run-{input_fingerprint(spark, tables_dir, *settings)}"
    finished = is_written(spark, f"{folder}/{RUN_SUMMARY}")
    key = (spark.sparkContext.applicationId, folder)
    if finished and key in _RUNS:
        return _RUNS[key]
    if finished:
        meta = spark.read.parquet(f"{folder}/{RUN_SUMMARY}").first()
        run = Run(
            folder,
            kept_features(spark, tables_dir, include_current),
            meta["cutoff"],
            load_model(spark, f"{folder}/model"),
            meta["train_rows"],
            meta["unused_rows"],
        )
    else:
        features, train, cutoff, n_train, n_unused = training_rows(spark, tables_dir, include_current)
        model = fit_model(train, f"{folder}/model", trees, learning_rate, leaves)
        spark.createDataFrame(
            [(cutoff, n_train, n_unused)], "cutoff bigint, train_rows bigint, unused_rows bigint"
        ).write.mode("overwrite").parquet(f"{folder}/{RUN_SUMMARY}")
        run = Run(folder, features, cutoff, model, n_train, n_unused)
    _RUNS[key] = run
    return run


def _holdout(spark: SparkSession, tables_dir: str, run: Run) -> DataFrame:
    rows = run.features.where(F.col("month") == HOLDOUT_MONTH)
    scored = predict(run.model, rows.select("row_pos", *PAIR, "label", *FEATURES))
    baselines = statistics(spark, tables_dir).where(F.col("baseline").isNotNull())
    return attach_baseline(
        scored.select("row_pos", *PAIR, F.col("label").alias("actual"), "model_forecast"), baselines
    )


def holdout_past_only_wmape(spark: SparkSession, tables_dir: str, trees: int = TREES) -> DataFrame:
    """December WMAPE of the standard model and of one trained on past-only window features.

    The standard rolling frames include the row's own quantity, which is its
    label, so the standard holdout score is optimistic.  The second model is
    trained and scored the same way, with rolling frames over preceding rows
    only; the gap between the two scores measures how much the leak flatters
    the holdout.  One row.
    """
    scores = []
    for include_current in (True, False):
        run = prepare_run(spark, tables_dir, trees, include_current=include_current)
        december = run.features.where(F.col("month") == HOLDOUT_MONTH)
        scored = predict(run.model, december.select("label", *FEATURES))
        scores.append(scored.agg(wmape("label", "model_forecast").alias("w")).first()["w"])
    current, past_only = scores
    gap = None if current is None or past_only is None else past_only - current
    return spark.createDataFrame(
        [(current, past_only, gap)], "model_wmape double, past_only_wmape double, leak_gap double"
    )


def _pair_forecasts(spark: SparkSession, tables_dir: str, run: Run) -> DataFrame:
    """Forecast pairs with baseline and the model's value of their stand-in row."""
    frame = future_frame(coded_forecast_pairs(spark, tables_dir))
    return predict(run.model, frame).select(*PAIR, "baseline", "model_forecast")


def _searched_weights(spark: SparkSession, tables_dir: str, run: Run) -> DataFrame:
    """December WMAPE at each candidate weight: eleven rows, small enough for a local table."""
    rows = weight_scores(_holdout(spark, tables_dir, run)).collect()
    return spark.createDataFrame(rows, "weight double, wmape double")


def train_demand_model(spark: SparkSession, tables_dir: str, trees: int = TREES) -> DataFrame:
    """Fit and save the model; one row describing the fit."""
    run = prepare_run(spark, tables_dir, trees)
    return spark.createDataFrame(
        [(run.train_rows, run.unused_rows, len(FEATURES), len(run.model.trees))],
        "train_rows bigint, unused_rows bigint, feature_count int, trees int",
    )


def score_holdout(spark: SparkSession, tables_dir: str, trees: int = TREES) -> DataFrame:
    """Every December row with actual units, baseline and the model's forecast."""
    run = prepare_run(spark, tables_dir, trees)
    return _holdout(spark, tables_dir, run).select(
        "row_pos",
        F.col(PAIR[0]).alias("pdv"),
        F.col(PAIR[1]).alias("produto"),
        "actual",
        "baseline",
        "model_forecast",
    )


def holdout_evaluation(spark: SparkSession, tables_dir: str, trees: int = TREES) -> DataFrame:
    """Holdout WMAPE of the model/baseline blend at each candidate weight."""
    run = prepare_run(spark, tables_dir, trees)
    scores = _searched_weights(spark, tables_dir, run)
    best = best_weight(scores).first()["best_weight"]
    return scores.select("weight", "wmape", (F.col("weight") == F.lit(best)).alias("is_best"))


def forecast_rows(
    spark: SparkSession,
    tables_dir: str,
    weight: float,
    max_rows: int | None = MAX_ROWS,
    trees: int = TREES,
) -> DataFrame:
    """Capped five-week forecast at a given blend weight of model and baseline."""
    run = prepare_run(spark, tables_dir, trees)
    pairs = _pair_forecasts(spark, tables_dir, run)
    blended = pairs.withColumn("forecast", blend("model_forecast", "baseline", weight))
    return capped_units_forecast(blended, "forecast", max_rows=max_rows)


def model_only_forecast(spark: SparkSession, tables_dir: str, trees: int = TREES) -> DataFrame:
    """Five-week forecast from the model alone (weight 1)."""
    return forecast_rows(spark, tables_dir, 1.0, trees=trees)


def fixed_weight_forecast(spark: SparkSession, tables_dir: str, trees: int = TREES) -> DataFrame:
    """Five-week forecast blended at a fixed 70% model and 30% baseline."""
    return forecast_rows(spark, tables_dir, FIXED_WEIGHT, trees=trees)


def run_forecast(
    spark: SparkSession, tables_dir: str, output_path: str | None = None, trees: int = TREES
) -> tuple[DataFrame, dict]:
    """The whole job: returns the written forecast and the run summary.

    Both are written, the summary beside the forecast in a folder ending in
    ``-summary``, and replace those of the run before.
    """
    run = prepare_run(spark, tables_dir, trees)
    scores = _searched_weights(spark, tables_dir, run)  # weight 1 is the model alone
    weight, blended = best_weight(scores).first()
    out = output_path or job_folder(spark, "weekly-forecast", tables_dir)
    written = write_forecast(forecast_rows(spark, tables_dir, weight, trees=trees), out)
    summary = {
        "output_rows": written.count(),
        "model_wmape": scores.where("weight = 1").first()["wmape"],
        "blended_wmape": blended,
        "best_weight": weight,
    }
    spark.createDataFrame([tuple(summary.values())], SUMMARY_SCHEMA).write.mode("overwrite").parquet(f"{out.rstrip('/')}-summary")
    return written, summary


def weekly_forecast(spark: SparkSession, tables_dir: str, trees: int = TREES) -> DataFrame:
    """Features, model, December weight search and the blended five-week forecast, written to Parquet."""
    written, _ = run_forecast(spark, tables_dir, trees=trees)
    return written


def forecast_run_summary(spark: SparkSession, tables_dir: str, trees: int = TREES) -> DataFrame:
    """Rows written, model and blended December WMAPE, and the chosen weight of one run."""
    _, s = run_forecast(spark, tables_dir, trees=trees)
    return spark.createDataFrame(
        [(s["output_rows"], s["model_wmape"], s["blended_wmape"], s["best_weight"])], SUMMARY_SCHEMA
    )


def resume_model_training(spark: SparkSession, tables_dir: str, trees: int = TREES, stop_after: int | None = None) -> DataFrame:
    """Fit the model, stop after ``stop_after`` trees (half of them by default), then go on.

    One row: trees of the finished fit, how many of them the second call read back
    instead of fitting them again, and the December WMAPE of the model.
    """
    folder = new_work_dir(spark, "resumable-fit")
    features, train, _, _, _ = training_rows(spark, tables_dir)
    fit_model(train, folder, trees, stop_after=trees // 2 if stop_after is None else stop_after)
    model = fit_model(train, folder, trees)
    december = features.where(F.col("month") == HOLDOUT_MONTH)
    score = predict(model, december.select("label", *FEATURES)).agg(wmape("label", "model_forecast")).first()[0]
    return spark.createDataFrame(
        [(len(model.trees), model.resumed_trees, score)], "trees int, resumed_trees int, model_wmape double"
    )


def compare_methods_january(spark: SparkSession, tables_dir: str, trees: int = TREES) -> DataFrame:
    """Baseline, model and both blends scored against actual January sales, best rank first to hand in.

    All four come from one scoring of the pairs and meet the actuals in one join.
    The blend weight is searched on December, so January influences nothing.
    """
    run = prepare_run(spark, tables_dir, trees)
    searched = best_weight(_searched_weights(spark, tables_dir, run)).first()["best_weight"]
    weights = {"baseline": 0.0, "model": 1.0, "fixed_blend": FIXED_WEIGHT, "searched_blend": searched}
    pairs = rename_pair(_pair_forecasts(spark, tables_dir, run)).select(
        "pdv", "produto", *[to_units(blend("model_forecast", "baseline", w)).alias(m) for m, w in weights.items()]
    )
    both = expand_horizon(pairs).join(january_weekly_actuals(spark, tables_dir), KEY, "full")
    actual = F.coalesce("actual", F.lit(0.0))
    units = {m: F.coalesce(m, F.lit(0)).cast("double") for m in weights}
    totals = both.agg(
        F.coalesce(F.sum(actual), F.lit(0.0)).alias("actual_total"),
        *[F.coalesce(F.sum(u), F.lit(0.0)).alias(m) for m, u in units.items()],
        *[F.coalesce(F.sum(F.abs(actual - u)), F.lit(0.0)).alias(f"{m}_error") for m, u in units.items()],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(m).alias("method"),
                F.col(m).alias("forecast_total"),
                F.col("actual_total"),
                F.col(f"{m}_error").alias("abs_error"),
                (F.lit(100.0) * F.try_divide(F.col(f"{m}_error"), F.col("actual_total"))).alias("wmape"),
            )
            for m in weights
        ]
    )
    place = F.rank().over(Window.orderBy(F.asc_nulls_last("wmape")))  # over four rows
    return totals.select(F.inline(rows)).withColumn("rank", F.when(F.col("wmape").isNotNull(), place))


def _choice_folder(spark: SparkSession, tables_dir: str) -> str:
    return job_folder(spark, "chosen-model", tables_dir)


def tune_demand_model(
    spark: SparkSession, tables_dir: str, candidates: Sequence[tuple[int, float, int]] = CANDIDATES
) -> DataFrame:
    """Compare model settings (trees, learning rate, most leaves) on the rows that training leaves unused.

    The settings with the lowest WMAPE there are kept for ``chosen_run``; ties go to
    the smaller model.  December is only reported.  Each candidate's fit is saved as
    it goes, so a stopped comparison continues.
    """
    results = []
    for trees, rate, leaves in candidates:
        run = prepare_run(spark, tables_dir, trees, rate, leaves=leaves)
        december = F.col("month") == HOLDOUT_MONTH
        unused = F.col("month").between(*TRAIN_MONTHS) & (F.col("row_pos") > F.lit(-1 if run.cutoff is None else run.cutoff))
        rows = run.features.where(december | unused).select(december.alias("_december"), "label", *FEATURES)
        scores = predict(run.model, rows).groupBy("_december").agg(
            F.count(F.lit(1)).alias("n"), wmape("label", "model_forecast").alias("wmape")
        )
        found = {r["_december"]: (r["n"], r["wmape"]) for r in scores.collect()}  # two rows
        (n, error), (december_n, december_error) = found.get(False, (0, None)), found.get(True, (0, None))
        results.append((trees, rate, leaves, n, december_n, error, december_error))
    best = min(results, key=lambda r: (r[5] is None, r[5] or 0.0, r[0], r[2], r[1]))
    spark.createDataFrame([best[:3]], "trees int, learning_rate double, leaves int").write.mode("overwrite").parquet(
        _choice_folder(spark, tables_dir)
    )
    return spark.createDataFrame(
        [(*r, r is best) for r in results],
        "trees int, learning_rate double, leaves int, validation_rows bigint, december_rows bigint, "
        "validation_wmape double, december_wmape double, chosen boolean",
    )


def chosen_run(spark: SparkSession, tables_dir: str) -> Run:
    """The saved run whose settings ``tune_demand_model`` chose for these tables."""
    choice = spark.read.parquet(_choice_folder(spark, tables_dir)).first()
    return prepare_run(spark, tables_dir, choice["trees"], choice["learning_rate"], leaves=choice["leaves"])
