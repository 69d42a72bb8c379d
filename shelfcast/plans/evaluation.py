"""Jobs around the December holdout, the training split and the future frame.

The model is trained on June-November rows and judged on December rows.
Without a trained model these jobs use a stand-in forecast, each row's 4-row
rolling mean, which exercises every step around the model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.measures import quantity_or_zero
from shelfcast.operators.evaluation import (
    HOLDOUT_MONTH,
    TRAIN_MONTHS,
    attach_baseline,
    best_weight,
    error_by_group,
    holdout_scores,
    training_cutoff,
    weight_scores,
)
from shelfcast.operators.features import FEATURES
from shelfcast.operators.future import future_frame
from shelfcast.operators.horizon import rename_pair
from shelfcast.plans.common import positioned_sales, statistics
from shelfcast.plans.features import coded_forecast_pairs, kept_features, window_table
from shelfcast.sources.feeds import PAIR, STORE


def split_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the training months (June to November, any year) with their position."""
    return positioned_sales(spark, tables_dir).where(
        F.month("date").between(*TRAIN_MONTHS)
    ).select("row_pos")


def ordered_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mark the first 80% of the training months' rows, in input order, as 'train'."""
    candidates = split_candidates(spark, tables_dir)
    cutoff = training_cutoff(candidates)
    is_train = F.lit(False) if cutoff is None else F.col("row_pos") <= F.lit(cutoff)
    return candidates.select(
        "row_pos", F.when(is_train, F.lit("train")).otherwise(F.lit("unused")).alias("split")
    )


def training_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label and the 22 features of the rows that train the model."""
    table = kept_features(spark, tables_dir)
    cutoff = training_cutoff(split_candidates(spark, tables_dir))
    rows = table.where(F.col("month").between(*TRAIN_MONTHS))
    rows = rows.where(F.lit(False)) if cutoff is None else rows.where(F.col("row_pos") <= cutoff)
    return rows.select("row_pos", "label", *FEATURES)


def _holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """December rows with actual units, stand-in model forecast and baseline."""
    rows = window_table(spark, tables_dir).where(F.month("sale_day") == HOLDOUT_MONTH)
    rows = rows.select(
        "row_pos",
        *PAIR,
        quantity_or_zero("quantity").alias("actual"),
        F.col("rolling_mean_4").alias("model_forecast"),
    )
    baselines = statistics(spark, tables_dir).where(F.col("baseline").isNotNull())
    return attach_baseline(rows, baselines)


def attach_baseline_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every December row with its pair's recent baseline (0 without one)."""
    return _holdout(spark, tables_dir).select("row_pos", *PAIR, "actual", "baseline")


def holdout_wmape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """December WMAPE of the stand-in model and of the baseline."""
    scores = holdout_scores(_holdout(spark, tables_dir), forecasts=["model_forecast", "baseline"])
    return scores.select("rows", F.col("model_forecast_wmape").alias("model_wmape"), "baseline_wmape")


def weight_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """December WMAPE of the stand-in blend at each candidate weight."""
    return weight_scores(_holdout(spark, tables_dir))


def best_weight_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The blend weight with the lowest December WMAPE for the stand-in model."""
    return best_weight(weight_scores(_holdout(spark, tables_dir)))


def holdout_error_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """December baseline error per store."""
    return error_by_group(_holdout(spark, tables_dir), [STORE]).select(
        STORE, "rows", "actual", "abs_error", "wmape"
    )


def future_frame_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stand-in feature row of every forecast pair."""
    frame = future_frame(coded_forecast_pairs(spark, tables_dir))
    return rename_pair(frame).select("pdv", "produto", *FEATURES)
