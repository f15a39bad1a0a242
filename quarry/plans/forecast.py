"""The forecast job: who purchases within the next days."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import evaluation, forecast, model
from quarry.plans.shop import shop_events
from quarry.session import scratch_path

CUTOFFS = [dt.datetime(2026, 6, d, tzinfo=dt.timezone.utc) for d in (8, 15, 22)]


@dataclass
class ForecastRun:
    """Scores of the last cutoff's users and the run's metrics. The folder also
    holds all ``examples`` and the ``model`` with its column list."""

    scores: DataFrame
    metrics: DataFrame
    out_dir: str


def run_purchase_forecast(spark: SparkSession, base_dir: str, cutoffs: list[dt.datetime] | None = None, days: int = 7, out_dir: str | None = None) -> ForecastRun:
    """Learn from all cutoffs but the last who purchases within ``days``, and
    score the users known at the last one. Cutoffs lie ``days`` apart at least,
    so that no training label looks past the last one."""
    cutoffs, span = sorted(cutoffs or CUTOFFS), dt.timedelta(days=days)
    if len(cutoffs) < 2 or cutoffs[-2] + span > cutoffs[-1]:
        raise ValueError("labels of the training cutoffs must end by the last cutoff")
    out_dir = out_dir or scratch_path(spark, "purchase_forecast")
    moments = sorted({*cutoffs, *(c + span for c in cutoffs)})
    forecast.feature_snapshots(shop_events(spark, base_dir), moments).write.mode("overwrite").parquet(f"{out_dir}/snapshots")
    examples = forecast.labelled_examples(spark.read.parquet(f"{out_dir}/snapshots"), cutoffs, days)
    examples.write.mode("overwrite").parquet(f"{out_dir}/examples")
    examples = spark.read.parquet(f"{out_dir}/examples")
    last = F.lit(cutoffs[-1].strftime("%Y-%m-%dT%H:%M:%SZ")).cast("timestamp")
    # A user is an example at every cutoff, which the order of training rows needs to tell apart.
    train = examples.where(F.col("cutoff") < last).withColumn("user_id", F.concat_ws(" ", "user_id", "cutoff"))
    test = examples.where(F.col("cutoff") == last)

    layout = model.learn_layout(train)
    layout = replace(layout, numeric=(*layout.numeric, "purchase_count"))
    fitted = model.train_classifier(model.design_matrix(train, layout, ["user_id", "label"]), "label")
    model.save_model(fitted, layout, f"{out_dir}/model", 1)
    scores = model.score(fitted, model.design_matrix(test, layout, ["user_id", "label"]), ["user_id", "label"], round_to=None)
    scores.write.mode("overwrite").parquet(f"{out_dir}/scores")
    scores = spark.read.parquet(f"{out_dir}/scores")

    auc = evaluation.roc_auc(scores, score="probability").select("auc")
    metrics = evaluation.metrics_from_counts(evaluation.confusion_matrix(scores)).select(
        F.lit(train.count()).alias("train_size"), F.lit(test.count()).alias("test_size"), "*", auc.scalar().alias("auc"))
    metrics.write.mode("overwrite").parquet(f"{out_dir}/metrics")
    return ForecastRun(scores, spark.read.parquet(f"{out_dir}/metrics"), out_dir)


def purchase_forecast_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchase probabilities of the latest week's users."""
    return run_purchase_forecast(spark, base_dir).scores
