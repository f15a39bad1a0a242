"""The purchase forecast: labels, laws and reproducibility."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from quarry.operators import forecast, model
from quarry.plans import forecast as job
from quarry.plans.shop import shop_events


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_examples_know_only_the_past(spark, folder):
    events = shop_events(spark, folder).where("user_id is not null and event_time is not null").cache()
    day = lambda n: dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=n)
    moments = [day(7), day(14), day(21)]
    found = forecast.labelled_examples(forecast.feature_snapshots(events, moments), [day(7), day(14)]).collect()
    rows = [(r.user_id, r.event_time, r.event_type) for r in events.select("user_id", "event_time", "event_type").collect()]
    want = {}
    for cutoff in (day(7), day(14)):
        naive = cutoff.replace(tzinfo=None)
        for user in {u for u, t, _ in rows if t < naive}:
            own = [(t, e) for u, t, e in rows if u == user]
            bought = any(e == "purchase" and naive <= t < naive + dt.timedelta(days=7) for t, e in own)
            want[naive, user] = (sum(t < naive for t, _ in own), sum(t < naive and e == "purchase" for t, e in own), int(bought))
    assert {(r.cutoff, r.user_id): (r.total_events, r.purchase_count, r.label) for r in found} == want
    assert {x[2] for x in want.values()} == {0, 1}


def test_later_events_change_no_probability(spark, folder, tmp_path, monkeypatch):
    monkeypatch.setitem(model.GBT_PARAMS, "maxIter", 3)
    topic = spark.read.parquet(f"{folder}/shop_topic.parquet")
    value = F.col("value").cast("string")
    # Events of the last week are dropped from a copy of the topic.
    topic.where(~F.coalesce(value.rlike('"timestamp": ?"2026-06-2[2-9]'), F.lit(False))).write.parquet(str(tmp_path / "shop_topic.parquet"))
    runs = [job.run_purchase_forecast(spark, x, out_dir=str(tmp_path / f"run{i}")) for i, x in enumerate((folder, str(tmp_path)))]
    first, second = ({r.user_id: r.probability for r in run.scores.collect()} for run in runs)
    assert first == second and len(first) > 10
    assert all(r.prediction == int(r.probability > 0.5) for r in runs[0].scores.collect())
    metrics = runs[0].metrics.first()
    assert metrics.test_size == len(first) and metrics.train_size > 0
    assert "purchase_count" in model.load_model(spark, f"{runs[0].out_dir}/model", 1)[1].numeric
    with pytest.raises(ValueError):
        job.run_purchase_forecast(spark, folder, job.CUTOFFS, days=8)
