"""Whole jobs and the cases in which they have gone wrong before."""

from __future__ import annotations

import datetime as dt
import json
import logging
import os

import pytest
from pyspark.sql import functions as F

from quarry.functions.json_fields import iso_utc_timestamp, parse_json
from quarry.functions.running import bucket_of, running_sum
from quarry.operators import features, model, returns
from quarry.plans import markets
from quarry.plans import model as model_jobs


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def test_buckets_with_thousands_of_bounds(spark):
    bounds = [float(i) for i in range(0, 10_000, 2)]
    rows = spark.range(-3, 10_050, 7).select("id", bucket_of(F.col("id"), bounds).alias("b")).collect()
    assert all(r.b == sum(b < r.id for b in bounds) for r in rows)


def test_running_sum_over_many_partitions(spark):
    rows = running_sum(spark.range(500).withColumn("v", F.col("id") % 3), "id", "v", "total", parts=2000).collect()
    assert {r.id: r.total for r in rows} == {i: sum(j % 3 for j in range(i + 1)) for i in range(500)}


def test_estimates_stay_close_for_few_and_many_products(spark):
    pairs = spark.range(3000).select("id", F.explode(F.sequence(F.lit(1), F.when(F.col("id") < 5, 3000).otherwise(F.col("id") % 10 + 1))).alias("p"))
    events = pairs.select(F.col("id").cast("string").alias("user_id"), F.concat("id", F.lit("-"), "p").alias("product_id"), F.lit("toys").alias("product_category"))
    for r in features.approx_distinct_counts(events).collect():
        exact = 3000 if int(r.user_id) < 5 else int(r.user_id) % 10 + 1
        assert abs(r.est_products - exact) <= 0.1 * exact
        assert r.est_categories == 1


def test_a_time_that_ends_in_a_line_break_is_no_time(spark):
    rows = spark.createDataFrame([("2026-06-03T14:05:09.127Z",), ("2026-06-03T14:05:09.127Z\n",)], "t string")
    assert [r[0] is not None for r in rows.select(iso_utc_timestamp(F.col("t"))).collect()] == [True, False]


def test_the_last_value_of_a_repeated_field_counts(spark):
    doc = spark.createDataFrame([('{"a": 1, "a": 2}',)], "t string")
    assert doc.select(F.variant_get(parse_json(F.col("t")), "$.a", "int")).first()[0] == 2


def test_number_texts_of_requests(spark):
    texts = ["12", " 1.5 ", "-2e3", "12d", "NaN", "Infinity", "1f", "", "5\n"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(F.col("t").rlike(model.NUMBER_PATTERN)).collect()
    assert [r[0] for r in rows] == [True, True, True, False, False, False, False, False, True]


def test_symbols_without_bars_are_reported(spark):
    at, day = dt.datetime(2024, 1, 5), dt.date(2024, 1, 4)
    bars = spark.createDataFrame([("A", day, 1.0, 2.0, at), ("OLD", dt.date(1999, 1, 4), 1.0, 2.0, at)], "symbol string, trade_date date, open double, close double, loaded_at timestamp")
    every = {(r.symbol, r.missing) for r in returns.load_prices(spark, bars).collect()}
    assert every == {("A", False), ("OLD", True)}
    assert {(r.symbol, r.missing) for r in returns.load_prices(spark, bars, ["A", "NONE"]).collect()} == {("A", False), ("NONE", True)}


def test_the_risk_report_is_written(spark, tables, tmp_path):
    target = str(tmp_path / "report")
    rows = markets.asset_risk_report(spark, tables, target)
    assert rows.count() == spark.read.parquet(target).count() > 0


def test_split_tables_hold_every_user_once(spark, tables, tmp_path):
    train, test = model_jobs.run_split(spark, tables, str(tmp_path / "split"))
    users = [r.user_id for r in train.unionByName(test).select("user_id").collect()]
    assert len(users) == len(set(users)) > 0
    assert test.count() == -(-len(users) // 10)
    split = {r.user_id: r.split for r in model_jobs.stratified_split(spark, tables).collect()}
    assert {u for u, s in split.items() if s == "test"} == {r.user_id for r in test.collect()}


def test_names_without_a_ready_version_are_logged(spark, tmp_path, caplog):
    rows = [("a", "9", "r1", "READY", None, "s"), ("a", "10", "r2", "READY", None, "s"), ("b", "1", "r3", "DELETED", None, "s")]
    spark.createDataFrame(rows, "name string, version string, run_id string, status string, created_at timestamp, source string").write.parquet(str(tmp_path / "model_registry.parquet"))
    with caplog.at_level(logging.ERROR):
        found = model_jobs.resolve_model_version(spark, str(tmp_path), str(tmp_path / "errors")).collect()
    assert [(r.name, r.version) for r in found] == [("a", 10)]
    assert [r.name for r in spark.read.parquet(str(tmp_path / "errors")).collect()] == ["b"]
    assert "1 model names" in caplog.text


def test_each_training_run_trains_and_registers_a_version(spark, tables, tmp_path, monkeypatch):
    monkeypatch.setitem(model.GBT_PARAMS, "maxIter", 2) if "maxIter" in model.GBT_PARAMS else None
    fits, train = [], model.train_classifier
    monkeypatch.setattr(model, "train_classifier", lambda *a, **k: fits.append(1) or train(*a, **k))
    runs = [model_jobs.run_purchase_model_job(spark, tables, str(tmp_path / "job")) for _ in range(2)]
    assert len(fits) == 2
    assert runs[1].version == runs[0].version + 1
    assert all(r.run.count() == 1 for r in runs)
