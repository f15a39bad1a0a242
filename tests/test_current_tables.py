"""Tables kept current from streams, and segments, against one pass over all messages."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import duckdb_frame, frames_match
from quarry.operators import bars, decode, features, quality
from quarry.plans import shop
from quarry.sources.topic import stream_topic
from quarry.sources.versions import latest_version, read_version, write_version
from quarry.streaming import tables as current


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def feed(spark, topic, root, start, after=lambda: None, chunks=3):
    """Messages arrive in a mixed order, and the stream is stopped in between."""
    mixed = topic.withColumn("chunk", F.pmod(F.xxhash64("offset"), F.lit(chunks)))
    for i in range(chunks):
        mixed.where(F.col("chunk") == i).drop("chunk").write.mode("append").parquet(f"{root}/source")
        query = start(stream_topic(spark, f"{root}/source"), f"{root}/table", f"{root}/checkpoint")
        query.awaitTermination()
        after()


def test_bars_equal_those_of_all_ticks_at_once(spark, folder, tmp_path):
    topic = spark.read.parquet(f"{folder}/tick_topic.parquet")
    feed(spark, topic, str(tmp_path), lambda s, table, ckpt: current.start_gold_bars(decode.decode_ticks(s), table, ckpt))
    found = read_version(spark, str(tmp_path / "table" / "bars"), bars.BAR_SCHEMA).toPandas()
    want = duckdb_frame(bars.HOURLY_BARS_SQL, folder)
    assert len(want) > 20 and not frames_match(found, want)
    assert not frames_match(bars.hourly_bars(bars.sound_ticks(shop.gold_ticks(spark, folder))).toPandas(), want)


def test_value_shares_add_up_after_every_batch(spark, folder, tmp_path):
    topic, seen = spark.read.parquet(f"{folder}/shop_topic.parquet"), []

    def check():
        table = read_version(spark, str(tmp_path / "table"), current.SHARE_SCHEMA)
        seen.append({r["n"] for r in table.groupBy("field").agg(F.sum("count").alias("n")).collect()})

    feed(spark, topic, str(tmp_path), lambda s, table, ckpt: current.start_value_shares(decode.decode_shop_events(s), quality.SHOP_SHARE_FIELDS, table, ckpt), check)
    assert all(len(n) == 1 for n in seen) and seen[-1] == {topic.count()}
    found = read_version(spark, str(tmp_path / "table"), current.SHARE_SCHEMA).toPandas()
    assert not frames_match(found, duckdb_frame(quality.SHOP_CATEGORY_DISTRIBUTION_SQL, folder))


def test_only_complete_versions_are_read(spark, tmp_path):
    root = str(tmp_path / "table")
    assert latest_version(spark, root) is None and read_version(spark, root, "id long").count() == 0
    for n in (0, 2, 10):
        write_version(spark.range(n), root, n)
    os.remove(os.path.join(root, "v10", "_SUCCESS"))
    assert [latest_version(spark, root, below) for below in (None, 10, 2, 0)] == [2, 2, 0, None]
    assert read_version(spark, root, "id long").count() == 2


def test_segments_equal_their_statement_and_hold_all_users(spark, folder):
    found = shop.conversion_by_segment(spark, folder).toPandas()
    assert not frames_match(found, duckdb_frame(features.CONVERSION_BY_SEGMENT_SQL, folder))
    users = shop.user_features(spark, folder).count()
    assert set(found.groupby("attribute")["users"].sum()) == {users}


def test_a_mostly_unknown_attribute_is_a_segment(spark):
    rows = [("a", None), ("a", None), ("a", "mobile"), ("b", None), ("b", "tablet"), ("b", None), ("b", "tablet"), ("c", "x")]
    events = spark.createDataFrame(rows, "user_id string, device string").withColumns({c: F.lit(None).cast("string") for c in ("browser", "referral_source", "os", "event_type")})
    found = features.primary_attributes(events, nulls_count=True).collect()
    assert {r.user_id: r.primary_device for r in found} == {"a": None, "b": "tablet", "c": "x"}
    assert {r.user_id: r.primary_device for r in features.primary_attributes(events).collect()}["a"] == "mobile"
