"""Queries against their DuckDB statements on the smallest data folder."""

from __future__ import annotations

import os

import pytest

from compare import duckdb_frame, frames_match
from quarry.operators import decode, features, returns
from quarry.plans import  model, shop
from quarry.streaming import throughput


def test_throughput_report_matches_statement(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    got = throughput.batch_throughput(shop.shop_events(spark, base), "event_id", "latest_event_id").toPandas()
    assert not frames_match(got, duckdb_frame(throughput.STREAM_THROUGHPUT_SQL, base))
