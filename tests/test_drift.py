"""Drift of request inputs against a plain computation over all values."""

from __future__ import annotations

import json
import os
import random

import pytest

from quarry.operators import drift
from quarry.plans import model


def plain(base: list, asked: list) -> tuple[int, int, float | None]:
    """Missing and unseen values, and the distance, by comparing every value."""
    b, a = ([v for v in side if v is not None] for side in (base, asked))
    text = any(isinstance(v, str) for v in b + a)
    seen = (lambda v: v in b) if text else (lambda v: bool(b) and min(b) <= v <= max(b))
    distance = None
    if a and b and text:
        distance = sum(abs(a.count(v) / len(a) - b.count(v) / len(b)) for v in {*a, *b}) / 2
    elif a and b:
        distance = max(abs(sum(v <= x for v in a) / len(a) - sum(v <= x for v in b) / len(b)) for x in {*a, *b})
    return len(asked) - len(a), sum(not seen(v) for v in a), distance


@pytest.mark.parametrize("parts", ["1", "7"])
def test_drift_equals_a_plain_computation(spark, tmp_path, parts):
    rng = random.Random(5)
    pick = lambda n, low, high: [(rng.choice([None, *range(low, high)]), rng.choice([None, *"abcde"[low % 3 :]]), rng.random() * high) for _ in range(n)]
    base = [(*r, None) for r in pick(60, 0, 9)]
    # One model has no text at all, and no model has a compared value for "odd".
    asked = {"near": [(*r, 1.0) for r in pick(80, 0, 9)], "far": [(x, None, y, None) for x, _, y in pick(30, 4, 15)]}
    schema = "small int, name string, wide double, odd double"
    learned = spark.createDataFrame(base, schema)
    rows = spark.createDataFrame([(m, True, *r) for m, rs in asked.items() for r in rs] + [("far", False, 1, "a", 1.0, 1.0), ("broken", False, None, None, None, None)], f"model string, ok boolean, {schema}")
    numeric, texts = ["small", "wide", "odd"], ["name"]
    counts = drift.count_values(learned, numeric, texts).unionByName(drift.count_values(rows, numeric, texts, rows.model, rows.ok))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        drift.deal_in_order(counts).write.parquet(str(tmp_path / "values"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    written = spark.read.parquet(str(tmp_path / "values"))
    found = {(r.model_name, r.input): r for r in drift.input_drift(written, numeric + texts).collect()}
    assert len(found) == 3 * 4
    for m, rs in {**asked, "broken": []}.items():
        for i, c in enumerate(["small", "name", "wide", "odd"]):
            r, (missing, unseen, distance) = found[m, c], plain([b[i] for b in base], [a[i] for a in rs])
            assert (r.requests, r.missing, r.unseen) == (len(rs), missing, unseen), (m, c)
            assert r.distance == (None if distance is None else pytest.approx(distance)), (m, c)
    assert {r.model_name: r.invalid for r in drift.invalid_bodies(written).collect()} == {"near": 0, "far": 1, "broken": 1}


def test_requests_are_compared_with_the_user_features(spark, data_root, tmp_path):
    run = model.run_scoring_drift(spark, os.path.join(data_root, "sf0.001"), str(tmp_path / "run"))
    rows = run.drift.collect()
    assert len(rows) == 26 * len({r.model_name for r in rows}) == 26 * len(run.invalid)
    bodies = spark.read.parquet(os.path.join(data_root, "sf0.001", "scoring_requests.parquet")).collect()

    def is_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    for name, invalid in run.invalid.items():
        own = [is_object(r.body or "") for r in bodies if r.model_name == name]
        assert invalid == own.count(False)
        assert {r.requests for r in rows if r.model_name == name} == {own.count(True)}
