"""Stratified split: exact quotas, disjoint, reproducible."""

from __future__ import annotations

from quarry.operators import model


def test_quotas_largest_remainder():
    assert model.split_quotas({0: 100, 1: 1900}, 0.1) == {0: 10, 1: 190}
    assert model.split_quotas({0: 3, 1: 4}, 0.1) == {0: 0, 1: 1}
    assert sum(model.split_quotas({0: 17, 1: 183}, 0.1).values()) == 20


def test_split_is_exact_and_independent_of_partitioning(spark):
    rows = [(f"user_{i:05d}", int(i % 7 == 0)) for i in range(2000)]
    df = spark.createDataFrame(rows, "user_id string, did_purchase int")
    a = {r.user_id: r.split for r in model.stratified_split(df).collect()}
    b = {r.user_id: r.split for r in model.stratified_split(df.repartition(13)).collect()}
    assert a == b and len(a) == 2000
    test = [u for u, s in a.items() if s == "test"]
    assert len(test) == 200
    labels = dict(rows)
    quotas = model.split_quotas({0: sum(1 for _, y in rows if y == 0), 1: sum(y for _, y in rows)}, 0.1)
    assert sum(labels[u] for u in test) == quotas[1]
