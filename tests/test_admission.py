"""Fixed-window admission against a plain one-at-a-time fold."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from hypothesis import given, settings, strategies as st

from quarry.operators import admission

BASE = dt.datetime(2026, 6, 8, tzinfo=dt.timezone.utc)
T0 = int(BASE.timestamp())


def fold_inclusive(rows, max_requests, size):
    state, out = {}, {}
    for rid, key, t in rows:
        cur = state.get(key)
        if cur is None or t > cur[1]:
            start = t - t % size
            state[key] = [start, start + size, 1]
            out[rid] = (start, True)
        elif cur[2] >= max_requests:
            out[rid] = (cur[0], False)
        else:
            cur[2] += 1
            out[rid] = (cur[0], True)
    return out


def fold_aligned(rows, max_requests, size):
    counts, out = {}, {}
    for rid, key, t in rows:
        w = t - t % size
        n = counts.get((key, w), 0)
        out[rid] = (w, n < max_requests)
        counts[(key, w)] = n + 1
    return out


def frame(spark, rows):
    data = [(rid, key, BASE + dt.timedelta(seconds=t, microseconds=us)) for rid, key, t, us in rows]
    return spark.createDataFrame(data, "request_id long, client_id string, ts timestamp")


def decisions(df):
    return {r.request_id: (int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp()) - T0, r.allowed)
            for r in df.collect()}


def test_known_case_limit_one(spark):
    df = frame(spark, [(1, "c", 1, 0), (2, "c", 10, 0), (3, "c", 11, 0)])
    assert [decisions(admission.fixed_window_admit(df, ["client_id"], 1, 10))[i][1] for i in (1, 2, 3)] == [True, True, False]
    assert [decisions(admission.fixed_window_admit_inclusive(df, ["client_id"], 1, 10))[i][1] for i in (1, 2, 3)] == [
        True, False, True]


def test_ten_requests_in_one_window_first_five_pass(spark):
    df = frame(spark, [(i, None, 3, i * 10_000) for i in range(1, 11)])
    for fn in (admission.fixed_window_admit, admission.fixed_window_admit_inclusive):
        got = decisions(fn(df, [], 5, 10))
        assert [got[i][1] for i in range(1, 11)] == [True] * 5 + [False] * 5


def test_copies_and_null_clients(spark):
    rows = [(1, None, 1, 0), (1, None, 1, 0), (2, None, 2, 0), (3, "a", 2, 0), (3, "a", 2, 0), (4, "a", 3, 0)]
    got = admission.fixed_window_admit(frame(spark, rows), ["client_id"], 1, 10).collect()
    assert sorted((r.request_id, r.allowed) for r in got) == [(1, True), (2, False), (3, True), (4, False)]


def test_limit_must_be_positive(spark):
    with pytest.raises(ValueError):
        admission.fixed_window_admit(frame(spark, [(1, "a", 1, 0)]), ["client_id"], 0, 10)


@settings(max_examples=12, deadline=None)
@given(st.integers(0, 10_000), st.sampled_from([1, 2, 5, 10]), st.sampled_from([1, 2, 5]))
def test_both_rules_match_sequential_folds(spark, seed, size, max_requests):
    rnd = random.Random(seed)
    rows = []
    for rid in range(1, rnd.randint(1, 120) + 1):
        t = rnd.choice([rnd.randint(0, 40), rnd.randint(0, 8) * size])
        rows.append((rid, rnd.choice(["a", "b", None]), t, rnd.choice([0, rnd.randint(0, 999_999)])))
    rows += [rnd.choice(rows) for _ in range(len(rows) // 8)]
    df = frame(spark, rows)
    order = sorted(set(rows), key=lambda r: (r[2], r[3], r[0]))
    for keys in (["client_id"], []):
        def key_of(r):
            return r[1] if keys else 0
        seq = [(r[0], key_of(r), r[2]) for r in order]
        assert decisions(admission.fixed_window_admit_inclusive(df, keys, max_requests, size)) == fold_inclusive(
            seq, max_requests, size)
        assert decisions(admission.fixed_window_admit(df, keys, max_requests, size)) == fold_aligned(
            seq, max_requests, size)


def test_summary_counts(spark):
    df = frame(spark, [(i, "a", 1, i) for i in range(1, 8)] + [(9, "b", 25, 0)])
    summary = {(r.client_id, r.allowed, r.denied, r.quota_used)
               for r in admission.admission_summary(admission.fixed_window_admit(df, ["client_id"], 5, 10)).collect()}
    assert summary == {("a", 5, 2, 1.0), ("b", 1, 0, 0.2)}


@pytest.mark.parametrize("bucket", [1, 2, 3])
def test_runs_carried_across_buckets(spark, monkeypatch, bucket):
    # Long runs of windows whose only requests fall in their first second make
    # the rolling rule depend on windows many buckets back.
    monkeypatch.setattr(admission, "BUCKET_WINDOWS", bucket)
    rnd = random.Random(bucket)
    size, rows, rid = 5, [], 0
    for w in range(40):
        if w in (17, 18):
            continue
        for _ in range(rnd.choice([1, 1, 2, 3])):
            rid += 1
            t = w * size if rnd.random() < 0.8 else w * size + rnd.randint(1, size - 1)
            rows.append((rid, rnd.choice(["a", "b"]), t, rnd.randint(0, 999_999)))
    df = frame(spark, rows)
    order = sorted(rows, key=lambda r: (r[2], r[3], r[0]))
    for keys in (["client_id"], []):
        seq = [(r[0], r[1] if keys else 0, r[2]) for r in order]
        for limit in (1, 2):
            got = decisions(admission.fixed_window_admit_inclusive(df, keys, limit, size))
            assert got == fold_inclusive(seq, limit, size)
