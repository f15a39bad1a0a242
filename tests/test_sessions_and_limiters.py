"""Sessions, event curation and limiter replays against plain loops."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from compare import duckdb_frame, frames_match
from quarry.operators import curation, limiters, sessions
from quarry.operators.decode import SHOP_EVENT_COLUMNS, SHOP_EVENT_FIELDS
from quarry.plans import admission, events

T0 = dt.datetime(2026, 6, 8)
TYPES = {name: kind for name, _, kind in SHOP_EVENT_FIELDS}


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def made_events(spark, rows):
    """Events (made up) from user, seconds after T0 and type."""
    schema = ", ".join(f"{c} {TYPES[c]}" for c in SHOP_EVENT_COLUMNS) + ", event_time timestamp"
    full = []
    for i, (user, seconds, kind) in enumerate(rows):
        event = dict.fromkeys(SHOP_EVENT_COLUMNS) | {"event_id": f"evt_{i}", "user_id": user, "event_type": kind}
        full.append((*event.values(), None if seconds is None else T0 + dt.timedelta(seconds=seconds)))
    return spark.createDataFrame(full, schema)


def test_a_pause_of_exactly_the_limit_stays_in_the_session(spark):
    rows = [("a", 0, "page_view"), ("a", 1800, "add_to_cart"), ("a", 3600.000001, "purchase"), ("a", 9000, None), ("b", 86399, "add_to_cart"), ("b", 86401, "search"), (None, 5, "search"), ("a", None, "search")]
    found = sessions.user_sessions(made_events(spark, rows + []).unionByName(made_events(spark, rows[:2]))).collect()
    at = lambda s: T0 + dt.timedelta(seconds=s)
    assert {tuple(r) for r in found} == {
        ("a", at(0), at(1800), 2, "abandoned_cart"),
        ("a", at(3600.000001), at(3600.000001), 1, "purchased"),
        ("a", at(9000), at(9000), 1, "browsed"),
        ("b", at(86399), at(86401), 2, "abandoned_cart"),
    }


def test_sessions_equal_a_plain_loop(spark):
    draw = random.Random(3)
    rows = sorted(((draw.choice("aaab"), draw.choice([0, 900, 1800]) * draw.randint(0, 90) + draw.choice([0, 0, 1]), draw.choice(["search", "search", "add_to_cart", "purchase"])) for _ in range(250)), key=lambda r: r[:2])
    want, last = [], {}
    for user, s, _ in rows:
        if user in last and s - want[last[user]][2] <= 1800:
            want[last[user]][2:] = [s, want[last[user]][3] + 1]
        else:
            last[user] = len(want)
            want.append([user, s, s, 1])
    found = sessions.user_sessions(made_events(spark, rows)).collect()
    seconds = lambda t: (t - T0).total_seconds()
    assert sorted([r.user_id, seconds(r.session_start), seconds(r.session_end), r.events] for r in found) == sorted(want)


def test_session_job_equals_its_statement_and_reports_what_it_skips(spark, tables, tmp_path):
    run = events.run_shop_sessions(spark, tables, str(tmp_path / "sessions"))
    assert not frames_match(run.sessions.toPandas(), duckdb_frame(sessions.USER_SESSIONS_SQL, tables))
    assert run.skipped == events.shop_events(spark, tables).where("user_id is null or event_time is null").count() > 0


def test_every_message_is_clean_a_copy_or_rejected(spark, tables, tmp_path):
    run = events.run_event_curation(spark, tables, str(tmp_path / "curation"))
    assert not frames_match(run.messages.toPandas(), duckdb_frame(curation.MESSAGE_STATUS_SQL, tables))
    topic = spark.read.parquet(f"{tables}/shop_topic.parquet")
    assert sum(run.counts.values()) == topic.count() and set(run.counts) == {"clean", "duplicate", "rejected"}
    clean, quarantine = (spark.read.parquet(f"{run.out_dir}/{x}") for x in ("events", "quarantine"))
    assert clean.count() == clean.select(*SHOP_EVENT_COLUMNS).distinct().count() == run.counts["clean"]
    values = {(r.partition, r.offset): r.value for r in topic.select("partition", "offset", "value").collect()}
    kept = quarantine.collect()
    assert len(kept) == run.counts["rejected"]
    assert all(r.value == values[r.partition, r.offset] and r.broken_rules for r in kept)


def replay_by_hand(rows):
    out = {}
    for policy in limiters.POLICIES:
        tokens, passed, windows, seen = {}, {}, {}, {}
        for t, rid, client in sorted(rows, key=lambda r: (r[0], r[1])):
            own = passed.setdefault(client, [])
            if policy == "fixed_window":
                window = (client, t // 10_000_000)
                ok = windows.get(window, 0) < 5
                windows[window] = windows.get(window, 0) + ok
            elif policy == "sliding_window":
                ok = sum(x > t - 10_000_000 for x in own) < 5
            else:
                level = min(10_000_000, tokens.get(client, 10_000_000) + t - seen.get(client, t))
                ok = level >= 2_000_000
                tokens[client], seen[client] = level - 2_000_000 * ok, t
            if ok:
                own.append(t)
            out[policy, rid] = ok, sum(x > t - 10_000_000 for x in own)
    return out


def test_replayed_limiters_equal_a_plain_loop(spark):
    draw = random.Random(8)
    rows, at = [], dict.fromkeys(["busy", "b", None], 0)
    for rid in range(3000):
        client = draw.choice(["busy"] * 8 + ["b", None])
        at[client] += draw.choice([0, 1, 10_000, 1_999_999, 2_000_000]) if client == "busy" else draw.choice([0, 500_000, 2_000_000, 9_999_999, 10_000_000, 40_000_000])
        rows.append((at[client], rid, client))
    table = [(rid, client, T0 + dt.timedelta(microseconds=t)) for t, rid, client in rows]
    draw.shuffle(table)
    requests = spark.createDataFrame(table + table[:50], "request_id long, client_id string, ts timestamp")
    decisions = limiters.replay_limiters(requests)
    base = int(T0.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    want = replay_by_hand([(base + t, rid, client) for t, rid, client in rows])
    found = decisions.collect()
    assert {(r.policy, r.request_id): (r.allowed, r.recent) for r in found} == want and len(found) == len(want)
    for r in limiters.compare_limiters(decisions).collect():
        own = [want[r.policy, rid] for _, rid, client in rows if client == r.client_id]
        assert (r.requests, r.allowed, r.denied) == (len(own), sum(ok for ok, _ in own), sum(not ok for ok, _ in own))
        assert r.peak == max(n for _, n in own) <= {"fixed_window": 10, "sliding_window": 5, "token_bucket": 9}[r.policy]


def test_limiter_job_agrees_with_fixed_window_decisions(spark, tables, tmp_path):
    run = admission.run_limiter_replay(spark, tables, str(tmp_path / "replay"))
    fixed = {r.request_id: r.allowed for r in admission.fixed_window_admit(spark, tables).collect()}
    assert {r.request_id: r.allowed for r in run.decisions.where("policy = 'fixed_window'").collect()} == fixed
    assert run.comparison.count() == 3 * run.decisions.select("client_id").distinct().count()
