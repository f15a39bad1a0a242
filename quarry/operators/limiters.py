"""Replaying a request log under three rate limiters.

Under a sliding window or a token bucket, whether a request passes depends on
all decisions before it. But after a pause as long as the window, either is as
good as new. So a client's log is cut at such pauses, and the pieces are replayed
in parallel, each in time order. A piece is read in batches and never held whole,
so even a client that never pauses needs little memory.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.gaps import add_runs, gap_bucket

POLICIES = ["fixed_window", "sliding_window", "token_bucket"]


class Replay:
    """The three limiters of one client, as new. Times are microseconds."""

    def __init__(self, max_requests: int, window: int) -> None:
        self.most, self.window, self.price = max_requests, window, window // max_requests
        self.recent = {p: deque() for p in POLICIES}
        self.opened, self.used = None, 0
        self.level, self.seen = max_requests * self.price, None

    def decide(self, time: int) -> list[tuple[bool, int]]:
        """For each policy, whether a request passes, and how many have passed
        since a window's length ago, itself included."""
        if time // self.window != self.opened:
            self.opened, self.used = time // self.window, 0
        self.level = min(self.most * self.price, self.level + time - (time if self.seen is None else self.seen))
        self.seen = time
        for passed in self.recent.values():
            while passed and passed[0] <= time - self.window:
                passed.popleft()
        passes = [self.used < self.most, len(self.recent["sliding_window"]) < self.most, self.level >= self.price]
        self.used += passes[0]
        self.level -= passes[2] * self.price
        for ok, passed in zip(passes, self.recent.values(), strict=True):
            if ok:
                passed.append(time)
        return [(ok, len(passed)) for ok, passed in zip(passes, self.recent.values(), strict=True)]


def replay_limiters(requests: DataFrame, max_requests: int = 5, window_size: int = 10) -> DataFrame:
    """``policy, request_id, client_id, ts, allowed, recent`` for every policy and
    different request. ``recent`` is the number of the client's requests that
    passed in the last ``window_size`` seconds, this one included if it did.

    * ``fixed_window``: the first ``max_requests`` of each aligned window pass;
    * ``sliding_window``: a request passes if fewer than ``max_requests`` passed
      in the window that ends with it;
    * ``token_bucket``: a client has up to ``max_requests`` tokens, which come
      back evenly over a window; a request takes one.

    A null client is a client of its own. Requests are decided by ts, then id."""
    pause = window_size * 1_000_000
    if pause % max_requests:
        raise ValueError("a token must come back after whole microseconds")
    client = [F.col("client_id").isNull().alias("anonymous"), F.coalesce("client_id", F.lit("")).alias("client")]
    once = requests.select("request_id", *client, "ts").distinct().withColumn("bucket", gap_bucket(F.col("ts"), pause))
    key = ["anonymous", "client"]
    buckets = once.groupBy(*key, "bucket").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    runs = add_runs(buckets, key, pause).select(*key, "bucket", "run")
    pieces = once.join(runs, [*key, "bucket"]).repartition(*key, "run").sortWithinPartitions(*key, "run", "ts", "request_id")
    pieces = pieces.select(*key, F.unix_micros("run").alias("run"), F.unix_micros("ts").alias("time"), "request_id")
    fields = [pa.field("allowed", pa.list_(pa.bool_())), pa.field("recent", pa.list_(pa.int32()))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = replay = None
        for batch in batches:
            allowed, recent = [], []
            anonymous, name, start, time = (batch.column(i).to_pylist() for i in range(4))
            for *now, t in zip(anonymous, name, start, time, strict=True):
                if now != piece:
                    piece, replay = now, Replay(max_requests, pause)
                ok, n = zip(*replay.decide(t), strict=True)
                allowed.append(ok)
                recent.append(n)
            made = [pa.array(x, f.type) for x, f in zip((allowed, recent), fields, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *made], [*batch.schema.names, "allowed", "recent"])

    decided = pieces.mapInArrow(run, "anonymous boolean, client string, run long, time long, request_id long, allowed array<boolean>, recent array<int>")
    policy = F.explode(F.arrays_zip(F.array(*map(F.lit, POLICIES)).alias("policy"), "allowed", "recent")).alias("d")
    client_id = F.when(~F.col("anonymous"), F.col("client")).alias("client_id")
    return decided.select("request_id", client_id, F.timestamp_micros("time").alias("ts"), policy).select("d.policy", "request_id", "client_id", "ts", "d.allowed", "d.recent")


def compare_limiters(decisions: DataFrame) -> DataFrame:
    """Per policy and client: ``requests, allowed, denied`` and ``peak``, the most
    requests that passed within one window's length."""
    return decisions.groupBy("policy", "client_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if("allowed").alias("allowed"),
        F.count_if(~F.col("allowed")).alias("denied"),
        F.max("recent").cast("bigint").alias("peak"),
    )
