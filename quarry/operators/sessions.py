"""Shopper sessions: visits, which events don't mark, found by pauses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.gaps import add_runs, gap_bucket
from quarry.functions.identity import same_row_key
from quarry.operators.decode import SHOP_EVENT_COLUMNS, SHOP_EVENT_DECODE_SQL


def user_sessions(events: DataFrame, idle_minutes: int = 30) -> DataFrame:
    """One row per visit: ``user_id, session_start, session_end, events,
    outcome``.

    A visit ends when a user's next event comes more than ``idle_minutes`` after
    the last. Events without a user or an event time are left out; copies (equal
    in all event fields) count once. A visit with a purchase is ``purchased``,
    one that only filled the cart ``abandoned_cart``, any other ``browsed``."""
    pause = idle_minutes * 60_000_000 + 1
    known = events.where("user_id is not null and event_time is not null")
    once = known.select("user_id", "event_time", "event_type", same_row_key(SHOP_EVENT_COLUMNS).alias("key")).distinct()
    totals = [F.max("last").alias("last"), F.sum("events").alias("events"), F.max("purchased").alias("purchased"), F.max("carted").alias("carted")]
    buckets = once.groupBy("user_id", gap_bucket(F.col("event_time"), pause).alias("bucket")).agg(
        F.min("event_time").alias("first"),
        F.max("event_time").alias("last"),
        F.count(F.lit(1)).alias("events"),
        F.max(F.coalesce(F.col("event_type") == "purchase", F.lit(False))).alias("purchased"),
        F.max(F.coalesce(F.col("event_type") == "add_to_cart", F.lit(False))).alias("carted"),
    )
    visits = add_runs(buckets, ["user_id"], pause).groupBy("user_id", "run").agg(*totals)
    outcome = F.when(F.col("purchased"), "purchased").when(F.col("carted"), "abandoned_cart").otherwise("browsed")
    return visits.select("user_id", F.col("run").alias("session_start"), F.col("last").alias("session_end"), "events", outcome.alias("outcome"))


# DuckDB statement of the sessions over the ``shop_topic`` envelope table.
USER_SESSIONS_SQL = f"""
WITH e AS (SELECT DISTINCT {", ".join(f'"{c}"' for c in SHOP_EVENT_COLUMNS)}, event_time FROM ({SHOP_EVENT_DECODE_SQL}) d
           WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
g AS (SELECT *, coalesce(event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE, true) AS opens FROM e
      WINDOW w AS (PARTITION BY user_id ORDER BY event_time)),
s AS (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS n FROM g)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events,
       CASE WHEN count(*) FILTER (WHERE event_type = 'purchase') > 0 THEN 'purchased'
            WHEN count(*) FILTER (WHERE event_type = 'add_to_cart') > 0 THEN 'abandoned_cart' ELSE 'browsed' END AS outcome
FROM s GROUP BY user_id, n
"""
