"""Whole jobs over shop events: one trusted events table, and sessions."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quarry.operators import curation, sessions
from quarry.operators.decode import SHOP_EVENT_COLUMNS
from quarry.plans.shop import shop_events
from quarry.session import apply_session_defaults, scratch_path
from quarry.sources.topic import read_topic

_LOG = logging.getLogger(__name__)


@dataclass
class SessionRun:
    """The session table as written, and how many messages had no user or no
    event time and so belong to no session."""

    sessions: DataFrame
    skipped: int
    out_dir: str


def run_shop_sessions(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> SessionRun:
    """Group all shop events into visits, write them and report the rest."""
    out_dir = out_dir or scratch_path(spark, "shop_sessions")
    seen = Observation("session-events")
    skipped = F.count_if(F.col("user_id").isNull() | F.col("event_time").isNull()).alias("skipped")
    events = shop_events(spark, base_dir).observe(seen, skipped)
    sessions.user_sessions(events).write.mode("overwrite").parquet(out_dir)
    count = int(seen.get["skipped"])
    _LOG.info("%d messages had no user or no event time", count)
    return SessionRun(spark.read.parquet(out_dir), count, out_dir)


def shop_session_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every shopper's visits, with purchases told from abandoned carts."""
    return run_shop_sessions(spark, base_dir).sessions


@dataclass
class CurationRun:
    """Where each message went; the folder also holds ``events`` (clean events),
    ``quarantine`` (rejected messages with their original value) and ``report``
    (messages per status)."""

    messages: DataFrame
    counts: dict[str, int]
    out_dir: str


def run_event_curation(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> CurationRun:
    """Sort every shop message into clean, duplicate or rejected.

    Messages are decoded and judged once; the result is written, and what is a
    copy is found in it."""
    apply_session_defaults(spark)
    out_dir = out_dir or scratch_path(spark, "event_curation")
    judged = curation.judge_messages(read_topic(spark, f"{base_dir.rstrip('/')}/shop_topic.parquet"))
    judged.write.mode("overwrite").parquet(f"{out_dir}/judged")
    status = curation.message_status(spark.read.parquet(f"{out_dir}/judged"))
    status.write.mode("overwrite").partitionBy("status").parquet(f"{out_dir}/messages")
    messages = spark.read.parquet(f"{out_dir}/messages")
    place = ["partition", "offset", "record_time", "msg_key"]
    messages.where("status = 'clean'").select(*place, *SHOP_EVENT_COLUMNS, "event_time").write.mode("overwrite").parquet(f"{out_dir}/events")
    messages.where("status = 'rejected'").select(*place, "value", "broken_rules").write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    report = messages.groupBy("status").agg(F.count(F.lit(1)).alias("messages"))
    report.write.mode("overwrite").json(f"{out_dir}/report")
    counts = {r.status: r.messages for r in spark.read.schema(report.schema).json(f"{out_dir}/report").collect()}
    _LOG.info("messages by status: %s", counts)
    return CurationRun(messages.select("partition", "offset", "status", "broken_rules"), counts, out_dir)


def shop_event_curation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The status of every shop message and the rules it breaks."""
    return run_event_curation(spark, base_dir).messages
