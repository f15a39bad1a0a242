"""Request admission jobs over the ``api_requests`` log."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import admission, limiters
from quarry.session import apply_session_defaults, scratch_path
from quarry.sources.tables import read_table


def _requests(spark: SparkSession, base_dir: str) -> DataFrame:
    apply_session_defaults(spark)
    return read_table(spark, base_dir, "api_requests")


def fixed_window_admit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per client, 5 requests per aligned 10-second window."""
    return admission.fixed_window_admit(_requests(spark, base_dir), ["client_id"], 5, 10)


def fixed_window_admit_inclusive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per client, 5 per 10 seconds under the coded rolling rule."""
    return admission.fixed_window_admit_inclusive(_requests(spark, base_dir), ["client_id"], 5, 10)


def admission_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    decisions = fixed_window_admit(spark, base_dir)
    return admission.admission_summary(decisions, ["client_id"], 5)


def admission_by_path(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which endpoints hit the limit of 5 requests per client and 10 seconds."""
    return admission.admission_by_path(_requests(spark, base_dir), 5, 10)


@dataclass
class AdmissionRun:
    decisions: DataFrame
    summary: DataFrame
    out_dir: str


def run_request_admission(
    spark: SparkSession,
    base_dir: str,
    out_dir: str | None = None,
    max_requests: int = 5,
    window_size: int = 10,
) -> AdmissionRun:
    """The service's own setting: one global limiter for all callers under the
    coded rolling rule. Writes the decision table, then the per-window summary
    computed from the written decisions."""
    out_dir = out_dir or scratch_path(spark, "request_admission")
    decisions = admission.fixed_window_admit_inclusive(_requests(spark, base_dir), [], max_requests, window_size)
    decisions.write.mode("overwrite").parquet(f"{out_dir}/decisions")
    written = spark.read.parquet(f"{out_dir}/decisions")
    admission.admission_summary(written, [], max_requests).write.mode("overwrite").parquet(f"{out_dir}/summary")
    return AdmissionRun(written, spark.read.parquet(f"{out_dir}/summary"), out_dir)


def request_admission_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_request_admission(spark, base_dir).decisions


@dataclass
class LimiterReplay:
    decisions: DataFrame
    comparison: DataFrame
    out_dir: str


def run_limiter_replay(spark: SparkSession, base_dir: str, out_dir: str | None = None, max_requests: int = 5, window_size: int = 10) -> LimiterReplay:
    """Replay the access log under three limiters; write every decision and the
    comparison made from them."""
    out_dir = out_dir or scratch_path(spark, "limiter_replay")
    limiters.replay_limiters(_requests(spark, base_dir), max_requests, window_size).write.mode("overwrite").parquet(f"{out_dir}/decisions")
    decisions = spark.read.parquet(f"{out_dir}/decisions")
    limiters.compare_limiters(decisions).write.mode("overwrite").parquet(f"{out_dir}/comparison")
    return LimiterReplay(decisions, spark.read.parquet(f"{out_dir}/comparison"), out_dir)


def limiter_replay_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each limiter would have denied, and the bursts it lets through."""
    return run_limiter_replay(spark, base_dir).comparison
