"""Self-check jobs for the shop and gold tick topics."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import quality
from quarry.plans.shop import gold_ticks, shop_events
from quarry.session import scratch_path


@dataclass
class ValidationResult:
    """Outputs of a self-check job: the rule table, the verdict row and the
    value shares, plus the folder they were written to."""

    rules: DataFrame
    verdict: DataFrame
    shares: DataFrame
    out_dir: str


def validate_shop_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.validate_shop_events(shop_events(spark, base_dir))


def validate_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.validate_ticks(gold_ticks(spark, base_dir))


def validation_verdict(spark: SparkSession, base_dir: str) -> DataFrame:
    shop = quality.verdict(validate_shop_events(spark, base_dir), "shop")
    ticks = quality.verdict(validate_ticks(spark, base_dir), "ticks")
    return shop.unionByName(ticks)


def shop_category_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.category_distribution(shop_events(spark, base_dir), quality.SHOP_SHARE_FIELDS)


def tick_category_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.category_distribution(gold_ticks(spark, base_dir), quality.TICK_SHARE_FIELDS)


def run_validation(
    spark: SparkSession,
    events: DataFrame,
    rules: list,
    share_fields: list[str],
    dataset: str,
    out_dir: str | None = None,
) -> ValidationResult:
    """Decode once, profile once (rules x share values), cut the lineage at the
    small profile, then derive and write rules, verdict and shares."""
    out_dir = out_dir or scratch_path(spark, f"{dataset}_validation")
    names = [name for name, _ in rules]
    prof = quality.profile(events, rules, share_fields).checkpoint(eager=True)
    report = quality.report_from_profile(prof, names)
    shares = quality.shares_from_profile(prof, share_fields)
    report.write.mode("overwrite").parquet(f"{out_dir}/rules")
    quality.verdict(spark.read.parquet(f"{out_dir}/rules"), dataset).write.mode("overwrite").parquet(
        f"{out_dir}/verdict"
    )
    shares.write.mode("overwrite").parquet(f"{out_dir}/shares")
    read = spark.read.parquet
    return ValidationResult(read(f"{out_dir}/rules"), read(f"{out_dir}/verdict"), read(f"{out_dir}/shares"), out_dir)


def run_shop_validation(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> ValidationResult:
    return run_validation(
        spark, shop_events(spark, base_dir), quality.shop_rules(), quality.SHOP_SHARE_FIELDS, "shop", out_dir
    )


def run_tick_validation(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> ValidationResult:
    return run_validation(
        spark, gold_ticks(spark, base_dir), quality.tick_rules(), quality.TICK_SHARE_FIELDS, "ticks", out_dir
    )


def shop_validation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole shop self-check; returns the rule table (verdict and shares are
    written beside it)."""
    return run_shop_validation(spark, base_dir).rules


def tick_validation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole gold tick self-check; returns the rule table."""
    return run_tick_validation(spark, base_dir).rules
