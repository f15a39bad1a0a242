"""Shop-event jobs over a folder of tables: decode and per-user features.

Each function takes a session and the folder holding the input tables and
returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import decode, features
from quarry.session import apply_session_defaults
from quarry.sources.topic import read_topic


def shop_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every shop topic message decoded (see ``decode.decode_shop_events``)."""
    apply_session_defaults(spark)
    return decode.decode_shop_events(read_topic(spark, f"{base_dir.rstrip('/')}/shop_topic.parquet"))


def gold_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every gold tick message decoded (see ``decode.decode_ticks``)."""
    apply_session_defaults(spark)
    return decode.decode_ticks(read_topic(spark, f"{base_dir.rstrip('/')}/tick_topic.parquet"))


def shop_event_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    return shop_events(spark, base_dir)


def tick_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    return gold_ticks(spark, base_dir)


def user_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.user_features(shop_events(spark, base_dir))


def user_week_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.user_week_features(shop_events(spark, base_dir))


def event_type_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.event_type_counts(shop_events(spark, base_dir))


def distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.distinct_counts(shop_events(spark, base_dir))


def approx_unique_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.approx_distinct_counts(shop_events(spark, base_dir))


def numeric_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.numeric_profile(shop_events(spark, base_dir))


def discount_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.discount_profile(shop_events(spark, base_dir))


def member_majority_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.member_majority_flag(shop_events(spark, base_dir))


def funnel_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.funnel_ratios(shop_events(spark, base_dir))


def purchase_label(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.purchase_label(shop_events(spark, base_dir))


def primary_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.primary_attributes(shop_events(spark, base_dir))


def conversion_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.conversion_by_segment(shop_events(spark, base_dir))
