"""Publishing decoded events as keyed JSON messages.

``to_json`` writes each row's fields (null fields left out) and the key is
the UTF-8 bytes of the key field, so decoding the messages with the strict
decoder returns the same field values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.decode import SHOP_EVENT_COLUMNS, TICK_COLUMNS


def encode_events(decoded: DataFrame, columns: list[str], key_col: str, topic: str) -> DataFrame:
    """``key, value, topic`` messages for the non-corrupt decoded rows."""
    rows = decoded.filter(~F.col("is_corrupt"))
    return rows.select(
        F.col(key_col).cast("binary").alias("key"),
        F.to_json(F.struct(*columns)).cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
    )


def encode_shop_events(decoded: DataFrame) -> DataFrame:
    return encode_events(decoded, SHOP_EVENT_COLUMNS, "user_id", "shop-sessions")


def encode_ticks(decoded: DataFrame) -> DataFrame:
    return encode_events(decoded, TICK_COLUMNS, "symbol", "gold-ticks")


def publish(messages: DataFrame, target: str, fmt: str = "parquet", options: dict[str, str] | None = None) -> None:
    """Write messages to a Kafka topic (``target`` = bootstrap servers, topic
    from the ``topic`` column) or append them to a folder."""
    if fmt == "kafka":
        writer = messages.write.format("kafka").option("kafka.bootstrap.servers", target)
        for key, value in (options or {}).items():
            writer = writer.option(key, value)
        writer.save()
    else:
        messages.write.mode("append").parquet(target)
