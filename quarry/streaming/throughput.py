"""Message throughput per five-second interval of broker time.

The stream itself keeps no state: each micro-batch is reduced to per-interval
partial counts and its latest message, written idempotently under its batch
id (a replayed batch overwrites its own folder). The report merges the
partials, so messages that arrive out of broker-time order, in any batch,
still land in their interval, and nothing is ever dropped by a watermark.
Running totals use ``running_sum`` (no single-task window).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.running import running_sum

INTERVAL = "5 seconds"


def partial_throughput(decoded: DataFrame, latest_col: str) -> DataFrame:
    """Per interval of ``record_time``: message count, the greatest
    (record_time, partition, offset) with its ``latest_col``, earliest time."""
    order = F.struct("record_time", "partition", "offset")
    return decoded.groupBy(F.window("record_time", INTERVAL).alias("w")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.max_by(F.struct(order.alias("o"), F.col(latest_col).alias("v")), order).alias("latest"),
        F.min("record_time").alias("first_time"),
    ).select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "messages",
        "latest",
        "first_time",
    )


def start_throughput(
    decoded_stream: DataFrame, latest_col: str, partials_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Write per-batch partials of ``decoded_stream`` under ``partials_dir``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        partial_throughput(batch, latest_col).write.mode("overwrite").parquet(f"{partials_dir}/batch_id={batch_id}")

    writer = decoded_stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def throughput_report(partials: DataFrame, latest_name: str) -> DataFrame:
    """Merge partials: ``window_start, window_end, messages, cumulative,
    rate_per_sec, <latest_name>``."""
    merged = partials.groupBy("window_start", "window_end").agg(
        F.sum("messages").alias("messages"),
        F.max_by(F.col("latest.v"), F.col("latest.o")).alias(latest_name),
    )
    first = partials.agg(F.min("first_time").alias("__first")).scalar()
    with_total = running_sum(merged, "window_start", "messages", "cumulative")
    elapsed = (F.unix_micros("window_end") - F.unix_micros(first)) / F.lit(1e6)
    return with_total.select(
        "window_start",
        "window_end",
        F.col("messages").cast("bigint"),
        F.col("cumulative").cast("bigint"),
        F.try_divide(F.col("cumulative").cast("double"), elapsed).alias("rate_per_sec"),
        latest_name,
    )


def batch_throughput(decoded: DataFrame, latest_col: str, latest_name: str) -> DataFrame:
    """The same report computed in one batch pass (the stream's final result)."""
    return throughput_report(partial_throughput(decoded, latest_col), latest_name)


def _throughput_sql(decoded_sql: str, latest_col: str, latest_name: str) -> str:
    return f"""
WITH d AS ({decoded_sql}),
w AS (SELECT *, to_timestamp(((epoch_us(record_time) // 5000000) * 5)::DOUBLE) AS window_start FROM d),
l AS (SELECT window_start, {latest_col} AS latest FROM (
        SELECT window_start, {latest_col},
               row_number() OVER (PARTITION BY window_start ORDER BY record_time DESC, partition DESC, "offset" DESC) AS rn
        FROM w) x WHERE rn = 1),
c AS (SELECT window_start, count(*) AS messages FROM w GROUP BY window_start),
first AS (SELECT min(record_time) AS t0 FROM d)
SELECT c.window_start, c.window_start + INTERVAL 5 SECOND AS window_end, CAST(c.messages AS BIGINT) AS messages,
       CAST(sum(c.messages) OVER (ORDER BY c.window_start) AS BIGINT) AS cumulative,
       sum(c.messages) OVER (ORDER BY c.window_start)
         / ((epoch_us(c.window_start + INTERVAL 5 SECOND) - epoch_us(first.t0)) / 1e6) AS rate_per_sec,
       l.latest AS {latest_name}
FROM c JOIN l USING (window_start) CROSS JOIN first
"""


def _sql():
    from quarry.operators.decode import SHOP_EVENT_DECODE_SQL, TICK_DECODE_SQL

    return (
        _throughput_sql(SHOP_EVENT_DECODE_SQL, "event_id", "latest_event_id"),
        _throughput_sql(TICK_DECODE_SQL, "price", "latest_price"),
    )


STREAM_THROUGHPUT_SQL, TICK_STREAM_THROUGHPUT_SQL = _sql()
