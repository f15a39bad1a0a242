"""Small tables kept current from a topic stream and replaced as a whole.

After each micro-batch a new version of the table is made from the one before
and what the batch changes. A batch that runs again after a stop starts from the
same version and replaces its own, so nothing is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators import bars, quality
from quarry.operators.decode import TICK_FIELDS
from quarry.sources.versions import read_version, write_version

SHARE_SCHEMA = "field string, value string, count bigint, pct double, rank int"
_TICK_SCHEMA = ", ".join(f"{name} {kind}" for name, _, kind in TICK_FIELDS) + ", event_time timestamp, batch_id bigint, hour bigint"


def _start(stream: DataFrame, update: Callable[[DataFrame, int], None], checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_gold_bars(ticks: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Keep hourly bars current at ``<table_dir>/bars`` from decoded ticks.

    All sound ticks are kept by hour. A batch reads those of the hours it
    touches, so a late tick revises its hour and a copy is recognised, however
    late they come."""

    def update(batch: DataFrame, batch_id: int) -> None:
        spark, own = batch.sparkSession, f"{table_dir}/ticks/batch_id={batch_id}"
        hour = F.floor(F.unix_seconds("event_time") / 3600).alias("hour")
        bars.sound_ticks(batch).select("*", hour).write.mode("overwrite").partitionBy("hour").parquet(own)
        stored = spark.read.schema(_TICK_SCHEMA).parquet(f"{table_dir}/ticks")
        touched = stored.where(F.col("batch_id") == batch_id).select("hour").distinct()
        ticks = stored.where(F.col("batch_id") <= batch_id).join(touched, "hour", "left_semi")
        changed = bars.hourly_bars(ticks.drop("batch_id", "hour").distinct())
        before = read_version(spark, f"{table_dir}/bars", bars.BAR_SCHEMA, below=batch_id)
        start = touched.select(F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"))
        write_version(before.join(start, "hour_start", "left_anti").unionByName(changed), f"{table_dir}/bars", batch_id)

    return _start(ticks, update, checkpoint_dir, available_now)


def start_value_shares(events: DataFrame, fields: list[str], table_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Keep count, share and rank of every value of ``fields`` current at
    ``table_dir``, from all messages read so far."""

    def update(batch: DataFrame, batch_id: int) -> None:
        each = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")) for f in fields])).alias("x")
        new = batch.select(each).select("x.*").groupBy("field", "value").agg(F.count(F.lit(1)).alias("count"))
        before = read_version(batch.sparkSession, table_dir, SHARE_SCHEMA, below=batch_id).select("field", "value", "count")
        counts = before.unionByName(new).groupBy("field", "value").agg(F.sum("count").alias("count"))
        write_version(quality.value_shares_from_counts(counts), table_dir, batch_id)

    return _start(events, update, checkpoint_dir, available_now)
