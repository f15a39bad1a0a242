"""Keep the per-user feature table current from the shop topic stream.

A streaming aggregate (update mode) holds each user's running state in the
checkpointed state store; after every micro-batch the users whose rows
changed are written under that batch's id (a replay overwrites its own
folder), and the table is the latest row per user. Exact distinct counts use
the size of the per-user set of values (streams reject ``count(distinct)``);
each set is bounded by the catalog, not by the number of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql.streaming import StreamingQuery

from quarry.operators import features


def start_feature_upserts(
    decoded_stream: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Upsert changed user rows after each micro-batch."""
    table = features.user_features(decoded_stream, distinct="set")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")

    writer = (
        table.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_features(upserts: DataFrame) -> DataFrame:
    """The feature table: each user's row from the latest batch that changed it."""
    w = Window.partitionBy("user_id").orderBy(F.col("batch_id").desc())
    latest = upserts.withColumn("__n", F.row_number().over(w)).filter(F.col("__n") == 1)
    return latest.select("user_id", *features.FEATURE_COLUMNS)
