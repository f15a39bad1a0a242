"""Message-topic sources: Kafka, or a file envelope with the same columns.

A topic is read whole, earliest to latest offset. Offline (and in tests) the
same envelope ``key, value, topic, partition, offset, timestamp, timestampType``
is stored as Parquet, so every downstream operator is identical for both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ENVELOPE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]

ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)


def read_topic(
    spark: SparkSession,
    source: str,
    topic: str | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Bounded read of a whole topic.

    ``fmt="kafka"``: ``source`` is the bootstrap server list and ``topic`` the
    topic name; reads from the earliest to the latest offset.
    ``fmt="parquet"``: ``source`` is a folder or file holding the envelope.
    """
    if fmt == "kafka":
        reader = (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", source)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
        )
        for key, value in (options or {}).items():
            reader = reader.option(key, value)
        return reader.load().select(*ENVELOPE_COLUMNS)
    df = spark.read.parquet(source)
    if topic is not None:
        df = df.filter(df.topic == topic)
    return df.select(*ENVELOPE_COLUMNS)


def stream_topic(
    spark: SparkSession,
    source: str,
    topic: str | None = None,
    fmt: str = "parquet",
    max_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Follow a topic as a stream from its earliest offset.

    For Kafka, ``maxOffsetsPerTrigger`` bounds each micro-batch. For the file
    envelope, ``source`` is a folder that receives envelope Parquet files in
    offset order; ``maxFilesPerTrigger`` bounds each micro-batch.
    """
    if fmt == "kafka":
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", source)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
        )
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        for key, value in (options or {}).items():
            reader = reader.option(key, value)
        return reader.load().select(*ENVELOPE_COLUMNS)
    reader = spark.readStream.schema(ENVELOPE_SCHEMA).format("parquet")
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    df = reader.load(source)
    if topic is not None:
        df = df.filter(df.topic == topic)
    return df.select(*ENVELOPE_COLUMNS)
