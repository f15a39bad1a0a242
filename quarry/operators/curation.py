"""Event curation: which messages are clean, which are copies, which are broken."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.identity import same_row_key
from quarry.operators import quality
from quarry.operators.decode import SHOP_EVENT_COLUMNS, SHOP_EVENT_DECODE_SQL, SHOP_EVENT_FIELDS, decode_json_text


def curation_rules() -> list:
    """The shop event rules and one for events without a readable time."""
    return [*quality.shop_rules(), ("event_time", F.col("event_time").isNotNull())]


def judge_messages(topic: DataFrame) -> DataFrame:
    """Decoded messages with ``broken_rules``, the names of the rules they break
    in ascending order, the ``value`` of those that break any, and ``event_key``,
    which equal events share."""
    text = topic.select("partition", "offset", F.col("timestamp").alias("record_time"), F.col("key").cast("string").alias("msg_key"), "value", F.col("value").cast("string").alias("__text"))
    events = decode_json_text(text, "__text", SHOP_EVENT_FIELDS)
    broken = F.array_compact(F.array(*[F.when(quality.violation(test), F.lit(name)) for name, test in curation_rules()]))
    judged = events.withColumn("broken_rules", F.array_sort(broken))
    value = F.when(F.size("broken_rules") > 0, F.col("value"))
    return judged.withColumns({"value": value, "event_key": same_row_key(SHOP_EVENT_COLUMNS)})


def message_status(judged: DataFrame) -> DataFrame:
    """Add ``status`` to judged messages: ``rejected`` if they break a rule,
    ``duplicate`` if an earlier message that doesn't has the same event, else
    ``clean``. Earlier is by record time, partition and offset.

    Copies are few, so only their events are compared by time; all others are
    settled by a count. ``judged`` is read three times and should be stored."""
    place = F.struct("record_time", "partition", "offset")
    sound = judged.where("size(broken_rules) = 0")
    again = sound.groupBy("event_key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("event_key")
    first = sound.select("event_key", place.alias("place")).join(again, "event_key").groupBy("event_key").agg(F.min("place").alias("first"))
    status = F.when(F.size("broken_rules") > 0, "rejected").when(place > F.col("first"), "duplicate").otherwise("clean")
    return judged.join(first, "event_key", "left").withColumn("status", status).drop("first", "event_key")


# DuckDB statement of every message's status over the ``shop_topic`` envelope table.
MESSAGE_STATUS_SQL = f"""
WITH d AS ({SHOP_EVENT_DECODE_SQL}),
b AS (SELECT *, list_sort(list_filter([{", ".join(f"CASE WHEN NOT coalesce({test}, false) THEN '{name}' END" for name, test in [*quality._SHOP_RULES_SQL, ("event_time", "event_time IS NOT NULL")])}],
                                      lambda x: x IS NOT NULL)) AS broken_rules FROM d),
r AS (SELECT *, row_number() OVER (PARTITION BY len(broken_rules) = 0, {", ".join(f'"{c}"' for c in SHOP_EVENT_COLUMNS)}
                                   ORDER BY record_time, partition, "offset") AS n FROM b)
SELECT partition, "offset", CASE WHEN len(broken_rules) > 0 THEN 'rejected' WHEN n > 1 THEN 'duplicate' ELSE 'clean' END AS status,
       broken_rules
FROM r
"""
