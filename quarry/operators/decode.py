"""Decoding of topic messages into typed event rows.

One output row per message, so nothing is lost: a value that is not exactly
one JSON object becomes a row with ``is_corrupt`` true and every event field
null. Fields are typed strictly (see ``quarry.functions.json_fields``), and the
whole decode is a single projection over the scan, so it pipelines inside
whole-stage code generation and unused fields are pruned away by Catalyst.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from quarry.functions.json_fields import is_json_object, iso_utc_timestamp, json_fields, json_value, parse_json

# The 16 shop event fields in message order, with their JSON kind and Spark type.
SHOP_EVENT_FIELDS: list[tuple[str, str, str]] = [
    ("timestamp", "text", "string"),
    ("event_id", "text", "string"),
    ("user_id", "text", "string"),
    ("event_type", "text", "string"),
    ("product_id", "text", "string"),
    ("product_category", "text", "string"),
    ("product_price", "number", "double"),
    ("quantity", "integer", "int"),
    ("device", "text", "string"),
    ("os", "text", "string"),
    ("browser", "text", "string"),
    ("referral_source", "text", "string"),
    ("page_duration_sec", "integer", "int"),
    ("is_member", "boolean", "boolean"),
    ("cart_total", "number", "double"),
    ("discount_pct", "integer", "int"),
]

# The 10 gold tick fields in message order.
TICK_FIELDS: list[tuple[str, str, str]] = [
    ("timestamp", "text", "string"),
    ("symbol", "text", "string"),
    ("price", "number", "double"),
    ("bid", "number", "double"),
    ("ask", "number", "double"),
    ("volume", "integer", "bigint"),
    ("change_pct", "number", "double"),
    ("market", "text", "string"),
    ("currency", "text", "string"),
    ("trade_type", "text", "string"),
]

SHOP_EVENT_COLUMNS = [name for name, _, _ in SHOP_EVENT_FIELDS]
TICK_COLUMNS = [name for name, _, _ in TICK_FIELDS]


def decode_json_text(
    df: DataFrame, text_col: str, fields: list[tuple[str, str, str]], observation: Observation | None = None
) -> DataFrame:
    """Add the typed ``fields``, ``event_time`` and ``is_corrupt`` decoded from
    the JSON text column ``text_col``; other columns pass through.

    The text is parsed exactly once. The result ends in an ``observe`` node that
    records message and corrupt counts; it also keeps later filters on decoded
    fields from being pushed below the parse (which would parse again).
    """
    keep = [c for c in df.columns if c != text_col]
    parsed = df.select(*keep, F.col(text_col), parse_json(F.col(text_col)).alias("__doc"))
    checked = parsed.select(*keep, "__doc", is_json_object(F.col(text_col), F.col("__doc")).alias("__ok"))
    found = json_fields(F.col("__doc"), {name: kind for name, kind, _ in fields})
    checked = checked.select(*keep, F.when(F.col("__ok"), found).alias("__fields"), "__ok")
    decoded = [json_value(F.col("__fields")[name], kind, spark_type).alias(name) for name, kind, spark_type in fields]
    out = checked.select(*keep, *decoded, (~F.col("__ok")).alias("is_corrupt"))
    out = out.withColumn("event_time", iso_utc_timestamp(F.col("timestamp")))
    names = [name for name, _, _ in fields]
    out = out.select(*keep, *names, "event_time", "is_corrupt")
    return out.observe(
        observation if observation is not None else f"decoded_{uuid.uuid4().hex[:8]}",
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("is_corrupt")).alias("corrupt"),
    )


def decode_events(
    topic_df: DataFrame,
    fields: list[tuple[str, str, str]],
    with_key: bool = True,
    observation: Observation | None = None,
) -> DataFrame:
    """Decode an envelope DataFrame (``key, value, partition, offset, timestamp``)."""
    base = [F.col("partition"), F.col("offset"), F.col("timestamp").alias("record_time")]
    if with_key:
        base.append(F.col("key").cast("string").alias("msg_key"))
    staged = topic_df.select(*base, F.col("value").cast("string").alias("__text"))
    return decode_json_text(staged, "__text", fields, observation)


def decode_shop_events(topic_df: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Shop topic messages -> ``partition, offset, record_time, msg_key``, the 16
    event fields, ``event_time`` and ``is_corrupt``. An ``Observation``, if
    given, receives the ``messages`` and ``corrupt`` counts of the run."""
    return decode_events(topic_df, SHOP_EVENT_FIELDS, with_key=True, observation=observation)


def decode_ticks(topic_df: DataFrame) -> DataFrame:
    """Gold tick messages -> ``partition, offset, record_time``, the 10 tick
    fields, ``event_time`` and ``is_corrupt``."""
    return decode_events(topic_df, TICK_FIELDS, with_key=False)


def _duckdb_field(name: str, kind: str, spark_type: str) -> str:
    path = f"'$.{name}'"
    jt = f"json_type(doc, {path})"
    if kind == "text":
        return f"CASE WHEN {jt} = 'VARCHAR' THEN json_extract_string(doc, {path}) END AS \"{name}\""
    if kind == "boolean":
        return f"CASE WHEN {jt} = 'BOOLEAN' THEN CAST(json_extract(doc, {path}) AS BOOLEAN) END AS \"{name}\""
    if kind == "integer":
        sql_type = {"int": "INTEGER", "bigint": "BIGINT"}[spark_type]
        return (
            f"CASE WHEN {jt} IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(doc, {path}) AS {sql_type}) END"
            f" AS \"{name}\""
        )
    return (
        f"CASE WHEN {jt} IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(doc, {path}) AS DOUBLE) END"
        f" AS \"{name}\""
    )


def _duckdb_decode_sql(table: str, fields: list[tuple[str, str, str]], with_key: bool, where: str = "") -> str:
    key = ", CASE WHEN key IS NULL THEN NULL ELSE decode(key) END AS msg_key" if with_key else ""
    key_out = ", msg_key" if with_key else ""
    cols = ",\n       ".join(_duckdb_field(n, k, t) for n, k, t in fields)
    return f"""
SELECT partition, "offset", record_time{key_out},
       {cols},
       CASE WHEN regexp_full_match(json_extract_string(doc, '$.timestamp'),
                                   '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?Z')
                 AND json_type(doc, '$.timestamp') = 'VARCHAR'
            THEN TRY_CAST(json_extract_string(doc, '$.timestamp') AS TIMESTAMPTZ) END AS event_time,
       doc IS NULL AS is_corrupt
FROM (
  SELECT partition, "offset", record_time{key_out},
         CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
                   AND left(trim(txt, E' \\t\\n\\r'), 1) = '{{' AND right(trim(txt, E' \\t\\n\\r'), 1) = '}}'
              THEN txt END AS doc
  FROM (SELECT partition, "offset", "timestamp" AS record_time{key}, decode(value) AS txt FROM {table} {where}) raw
) parsed
"""


# DuckDB statement of the shop decode over the ``shop_topic`` envelope table.
SHOP_EVENT_DECODE_SQL = _duckdb_decode_sql("shop_topic", SHOP_EVENT_FIELDS, with_key=True)

# DuckDB statement of the tick decode over the ``tick_topic`` envelope table.
TICK_DECODE_SQL = _duckdb_decode_sql("tick_topic", TICK_FIELDS, with_key=False)

# DuckDB statement of the JSON-line reader over the non-empty shop values.
READ_EVENT_FILES_SQL = (
    "SELECT " + ", ".join(f'"{n}"' for n in SHOP_EVENT_COLUMNS) + ", is_corrupt FROM ("
    + _duckdb_decode_sql("shop_topic", SHOP_EVENT_FIELDS, True, "WHERE value IS NOT NULL AND decode(value) <> ''")
    + ") d"
)
