"""Hourly gold price bars from single ticks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.rounding import exact_decimal
from quarry.operators import quality
from quarry.operators.decode import TICK_COLUMNS, TICK_DECODE_SQL

BAR_SCHEMA = "hour_start timestamp, open double, high double, low double, close double, volume bigint, ticks bigint, vwap double"


def sound_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks with an event time that break no rule, copies (equal in all tick
    fields) once."""
    rules = [~quality.violation(test) for _, test in quality.tick_rules()]
    return ticks.where(reduce(lambda a, b: a & b, rules, F.col("event_time").isNotNull())).select(*TICK_COLUMNS, "event_time").distinct()


def hourly_bars(ticks: DataFrame) -> DataFrame:
    """Open, high, low, close, volume and volume-weighted price per UTC hour of
    ``sound_ticks``. Of ticks at the same time, the lowest price opens and the
    highest closes."""
    order = F.struct("event_time", "price")
    bars = ticks.groupBy(F.date_trunc("hour", "event_time").alias("hour_start")).agg(
        F.min(order)["price"].alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max(order)["price"].alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("ticks"),
        F.sum(exact_decimal(F.col("price")) * F.col("volume")).cast("double").alias("turnover"),
    )
    return bars.withColumn("vwap", F.col("turnover") / F.col("volume")).drop("turnover")


# DuckDB statement of the bars over the ``tick_topic`` envelope table.
HOURLY_BARS_SQL = f"""
WITH t AS (SELECT DISTINCT {", ".join(f'"{c}"' for c in TICK_COLUMNS)}, event_time FROM ({TICK_DECODE_SQL}) d
           WHERE event_time IS NOT NULL AND {" AND ".join(f"({test})" for _, test in quality._TICK_RULES_SQL)}),
o AS (SELECT *, date_trunc('hour', event_time) AS hour_start FROM t)
SELECT hour_start, first(price ORDER BY event_time, price) AS open, max(price) AS high, min(price) AS low,
       first(price ORDER BY event_time DESC, price DESC) AS close, CAST(sum(volume) AS BIGINT) AS volume, count(*) AS ticks,
       sum(price * volume) / sum(volume) AS vwap
FROM o GROUP BY hour_start
"""
