"""Runs of events without a long pause, for any number of events per key.

Time is cut into buckets as long as the shortest pause that ends a run. Two
events of one bucket are closer than that, so a bucket is never split, and a run
is a row of whole buckets. Only buckets, with their first and last event, are
put in order; the events of a very busy key are first combined where they are
read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def gap_bucket(time: Column, pause: int) -> Column:
    """The bucket of a timestamp, for runs that a ``pause`` (microseconds) ends."""
    return F.floor(F.unix_micros(time) / F.lit(pause)).cast("bigint")


def add_runs(buckets: DataFrame, keys: list[str], pause: int, first: str = "first", last: str = "last") -> DataFrame:
    """Add ``run``, the first time of its run, to rows that hold the ``first``
    and ``last`` event time of a key's buckets."""
    order = Window.partitionBy(*keys).orderBy(first)
    before = F.unix_micros(F.lag(last).over(order))
    opens = before.isNull() | (F.unix_micros(first) - before >= pause)
    opened = buckets.withColumn("run", F.when(opens, F.col(first)))
    return opened.withColumn("run", F.max("run").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
