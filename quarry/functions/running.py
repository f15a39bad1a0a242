"""Running totals over an ordered column without a single-task window.

Rows are cut into ordered buckets at quantile bounds of the order column (a
short list of numbers computed once, so every branch of the plan buckets a
row the same way); each bucket's total is one small row, prefix sums over
those give each bucket's starting offset, and a window partitioned by bucket
adds the rest. Work is spread over all buckets however many rows there are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window


def quantile_bounds(df: DataFrame, col: str, buckets: int, rel_error: float = 0.001) -> list[float]:
    """``buckets - 1`` increasing cut points of a numeric column (deduplicated)."""
    if buckets <= 1:
        return []
    probs = [i / buckets for i in range(1, buckets)]
    cuts = df.approxQuantile(col, probs, rel_error)
    return sorted(set(cuts))


def bucket_of(value: Column, bounds: list[float]) -> Column:
    """Index of the bucket holding ``value``: the number of bounds below it.
    Equal values always share a bucket, and buckets follow value order.

    The bounds are looked up in two steps, first among every n-th and then
    among those between two of these, so a row is compared with few of them."""
    if not bounds:
        return F.lit(0)
    size = math.isqrt(len(bounds)) + 1
    parts = [bounds[i : i + size] for i in range(0, len(bounds), size)]
    below = lambda values: F.size(F.filter(values, lambda b: b < value))
    part = F.greatest(below(F.array(*[F.lit(p[0]) for p in parts])), F.lit(1))
    return (part - 1) * size + below(F.element_at(F.array(*[F.array(*map(F.lit, p)) for p in parts]), part))


def running_sum(df: DataFrame, order_col: str, value_col: str, out_col: str, parts: int | None = None) -> DataFrame:
    """Add ``out_col`` = sum of ``value_col`` over rows whose ``order_col`` is
    less than or equal to the row's (``order_col`` unique per row, numeric or
    timestamp)."""
    spark = df.sparkSession
    n = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = "__order_key"
    keyed = df.withColumn(key, F.col(order_col).cast("double") if dict(df.dtypes)[order_col] != "timestamp"
                          else F.unix_micros(F.col(order_col)).cast("double"))
    bounds = quantile_bounds(keyed, key, n)
    bucketed = keyed.withColumn("__bucket", bucket_of(F.col(key), bounds))
    totals = bucketed.groupBy("__bucket").agg(F.sum(value_col).alias("__total"))
    before = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__bucket", F.coalesce(F.sum("__total").over(before), F.lit(0)).alias("__offset"))
    inside = Window.partitionBy("__bucket").orderBy(key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = bucketed.join(F.broadcast(offsets), "__bucket").withColumn(
        out_col, F.col("__offset") + F.sum(value_col).over(inside)
    )
    return out.drop("__bucket", "__offset", key)
