"""Telling whether two rows are the same in many columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def same_row_key(columns: list[str]) -> Column:
    """A 128-bit key that rows share if all ``columns`` are equal, nulls matching
    nulls, so that copies are found without shuffling whole rows."""
    # A hash passes over nulls, so which columns are null goes into it as well.
    nulls = reduce(lambda a, b: a + b, [F.when(F.col(c).isNull(), F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(columns)])
    return F.struct(F.xxhash64(nulls, *columns).alias("a"), F.xxhash64(F.lit("b"), nulls, *columns).alias("b"))
