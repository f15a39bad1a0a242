"""How far the inputs of scoring requests have drifted from the data behind a model.

Equal values are counted first, so that a value held by most rows is one row.
The counts are then dealt over tasks by input and value, in order. A running
share is what a task counts itself plus the total of the tasks before it, so no
input has to be sorted in one place, however many different values it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_VALUE = ["number", "text"]


def count_values(rows: DataFrame, numeric: list[str], texts: list[str], model: Column | None = None, valid: Column | None = None) -> DataFrame:
    """``(model_name, input, number, text, n)``: how many rows of each model have
    each value of each input, missing values included. A row that isn't
    ``valid`` counts once, under no input. Without a ``model``, the rows are the
    data that requests are compared with."""
    value = lambda name, number, text: F.struct(name.alias("input"), number.cast("double").alias("number"), text.cast("string").alias("text"))
    none = F.lit(None)
    each = F.array(*[value(F.lit(c), F.col(c), none) for c in numeric], *[value(F.lit(c), none, F.col(c)) for c in texts])
    if valid is not None:
        each = F.when(valid, each).otherwise(F.array(value(none.cast("string"), none, none)))
    name = none.cast("string") if model is None else model
    found = rows.select(name.alias("model_name"), F.inline(each))
    return found.groupBy("model_name", "input", *_VALUE).agg(F.count(F.lit(1)).alias("n"))


def deal_in_order(counts: DataFrame) -> DataFrame:
    """Add ``part``, the place of a row's task in the order of inputs and values.
    Write the result before using it: another run may deal the rows otherwise."""
    parts = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return counts.repartitionByRange(parts, "input", *_VALUE).withColumn("part", F.spark_partition_id())


def input_drift(counts: DataFrame, inputs: list[str]) -> DataFrame:
    """One row per model and input, from the written counts of ``deal_in_order``.

    ``requests`` are the valid ones, ``missing`` those without a value, and
    ``unseen`` those with a value outside the range of the compared data or, for
    text, in none of its rows. ``distance`` is the largest difference between
    the shares of values up to any number; for text, half the sum of all
    differences between shares. It is null if either side has no value.
    """
    values = counts.where("number is not null or text is not null")
    base = F.when(F.col("model_name").isNull(), F.col("n")).otherwise(F.lit(0))
    upto = Window.partitionBy("input", "part").orderBy(*_VALUE)
    own = Window.partitionBy("input", "part", "model_name").orderBy(*_VALUE)
    local = values.select(
        "*",
        F.sum(base).over(upto.rangeBetween(Window.unboundedPreceding, Window.currentRow)).alias("base_upto"),
        F.sum(base).over(upto.rangeBetween(Window.currentRow, Window.currentRow)).alias("base_here"),
        F.sum("n").over(own.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("own_upto"),
    ).where("model_name is not null")

    # Totals of whole parts: a few rows for each task, model and input.
    totals = values.groupBy("input", "part", "model_name").agg(F.sum("n").alias("n"))
    before = lambda keys: Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = lambda keys, name: [
        F.coalesce(F.sum("n").over(before(keys)), F.lit(0)).alias(f"{name}_before"),
        F.sum("n").over(Window.partitionBy(*keys)).alias(f"{name}_all"),
    ]
    bases = totals.groupBy("input", "part").agg(F.sum(base).alias("n")).select("input", "part", *sums(["input"], "base"))
    owns = totals.where("model_name is not null").select("input", "part", "model_name", *sums(["input", "model_name"], "own"))
    placed = local.join(owns.join(bases, ["input", "part"]), ["input", "part", "model_name"])

    b, o = F.col("base_before") + F.col("base_upto"), F.col("own_before") + F.col("own_upto")
    share = lambda x, all_: F.try_divide(x, F.col(all_))
    gap = lambda x, y: F.abs(share(x, "base_all") - share(y, "own_all"))
    is_text = F.col("text").isNotNull()
    outside = F.when(is_text, F.col("base_here") == 0).otherwise((b == 0) | (b - F.col("base_here") == F.col("base_all")))
    elsewhere = F.max("base_all") - F.sum("base_here")
    compared = placed.groupBy("model_name", "input").agg(
        F.sum(F.when(outside, F.col("n")).otherwise(0)).alias("unseen"),
        # Between two values of a model only the other share grows: it differs
        # most at a value or just below it.
        F.when(F.max(is_text), (F.sum(gap(F.col("base_here"), F.col("n"))) + F.try_divide(elsewhere, F.max("base_all"))) / 2)
        .otherwise(F.max(F.greatest(gap(b, o), gap(b - F.col("base_here"), o - F.col("n")))))
        .alias("distance"),
    )

    asked = counts.where("model_name is not null")
    sizes = asked.groupBy("model_name", "input").agg(
        F.sum("n").alias("requests"), F.sum(F.when(F.coalesce(*[F.col(c).cast("string") for c in _VALUE]).isNull(), F.col("n")).otherwise(0)).alias("missing")
    )
    every = asked.select("model_name").distinct().select("model_name", F.explode(F.array(*map(F.lit, inputs))).alias("input"))
    found = every.join(sizes, ["model_name", "input"], "left").join(compared, ["model_name", "input"], "left")
    return found.select("model_name", "input", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("requests", "missing", "unseen")], "distance")


def invalid_bodies(counts: DataFrame) -> DataFrame:
    """``(model_name, invalid)``: requests whose body can't be read, per model."""
    invalid = F.sum(F.when(F.col("input").isNull(), F.col("n")).otherwise(0))
    return counts.where("model_name is not null").groupBy("model_name").agg(invalid.alias("invalid"))
