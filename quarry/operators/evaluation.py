"""Evaluation of binary predictions: confusion counts, metrics, exact ROC AUC,
per-class report and comparable run rows.

Every metric is derived from a handful of counts taken in one aggregate, so a
table of any size is scanned once. ROC AUC is exact: scores are grouped,
cut into ordered buckets at quantile bounds, and the negatives ranked below
each score come from prefix sums over the (small) per-bucket totals plus a
window inside each bucket - never from a window over the whole table in one
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from quarry.functions.running import bucket_of, quantile_bounds

CLASS_NAMES = {0: "No Purchase", 1: "Purchase"}


def _ratio(num: Column, den: Column) -> Column:
    """num / den, 0 when the denominator is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def confusion_matrix(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: tn, fp, fn, tp (empty cells are 0)."""
    y, p = F.col(label), F.col(prediction)
    return scored.agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
    )


def metrics_from_counts(counts: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall and F1 of class 1 to tn/fp/fn/tp rows."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    return counts.withColumn("accuracy", _ratio(tp + tn, tn + fp + fn + tp)).withColumn(
        "precision", precision
    ).withColumn("recall", recall).withColumn(
        "f1", F.when(precision + recall == 0, F.lit(0.0)).otherwise(2 * precision * recall / (precision + recall))
    )


def binary_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: accuracy; precision, recall, F1 of class 1 (0 on zero denominators)."""
    return metrics_from_counts(confusion_matrix(scored, label, prediction)).select(
        "accuracy", "precision", "recall", "f1"
    )


def roc_auc(scored: DataFrame, label: str = "label", score: str = "score", buckets: int | None = None) -> DataFrame:
    """One row: exact area under the ROC curve (ties count half), positives,
    negatives; auc is null when a label is absent."""
    spark = scored.sparkSession
    parts = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    per_score = scored.filter(F.col(label).isNotNull() & F.col(score).isNotNull()).groupBy(
        F.col(score).cast("double").alias("s")
    ).agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    bounds = quantile_bounds(per_score, "s", max(parts, 1))
    ranged = per_score.withColumn("bucket", bucket_of(F.col("s"), bounds))
    totals = ranged.groupBy("bucket").agg(F.sum("neg").alias("bucket_neg"))
    prefix = totals.select(
        "bucket",
        F.coalesce(
            F.sum("bucket_neg").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("neg_before"),
    )
    inside = Window.partitionBy("bucket").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    ranked = ranged.join(F.broadcast(prefix), "bucket").withColumn(
        "neg_below", F.col("neg_before") + F.coalesce(F.sum("neg").over(inside), F.lit(0))
    )
    agg = ranked.agg(
        F.sum(F.col("pos") * (F.col("neg_below") * 2 + F.col("neg"))).alias("twice_area"),
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
    )
    pos, neg = F.coalesce(F.col("positives"), F.lit(0)), F.coalesce(F.col("negatives"), F.lit(0))
    auc = F.when((pos > 0) & (neg > 0), F.col("twice_area") / (F.lit(2.0) * pos * neg))
    return agg.select(auc.alias("auc"), pos.cast("bigint").alias("positives"), neg.cast("bigint").alias("negatives"))


def classification_report(counts: DataFrame, names: dict[int, str] | None = None) -> DataFrame:
    """Five rows from one tn/fp/fn/tp row: each class taken as positive, then
    accuracy, macro and support-weighted averages."""
    names = names or CLASS_NAMES
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp

    def cls(prec, rec):
        f1 = F.when(prec + rec == 0, F.lit(0.0)).otherwise(2 * prec * rec / (prec + rec))
        return prec, rec, f1

    p0, r0, f0 = cls(_ratio(tn, tn + fn), _ratio(tn, tn + fp))
    p1, r1, f1 = cls(_ratio(tp, tp + fp), _ratio(tp, tp + fn))
    s0, s1 = tn + fp, fn + tp
    acc = _ratio(tp + tn, n)

    def w(a, b):
        return _ratio(a * s0 + b * s1, n)

    rows = [
        (names[0], p0, r0, f0, s0),
        (names[1], p1, r1, f1, s1),
        ("accuracy", F.lit(None).cast("double"), F.lit(None).cast("double"), acc, n),
        ("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        ("weighted avg", w(p0, p1), w(r0, r1), w(f0, f1), n),
    ]
    structs = [
        F.struct(
            F.lit(i).alias("i"), F.lit(r).alias("row"), p.cast("double").alias("precision"),
            rc.cast("double").alias("recall"), f.cast("double").alias("f1"), s.cast("bigint").alias("support"),
        )
        for i, (r, p, rc, f, s) in enumerate(rows)
    ]
    return counts.select(F.explode(F.array(*structs)).alias("x")).select(
        "x.row", "x.precision", "x.recall", "x.f1", "x.support"
    )


def threshold_runs(
    scored: DataFrame,
    thresholds: list[float],
    label: str = "label",
    score: str = "score",
    auc: DataFrame | None = None,
) -> DataFrame:
    """One run row per threshold (prediction 1 when score >= t): rows and the
    four metrics, all thresholds counted in one aggregate, plus the AUC."""
    y, s = F.col(label), F.col(score)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, t in enumerate(thresholds):
        pred = s >= F.lit(t)
        aggs += [
            F.count_if((y == 0) & ~pred).alias(f"tn_{i}"),
            F.count_if((y == 0) & pred).alias(f"fp_{i}"),
            F.count_if((y == 1) & ~pred).alias(f"fn_{i}"),
            F.count_if((y == 1) & pred).alias(f"tp_{i}"),
        ]
    counts = scored.agg(*aggs)
    runs = counts.select(
        "rows",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("i"),
                        F.lit(float(t)).alias("threshold"),
                        F.col(f"tn_{i}").alias("tn"),
                        F.col(f"fp_{i}").alias("fp"),
                        F.col(f"fn_{i}").alias("fn"),
                        F.col(f"tp_{i}").alias("tp"),
                    )
                    for i, t in enumerate(thresholds)
                ]
            )
        ).alias("r"),
    ).select("rows", "r.*")
    runs = metrics_from_counts(runs)
    auc = auc if auc is not None else roc_auc(scored, label, score)
    return runs.select(
        "*", auc.select("auc").scalar().alias("auc")
    ).select(
        F.concat(F.lit("threshold_"), F.format_number(F.col("threshold"), 1)).alias("run_id"),
        "threshold",
        F.col("rows").cast("bigint"),
        "accuracy",
        "precision",
        "recall",
        "f1",
        "auc",
    )


def append_runs(runs: DataFrame, table_path: str) -> DataFrame:
    """Append run rows to the run table at ``table_path`` and return the table."""
    runs.write.mode("append").parquet(table_path)
    return runs.sparkSession.read.parquet(table_path)
