"""Evaluation metrics: known report values and exact AUC."""

from __future__ import annotations

import random

from quarry.operators import evaluation


def counts_frame(spark, tn, fp, fn, tp):
    return spark.createDataFrame([(tn, fp, fn, tp)], "tn long, fp long, fn long, tp long")


def test_known_report_case(spark):
    counts = counts_frame(spark, 0, 17, 0, 183)
    m = evaluation.metrics_from_counts(counts).collect()[0]
    assert round(m.accuracy, 4) == 0.915 and round(m.precision, 4) == 0.915
    assert m.recall == 1.0 and round(m.f1, 4) == 0.9556
    rows = {r.row: r for r in evaluation.classification_report(counts).collect()}
    assert rows["No Purchase"].precision == 0 and rows["No Purchase"].f1 == 0 and rows["No Purchase"].support == 17
    assert [round(v, 2) for v in (rows["macro avg"].precision, rows["macro avg"].recall, rows["macro avg"].f1)] == [
        0.46, 0.5, 0.48]
    w = rows["weighted avg"]
    assert [round(v, 2) for v in (w.precision, w.recall, w.f1)] == [0.84, 0.92, 0.87]
    assert rows["accuracy"].precision is None and rows["accuracy"].support == 200


def test_confusion_matrix_counts_each_cell(spark):
    df = spark.createDataFrame([(0, 0), (0, 1), (1, 0), (1, 1), (1, 1)], "label int, prediction int")
    r = evaluation.confusion_matrix(df).collect()[0]
    assert (r.tn, r.fp, r.fn, r.tp) == (1, 1, 1, 2)


def brute_auc(rows):
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_auc_exact_with_ties_over_many_buckets(spark):
    rnd = random.Random(5)
    rows = [(rnd.randint(0, 1), rnd.choice([0.1, 0.2, 0.5, rnd.random()])) for _ in range(600)]
    df = spark.createDataFrame(rows, "label int, score double")
    got = evaluation.roc_auc(df, buckets=7).collect()[0]
    assert abs(got.auc - brute_auc(rows)) < 1e-12
    assert got.positives == sum(y for y, _ in rows)


def test_auc_null_with_one_label(spark):
    df = spark.createDataFrame([(1, 0.3), (1, 0.9)], "label int, score double")
    assert evaluation.roc_auc(df).collect()[0].auc is None


def test_threshold_runs_append(spark, tmp_path):
    df = spark.createDataFrame([(1, 0.9), (0, 0.2), (1, 0.4), (0, 0.6)], "label int, score double")
    runs = evaluation.threshold_runs(df, [0.3, 0.5])
    table = str(tmp_path / "runs")
    evaluation.append_runs(runs, table)
    again = evaluation.append_runs(runs, table)
    ids = sorted(r.run_id for r in again.collect())
    assert ids == ["threshold_0.3", "threshold_0.3", "threshold_0.5", "threshold_0.5"]
