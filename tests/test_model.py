"""Purchase model steps on small made-up feature rows with a planted signal."""

from __future__ import annotations

import random

from quarry.operators import evaluation, model
from quarry.operators.features import FEATURE_COLUMNS


def feature_rows(n, seed=0):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        carts = rnd.randint(0, 10)
        label = int(carts + rnd.random() * 3 > 6)
        row = {c: 0 for c in FEATURE_COLUMNS}
        row.update(
            user_id=f"user_{i:04d}", total_events=20 + rnd.randint(0, 10), add_to_cart_count=carts,
            avg_product_price=float(rnd.randint(5, 100)), add_to_cart_ratio=carts / 20.0, did_purchase=label,
            primary_device=rnd.choice(["mobile", "desktop", "tablet"]), primary_browser=rnd.choice(["Chrome", "Safari"]),
            primary_referral=rnd.choice(["direct", "email_campaign"]), primary_os=rnd.choice(["Android", "Windows", "iOS", "macOS"]),
        )
        rows.append(row)
    return rows


def frame(spark, rows):
    schema = (
        "user_id string, total_events bigint, page_view_count bigint, search_count bigint, product_click_count bigint, "
        "add_to_cart_count bigint, remove_from_cart_count bigint, purchase_count bigint, apply_coupon_count bigint, "
        "write_review_count bigint, unique_products bigint, unique_categories bigint, avg_product_price double, "
        "max_product_price double, avg_page_duration_sec double, total_page_duration_sec bigint, avg_quantity double, "
        "max_cart_total double, avg_cart_total double, has_discount int, max_discount_pct int, is_member int, "
        "add_to_cart_ratio double, search_to_cart_ratio double, did_purchase int, primary_device string, "
        "primary_browser string, primary_referral string, primary_os string"
    )
    cols = ["user_id"] + FEATURE_COLUMNS
    typed = []
    for r in rows:
        typed.append(tuple(float(r[c]) if c in ("avg_product_price", "max_product_price", "avg_page_duration_sec",
                                                "avg_quantity", "max_cart_total", "avg_cart_total",
                                                "add_to_cart_ratio", "search_to_cart_ratio") else r[c] for c in cols))
    return spark.createDataFrame(typed, schema)


def test_vocabulary_drops_first_value_in_code_point_order(spark):
    df = frame(spark, feature_rows(60))
    vocab = model.one_hot_vocabulary(df).collect()
    os_values = [r.feature for r in vocab if r.source_column == "primary_os"]
    assert os_values == ["primary_os_Windows", "primary_os_iOS", "primary_os_macOS"]
    assert [r.position for r in vocab] == list(range(23, 23 + len(vocab)))


def test_design_matrix_zero_fills_unseen_and_missing(spark):
    df = frame(spark, feature_rows(30))
    layout = model.learn_layout(df)
    odd = spark.createDataFrame([("u", "smart_tv", None, 1)], "user_id string, primary_device string, total_events long, did_purchase int")
    row = model.design_matrix(odd, layout).collect()[0]
    assert len(row.features) == len(layout.names) and all(v == 0.0 for v in row.features)


def test_model_beats_chance_and_reloads_identically(spark, tmp_path):
    df = frame(spark, feature_rows(400))
    split = model.stratified_split(df)
    labeled = df.join(split.select("user_id", "split"), "user_id")
    train = labeled.filter("split = 'train'")
    test = labeled.filter("split = 'test'")
    layout = model.learn_layout(train)
    fitted = model.train_classifier(model.design_matrix(train, layout), params={"maxIter": 15})
    scored = model.score(fitted, model.design_matrix(test, layout), ["user_id", "did_purchase"], round_to=None)
    auc = evaluation.roc_auc(scored.withColumnRenamed("did_purchase", "label"), score="probability").collect()[0].auc
    assert auc >= 0.8
    curve = model.loss_curve(fitted, model.design_matrix(test, layout)).collect()
    assert len(curve) == 15 and all(0 < r.logloss < 10 for r in curve)
    model.save_model(fitted, layout, str(tmp_path / "m"), 3)
    loaded, layout2 = model.load_model(spark, str(tmp_path / "m"), 3)
    assert layout2 == layout
    again = model.score(loaded, model.design_matrix(test, layout2), ["user_id", "did_purchase"], round_to=None)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, scored.collect()))
    imp = model.feature_importance(fitted, layout).collect()
    assert len(imp) == 15 and 0 < sum(r.importance for r in imp) <= 1 + 1e-9 and imp[0].rank == 1


def test_registry_resolution_numeric_and_pinned(spark):
    reg = spark.createDataFrame(
        [("m", "9", "r9", "READY", "s9"), ("m", "10", "r10", "READY", "s10"), ("m", "11", "r11", "FAILED_REGISTRATION", "s11"),
         ("n", "1", "x", "DELETED", "y")],
        "name string, version string, run_id string, status string, source string",
    )
    got = {r.name: r.version for r in model.resolve_model_version(reg).collect()}
    assert got == {"m": 10}
    assert model.resolve_model_version(reg, {"m": 9}).collect()[0].run_id == "r9"
    assert [r.name for r in model.unresolved_names(reg, model.resolve_model_version(reg)).collect()] == ["n"]
    assert model.next_version(reg, "m") == 12


def test_training_partitions_follow_the_rows(spark, monkeypatch):
    df = frame(spark, feature_rows(60))
    matrix, seen = model.design_matrix(df, model.learn_layout(df)), []
    monkeypatch.setattr(model.GBTClassifier, "fit", lambda self, data: seen.append(data.rdd.getNumPartitions()))
    model.train_classifier(matrix)
    monkeypatch.setattr(model, "TRAIN_PARTITION_ROWS", 25)
    model.train_classifier(matrix)
    assert seen == [1, 3]


def test_training_reads_a_written_matrix(spark, monkeypatch, capsys):
    df = frame(spark, feature_rows(60))
    matrix = model.design_matrix(df, model.learn_layout(df))
    monkeypatch.setattr(model.GBTClassifier, "fit", lambda self, data: data.explain())
    model.train_classifier(matrix)
    plan = capsys.readouterr().out
    assert "Physical Plan" in plan and "Exchange" not in plan and "Sort" not in plan
