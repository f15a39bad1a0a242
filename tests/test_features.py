"""Per-user feature aggregates on small hand-made events."""

from __future__ import annotations

import datetime as dt

from quarry.operators import features

COLS = [
    "user_id", "event_type", "product_id", "product_category", "product_price", "quantity", "device", "os",
    "browser", "referral_source", "page_duration_sec", "is_member", "cart_total", "discount_pct", "event_time",
]
SCHEMA = (
    "user_id string, event_type string, product_id string, product_category string, product_price double, "
    "quantity int, device string, os string, browser string, referral_source string, page_duration_sec int, "
    "is_member boolean, cart_total double, discount_pct int, event_time timestamp"
)


def ev(user, etype="page_view", price=10.0, qty=1, device="mobile", member=True, cart=0.0, disc=0,
       product="prod_1", category="Books", os="iOS", browser="Chrome", referral="direct", dur=10,
       when=dt.datetime(2026, 6, 3)):
    return (user, etype, product, category, price, qty, device, os, browser, referral, dur, member, cart, disc, when)


def table(spark, rows):
    return {r["user_id"]: r for r in features.user_features(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_means_round_half_up_on_exact_decimals(spark):
    out = table(spark, [ev("u1", price=1.00, cart=1.005), ev("u1", price=1.01, cart=1.005)])
    assert out["u1"].avg_product_price == 1.01
    assert out["u1"].max_cart_total == 1.01
    assert out["u1"].avg_cart_total == 1.01


def test_counts_ratios_and_label(spark):
    rows = [ev("u1", "add_to_cart") for _ in range(10)]
    rows += [ev("u1", "search") for _ in range(7)]
    rows += [ev("u1", "page_view") for _ in range(30)]
    rows += [ev("u1", "PageView")]
    out = table(spark, rows)["u1"]
    assert out.total_events == 48 and out.page_view_count == 30
    assert out.add_to_cart_ratio == 0.2083 and out.search_to_cart_ratio == 1.4286
    assert out.did_purchase == 0


def test_no_search_gives_zero_ratio_and_unknown_types_only_in_total(spark):
    out = table(spark, [ev("u2", "purchase"), ev("u2", None), ev("u2", "search ")])["u2"]
    assert out.total_events == 3 and out.purchase_count == 1 and out.search_count == 0
    assert out.search_to_cart_ratio == 0.0 and out.did_purchase == 1


def test_member_flag_half_counts_and_all_null_is_null(spark):
    out = table(spark, [ev("a", member=True), ev("a", member=False), ev("b", member=None), ev("b", member=None),
                        ev("c", member=True), ev("c", member=None), ev("c", member=None)])
    assert out["a"].is_member == 1
    assert out["b"].is_member is None
    assert out["c"].is_member == 0


def test_modes_break_ties_to_lowest_value_and_ignore_nulls(spark):
    out = table(spark, [ev("u", device="tablet"), ev("u", device="mobile"), ev("u", device=None),
                        ev("u", device=None), ev("v", device=None), ev("w", device=""), ev("w", device="Mobile")])
    assert out["u"].primary_device == "mobile"
    assert out["v"].primary_device is None
    assert out["w"].primary_device == ""


def test_distinct_counts_are_exact_text(spark):
    out = table(spark, [ev("u", category="Books"), ev("u", category="Books "), ev("u", category="books"),
                        ev("u", category=None, product=None)])
    assert out["u"].unique_categories == 3 and out["u"].unique_products == 1


def test_discount_and_null_measures(spark):
    out = table(spark, [ev("u", disc=None, price=None, dur=None), ev("u", disc=0, price=None, dur=None)])["u"]
    assert out.has_discount == 0 and out.max_discount_pct == 0
    assert out.avg_product_price is None and out.total_page_duration_sec is None


def test_rows_without_user_form_no_row(spark):
    assert set(table(spark, [ev(None), ev("x")])) == {"x"}


def test_week_features_key_on_monday(spark):
    rows = [ev("u", when=dt.datetime(2026, 6, 7, 23, 59)), ev("u", when=dt.datetime(2026, 6, 8, 0, 1)), ev("u", when=None)]
    out = features.user_week_features(spark.createDataFrame(rows, SCHEMA)).collect()
    weeks = sorted((r.week_start, r.total_events) for r in out)
    assert weeks == [(dt.date(2026, 6, 1), 1), (dt.date(2026, 6, 8), 1)]


def test_streaming_form_of_distinct_counts_agrees(spark):
    rows = [ev("u", product=f"p{i % 3}", category=f"c{i % 2}") for i in range(9)]
    df = spark.createDataFrame(rows, SCHEMA)
    a = features.user_features(df).collect()[0]
    b = features.user_features(df, distinct="set").collect()[0]
    assert a == b


def test_approximate_distinct_counts_are_close(spark):
    rows = [ev("u", product=f"p{i}") for i in range(3000)] + [ev("z", product=None, category=None)]
    out = {r.user_id: r for r in features.approx_distinct_counts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert abs(out["u"].est_products - 3000) / 3000 < 0.05
    assert out["z"].est_products == 0.0
