"""Strict decoding of topic messages. The messages below are made up for the
test, including the deliberately broken ones."""

from __future__ import annotations

import datetime as dt

from quarry.operators.decode import decode_shop_events, decode_ticks

BASE = (
    '"timestamp": "2026-06-03T14:05:09.127Z", "event_id": "evt_000001", "user_id": "user_0001", '
    '"event_type": "search", "product_id": "prod_0001", "product_category": "Books", "product_price": 19.99, '
    '"quantity": 2, "device": "mobile", "os": "iOS", "browser": "Safari", "referral_source": "direct", '
    '"page_duration_sec": 30, "is_member": true, "cart_total": 39.98, "discount_pct": 10'
)


def envelope(spark, values):
    rows = [
        (None if v is None else b"user_0001", None if v is None else v.encode("utf-8"), "shop-sessions", 0, i,
         dt.datetime(2026, 6, 3, 14, 5, 10), 0)
        for i, v in enumerate(values)
    ]
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    return spark.createDataFrame(rows, schema)


def decoded(spark, values):
    return {r["offset"]: r for r in decode_shop_events(envelope(spark, values)).collect()}


def test_valid_message_decodes_every_field(spark):
    out = decoded(spark, ["{" + BASE + "}", "  \n{" + BASE + "}\t "])
    for r in out.values():
        assert not r.is_corrupt
        assert r.product_price == 19.99 and r.quantity == 2 and r.is_member is True and r.discount_pct == 10
        assert r.event_time == dt.datetime(2026, 6, 3, 14, 5, 9, 127000)
        assert r.msg_key == "user_0001"


def test_broken_values_are_flagged_rows_with_null_fields(spark):
    broken = [
        None,
        "",
        "<html><body>502 Bad Gateway</body></html>",
        "﻿{" + BASE + "}",
        "{" + BASE[:60],
        "[1, 2]",
        '"text"',
        "{" + BASE + "} trailing",
        # Made-up damaged messages that still start with '{' and end with '}'.
        "{" + BASE + "}{" + BASE + "}",
        "{" + BASE + "} }",
    ]
    out = decoded(spark, broken)
    assert len(out) == len(broken)
    for r in out.values():
        assert r.is_corrupt
        assert r.user_id is None and r.quantity is None and r.event_time is None


def test_mistyped_fields_are_null_and_the_rest_kept(spark):
    msg = (
        '{"timestamp": "2026-06-03 14:05:09", "user_id": "user_0002", "quantity": "2", "page_duration_sec": 2.0, '
        '"product_price": "19.99", "cart_total": 5, "is_member": "yes", "discount_pct": null, "device": 3, '
        '"os": "i​OS", "browser": "Café &amp;", "extra": {"x": 1}}'
    )
    r = decoded(spark, [msg])[0]
    assert not r.is_corrupt
    assert r.user_id == "user_0002"
    assert r.quantity is None and r.page_duration_sec is None and r.product_price is None
    assert r.cart_total == 5.0
    assert r.is_member is None and r.discount_pct is None and r.device is None
    assert r.os == "i​OS" and r.browser == "Café &amp;"
    assert r.event_time is None and r.timestamp == "2026-06-03 14:05:09"


def test_event_time_accepts_only_utc_iso_with_up_to_six_fraction_digits(spark):
    forms = {
        "2026-06-03T14:05:09Z": dt.datetime(2026, 6, 3, 14, 5, 9),
        "2026-06-03T14:05:09.5Z": dt.datetime(2026, 6, 3, 14, 5, 9, 500000),
        "2026-06-03T14:05:09.123456Z": dt.datetime(2026, 6, 3, 14, 5, 9, 123456),
        "2026-06-03T14:05:09.1234567Z": None,
        "2026-06-03T14:05:09+00:00": None,
        "2026-06-03T14:05:09": None,
        "1780495509000": None,
        "2026-02-30T14:05:09Z": None,
    }
    msgs = ['{"timestamp": "%s"}' % f for f in forms]
    out = decoded(spark, msgs)
    for i, expected in enumerate(forms.values()):
        assert out[i].event_time == expected


def test_tick_volume_takes_integer_literals_only(spark):
    rows = [
        (b"XAU/USD", v.encode(), "gold-ticks", 0, i, dt.datetime(2026, 6, 1), 0)
        for i, v in enumerate(['{"volume": 900}', '{"volume": 250.5}', '{"volume": "900"}', "{}", "heartbeat"])
    ]
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    out = {r["offset"]: r for r in decode_ticks(spark.createDataFrame(rows, schema)).collect()}
    assert out[0].volume == 900 and out[1].volume is None and out[2].volume is None
    assert not out[3].is_corrupt and out[3].volume is None
    assert out[4].is_corrupt


def test_fields_are_read_in_one_pass(spark, capsys):
    decode_shop_events(envelope(spark, ["{" + BASE + "}"])).explain()
    plan = capsys.readouterr().out
    assert "variant_get" in plan and "$.device" not in plan and "$.quantity" not in plan


def test_json_types_are_not_converted(spark):
    # Made-up messages whose values have the wrong JSON type.
    wrong = '{"device": 12, "os": true, "browser": {"a": 1}, "quantity": "2", "product_price": "1.5", "is_member": 1, "cart_total": true, "discount_pct": 1.5}'
    right = '{"device": "12", "os": "", "quantity": 3000000000, "product_price": 15, "cart_total": 1e2, "is_member": false, "discount_pct": 0}'
    out = decoded(spark, [wrong, right])
    names = ["device", "os", "browser", "quantity", "product_price", "is_member", "cart_total", "discount_pct"]
    assert [out[0][n] for n in names] == [None] * 8 and not out[0].is_corrupt
    assert [out[1][n] for n in names] == ["12", "", None, None, 15.0, False, 100.0, 0]
