"""CSV round trip and publish/decode round trip."""

from __future__ import annotations

import datetime as dt

from quarry.operators import decode, encode


def test_publish_then_decode_returns_the_same_events(spark):
    # Made-up messages for the test, including odd values.
    values = [
        '{"timestamp": "2026-06-01T00:00:01Z", "event_id": "evt_1", "user_id": "user_1", "product_price": 1e2, '
        '"quantity": 3, "is_member": false, "cart_total": 12.5, "browser": "Caf\\u00e9 \\"x\\""}',
        '{"user_id": null, "quantity": 2.0, "device": "mobile"}',
        "not json",
    ]
    rows = [(b"k", v.encode(), "shop-sessions", 0, i, dt.datetime(2026, 6, 1), 0) for i, v in enumerate(values)]
    topic = spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    )
    decoded = decode.decode_shop_events(topic)
    messages = encode.encode_shop_events(decoded)
    out = messages.collect()
    assert len(out) == 2 and {r.topic for r in out} == {"shop-sessions"}
    assert sorted([r.key for r in out], key=str) == sorted([None, b"user_1"], key=str)
    republished = messages.selectExpr("key", "value", "'shop-sessions' AS topic", "0 AS partition",
                                      "CAST(0 AS BIGINT) AS offset", "current_timestamp() AS timestamp",
                                      "0 AS timestampType")
    again = decode.decode_shop_events(republished).select(*decode.SHOP_EVENT_COLUMNS).collect()
    first = decoded.filter("NOT is_corrupt").select(*decode.SHOP_EVENT_COLUMNS).collect()
    assert sorted(map(tuple, again), key=str) == sorted(map(tuple, first), key=str)
