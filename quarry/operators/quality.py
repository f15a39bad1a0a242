"""Data checks over decoded events: rule violations, verdicts, value shares.

A rule is a boolean Column; a row breaks it when the test is false **or
null** (a missing or mistyped field is a fault), so corrupt messages break
every rule. All rules are counted in one aggregate (``count_if`` per rule,
partially aggregated map-side) and unpivoted into ``(rule, checked,
violations, passed)`` rows, so the check is a single scan however many rules
there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from quarry.functions.rounding import round_decimal

# Allowed values of the shop event fields (the shop event schema's domains).
SHOP_DOMAINS = {
    "event_type": [
        "page_view",
        "search",
        "product_click",
        "add_to_cart",
        "remove_from_cart",
        "purchase",
        "apply_coupon",
        "write_review",
    ],
    "product_category": ["Electronics", "Clothing", "Home & Kitchen", "Books", "Sports", "Beauty", "Toys", "Grocery"],
    "device": ["mobile", "desktop", "tablet"],
    "os": ["iOS", "Android", "Windows", "macOS", "Linux"],
    "browser": ["Chrome", "Safari", "Firefox", "Edge", "Other"],
    "referral_source": ["direct", "google_search", "social_media", "email_campaign", "affiliate", "paid_ad"],
}
SHOP_DISCOUNTS = [0, 5, 10, 15, 20, 25]

# Allowed values of the gold tick fields.
TICK_MARKETS = ["COMEX", "LBMA", "SGE", "TOCOM", "MCX"]
TICK_TRADE_TYPES = ["spot", "futures", "options"]


def _c(name: str) -> Column:
    return F.col(name)


def shop_rules() -> list[tuple[str, Column]]:
    """The 16 shop event rules, in report order."""
    ts = _c("timestamp")
    return [
        ("timestamp_format", ts.contains("T") & ts.endswith("Z")),
        ("event_id_prefix", _c("event_id").startswith("evt_")),
        ("user_id_prefix", _c("user_id").startswith("user_")),
        ("product_id_prefix", _c("product_id").startswith("prod_")),
        ("event_type_domain", _c("event_type").isin(SHOP_DOMAINS["event_type"])),
        ("product_category_domain", _c("product_category").isin(SHOP_DOMAINS["product_category"])),
        ("device_domain", _c("device").isin(SHOP_DOMAINS["device"])),
        ("os_domain", _c("os").isin(SHOP_DOMAINS["os"])),
        ("browser_domain", _c("browser").isin(SHOP_DOMAINS["browser"])),
        ("referral_source_domain", _c("referral_source").isin(SHOP_DOMAINS["referral_source"])),
        ("discount_pct_domain", _c("discount_pct").isin(SHOP_DISCOUNTS)),
        ("product_price_range", _c("product_price").between(4.99, 1299.99)),
        ("quantity_range", _c("quantity").between(1, 5)),
        ("page_duration_sec_range", _c("page_duration_sec").between(3, 600)),
        ("cart_total_range", _c("cart_total").between(0.0, 2499.99)),
        ("is_member_boolean", _c("is_member").isNotNull()),
    ]


def tick_rules() -> list[tuple[str, Column]]:
    """The 10 gold tick rules, in report order."""
    ts = _c("timestamp")
    spread = round_decimal(_c("ask") - _c("bid"), 2)
    return [
        ("timestamp_format", ts.contains("T") & ts.endswith("Z")),
        ("symbol_value", _c("symbol") == F.lit("XAU/USD")),
        ("price_range", _c("price").between(1825.0, 2494.0)),
        ("bid_price_ask", (_c("bid") < _c("price")) & (_c("price") < _c("ask"))),
        ("spread_range", spread.between(0.60, 2.60)),
        ("volume_positive", _c("volume") > 0),
        ("change_pct_range", _c("change_pct").between(-1.85, 1.85)),
        ("market_domain", _c("market").isin(TICK_MARKETS)),
        ("currency_value", _c("currency") == F.lit("USD")),
        ("trade_type_domain", _c("trade_type").isin(TICK_TRADE_TYPES)),
    ]


def violation(test: Column) -> Column:
    """1-row fault flag: the test is false or unknown."""
    return ~F.coalesce(test, F.lit(False))


def rule_report_from_counts(counts: DataFrame, rule_names: list[str]) -> DataFrame:
    """Unpivot one row of ``__rows`` and ``v_<rule>`` counts into rule rows."""
    stacked = counts.select(
        F.col("__rows").alias("checked"),
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("i"), F.lit(r).alias("rule"), F.col(f"v_{r}").alias("violations"))
                      for i, r in enumerate(rule_names)])
        ).alias("r"),
    )
    return stacked.select(
        F.col("r.rule").alias("rule"),
        F.col("checked").cast("bigint").alias("checked"),
        F.col("r.violations").cast("bigint").alias("violations"),
        (F.col("r.violations") == 0).alias("passed"),
    )


def validate(events: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    """Violations per rule over all rows: ``rule, checked, violations, passed``."""
    counts = events.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(violation(test)).alias(f"v_{name}") for name, test in rules],
    )
    return rule_report_from_counts(counts, [name for name, _ in rules])


def validate_shop_events(events: DataFrame) -> DataFrame:
    return validate(events, shop_rules())


def validate_ticks(ticks: DataFrame) -> DataFrame:
    return validate(ticks, tick_rules())


def verdict(report: DataFrame, dataset: str) -> DataFrame:
    """One row: ``dataset, rules, failed_rules, passed`` (passes only when no
    rule has a violation)."""
    return report.agg(
        F.lit(dataset).alias("dataset"),
        F.count(F.lit(1)).cast("int").alias("rules"),
        F.count_if(~F.col("passed")).cast("int").alias("failed_rules"),
    ).withColumn("passed", F.col("failed_rules") == 0)


def value_shares_from_counts(counts: DataFrame, total: Column | None = None) -> DataFrame:
    """``field, value, count`` rows -> add ``pct`` of all rows and ``rank``
    (most frequent first, ties by value in code-point order, null last)."""
    by_field = Window.partitionBy("field")
    total = total if total is not None else F.sum("count").over(by_field)
    ranked = counts.withColumn("pct", F.col("count") * F.lit(100.0) / total).withColumn(
        "rank",
        F.row_number().over(by_field.orderBy(F.col("count").desc(), F.col("value").asc_nulls_last())),
    )
    return ranked.select("field", "value", F.col("count").cast("bigint"), "pct", F.col("rank").cast("int"))


def category_distribution(events: DataFrame, fields: list[str]) -> DataFrame:
    """Count and share of each value (null included) of each field.

    The unpivot happens before the aggregate, which is partially aggregated
    per task, so only (field, value) counts are shuffled.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")) for f in fields])
    ).alias("p")
    counts = events.select(pairs).groupBy(F.col("p.field").alias("field"), F.col("p.value").alias("value")).agg(
        F.count(F.lit(1)).alias("count")
    )
    return value_shares_from_counts(counts)


SHOP_SHARE_FIELDS = ["event_type", "product_category", "device"]
TICK_SHARE_FIELDS = ["market", "trade_type"]


def profile(events: DataFrame, rules: list[tuple[str, Column]], share_fields: list[str]) -> DataFrame:
    """One scan for a whole self-check: counts of rows and rule violations per
    combination of the share fields. The result has one row per combination
    of a few categorical values, so it is small; rules and shares are both
    sums over it."""
    return events.groupBy(*share_fields).agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(violation(test)).alias(f"v_{name}") for name, test in rules],
    )


def report_from_profile(prof: DataFrame, rule_names: list[str]) -> DataFrame:
    totals = prof.agg(
        F.coalesce(F.sum("__rows"), F.lit(0)).alias("__rows"),
        *[F.coalesce(F.sum(f"v_{r}"), F.lit(0)).alias(f"v_{r}") for r in rule_names],
    )
    return rule_report_from_counts(totals, rule_names)


def shares_from_profile(prof: DataFrame, share_fields: list[str]) -> DataFrame:
    parts = None
    for f in share_fields:
        part = prof.groupBy(F.col(f).cast("string").alias("value")).agg(F.sum("__rows").alias("count")).select(
            F.lit(f).alias("field"), "value", "count"
        )
        parts = part if parts is None else parts.unionByName(part)
    return value_shares_from_counts(parts)


# ---------------------------------------------------------------------------
# DuckDB statements over the decoded topics.
# ---------------------------------------------------------------------------

def _in(col: str, values) -> str:
    items = ", ".join(f"'{v}'" if isinstance(v, str) else str(v) for v in values)
    return f'"{col}" IN ({items})'


_SHOP_RULES_SQL = [
    ("timestamp_format", "contains(\"timestamp\", 'T') AND suffix(\"timestamp\", 'Z')"),
    ("event_id_prefix", "starts_with(event_id, 'evt_')"),
    ("user_id_prefix", "starts_with(user_id, 'user_')"),
    ("product_id_prefix", "starts_with(product_id, 'prod_')"),
    ("event_type_domain", _in("event_type", SHOP_DOMAINS["event_type"])),
    ("product_category_domain", _in("product_category", SHOP_DOMAINS["product_category"])),
    ("device_domain", _in("device", SHOP_DOMAINS["device"])),
    ("os_domain", _in("os", SHOP_DOMAINS["os"])),
    ("browser_domain", _in("browser", SHOP_DOMAINS["browser"])),
    ("referral_source_domain", _in("referral_source", SHOP_DOMAINS["referral_source"])),
    ("discount_pct_domain", _in("discount_pct", SHOP_DISCOUNTS)),
    ("product_price_range", "product_price BETWEEN 4.99 AND 1299.99"),
    ("quantity_range", "quantity BETWEEN 1 AND 5"),
    ("page_duration_sec_range", "page_duration_sec BETWEEN 3 AND 600"),
    ("cart_total_range", "cart_total BETWEEN 0 AND 2499.99"),
    ("is_member_boolean", "is_member IS NOT NULL"),
]

_TICK_RULES_SQL = [
    ("timestamp_format", "contains(\"timestamp\", 'T') AND suffix(\"timestamp\", 'Z')"),
    ("symbol_value", "symbol = 'XAU/USD'"),
    ("price_range", "price BETWEEN 1825 AND 2494"),
    ("bid_price_ask", "bid < price AND price < ask"),
    ("spread_range", "round(CAST(ask - bid AS DECIMAL(28,6)), 2) BETWEEN 0.60 AND 2.60"),
    ("volume_positive", "volume > 0"),
    ("change_pct_range", "change_pct BETWEEN -1.85 AND 1.85"),
    ("market_domain", _in("market", TICK_MARKETS)),
    ("currency_value", "currency = 'USD'"),
    ("trade_type_domain", _in("trade_type", TICK_TRADE_TYPES)),
]


def _rules_sql(decoded_sql: str, rules) -> str:
    counts = ",\n  ".join(
        f"count(*) FILTER (WHERE NOT coalesce({test}, false)) AS v{i}" for i, (_, test) in enumerate(rules)
    )
    rows = "\nUNION ALL ".join(
        f"SELECT '{name}' AS rule, CAST(n AS BIGINT) AS checked, CAST(v{i} AS BIGINT) AS violations, v{i} = 0 AS passed FROM c"
        for i, (name, _) in enumerate(rules)
    )
    return f"WITH d AS ({decoded_sql}),\nc AS (SELECT count(*) AS n,\n  {counts}\nFROM d)\n{rows}"


def _shares_sql(decoded_sql: str, fields: list[str]) -> str:
    parts = " UNION ALL ".join(
        f"SELECT '{f}' AS field, CAST(\"{f}\" AS VARCHAR) AS value, count(*) AS count FROM d GROUP BY 2" for f in fields
    )
    return f"""WITH d AS ({decoded_sql}), c AS ({parts})
SELECT field, value, CAST(count AS BIGINT) AS count, count * 100.0 / sum(count) OVER (PARTITION BY field) AS pct,
       CAST(row_number() OVER (PARTITION BY field ORDER BY count DESC, value ASC NULLS LAST) AS INTEGER) AS rank
FROM c"""


def _quality_sql():
    from quarry.operators.decode import SHOP_EVENT_DECODE_SQL, TICK_DECODE_SQL

    shop = _rules_sql(SHOP_EVENT_DECODE_SQL, _SHOP_RULES_SQL)
    ticks = _rules_sql(TICK_DECODE_SQL, _TICK_RULES_SQL)
    verdict = f"""
SELECT 'shop' AS dataset, CAST(count(*) AS INTEGER) AS rules, CAST(count(*) FILTER (WHERE NOT passed) AS INTEGER) AS failed_rules,
       count(*) FILTER (WHERE NOT passed) = 0 AS passed FROM ({shop}) s
UNION ALL
SELECT 'ticks', CAST(count(*) AS INTEGER), CAST(count(*) FILTER (WHERE NOT passed) AS INTEGER),
       count(*) FILTER (WHERE NOT passed) = 0 FROM ({ticks}) t
"""
    return (
        shop,
        ticks,
        verdict,
        _shares_sql(SHOP_EVENT_DECODE_SQL, SHOP_SHARE_FIELDS),
        _shares_sql(TICK_DECODE_SQL, TICK_SHARE_FIELDS),
    )


(
    VALIDATE_SHOP_EVENTS_SQL,
    VALIDATE_TICKS_SQL,
    VALIDATION_VERDICT_SQL,
    SHOP_CATEGORY_DISTRIBUTION_SQL,
    TICK_CATEGORY_DISTRIBUTION_SQL,
) = _quality_sql()
