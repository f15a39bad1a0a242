"""Per-user purchase features from decoded shop events.

All feature groups are expression lists for **one** ``groupBy(keys).agg``:
the events are scanned once, partially aggregated map-side (so a single very
active account is combined before the shuffle), and shuffled once by key. The
most frequent attributes use the built-in ``mode`` aggregate, whose per-group
state is a map over the attribute's distinct values, bounded by its domain
rather than by the number of events. Exact distinct counts go through Spark's
distinct-aggregate rewrite, which groups by (key, value) first, so no set of
values is ever collected into one task.

Each function takes the decoded events and the key columns, so the same code
builds the table per user, per user and week, or per any other key.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.rounding import decimal_mean, exact_decimal, rounded_quotient, round_decimal

# The eight event types of the shop event schema, in feature-column order.
EVENT_TYPES = [
    "page_view",
    "search",
    "product_click",
    "add_to_cart",
    "remove_from_cart",
    "purchase",
    "apply_coupon",
    "write_review",
]

# Attribute column -> output column of its most frequent value.
PRIMARY_ATTRIBUTES = [
    ("device", "primary_device"),
    ("browser", "primary_browser"),
    ("referral_source", "primary_referral"),
    ("os", "primary_os"),
]

FEATURE_COLUMNS = (
    ["total_events"]
    + [f"{t}_count" for t in EVENT_TYPES]
    + ["unique_products", "unique_categories"]
    + [
        "avg_product_price",
        "max_product_price",
        "avg_page_duration_sec",
        "total_page_duration_sec",
        "avg_quantity",
        "max_cart_total",
        "avg_cart_total",
    ]
    + ["has_discount", "max_discount_pct", "is_member"]
    + ["add_to_cart_ratio", "search_to_cart_ratio", "did_purchase"]
    + [out for _, out in PRIMARY_ATTRIBUTES]
)


@dataclass
class FeatureGroup:
    """Aggregates computed in the shared ``agg`` and the final projection."""

    aggs: list[Column] = field(default_factory=list)
    outputs: list[Column] = field(default_factory=list)


def _event_type_counts() -> FeatureGroup:
    aggs = [F.count(F.lit(1)).alias("total_events")]
    aggs += [F.count_if(F.col("event_type") == F.lit(t)).alias(f"{t}_count") for t in EVENT_TYPES]
    outputs = [F.col("total_events")] + [F.col(f"{t}_count") for t in EVENT_TYPES]
    return FeatureGroup(aggs, outputs)


def _distinct_counts(distinct: str = "exact") -> FeatureGroup:
    if distinct == "set":
        # Streams reject count(distinct); the size of the value set is exact.
        aggs = [
            F.size(F.collect_set("product_id")).cast("bigint").alias("unique_products"),
            F.size(F.collect_set("product_category")).cast("bigint").alias("unique_categories"),
        ]
    else:
        aggs = [
            F.count_distinct("product_id").alias("unique_products"),
            # A second count(distinct) would triple the rows; categories are few.
            F.size(F.collect_set("product_category")).cast("bigint").alias("unique_categories"),
        ]
    return FeatureGroup(aggs, [F.col("unique_products"), F.col("unique_categories")])


def _numeric_profile() -> FeatureGroup:
    aggs = [
        F.sum(exact_decimal(F.col("product_price"))).alias("__price_sum"),
        F.count(exact_decimal(F.col("product_price"))).alias("__price_n"),
        F.max("product_price").alias("__price_max"),
        F.sum("page_duration_sec").alias("total_page_duration_sec"),
        F.count("page_duration_sec").alias("__dur_n"),
        F.sum("quantity").alias("__qty_sum"),
        F.count("quantity").alias("__qty_n"),
        F.sum(exact_decimal(F.col("cart_total"))).alias("__cart_sum"),
        F.count(exact_decimal(F.col("cart_total"))).alias("__cart_n"),
        F.max("cart_total").alias("__cart_max"),
    ]
    outputs = [
        decimal_mean(F.col("__price_sum"), F.col("__price_n"), 2).alias("avg_product_price"),
        round_decimal(F.col("__price_max"), 2).alias("max_product_price"),
        decimal_mean(F.col("total_page_duration_sec"), F.col("__dur_n"), 2).alias("avg_page_duration_sec"),
        F.col("total_page_duration_sec").cast("bigint").alias("total_page_duration_sec"),
        decimal_mean(F.col("__qty_sum"), F.col("__qty_n"), 2).alias("avg_quantity"),
        round_decimal(F.col("__cart_max"), 2).alias("max_cart_total"),
        decimal_mean(F.col("__cart_sum"), F.col("__cart_n"), 2).alias("avg_cart_total"),
    ]
    return FeatureGroup(aggs, outputs)


def _discount_profile() -> FeatureGroup:
    aggs = [
        F.max(F.when(F.col("discount_pct") > 0, F.lit(1)).otherwise(F.lit(0))).alias("has_discount"),
        F.max("discount_pct").alias("max_discount_pct"),
    ]
    outputs = [F.col("has_discount").cast("int"), F.col("max_discount_pct").cast("int")]
    return FeatureGroup(aggs, outputs)


def _member_majority() -> FeatureGroup:
    aggs = [
        F.count_if(F.col("is_member")).alias("__member_true"),
        F.count("is_member").alias("__member_n"),
        F.count(F.lit(1)).alias("__member_rows"),
    ]
    flag = (
        F.when(F.col("__member_n") == 0, F.lit(None).cast("int"))
        .when(F.col("__member_true") * 2 >= F.col("__member_rows"), F.lit(1))
        .otherwise(F.lit(0))
    )
    return FeatureGroup(aggs, [flag.alias("is_member")])


def _funnel_ratios() -> FeatureGroup:
    aggs = [
        F.count(F.lit(1)).alias("__funnel_rows"),
        F.count_if(F.col("event_type") == F.lit("add_to_cart")).alias("__funnel_carts"),
        F.count_if(F.col("event_type") == F.lit("search")).alias("__funnel_searches"),
    ]
    outputs = [
        rounded_quotient(F.col("__funnel_carts"), F.col("__funnel_rows"), 4).alias("add_to_cart_ratio"),
        F.when(
            F.col("__funnel_searches") > 0,
            rounded_quotient(F.col("__funnel_carts"), F.col("__funnel_searches"), 4),
        )
        .otherwise(F.lit(0.0))
        .alias("search_to_cart_ratio"),
    ]
    return FeatureGroup(aggs, outputs)


def _purchase_label(with_count: bool) -> FeatureGroup:
    aggs = [F.count_if(F.col("event_type") == F.lit("purchase")).alias("__purchases")]
    outputs = []
    if with_count:
        outputs.append(F.col("__purchases").alias("purchase_count"))
    outputs.append((F.col("__purchases") > 0).cast("int").alias("did_purchase"))
    return FeatureGroup(aggs, outputs)


def _primary_attributes(nulls_count: bool = False) -> FeatureGroup:
    if nulls_count:
        # A struct is never null; null values sort last among ties.
        aggs = [F.mode(F.struct(F.col(src).isNull(), F.col(src).alias("v")), deterministic=True)["v"].alias(out) for src, out in PRIMARY_ATTRIBUTES]
    else:
        aggs = [F.mode(F.col(src), deterministic=True).alias(out) for src, out in PRIMARY_ATTRIBUTES]
    return FeatureGroup(aggs, [F.col(out) for _, out in PRIMARY_ATTRIBUTES])


def _dedupe_aggs(aggs: list[Column]) -> list[Column]:
    seen: dict[str, Column] = {}
    for agg in aggs:
        name = agg._jc.toString()
        seen.setdefault(name, agg)
    return list(seen.values())


def aggregate_groups(events: DataFrame, keys: list[str], groups: list[FeatureGroup]) -> DataFrame:
    """One grouped aggregate of all ``groups`` over rows with non-null keys."""
    rows = events
    for key in keys:
        rows = rows.filter(F.col(key).isNotNull())
    aggs = _dedupe_aggs([a for g in groups for a in g.aggs])
    agg = rows.groupBy(*keys).agg(*aggs)
    return agg.select(*[F.col(k) for k in keys], *[o for g in groups for o in g.outputs])


def event_type_counts(events: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``total_events`` and one ``<type>_count`` per known event type; unknown
    or differently written types count only in the total."""
    return aggregate_groups(events, keys or ["user_id"], [_event_type_counts()])


def distinct_counts(events: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Exact distinct products and categories per key (nulls ignored)."""
    return aggregate_groups(events, keys or ["user_id"], [_distinct_counts()])


def approx_distinct_counts(events: DataFrame, keys: list[str] | None = None, log_size: int = 12) -> DataFrame:
    """HyperLogLog estimates of distinct products and categories per key.

    A sketch has at most 2 ** ``log_size`` buckets (a standard error of 1.6% at
    12) and can be merged, so it fits streams and very large histories; it
    keeps the values themselves while they are few.
    """
    keys = keys or ["user_id"]
    rows = events
    for key in keys:
        rows = rows.filter(F.col(key).isNotNull())
    return rows.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("product_id", log_size)).cast("double").alias("est_products"),
        F.hll_sketch_estimate(F.hll_sketch_agg("product_category", log_size)).cast("double").alias("est_categories"),
    )


def numeric_profile(events: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Price, duration, quantity and cart statistics; means rounded half up on
    exact decimals."""
    return aggregate_groups(events, keys or ["user_id"], [_numeric_profile()])


def discount_profile(events: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``has_discount`` (any discount above 0) and ``max_discount_pct``."""
    return aggregate_groups(events, keys or ["user_id"], [_discount_profile()])


def member_majority_flag(events: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``is_member``: 1 when at least half of the key's rows are flagged true."""
    return aggregate_groups(events, keys or ["user_id"], [_member_majority()])


def funnel_ratios(events: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Cart additions per event and per search, rounded half up to 4 places."""
    return aggregate_groups(events, keys or ["user_id"], [_funnel_ratios()])


def purchase_label(events: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``purchase_count`` and the training label ``did_purchase``."""
    return aggregate_groups(events, keys or ["user_id"], [_purchase_label(with_count=True)])


def primary_attributes(events: DataFrame, keys: list[str] | None = None, nulls_count: bool = False) -> DataFrame:
    """Most frequent device, browser, referral and OS; ties to the lowest value.
    With ``nulls_count``, null is a value too, the last among ties."""
    return aggregate_groups(events, keys or ["user_id"], [_primary_attributes(nulls_count)])


def conversion_by_segment(events: DataFrame) -> DataFrame:
    """Purchase rate by users' most frequent device, browser, referral source and
    system: ``attribute, value, users, purchasers, purchase_rate``. Users whose
    attribute is mostly unknown are a segment with a null value, so the users of
    an attribute add up to all users."""
    users = aggregate_groups(events, ["user_id"], [_primary_attributes(nulls_count=True), _purchase_label(with_count=False)])
    each = F.explode(F.array(*[F.struct(F.lit(src).alias("attribute"), F.col(out).alias("value")) for src, out in PRIMARY_ATTRIBUTES])).alias("x")
    rate = (F.col("purchasers") / F.col("users")).alias("purchase_rate")
    counts = users.select("did_purchase", each).groupBy("x.attribute", "x.value").agg(F.count(F.lit(1)).alias("users"), F.sum("did_purchase").alias("purchasers"))
    return counts.select("attribute", "value", "users", "purchasers", rate)


def user_features(events: DataFrame, keys: list[str] | None = None, distinct: str = "set") -> DataFrame:
    """The 29-column purchase feature table (key columns first), one aggregate.

    Distinct products are counted as the size of a user's set of products, which
    the catalog bounds, so events are shuffled once, by user; streams accept this
    form too. ``distinct="exact"`` groups by user and product first, for catalogs
    too large to hold a user's products in memory."""
    keys = keys or ["user_id"]
    groups = [
        _event_type_counts(),
        _distinct_counts(distinct),
        _numeric_profile(),
        _discount_profile(),
        _member_majority(),
        _funnel_ratios(),
        _purchase_label(with_count=False),
        _primary_attributes(),
    ]
    out = aggregate_groups(events, keys, groups)
    return out.select(*keys, *FEATURE_COLUMNS)


def user_week_features(events: DataFrame) -> DataFrame:
    """The feature table per user and calendar week (Monday, UTC) of the event
    time; rows without an event time are left out."""
    weekly = events.filter(F.col("event_time").isNotNull()).withColumn(
        "week_start", F.to_date(F.date_trunc("week", F.col("event_time")))
    )
    return user_features(weekly, ["user_id", "week_start"])


# ---------------------------------------------------------------------------
# DuckDB statements of the same tables, over the decoded ``shop_events`` view.
# ---------------------------------------------------------------------------


def _sql_half_up_mean(sum_expr: str, n_expr: str, places: int) -> str:
    """Half-up mean of exact decimals (scale 6) in integer arithmetic."""
    units = f"CAST(({sum_expr}) * 1000000 AS HUGEINT)"
    den = f"CAST({n_expr} AS HUGEINT) * 1000000"
    mag = f"((2 * abs({units}) * {10**places} + {den}) // (2 * {den}))"
    return f"CASE WHEN {n_expr} > 0 THEN sign({units}) * {mag} / {float(10**places)} END"


def _sql_half_up_ratio(num: str, den: str, places: int) -> str:
    mag = f"((2 * abs(CAST({num} AS HUGEINT)) * {10**places} + CAST({den} AS HUGEINT)) // (2 * CAST({den} AS HUGEINT)))"
    return f"sign(CAST({num} AS HUGEINT)) * {mag} / {float(10**places)}"


def features_sql(source: str, keys: list[str]) -> str:
    """DuckDB statement of ``user_features`` over a decoded events relation."""
    key_list = ", ".join(keys)
    key_nn = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    counts = ",\n  ".join(
        f"CAST(count(*) FILTER (WHERE event_type = '{t}') AS BIGINT) AS {t}_count" for t in EVENT_TYPES
    )
    price_sum = "sum(CAST(product_price AS DECIMAL(28,6)))"
    cart_sum = "sum(CAST(cart_total AS DECIMAL(28,6)))"
    dur_sum = "sum(page_duration_sec)"
    qty_sum = "sum(quantity)"
    modes = []
    joins = []
    for src, out in PRIMARY_ATTRIBUTES:
        on = " AND ".join(f"m_{out}.{k} IS NOT DISTINCT FROM a.{k}" for k in keys)
        modes.append(
            f"""m_{out} AS (
  SELECT {key_list}, v AS {out} FROM (
    SELECT {key_list}, {src} AS v,
           row_number() OVER (PARTITION BY {key_list} ORDER BY count(*) DESC, {src} ASC) AS rn
    FROM ev WHERE {src} IS NOT NULL GROUP BY {key_list}, {src}) WHERE rn = 1)"""
        )
        joins.append(f"LEFT JOIN m_{out} ON {on}")
    prim = ", ".join(f"m_{out}.{out}" for _, out in PRIMARY_ATTRIBUTES)
    akeys = ", ".join(f"a.{k}" for k in keys)
    return f"""
WITH ev AS (SELECT * FROM {source} WHERE {key_nn}),
agg AS (
SELECT {key_list},
  CAST(count(*) AS BIGINT) AS total_events,
  {counts},
  CAST(count(DISTINCT product_id) AS BIGINT) AS unique_products,
  CAST(count(DISTINCT product_category) AS BIGINT) AS unique_categories,
  {_sql_half_up_mean(price_sum, "count(product_price)", 2)} AS avg_product_price,
  CAST(round(CAST(max(product_price) AS DECIMAL(28,6)), 2) AS DOUBLE) AS max_product_price,
  {_sql_half_up_mean(dur_sum, "count(page_duration_sec)", 2)} AS avg_page_duration_sec,
  CAST({dur_sum} AS BIGINT) AS total_page_duration_sec,
  {_sql_half_up_mean(qty_sum, "count(quantity)", 2)} AS avg_quantity,
  CAST(round(CAST(max(cart_total) AS DECIMAL(28,6)), 2) AS DOUBLE) AS max_cart_total,
  {_sql_half_up_mean(cart_sum, "count(cart_total)", 2)} AS avg_cart_total,
  CAST(max(CASE WHEN discount_pct > 0 THEN 1 ELSE 0 END) AS INTEGER) AS has_discount,
  CAST(max(discount_pct) AS INTEGER) AS max_discount_pct,
  CAST(CASE WHEN count(is_member) = 0 THEN NULL
            WHEN 2 * count(*) FILTER (WHERE is_member) >= count(*) THEN 1 ELSE 0 END AS INTEGER) AS is_member,
  {_sql_half_up_ratio("count(*) FILTER (WHERE event_type = 'add_to_cart')", "count(*)", 4)} AS add_to_cart_ratio,
  CASE WHEN count(*) FILTER (WHERE event_type = 'search') > 0
       THEN {_sql_half_up_ratio("count(*) FILTER (WHERE event_type = 'add_to_cart')",
                                "count(*) FILTER (WHERE event_type = 'search')", 4)}
       ELSE 0.0 END AS search_to_cart_ratio,
  CAST(CASE WHEN count(*) FILTER (WHERE event_type = 'purchase') > 0 THEN 1 ELSE 0 END AS INTEGER) AS did_purchase
FROM ev GROUP BY {key_list}),
{",\n".join(modes)}
SELECT a.*, {prim}
FROM agg a
{chr(10).join(joins)}
"""


def _with_decoded(body: str) -> str:
    from quarry.operators.decode import SHOP_EVENT_DECODE_SQL

    return f"WITH shop_events AS ({SHOP_EVENT_DECODE_SQL})\nSELECT * FROM ({body}) q"


# DuckDB statement of the per-user feature table over ``shop_topic``.
USER_FEATURES_SQL = _with_decoded(features_sql("shop_events", ["user_id"]))

# DuckDB statement of the per-user-and-week feature table over ``shop_topic``.
USER_WEEK_FEATURES_SQL = _with_decoded(
    features_sql(
        "(SELECT *, CAST(date_trunc('week', event_time AT TIME ZONE 'UTC') AS DATE) AS week_start "
        "FROM shop_events WHERE event_time IS NOT NULL)",
        ["user_id", "week_start"],
    )
)


def _feature_subset_sql(cols: list[str]) -> str:
    return f"SELECT user_id, {', '.join(cols)} FROM ({USER_FEATURES_SQL}) f"


EVENT_TYPE_COUNTS_SQL = _feature_subset_sql(["total_events"] + [f"{t}_count" for t in EVENT_TYPES])
DISTINCT_COUNTS_SQL = _feature_subset_sql(["unique_products", "unique_categories"])
NUMERIC_PROFILE_SQL = _feature_subset_sql(
    ["avg_product_price", "max_product_price", "avg_page_duration_sec", "total_page_duration_sec",
     "avg_quantity", "max_cart_total", "avg_cart_total"]
)
DISCOUNT_PROFILE_SQL = _feature_subset_sql(["has_discount", "max_discount_pct"])
MEMBER_MAJORITY_FLAG_SQL = _feature_subset_sql(["is_member"])
FUNNEL_RATIOS_SQL = _feature_subset_sql(["add_to_cart_ratio", "search_to_cart_ratio"])
PURCHASE_LABEL_SQL = _feature_subset_sql(["purchase_count", "did_purchase"])
PRIMARY_ATTRIBUTES_SQL = _feature_subset_sql([out for _, out in PRIMARY_ATTRIBUTES])

# DuckDB statement of the segments over the ``shop_topic`` envelope table.
CONVERSION_BY_SEGMENT_SQL = _with_decoded(f"""
WITH e AS (SELECT * FROM shop_events WHERE user_id IS NOT NULL),
u AS (SELECT user_id, max((event_type IS NOT DISTINCT FROM 'purchase')::INT) AS bought FROM e GROUP BY user_id),
c AS ({" UNION ALL ".join(f"SELECT '{src}' AS attribute, user_id, {src} AS value, count(*) AS n FROM e GROUP BY ALL" for src, _ in PRIMARY_ATTRIBUTES)}),
b AS (SELECT *, row_number() OVER (PARTITION BY attribute, user_id ORDER BY n DESC, value ASC NULLS LAST) AS place FROM c)
SELECT attribute, value, count(*) AS users, CAST(sum(bought) AS BIGINT) AS purchasers, sum(bought) / count(*) AS purchase_rate
FROM b JOIN u USING (user_id) WHERE place = 1 GROUP BY attribute, value
""")
