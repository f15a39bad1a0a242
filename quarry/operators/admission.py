"""Fixed-window request admission over request logs.

Requests are decided in ``(ts, request_id)`` order per key with whole-second
event time ``t``. Two rules are offered:

* ``fixed_window_admit`` - aligned windows ``[t - t % size, + size)``; the first
  ``max_requests`` distinct requests of each key and window pass;
* ``fixed_window_admit_inclusive`` - the limiter's coded rule: a window rolls
  only when a request is *past* its end, so a request in the second ``t = end``
  still belongs to the open window, and the request that rolls it passes.

Both shuffle the request rows once, by (key, aligned window): a busy client is
spread over its windows instead of landing in one task. Copies of a request
(same ``request_id``) are identical rows and meet in the same window
partition, where all but the first are dropped without another shuffle.

The coded rule looks sequential but is decided on one small row per
(key, window): window A is *opened* if it has a request after its first
second, or if it has only first-second requests and window A-1 was not
opened. Requests in the first second of A belong to A-1 exactly when A-1 was
opened. Runs of windows holding only first-second requests therefore
alternate, which a running sum over the per-window rows computes. Each
request's position in its owning window then follows from its rank inside A
and the counts of A-1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

DEFAULT_KEYS = ["client_id"]


def _key_cols(keys: list[str]) -> list[str]:
    """Non-null surrogate columns for ``keys`` (null is its own key)."""
    out = []
    for k in keys:
        out += [f"__{k}_null", f"__{k}_val"]
    return out


def _with_key_cols(df: DataFrame, keys: list[str]) -> DataFrame:
    for k in keys:
        df = df.withColumn(f"__{k}_null", F.col(k).isNull()).withColumn(
            f"__{k}_val", F.coalesce(F.col(k).cast("string"), F.lit(""))
        )
    return df


def _ranked(requests: DataFrame, keys: list[str], window_size: int, more: list[str] | None = None) -> DataFrame:
    """Distinct requests with the ``more`` columns, t, aligned window index ``a`` and rank ``r``
    inside (key, a) by (ts, request_id)."""
    if window_size < 1:
        raise ValueError("window_size must be at least 1 second")
    base = _with_key_cols(requests.select(*keys, "request_id", "ts", *(more or [])), keys)
    t = F.unix_seconds(F.col("ts"))
    base = base.withColumn("__t", t).withColumn("__a", F.floor(t / F.lit(window_size)).cast("bigint"))
    kc = _key_cols(keys)
    w = Window.partitionBy(*kc, "__a").orderBy("ts", "request_id")
    first = ~F.coalesce(F.lag("request_id").over(w) == F.col("request_id"), F.lit(False))
    ranked = base.withColumn("__first", first).withColumn("__r", F.dense_rank().over(w))
    return ranked.filter(F.col("__first")).drop("__first")


def fixed_window_admit(
    requests: DataFrame,
    keys: list[str] | None = None,
    max_requests: int = 5,
    window_size: int = 10,
) -> DataFrame:
    """Aligned fixed windows; the first ``max_requests`` of each pass."""
    keys = DEFAULT_KEYS if keys is None else keys
    if max_requests < 1:
        raise ValueError("max_requests must be at least 1")
    ranked = _ranked(requests, keys, window_size)
    start = F.col("__a") * F.lit(window_size)
    return ranked.select(
        "request_id",
        *keys,
        "ts",
        F.timestamp_seconds(start).alias("window_start"),
        F.timestamp_seconds(start + F.lit(window_size)).alias("window_end"),
        (F.col("__r") <= F.lit(max_requests)).alias("allowed"),
    )


# Windows per bucket when carrying run starts across a key's history.
BUCKET_WINDOWS = 4096


def _window_summary(ranked: DataFrame, keys: list[str], window_size: int) -> DataFrame:
    """One row per (key, aligned window) with the opened flag and the counts
    the per-request decision needs from the previous window.

    Neighbouring windows are found by exact index (each row is also sent to
    the windows after it and regrouped), not by a window over the key, so no task holds a key's whole history. The one
    long-range value, the start of the run of first-second-only windows a
    window belongs to, is a running maximum: inside buckets of
    ``BUCKET_WINDOWS`` windows, plus a carry from earlier buckets computed
    over one row per bucket.
    """
    kc = _key_cols(keys)
    a = F.col("__a")
    boundary = F.pmod(F.col("__t"), F.lit(window_size)) == 0
    summary = ranked.groupBy(*kc, "__a").agg(
        F.count(F.lit(1)).alias("__n"),
        F.count_if(boundary).alias("__nb"),
    ).withColumn("__only", F.col("__n") == F.col("__nb"))

    def gather(df: DataFrame, own_cols: list[str], back: dict[int, list[str]]) -> DataFrame:
        """Each window's ``own_cols`` with columns of windows a - d (``back``
        maps d to columns, named ``__p{d}<col>``, plus ``__p{d}_exists``).
        Every row is sent to its own index and to a + d, and one grouping by
        (key, index) collects them: a single shuffle for all neighbours."""
        cols = sorted(set(own_cols) | {c for cs in back.values() for c in cs})
        recs = [F.struct(F.lit(0).alias("__d"), a.alias("__at"), *[F.col(c) for c in cols])]
        recs += [F.struct(F.lit(d).alias("__d"), (a + d).alias("__at"), *[F.col(c) for c in cols]) for d in back]
        rows = df.select(*kc, F.explode(F.array(*recs)).alias("__r")).select(*kc, "__r.*")
        d = F.col("__d")
        aggs = [F.max(F.when(d == 0, F.lit(True))).alias("__self")]
        aggs += [F.max(F.when(d == 0, F.col(c))).alias(c) for c in own_cols]
        for k, cs in back.items():
            aggs.append(F.coalesce(F.max(F.when(d == k, F.lit(True))), F.lit(False)).alias(f"__p{k}_exists"))
            aggs += [F.max(F.when(d == k, F.col(c))).alias(f"__p{k}{c}") for c in cs]
        out = rows.groupBy(*kc, "__at").agg(*aggs).filter(F.col("__self"))
        return out.withColumnRenamed("__at", "__a").drop("__self")

    s = gather(summary, ["__n", "__nb", "__only"], {1: ["__only"]})
    # A run of first-second-only windows starts where the window before is
    # absent or has later requests; it follows an opened window exactly when
    # the window before exists. Code each run start as 2a + that flag, so the
    # latest run start at or before a window is a running maximum.
    run_start = F.col("__only") & ~(F.col("__p1_exists") & F.coalesce(F.col("__p1__only"), F.lit(False)))
    code = F.when(run_start, a * 2 + F.col("__p1_exists").cast("bigint"))
    s = s.withColumn("__code", code).withColumn("__bucket", F.floor(a / F.lit(BUCKET_WINDOWS)))
    upto = Window.partitionBy(*kc, "__bucket").orderBy("__a").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    s = s.withColumn("__code_in", F.max("__code").over(upto))
    before = Window.partitionBy(*kc).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = s.groupBy(*kc, "__bucket").agg(F.max("__code").alias("__bmax")).select(
        *kc, "__bucket", F.max("__bmax").over(before).alias("__carry")
    )
    s = s.join(carry, [*kc, "__bucket"], "left")
    latest = F.coalesce(F.col("__code_in"), F.col("__carry"))
    run_a0 = F.floor(latest / F.lit(2))
    run_pred = F.pmod(latest, F.lit(2)) == 1
    j_even = F.pmod(a - run_a0, F.lit(2)) == 0
    opened = F.when(~F.col("__only"), F.lit(True)).otherwise(j_even != run_pred)
    s = s.select(*kc, "__a", "__n", "__nb", opened.alias("__opened"))
    s = gather(s, ["__n", "__nb"], {1: ["__opened", "__n", "__nb"], 2: ["__opened"]})
    prev_opened = F.col("__p1_exists") & F.coalesce(F.col("__p1__opened"), F.lit(False))
    # Window a - 1's own count needs whether a - 2 was opened.
    prev_prev_opened = F.col("__p2_exists") & F.coalesce(F.col("__p2__opened"), F.lit(False))
    prev_own = F.when(
        F.col("__p1_exists"),
        F.col("__p1__n") - F.when(prev_prev_opened, F.col("__p1__nb")).otherwise(F.lit(0)),
    ).otherwise(F.lit(0))
    return s.select(*kc, "__a", "__nb", prev_opened.alias("__prev_opened"), prev_own.alias("__prev_own"))


def fixed_window_admit_inclusive(
    requests: DataFrame,
    keys: list[str] | None = None,
    max_requests: int = 5,
    window_size: int = 10,
) -> DataFrame:
    """The coded rolling rule (see the module docstring)."""
    keys = DEFAULT_KEYS if keys is None else keys
    if max_requests < 1:
        raise ValueError("max_requests must be at least 1")
    ranked = _ranked(requests, keys, window_size)
    summary = _window_summary(ranked, keys, window_size)
    kc = _key_cols(keys)
    joined = ranked.join(summary, [*kc, "__a"])
    boundary = F.pmod(F.col("__t"), F.lit(window_size)) == 0
    to_prev = boundary & F.col("__prev_opened")
    owner = F.when(to_prev, F.col("__a") - 1).otherwise(F.col("__a"))
    position = F.when(to_prev, F.col("__prev_own") + F.col("__r")).otherwise(
        F.col("__r") - F.when(F.col("__prev_opened"), F.col("__nb")).otherwise(F.lit(0))
    )
    start = owner * F.lit(window_size)
    return joined.select(
        "request_id",
        *keys,
        "ts",
        F.timestamp_seconds(start).alias("window_start"),
        F.timestamp_seconds(start + F.lit(window_size)).alias("window_end"),
        (position <= F.lit(max_requests)).alias("allowed"),
    )


def admission_summary(decisions: DataFrame, keys: list[str] | None = None, max_requests: int = 5) -> DataFrame:
    """Per key and window: allowed, denied and the share of the quota used."""
    keys = DEFAULT_KEYS if keys is None else keys
    agg = decisions.groupBy(*keys, "window_start").agg(
        F.max("window_end").alias("window_end"),
        F.count_if(F.col("allowed")).alias("allowed"),
        F.count_if(~F.col("allowed")).alias("denied"),
    )
    return agg.select(
        *keys,
        "window_start",
        "window_end",
        "allowed",
        "denied",
        (F.col("allowed") / F.lit(float(max_requests))).alias("quota_used"),
    )


def admission_by_path(requests: DataFrame, max_requests: int = 5, window_size: int = 10) -> DataFrame:
    """Per path (without its query), method (upper case) and window: how many
    requests were allowed and denied. The quota still counts per client."""
    ranked = _ranked(requests, DEFAULT_KEYS, window_size, ["path", "method"])
    start = F.col("__a") * F.lit(window_size)
    allowed = F.col("__r") <= max_requests
    where = [F.substring_index("path", "?", 1).alias("path"), F.upper("method").alias("method"), F.timestamp_seconds(start).alias("window_start"), F.timestamp_seconds(start + window_size).alias("window_end")]
    return ranked.groupBy(*where).agg(F.count_if(allowed).alias("allowed"), F.count_if(~allowed).alias("denied"))


# ---------------------------------------------------------------------------
# DuckDB statements over ``api_requests`` (client keys, 5 per 10 seconds).
# ---------------------------------------------------------------------------

_DISTINCT_REQUESTS_SQL = """
SELECT DISTINCT request_id, client_id, ts, CAST(floor(epoch(ts)) AS BIGINT) AS t FROM api_requests
"""

FIXED_WINDOW_ADMIT_SQL = f"""
WITH r AS ({_DISTINCT_REQUESTS_SQL})
SELECT request_id, client_id, ts, to_timestamp(t - t % 10) AS window_start, to_timestamp(t - t % 10 + 10) AS window_end,
       row_number() OVER (PARTITION BY client_id, t - t % 10 ORDER BY ts, request_id) <= 5 AS allowed
FROM r
"""

ADMISSION_SUMMARY_SQL = f"""
SELECT client_id, window_start, max(window_end) AS window_end,
       count(*) FILTER (WHERE allowed) AS allowed, count(*) FILTER (WHERE NOT allowed) AS denied,
       count(*) FILTER (WHERE allowed) / 5.0 AS quota_used
FROM ({FIXED_WINDOW_ADMIT_SQL}) d GROUP BY client_id, window_start
"""

ADMISSION_BY_PATH_SQL = f"""
SELECT split_part(path, '?', 1) AS path, upper(method) AS method, window_start, window_end,
       count(*) FILTER (WHERE allowed) AS allowed, count(*) FILTER (WHERE NOT allowed) AS denied
FROM ({FIXED_WINDOW_ADMIT_SQL}) d JOIN (SELECT DISTINCT request_id, path, method FROM api_requests) p USING (request_id)
GROUP BY ALL
"""


def _inclusive_fold_sql(partition: str, max_requests: int = 5, size: int = 10) -> str:
    """The coded rolling rule as a sequential fold (recursive CTE) per key."""
    key_eq = "r.k IS NOT DISTINCT FROM f.k"
    return f"""
WITH RECURSIVE r AS (
  SELECT request_id, client_id, ts, t, {partition} AS k,
         row_number() OVER (PARTITION BY {partition} ORDER BY ts, request_id) AS rn
  FROM ({_DISTINCT_REQUESTS_SQL}) q),
fold AS (
  SELECT k, rn, request_id, t - t % {size} AS ws, t - t % {size} + {size} AS we, 1 AS cnt, true AS allowed
  FROM r WHERE rn = 1
  UNION ALL
  SELECT r.k, r.rn, r.request_id,
         CASE WHEN r.t > f.we THEN r.t - r.t % {size} ELSE f.ws END,
         CASE WHEN r.t > f.we THEN r.t - r.t % {size} + {size} ELSE f.we END,
         CASE WHEN r.t > f.we THEN 1 WHEN f.cnt >= {max_requests} THEN f.cnt ELSE f.cnt + 1 END,
         CASE WHEN r.t > f.we THEN true WHEN f.cnt >= {max_requests} THEN false ELSE true END
  FROM fold f JOIN r ON {key_eq} AND r.rn = f.rn + 1)
SELECT r.request_id, r.client_id, r.ts, to_timestamp(f.ws) AS window_start, to_timestamp(f.we) AS window_end, f.allowed
FROM fold f JOIN r ON r.request_id = f.request_id
"""


FIXED_WINDOW_ADMIT_INCLUSIVE_SQL = _inclusive_fold_sql("client_id")
REQUEST_ADMISSION_JOB_SQL = (
    "SELECT request_id, ts, window_start, window_end, allowed FROM (" + _inclusive_fold_sql("0") + ") g"
)
