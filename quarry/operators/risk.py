"""Risk and return statistics over the trailing months of a return panel.

Every statistic of the asset report is an aggregate expression in **one**
``groupBy(series).agg`` over the panel's last 24 months, with the benchmark's
return joined per period (a broadcast of at most 24 rows). A window that is
not complete gives null, never a statistic over fewer months. The same code
serves assets (key ``symbol``) and portfolios (key ``portfolio_id, version``).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from quarry.functions.stats import student_t_two_sided_p, student_t_two_sided_p_sql
from quarry.operators.returns import BENCHMARK, HORIZONS

RISK_FREE = 0.0001
WINDOW = 12


def benchmark_window(panel: DataFrame, benchmark: str = BENCHMARK, depth: int = max(HORIZONS)) -> DataFrame:
    """Panel rows of the ``depth`` latest periods with ``recency`` and the
    benchmark's return ``b`` of the same period.

    One aggregate per period (combined map-side, so it shuffles a row per
    period and task) yields both the period list and the benchmark return;
    its ``depth`` latest rows are numbered and broadcast back to the panel, so
    the panel is read twice through the same plan instead of once per branch.
    """
    per_period = panel.groupBy("period").agg(
        F.max(F.when(F.col("symbol") == F.lit(benchmark), F.col("ret"))).alias("b")
    )
    recency = per_period.withColumn("recency", F.row_number().over(Window.orderBy(F.col("period").desc())))
    return panel.join(F.broadcast(recency.filter(F.col("recency") <= depth)), "period")


def _in_window(col: Column, n: int) -> Column:
    return F.when(F.col("recency") <= n, col)


def series_stats(
    window: DataFrame,
    keys: list[str],
    rf: float = RISK_FREE,
    benchmark: str | None = BENCHMARK,
    n: int = WINDOW,
    horizons: tuple[int, ...] = HORIZONS,
) -> DataFrame:
    """All per-series statistics in one aggregate; see the module docstring."""
    ret, b = F.col("ret"), F.col("b")
    aggs = [
        F.count(_in_window(ret, n)).alias("n_obs"),
        F.stddev_samp(_in_window(ret, n)).alias("__sd"),
        F.count(_in_window(ret - b, n)).alias("__n_d"),
        F.stddev_samp(_in_window(ret - b, n)).alias("__sd_d"),
        F.regr_count(_in_window(ret, n), _in_window(b, n)).alias("__n_xy"),
        F.regr_sxx(_in_window(ret, n), _in_window(b, n)).alias("__sxx"),
        F.regr_sxy(_in_window(ret, n), _in_window(b, n)).alias("__sxy"),
        F.regr_syy(_in_window(ret, n), _in_window(b, n)).alias("__syy"),
        F.regr_avgx(_in_window(ret, n), _in_window(b, n)).alias("__avgx"),
        F.regr_avgy(_in_window(ret, n), _in_window(b, n)).alias("__avgy"),
    ]
    for h in horizons:
        aggs.append(F.avg(_in_window(ret, h)).alias(f"__mean_{h}"))
        aggs.append(F.count(_in_window(ret, h)).alias(f"__n_{h}"))
    stats = window.groupBy(*keys).agg(*aggs)

    vol = F.when(F.col("n_obs") == n, F.col("__sd") * F.lit(math.sqrt(12)))
    te = F.when(F.col("__n_d") == n, F.col("__sd_d") * F.lit(math.sqrt(12)))
    fit_ok = (F.col("__n_xy") == n) & (F.col("__sxx") > 0)
    beta = F.when(fit_ok, F.col("__sxy") / F.col("__sxx"))
    alpha = F.when(fit_ok, F.col("__avgy") - F.col("__sxy") / F.col("__sxx") * F.col("__avgx"))
    if benchmark is not None and keys == ["symbol"]:
        own = F.col("symbol") == F.lit(benchmark)
        beta = F.when(own & fit_ok, F.lit(1.0)).otherwise(beta)
        alpha = F.when(own & fit_ok, F.lit(0.0)).otherwise(alpha)
    cols = [F.col(k) for k in keys] + [
        F.col("n_obs").cast("int").alias("n_obs"),
        vol.alias("volatility"),
        te.alias("tracking_error"),
    ]
    for h in horizons:
        mean = F.when(F.col(f"__n_{h}") == h, F.col(f"__mean_{h}"))
        cols.append(mean.alias(f"mean_{h}"))
        cols.append((F.pow(F.lit(1.0) + mean, F.lit(float(h))) - F.lit(1.0)).alias(f"return_{h}"))
    cols += [
        alpha.alias("alpha"),
        beta.alias("beta"),
        F.col("__n_xy"),
        F.col("__sxx"),
        F.col("__sxy"),
        F.col("__syy"),
        F.col("__avgx"),
        F.col("__n_d"),
    ]
    out = stats.select(*cols)
    excess = F.col("return_12") - F.lit(rf)
    out = out.withColumn(
        "sharpe", F.when(F.col("volatility") != 0, F.try_divide(excess, F.col("volatility")))
    ).withColumn("treynor", F.when(F.col("beta") != 0, F.try_divide(excess, F.col("beta"))))
    return out


def asset_risk_report(panel: DataFrame, benchmark: str = BENCHMARK, rf: float = RISK_FREE) -> DataFrame:
    """One row per symbol of the panel with the report's twelve columns."""
    stats = series_stats(benchmark_window(panel, benchmark), ["symbol"], rf, benchmark)
    return stats.select(
        "symbol",
        "n_obs",
        "volatility",
        "tracking_error",
        "mean_12",
        "return_12",
        "return_18",
        "return_24",
        "sharpe",
        "alpha",
        "beta",
        "treynor",
    )


def capm_summary(panel: DataFrame, benchmark: str = BENCHMARK, n: int = WINDOW) -> DataFrame:
    """Regression summary of each symbol's returns on the benchmark's.

    A second aggregate over the window rows joined to their fit gives the
    residual quartiles (linear interpolation between order statistics).
    """
    window = benchmark_window(panel, benchmark)
    stats = series_stats(window, ["symbol"], RISK_FREE, benchmark, n)
    fit = stats.select("symbol", "alpha", "beta", "__sxx", "__sxy", "__syy", "__avgx")
    in_win = window.filter((F.col("recency") <= n) & F.col("ret").isNotNull() & F.col("b").isNotNull())
    resid = in_win.join(fit.filter(F.col("beta").isNotNull()), "symbol").select(
        "symbol", (F.col("ret") - F.col("alpha") - F.col("beta") * F.col("b")).alias("resid")
    )
    quartiles = resid.groupBy("symbol").agg(
        F.percentile("resid", [0.0, 0.25, 0.5, 0.75, 1.0]).alias("q")
    )
    s2 = (F.col("__syy") - F.col("__sxy") * F.col("__sxy") / F.col("__sxx")) / F.lit(float(n - 2))
    # The benchmark regressed on itself fits exactly: no residual variance.
    s2 = F.when(F.col("symbol") == F.lit(benchmark), F.lit(0.0)).otherwise(F.greatest(s2, F.lit(0.0)))
    se_beta = F.sqrt(s2 / F.col("__sxx"))
    se_alpha = F.sqrt(s2 * (F.lit(1.0 / n) + F.col("__avgx") * F.col("__avgx") / F.col("__sxx")))
    t_alpha = F.when(se_alpha != 0, F.col("alpha") / se_alpha)
    t_beta = F.when(se_beta != 0, F.col("beta") / se_beta)
    denom_r2 = F.col("__sxx") * F.col("__syy")
    r2 = F.when(denom_r2 != 0, F.col("__sxy") * F.col("__sxy") / denom_r2)
    ok = F.col("beta").isNotNull()
    out = fit.join(quartiles, "symbol", "left").select(
        "symbol",
        F.col("alpha"),
        F.col("beta"),
        F.when(ok, se_alpha).alias("se_alpha"),
        F.when(ok, se_beta).alias("se_beta"),
        F.when(ok, t_alpha).alias("t_alpha"),
        F.when(ok, t_beta).alias("t_beta"),
        F.when(ok, student_t_two_sided_p(t_alpha, n - 2)).alias("p_alpha"),
        F.when(ok, student_t_two_sided_p(t_beta, n - 2)).alias("p_beta"),
        F.when(ok, r2).alias("r2"),
        F.when(ok, F.lit(1.0) - (F.lit(1.0) - r2) * F.lit((n - 1) / (n - 2))).alias("adj_r2"),
        F.when(ok, t_beta * t_beta).alias("f_stat"),
        F.when(ok, F.sqrt(s2)).alias("sigma"),
        *[
            F.when(ok, F.col("q")[i]).alias(name)
            for i, name in enumerate(["resid_min", "resid_q1", "resid_median", "resid_q3", "resid_max"])
        ],
    )
    return out


def _pick(stats: DataFrame, *cols: str) -> DataFrame:
    return stats.select("symbol", *cols)


def volatility(panel: DataFrame) -> DataFrame:
    """Annualised sample volatility over the last 12 months."""
    return _pick(series_stats(benchmark_window(panel), ["symbol"]), "n_obs", "volatility")


def tracking_error(panel: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Annualised deviation of the return gap to the benchmark (12 months)."""
    stats = series_stats(benchmark_window(panel, benchmark), ["symbol"], benchmark=benchmark)
    return stats.select("symbol", F.col("__n_d").cast("int").alias("n_obs"), "tracking_error")


def mean_returns(panel: DataFrame) -> DataFrame:
    """Mean monthly return over 12, 18 and 24 months (null unless complete)."""
    return _pick(series_stats(benchmark_window(panel), ["symbol"]), "mean_12", "mean_18", "mean_24")


def horizon_returns(panel: DataFrame) -> DataFrame:
    """(1 + mean_h)^h - 1 for h of 12, 18 and 24."""
    return _pick(series_stats(benchmark_window(panel), ["symbol"]), "return_12", "return_18", "return_24")


def sharpe_ratio(panel: DataFrame, rf: float = RISK_FREE) -> DataFrame:
    """(return_12 - rf) / volatility."""
    return _pick(series_stats(benchmark_window(panel), ["symbol"], rf), "sharpe")


def capm(panel: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Least-squares alpha and beta on the benchmark over 12 months."""
    stats = series_stats(benchmark_window(panel, benchmark), ["symbol"], benchmark=benchmark)
    return stats.select("symbol", F.col("__n_xy").cast("int").alias("n_obs"), "alpha", "beta")


def treynor_ratio(panel: DataFrame, benchmark: str = BENCHMARK, rf: float = RISK_FREE) -> DataFrame:
    """(return_12 - rf) / beta."""
    return _pick(series_stats(benchmark_window(panel, benchmark), ["symbol"], rf, benchmark), "treynor")


# ---------------------------------------------------------------------------
# DuckDB statements over ``price_bars``.
# ---------------------------------------------------------------------------


def _window_sql(panel_sql: str, benchmark: str = BENCHMARK, depth: int = 24) -> str:
    return f"""
WITH panel AS ({panel_sql}),
rec AS (SELECT period, row_number() OVER (ORDER BY period DESC) AS recency FROM (SELECT DISTINCT period FROM panel)),
bm AS (SELECT period, ret AS b FROM panel WHERE symbol = '{benchmark}')
SELECT p.symbol, p.period, p.ret, r.recency, bm.b
FROM panel p JOIN rec r USING (period) LEFT JOIN bm USING (period) WHERE r.recency <= {depth}
"""


def stats_sql(panel_sql: str, benchmark: str = BENCHMARK, rf: float = RISK_FREE, n: int = WINDOW) -> str:
    """DuckDB statement of ``series_stats`` by symbol over a panel statement."""
    y = f"CASE WHEN recency <= {n} THEN ret END"
    x = f"CASE WHEN recency <= {n} THEN b END"
    d = f"CASE WHEN recency <= {n} THEN ret - b END"
    means = ",\n  ".join(
        f"avg(CASE WHEN recency <= {h} THEN ret END) AS m{h}, count(CASE WHEN recency <= {h} THEN ret END) AS n{h}"
        for h in HORIZONS
    )
    outs = ",\n  ".join(
        f"CASE WHEN n{h} = {h} THEN m{h} END AS mean_{h}, pow(1 + CASE WHEN n{h} = {h} THEN m{h} END, {h}) - 1 AS return_{h}"
        for h in HORIZONS
    )
    fit_ok = f"(nxy = {n} AND sxx > 0)"
    return f"""
WITH w AS ({_window_sql(panel_sql, benchmark)}),
a AS (
SELECT symbol, count({y}) AS n_obs, stddev_samp({y}) AS sd, count({d}) AS n_d, stddev_samp({d}) AS sd_d,
  regr_count({y}, {x}) AS nxy, regr_sxx({y}, {x}) AS sxx, regr_sxy({y}, {x}) AS sxy, regr_syy({y}, {x}) AS syy,
  regr_avgx({y}, {x}) AS avgx, regr_avgy({y}, {x}) AS avgy,
  {means}
FROM w GROUP BY symbol),
b AS (
SELECT symbol, CAST(n_obs AS INTEGER) AS n_obs,
  CASE WHEN n_obs = {n} THEN sd * sqrt(12) END AS volatility,
  CASE WHEN n_d = {n} THEN sd_d * sqrt(12) END AS tracking_error,
  CAST(n_d AS INTEGER) AS n_d, CAST(nxy AS INTEGER) AS nxy, sxx, sxy, syy, avgx,
  {outs},
  CASE WHEN {fit_ok} THEN CASE WHEN symbol = '{benchmark}' THEN 0.0 ELSE avgy - sxy / sxx * avgx END END AS alpha,
  CASE WHEN {fit_ok} THEN CASE WHEN symbol = '{benchmark}' THEN 1.0 ELSE sxy / sxx END END AS beta
FROM a)
SELECT *, CASE WHEN volatility <> 0 THEN (return_12 - {rf}) / volatility END AS sharpe,
       CASE WHEN beta <> 0 THEN (return_12 - {rf}) / beta END AS treynor
FROM b
"""


def _from_stats(cols: str) -> str:
    from quarry.operators.returns import ALIGN_RETURNS_SQL

    return f"SELECT {cols} FROM ({stats_sql(ALIGN_RETURNS_SQL)}) s"


ASSET_RISK_REPORT_SQL = _from_stats(
    "symbol, n_obs, volatility, tracking_error, mean_12, return_12, return_18, return_24, sharpe, alpha, beta, treynor"
)
VOLATILITY_SQL = _from_stats("symbol, n_obs, volatility")
TRACKING_ERROR_SQL = _from_stats("symbol, n_d AS n_obs, tracking_error")
MEAN_RETURNS_SQL = _from_stats("symbol, mean_12, mean_18, mean_24")
HORIZON_RETURNS_SQL = _from_stats("symbol, return_12, return_18, return_24")
SHARPE_RATIO_SQL = _from_stats("symbol, sharpe")
CAPM_SQL = _from_stats("symbol, nxy AS n_obs, alpha, beta")
TREYNOR_RATIO_SQL = _from_stats("symbol, treynor")


def _capm_summary_sql(n: int = WINDOW, benchmark: str = BENCHMARK) -> str:
    from quarry.operators.returns import ALIGN_RETURNS_SQL

    s2 = f"CASE WHEN symbol = '{benchmark}' THEN 0.0 ELSE greatest((syy - sxy * sxy / sxx) / {n - 2}, 0.0) END"
    se_b = f"sqrt(({s2}) / sxx)"
    se_a = f"sqrt(({s2}) * ({1.0 / n!r} + avgx * avgx / sxx))"
    t_a = f"CASE WHEN {se_a} <> 0 THEN alpha / {se_a} END"
    t_b = f"CASE WHEN {se_b} <> 0 THEN beta / {se_b} END"
    r2 = "CASE WHEN sxx * syy <> 0 THEN sxy * sxy / (sxx * syy) END"
    ok = "beta IS NOT NULL"
    q = ", ".join(
        f"quantile_cont(resid, {p}) AS {name}"
        for p, name in [(0.0, "resid_min"), (0.25, "resid_q1"), (0.5, "resid_median"), (0.75, "resid_q3"), (1.0, "resid_max")]
    )
    return f"""
WITH s AS ({stats_sql(ALIGN_RETURNS_SQL)}),
w AS ({_window_sql(ALIGN_RETURNS_SQL)}),
r AS (SELECT w.symbol, w.ret - s.alpha - s.beta * w.b AS resid FROM w JOIN s USING (symbol)
      WHERE w.recency <= {n} AND w.ret IS NOT NULL AND w.b IS NOT NULL AND s.beta IS NOT NULL),
q AS (SELECT symbol, {q} FROM r GROUP BY symbol)
SELECT s.symbol, alpha, beta,
  CASE WHEN {ok} THEN {se_a} END AS se_alpha, CASE WHEN {ok} THEN {se_b} END AS se_beta,
  CASE WHEN {ok} THEN {t_a} END AS t_alpha, CASE WHEN {ok} THEN {t_b} END AS t_beta,
  CASE WHEN {ok} THEN {student_t_two_sided_p_sql(t_a, n - 2)} END AS p_alpha,
  CASE WHEN {ok} THEN {student_t_two_sided_p_sql(t_b, n - 2)} END AS p_beta,
  CASE WHEN {ok} THEN {r2} END AS r2,
  CASE WHEN {ok} THEN 1 - (1 - ({r2})) * {(n - 1) / (n - 2)!r} END AS adj_r2,
  CASE WHEN {ok} THEN ({t_b}) * ({t_b}) END AS f_stat,
  CASE WHEN {ok} THEN sqrt({s2}) END AS sigma,
  q.resid_min, q.resid_q1, q.resid_median, q.resid_q3, q.resid_max
FROM s LEFT JOIN q USING (symbol)
"""


CAPM_SUMMARY_SQL = _capm_summary_sql()
