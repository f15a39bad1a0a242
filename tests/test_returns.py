"""Monthly returns and risk statistics on a small constructed price history."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np

from quarry.functions.stats import student_t_two_sided_p
from quarry.operators import returns, risk
from pyspark.sql import functions as F


def bars(spark, rows):
    return spark.createDataFrame(
        [(s, d, o, c, dt.datetime(2025, 1, 1)) for s, d, o, c in rows],
        "symbol string, trade_date date, open double, close double, loaded_at timestamp",
    )


def test_monthly_returns_first_open_gaps_and_zero_divisor(spark):
    rows = [
        ("A", dt.date(2024, 1, 2), 10.0, 11.0), ("A", dt.date(2024, 1, 31), 11.0, 12.0),
        ("A", dt.date(2024, 3, 5), 12.0, 15.0),
        ("Z", dt.date(2024, 1, 3), 0.0, 0.0), ("Z", dt.date(2024, 2, 3), 1.0, 2.0),
    ]
    out = {(r.symbol, r.period): r.ret for r in returns.monthly_returns(bars(spark, rows)).collect()}
    assert out[("A", dt.date(2024, 1, 1))] == 12.0 / 10.0 - 1
    assert out[("A", dt.date(2024, 3, 1))] == 15.0 / 12.0 - 1
    assert ("A", dt.date(2024, 2, 1)) not in out
    assert out[("Z", dt.date(2024, 1, 1))] is None and out[("Z", dt.date(2024, 2, 1))] is None


def test_clean_bars_latest_load_then_largest_close(spark):
    df = spark.createDataFrame(
        [("A", dt.date(2024, 1, 2), 1.0, 5.0, dt.datetime(2025, 1, 1)),
         ("A", dt.date(2024, 1, 2), 1.0, 7.0, dt.datetime(2025, 1, 2)),
         ("A", dt.date(2024, 1, 2), 1.0, None, dt.datetime(2025, 1, 2)),
         ("A", dt.date(2024, 1, 2), 1.0, 6.0, dt.datetime(2025, 1, 2))],
        "symbol string, trade_date date, open double, close double, loaded_at timestamp",
    )
    assert returns.clean_bars(df).collect()[0].close == 7.0


def test_risk_statistics_match_numpy(spark):
    rng = np.random.default_rng(1)
    months = [dt.date(2022 + (m // 12), m % 12 + 1, 1) for m in range(24)]
    bench = rng.normal(0.01, 0.04, 24)
    asset = 0.002 + 1.3 * bench + rng.normal(0, 0.02, 24)
    rows = [(p, "IDX_TOTAL", float(b)) for p, b in zip(months, bench)]
    rows += [(p, "A", float(a)) for p, a in zip(months, asset)]
    rows += [(p, "GAP", None if i == 5 else 0.01) for i, p in enumerate(reversed(months))]
    panel = spark.createDataFrame(rows, "period date, symbol string, ret double")
    rep = {r.symbol: r for r in risk.asset_risk_report(panel).collect()}
    last_a, last_b = asset[-12:], bench[-12:]
    assert math.isclose(rep["A"].volatility, np.std(last_a, ddof=1) * math.sqrt(12), rel_tol=1e-12)
    assert math.isclose(rep["A"].tracking_error, np.std(last_a - last_b, ddof=1) * math.sqrt(12), rel_tol=1e-12)
    beta, alpha = np.polyfit(last_b, last_a, 1)
    assert math.isclose(rep["A"].beta, beta, rel_tol=1e-9) and math.isclose(rep["A"].alpha, alpha, rel_tol=1e-7)
    assert math.isclose(rep["A"].return_24, (1 + asset.mean()) ** 24 - 1, rel_tol=1e-12)
    assert rep["IDX_TOTAL"].beta == 1.0 and rep["IDX_TOTAL"].alpha == 0.0 and rep["IDX_TOTAL"].tracking_error == 0.0
    assert rep["GAP"].n_obs == 11 and rep["GAP"].volatility is None and rep["GAP"].mean_12 is None


def test_sharpe_known_case(spark):
    df = spark.createDataFrame([(0.3057, 0.1678823)], "r double, v double")
    value = df.select(((F.col("r") - risk.RISK_FREE) / F.col("v")).alias("s")).collect()[0].s
    assert round(value, 2) == 1.82


def test_student_t_tail_probabilities(spark):
    df = spark.createDataFrame([(2.228138851986273,), (0.0,), (1.812461122811676,), (None,)], "t double")
    for dof, expected in ((10, [0.05, 1.0, 0.1, None]),):
        got = [r.p for r in df.select(student_t_two_sided_p(F.col("t"), dof).alias("p")).collect()]
        for g, e in zip(got, expected):
            assert (g is None and e is None) or abs(g - e) < 1e-9
    one = spark.createDataFrame([(1.0,)], "t double").select(student_t_two_sided_p(F.col("t"), 1).alias("p")).collect()
    assert abs(one[0].p - 0.5) < 1e-12


def test_align_returns_fills_every_period_for_every_symbol(spark):
    rows = [
        ("A", dt.date(2024, 1, 2), 10.0, 11.0), ("A", dt.date(2024, 3, 5), 11.0, 12.0),
        ("B", dt.date(2024, 2, 3), 5.0, 6.0),
    ]
    rets = returns.monthly_returns(bars(spark, rows))
    symbols = spark.createDataFrame([("A",), ("B",), ("NONE",)], "symbol string")
    panel = returns.align_returns(rets, symbols).collect()
    periods = {dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)}
    assert {(r.symbol, r.period) for r in panel} == {(s, p) for s in ("A", "B", "NONE") for p in periods}
    got = {(r.symbol, r.period): r.ret for r in panel}
    assert got[("NONE", dt.date(2024, 2, 1))] is None and got[("A", dt.date(2024, 2, 1))] is None
    assert got[("B", dt.date(2024, 2, 1))] == 6.0 / 5.0 - 1


def test_period_list_is_sorted_and_distinct(spark):
    periods = spark.createDataFrame([(dt.date(2024, m, 1),) for m in (3, 1, 2, 1)], "period date")
    values = spark.range(1).select(returns.period_values(periods)).first()[0]
    assert values == [dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)]
