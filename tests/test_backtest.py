"""Drawdowns against a plain loop, and backtests that must not see the future."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from quarry.operators import drawdown
from quarry.plans import portfolio

MONTHS = [dt.date(2020 + m // 12, m % 12 + 1, 1) for m in range(40)]


def plain_drawdown(rets: list[float | None]) -> tuple:
    """Follow one value series month by month."""
    worst, best, series = 0.0, (None,) * 4, []
    for i, r in enumerate([*rets, None]):
        if r is not None:
            series = series or [(i - 1, 1.0)]
            series.append((i, series[-1][1] * (1 + r)))
            continue
        for k, (at, value) in enumerate(series):
            high = max(v for _, v in series[: k + 1])
            if value / high - 1 < worst:
                worst = value / high - 1
                back = next((j for j, v in series[k:] if v >= high), None)
                best = (max(j for j, v in series[:k] if v == high), at, back, None if back is None else back - at)
        series = []
    n = sum(r is not None for r in rets)
    return (n, worst if n else None, *best)


def test_drawdown_equals_a_plain_loop(spark):
    rng = random.Random(2)
    # Halves and doubles are exact, so that values tie with earlier highs and lows.
    series = {i: [rng.choice([-0.5, 0.0, 1.0, 1.0, -0.5, None if i % 3 else 0.0]) for _ in MONTHS[1:]] for i in range(30)}
    series |= {30: [None] * 39, 31: [0.5] * 39, 32: [-0.5] + [None] * 38, 33: [-1.0] + [0.5] * 38}
    rows = [("p", i, m, r) for i, rets in series.items() for m, r in zip(MONTHS[1:], rets, strict=True)]
    found = drawdown.portfolio_drawdown(spark.createDataFrame(rows, "portfolio_id string, version int, period date, ret double")).collect()
    assert len(found) == len(series)
    date = lambda i: None if i is None else MONTHS[i + 1]
    for r in found:
        n, worst, peak, trough, back, months = plain_drawdown(series[r.version])
        assert tuple(r)[2:] == (n, worst, date(peak), date(trough), date(back), months), r.version


@pytest.fixture(scope="module")
def small(spark, data_root, tmp_path_factory):
    """A few portfolios, with all prices and with other prices after 2018."""
    source, roots = os.path.join(data_root, "sf0.001"), []
    bars = spark.read.parquet(f"{source}/price_bars.parquet")
    holdings = spark.read.parquet(f"{source}/portfolio_holdings.parquet")
    later = F.when(F.col("trade_date") > dt.date(2018, 12, 31), F.col("close") * (1 + F.dayofmonth("trade_date") / 10)).otherwise(F.col("close"))
    for changed in (bars, bars.withColumn("close", later)):
        root = str(tmp_path_factory.mktemp("prices"))
        changed.write.parquet(f"{root}/price_bars.parquet")
        holdings.write.parquet(f"{root}/portfolio_holdings.parquet")
        roots.append(root)
    return roots


def test_weights_don_t_depend_on_later_prices(spark, small, tmp_path):
    runs = [portfolio.run_allocation_backtest(spark, root, str(tmp_path / str(i)), range(2017, 2020)) for i, root in enumerate(small)]
    early, late = ([{(r.portfolio_id, r.as_of, r.symbol): (r.weight, r.ratio) for r in run.weights.where(c).collect()} for run in runs] for c in ("as_of <= '2018-12-31'", "as_of > '2018-12-31'"))
    assert early[0] and early[0].keys() == early[1].keys()
    assert all(early[0][k] == pytest.approx(early[1][k], abs=1e-6) for k in early[0])
    assert late[0] != late[1]

    # The weights are those that the optimiser gives for each date on its own.
    weights = runs[0].weights.collect()
    monthly = {(r.symbol, r.period): r.ret for r in portfolio.returns.price_panel(spark, spark.read.parquet(f"{small[0]}/price_bars.parquet")).collect()}
    rows = runs[0].comparison.collect()
    assert len(rows) == len({(r.portfolio_id, r.period) for r in rows}) == 12 * len({(w.portfolio_id, w.as_of) for w in weights})
    for r in rows:
        assert r.period.year == r.as_of.year + 1
        parts = [(w.weight, monthly[w.symbol, r.period]) for w in weights if (w.portfolio_id, w.as_of) == (r.portfolio_id, r.as_of)]
        expected = None if any(x is None for _, x in parts) else pytest.approx(sum(w * x for w, x in parts))
        assert r.new_ret == expected
        assert r.benchmark_ret == monthly["IDX_TOTAL", r.period]


def test_backtest_weights_equal_a_problem_of_that_date(spark, small, tmp_path):
    run = portfolio.run_allocation_backtest(spark, small[0], str(tmp_path / "one"), range(2018, 2020))
    rebalance = portfolio.run_portfolio_rebalance(spark, small[0], str(tmp_path / "two"), dt.date(2018, 12, 31))
    found = {(r.portfolio_id, r.symbol): r.weight for r in run.weights.where("as_of = '2018-12-31'").collect()}
    alone = {(r.portfolio_id, r.symbol): r.weight for r in rebalance.new_weights.collect()}
    assert found.keys() == alone.keys()
    assert all(found[k] == pytest.approx(alone[k], abs=1e-6) for k in found)
