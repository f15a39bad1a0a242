"""Portfolio, grid and allocation jobs over a folder of tables."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import allocation, drawdown, portfolio, returns, risk
from quarry.session import apply_session_defaults, scratch_path
from quarry.sources.tables import read_table


def _bars(spark: SparkSession, base_dir: str) -> DataFrame:
    apply_session_defaults(spark)
    return read_table(spark, base_dir, "price_bars")


def _holdings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "portfolio_holdings")


def _problems(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "allocation_problems")


def _panel(spark: SparkSession, base_dir: str) -> DataFrame:
    return returns.price_panel(spark, _bars(spark, base_dir))


def portfolio_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    return portfolio.portfolio_returns(_panel(spark, base_dir), _holdings(spark, base_dir))


def portfolio_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    panel = _panel(spark, base_dir)
    pf = portfolio.portfolio_returns(panel, _holdings(spark, base_dir))
    return portfolio.portfolio_metrics(panel, pf)


def compare_portfolios(spark: SparkSession, base_dir: str) -> DataFrame:
    return portfolio.compare_portfolios(portfolio_metrics(spark, base_dir), _holdings(spark, base_dir))


def portfolio_drawdown(spark: SparkSession, base_dir: str) -> DataFrame:
    return drawdown.portfolio_drawdown(portfolio_returns(spark, base_dir))


def reallocation_outlook(spark: SparkSession, base_dir: str) -> DataFrame:
    return portfolio.reallocation_outlook(portfolio_metrics(spark, base_dir))


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    panel = _panel(spark, base_dir)
    holdings = _holdings(spark, base_dir)
    pf = portfolio.portfolio_returns(panel, holdings)
    return portfolio.correlation_matrix(panel, holdings, pf)


def rank_assets(spark: SparkSession, base_dir: str) -> DataFrame:
    sharpe = risk.sharpe_ratio(_panel(spark, base_dir))
    return portfolio.rank_assets(_holdings(spark, base_dir), sharpe)


def _grid_inputs(spark: SparkSession, base_dir: str):
    bars = _bars(spark, base_dir)
    monthly = returns.monthly_returns(returns.clean_bars(bars))
    ranks = rank_assets(spark, base_dir)
    return monthly, ranks


def two_asset_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    return portfolio.two_asset_grid(*_grid_inputs(spark, base_dir))


def three_asset_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    return portfolio.three_asset_grid(*_grid_inputs(spark, base_dir))


def grid_tangency(spark: SparkSession, base_dir: str) -> DataFrame:
    monthly, ranks = _grid_inputs(spark, base_dir)
    return portfolio.grid_tangency(monthly, ranks)


def common_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return allocation.common_dates(_bars(spark, base_dir), _problems(spark, base_dir))


def rolling_log_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    return allocation.rolling_log_returns(_bars(spark, base_dir), _problems(spark, base_dir))


def optimizer_moments(spark: SparkSession, base_dir: str) -> DataFrame:
    recent = allocation.recent_log_returns(_bars(spark, base_dir), _problems(spark, base_dir))
    return allocation.optimizer_moments(recent)


def asset_moments(spark: SparkSession, base_dir: str) -> DataFrame:
    monthly = returns.monthly_returns(returns.clean_bars(_bars(spark, base_dir)))
    return allocation.asset_moments(monthly, _problems(spark, base_dir))


def efficient_frontier(spark: SparkSession, base_dir: str) -> DataFrame:
    return allocation.efficient_frontier(optimizer_moments(spark, base_dir), _problems(spark, base_dir))


def max_sharpe_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    return allocation.max_sharpe_weights(optimizer_moments(spark, base_dir), _problems(spark, base_dir))


REBALANCE_AS_OF = dt.date(2024, 12, 31)


@dataclass
class RebalanceRun:
    comparison: DataFrame
    new_weights: DataFrame
    out_dir: str


def run_portfolio_rebalance(
    spark: SparkSession,
    base_dir: str,
    out_dir: str | None = None,
    as_of: dt.date = REBALANCE_AS_OF,
    min_weight: float = 0.02,
    max_weight: float = 0.30,
) -> RebalanceRun:
    """Max-ratio weights over each portfolio's current (version 1) holdings,
    then old against new return, risk and Sharpe. Writes the new weights,
    then the comparison."""
    out_dir = out_dir or scratch_path(spark, "portfolio_rebalance")
    bars = _bars(spark, base_dir)
    holdings = _holdings(spark, base_dir)
    current = holdings.filter(F.col("version") == 1)
    problems = current.groupBy(F.col("portfolio_id")).agg(F.collect_set("symbol").alias("symbols")).select(
        "portfolio_id",
        F.lit(as_of).alias("as_of"),
        "symbols",
        F.lit(min_weight).alias("min_weight"),
        F.lit(max_weight).alias("max_weight"),
    )
    key = "portfolio_id"
    moments = allocation.optimizer_moments(allocation.recent_log_returns(bars, problems, key), key)
    weights = allocation.max_sharpe_weights(moments, problems, key)
    weights.write.mode("overwrite").parquet(f"{out_dir}/new_weights")
    new_w = spark.read.parquet(f"{out_dir}/new_weights")
    new_holdings = new_w.select(
        "portfolio_id",
        F.lit(2).alias("version"),
        "symbol",
        "weight",
        F.lit(None).cast("timestamp").alias("updated_at"),
    )
    both = current.select("portfolio_id", "version", "symbol", "weight", "updated_at").unionByName(new_holdings)
    panel = returns.price_panel(spark, bars)
    metrics = portfolio.portfolio_metrics(panel, portfolio.portfolio_returns(panel, both))
    comparison = metrics.select(
        "portfolio_id",
        F.when(F.col("version") == 1, F.lit("old")).otherwise(F.lit("new")).alias("allocation"),
        "n_obs",
        "return_12",
        "volatility",
        "sharpe",
    )
    comparison.write.mode("overwrite").parquet(f"{out_dir}/comparison")
    return RebalanceRun(spark.read.parquet(f"{out_dir}/comparison"), new_w, out_dir)


def portfolio_rebalance_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_portfolio_rebalance(spark, base_dir).comparison


BACKTEST_YEARS = range(2016, 2024)


@dataclass
class BacktestRun:
    """Monthly returns of the chosen weights, the current ones and the benchmark,
    and the weights themselves by portfolio, decision date and symbol."""

    comparison: DataFrame
    weights: DataFrame
    out_dir: str


def run_allocation_backtest(
    spark: SparkSession,
    base_dir: str,
    out_dir: str | None = None,
    years: range = BACKTEST_YEARS,
    min_weight: float = 0.02,
    max_weight: float = 0.30,
) -> BacktestRun:
    """Choose max-ratio weights for each portfolio's current holdings at the end
    of each year, from prices up to then, and follow them through the next year.

    A month's return is null where a holding has none. A portfolio whose
    holdings have too few common dates, or whose bounds can't be met, has no
    rows for that year."""
    out_dir = out_dir or scratch_path(spark, "allocation_backtest")
    bars = _bars(spark, base_dir)
    current = _holdings(spark, base_dir).filter(F.col("version") == 1)
    as_ofs = [dt.date(year, 12, 31) for year in years]
    held = current.groupBy("portfolio_id").agg(F.collect_set("symbol").alias("symbols"))
    logs = allocation.rolling_log_returns(bars, held.withColumn("as_of", F.lit(max(as_ofs))), "portfolio_id")
    # One problem per portfolio and decision date; the date has a fixed length.
    problem = F.concat_ws(" ", F.col("as_of").cast("string"), "portfolio_id").alias("problem_id")
    known = allocation.returns_known_at(logs, as_ofs, "portfolio_id")
    moments = allocation.optimizer_moments(known.select(problem, "symbol", "trade_date", "log_ret"))
    bounds = held.select("portfolio_id", F.explode(F.array(*map(F.lit, as_ofs))).alias("as_of")).select(
        problem, F.lit(min_weight).alias("min_weight"), F.lit(max_weight).alias("max_weight")
    )
    chosen = allocation.max_sharpe_weights(moments, bounds).select(
        F.substring("problem_id", 12, 2**31 - 1).alias("portfolio_id"),
        F.substring("problem_id", 1, 10).cast("date").alias("as_of"),
        "symbol",
        "weight",
        "ratio",
    )
    chosen.write.mode("overwrite").parquet(f"{out_dir}/weights")
    weights = spark.read.parquet(f"{out_dir}/weights")

    panel = returns.price_panel(spark, bars).checkpoint()
    part = F.col("weight") * F.col("ret")
    followed = (
        weights.withColumn("year", F.year("as_of") + 1)
        .join(panel.withColumn("year", F.year("period")), ["symbol", "year"])
        .groupBy("portfolio_id", "period", "as_of", "ratio")
        .agg(F.when(F.count(part) == F.count(F.lit(1)), F.sum(part)).alias("new_ret"))
    )
    old = portfolio.portfolio_returns(panel, current).select("portfolio_id", "period", F.col("ret").alias("old_ret"))
    benchmark = panel.filter(F.col("symbol") == returns.BENCHMARK).select("period", F.col("ret").alias("benchmark_ret"))
    comparison = followed.join(old, ["portfolio_id", "period"], "left").join(benchmark, "period", "left")
    comparison.select("portfolio_id", "period", "as_of", "ratio", "new_ret", "old_ret", "benchmark_ret").write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/comparison")
    return BacktestRun(spark.read.parquet(f"{out_dir}/comparison"), weights, out_dir)


def allocation_backtest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """What year-end max-ratio weights would have returned in each next year."""
    return run_allocation_backtest(spark, base_dir).comparison
