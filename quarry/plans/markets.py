"""Price and risk jobs over a folder of tables (``price_bars`` and friends)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import returns, risk
from quarry.session import apply_session_defaults, scratch_path
from quarry.sources.tables import read_table


def _bars(spark: SparkSession, base_dir: str) -> DataFrame:
    apply_session_defaults(spark)
    return read_table(spark, base_dir, "price_bars")


def _panel(spark: SparkSession, base_dir: str) -> DataFrame:
    return returns.price_panel(spark, _bars(spark, base_dir))


def load_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return returns.load_prices(spark, _bars(spark, base_dir))


def monthly_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    return returns.monthly_returns(returns.clean_bars(_bars(spark, base_dir)))


def align_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    return _panel(spark, base_dir)


def trailing_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    return returns.trailing_periods(_panel(spark, base_dir))


def volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    return risk.volatility(_panel(spark, base_dir))


def tracking_error(spark: SparkSession, base_dir: str) -> DataFrame:
    return risk.tracking_error(_panel(spark, base_dir))


def mean_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    return risk.mean_returns(_panel(spark, base_dir))


def horizon_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    return risk.horizon_returns(_panel(spark, base_dir))


def sharpe_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    return risk.sharpe_ratio(_panel(spark, base_dir))


def capm(spark: SparkSession, base_dir: str) -> DataFrame:
    return risk.capm(_panel(spark, base_dir))


def capm_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return risk.capm_summary(_panel(spark, base_dir))


def treynor_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    return risk.treynor_ratio(_panel(spark, base_dir))


def asset_risk_report(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Write the report table to ``target`` and return it as read back."""
    target = target or scratch_path(spark, "asset_risk_report")
    risk.asset_risk_report(_panel(spark, base_dir)).write.parquet(target)
    return spark.read.parquet(target)
