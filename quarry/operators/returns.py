"""Daily bars -> clean prices -> monthly returns -> aligned return panel.

Price data is kept **long** (``symbol, date, value``): a portfolio, a benchmark
and an asset are all just series, and every statistic is a grouped aggregate
over symbols instead of hand-written code per ticker. Windows are partitioned
by symbol (or by allocation problem), so each window sort holds one series of
monthly rows or one universe's trading days, never a whole table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

DEFAULT_START = dt.date(2016, 1, 4)
DEFAULT_END = dt.date(2024, 12, 31)
BENCHMARK = "IDX_TOTAL"
HORIZONS = (12, 18, 24)


def clean_bars(bars: DataFrame) -> DataFrame:
    """One bar per (symbol, trade_date): the latest load wins; among rows of
    the same load, the largest close (nulls last), then the largest open."""
    pick = F.struct(
        F.col("loaded_at"),
        F.col("close").isNotNull(),
        F.col("close"),
        F.col("open"),
    )
    return bars.groupBy("symbol", "trade_date").agg(
        F.max_by(F.struct("open", "close"), pick).alias("bar")
    ).select("symbol", "trade_date", F.col("bar.open").alias("open"), F.col("bar.close").alias("close"))


def load_prices(
    spark: SparkSession,
    bars: DataFrame,
    symbols: list[str] | None = None,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
) -> DataFrame:
    """Open and close per requested symbol (default: every symbol of the table)
    and day in ``[start, end]``.

    Requested symbols without any bar in range give one row with null date and
    prices and ``missing`` true. Symbols are exact text. The symbol and date
    filters reach the Parquet scan.
    """
    selected = bars.filter(F.col("trade_date").between(F.lit(start), F.lit(end)))
    if symbols is not None:
        selected = selected.filter(F.col("symbol").isin(list(symbols)))
    found = clean_bars(selected).withColumn("missing", F.lit(False))
    if symbols is None:
        wanted = bars.select("symbol").distinct()
    else:
        wanted = spark.createDataFrame([(s,) for s in dict.fromkeys(symbols)], "symbol string")
    missing = wanted.join(selected.select("symbol").distinct(), "symbol", "left_anti").select(
        "symbol",
        F.lit(None).cast("date").alias("trade_date"),
        F.lit(None).cast("double").alias("open"),
        F.lit(None).cast("double").alias("close"),
        F.lit(True).alias("missing"),
    )
    return found.unionByName(missing)


def monthly_returns(prices: DataFrame, price_col: str = "close") -> DataFrame:
    """Last-close to last-close return per symbol and calendar month.

    The first month of a symbol is measured from the open of its first bar; a
    zero or null divisor gives a null return; a partial last month is kept.
    """
    bars = prices.filter(F.col(price_col).isNotNull())
    months = bars.groupBy("symbol", F.trunc("trade_date", "month").alias("period")).agg(
        F.max_by(F.col(price_col), F.col("trade_date")).alias("close_last"),
        F.min_by(F.col("open"), F.col("trade_date")).alias("first_open"),
    )
    w = Window.partitionBy("symbol").orderBy("period")
    prev = F.lag("close_last").over(w)
    divisor = F.when(prev.isNull(), F.col("first_open")).otherwise(prev)
    ret = F.when(divisor != 0, F.try_divide(F.col("close_last"), divisor) - 1)
    return months.select("symbol", "period", "close_last", ret.alias("ret"))


def period_values(periods: DataFrame) -> Column:
    """Sorted distinct values of the one-column frame ``periods`` as one array,
    a scalar subquery. Its length is the number of calendar months."""
    col = periods.columns[0]
    return periods.agg(F.sort_array(F.collect_set(col))).scalar()


def explode_periods(df: DataFrame, periods: Column, name: str = "period") -> DataFrame:
    """``df`` with one row per input row and period of ``periods``."""
    return df.withColumn("__periods", periods).withColumn(name, F.explode("__periods")).drop("__periods")


def align_returns(returns: DataFrame, symbols: DataFrame) -> DataFrame:
    """Long panel of every period (any symbol has a return row) x every symbol
    of ``symbols`` (one column ``symbol``), ret null where missing.

    The periods are one array, attached to every symbol as a scalar subquery.
    """
    periods = period_values(returns.join(symbols, "symbol", "left_semi").select("period"))
    grid = explode_periods(symbols.select("symbol").distinct(), periods)
    return grid.join(returns.select("symbol", "period", "ret"), ["symbol", "period"], "left").select(
        "period", "symbol", "ret"
    )


def period_recency(panel: DataFrame) -> DataFrame:
    """Distinct periods of a panel numbered 1 (latest), 2, ... (one small
    partition: the number of months, not of rows)."""
    periods = panel.select("period").distinct()
    return periods.withColumn("recency", F.row_number().over(Window.orderBy(F.col("period").desc())))


def trailing_periods(panel: DataFrame, ns: tuple[int, ...] = HORIZONS) -> DataFrame:
    """The ``n`` most recent periods of the panel, for each n in ``ns``."""
    recency = period_recency(panel).filter(F.col("recency") <= max(ns))
    windows = panel.join(F.broadcast(recency), "period")
    ns_col = F.explode(F.array(*[F.lit(n) for n in ns])).alias("n")
    return windows.select(ns_col, "period", "symbol", "ret", "recency").filter(F.col("recency") <= F.col("n"))


def price_panel(spark: SparkSession, bars: DataFrame, symbols: list[str] | None = None) -> DataFrame:
    """``align_returns`` over the clean bars of every symbol (or of ``symbols``)."""
    clean = clean_bars(bars)
    rets = monthly_returns(clean)
    if symbols is None:
        syms = bars.select("symbol").distinct()
    else:
        syms = spark.createDataFrame([(s,) for s in dict.fromkeys(symbols)], "symbol string")
    return align_returns(rets, syms)


# ---------------------------------------------------------------------------
# DuckDB statements over ``price_bars``.
# ---------------------------------------------------------------------------

CLEAN_BARS_SQL = """
SELECT symbol, trade_date, open, close FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, trade_date
                               ORDER BY loaded_at DESC, close DESC NULLS LAST, open DESC NULLS LAST) AS rn
  FROM price_bars) WHERE rn = 1
"""

# Clean bars of every symbol over the default date range.
LOAD_PRICES_SQL = f"""
SELECT symbol, trade_date, open, close, false AS missing
FROM ({CLEAN_BARS_SQL}) WHERE trade_date BETWEEN DATE '2016-01-04' AND DATE '2024-12-31'
"""

MONTHLY_RETURNS_SQL = f"""
WITH m AS (
  SELECT symbol, date_trunc('month', trade_date)::DATE AS period,
         arg_max(close, trade_date) AS close_last, arg_min(open, trade_date) AS first_open
  FROM ({CLEAN_BARS_SQL}) WHERE close IS NOT NULL GROUP BY ALL)
SELECT symbol, period, close_last,
       close_last / nullif(coalesce(lag(close_last) OVER (PARTITION BY symbol ORDER BY period), first_open), 0) - 1
         AS ret
FROM m
"""

ALIGN_RETURNS_SQL = f"""
WITH r AS ({MONTHLY_RETURNS_SQL}),
syms AS (SELECT DISTINCT symbol FROM price_bars),
periods AS (SELECT DISTINCT period FROM r)
SELECT p.period, s.symbol, r.ret FROM periods p CROSS JOIN syms s
LEFT JOIN r ON r.symbol = s.symbol AND r.period = p.period
"""

TRAILING_PERIODS_SQL = f"""
WITH panel AS ({ALIGN_RETURNS_SQL}),
rec AS (SELECT period, row_number() OVER (ORDER BY period DESC) AS recency FROM (SELECT DISTINCT period FROM panel)),
ns AS (SELECT unnest([12, 18, 24]) AS n)
SELECT ns.n, panel.period, panel.symbol, panel.ret, rec.recency
FROM panel JOIN rec USING (period) JOIN ns ON rec.recency <= ns.n
"""
