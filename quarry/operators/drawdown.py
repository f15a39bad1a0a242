"""Falls of portfolio values from an earlier high, and the time to recover."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.portfolio import PF_KEYS, PORTFOLIO_RETURNS_SQL


def portfolio_drawdown(returns: DataFrame) -> DataFrame:
    """The deepest fall of each portfolio version's value, from monthly returns.

    A value series starts at 1 one month before its first return. A missing
    return ends it, and the next return starts a new one, whose highs and
    recoveries are its own. Of equal falls the earliest counts, and of equal
    highs the latest. A version that never falls has a drawdown of 0 and no
    dates; one without returns has 0 months and no drawdown.

    Windows hold one version's months, a few hundred rows at most.
    """
    by_month = Window.partitionBy(*PF_KEYS).orderBy("period")
    run = Window.partitionBy(*PF_KEYS, "run").orderBy("period")
    upto, after = run.rowsBetween(Window.unboundedPreceding, 0), run.rowsBetween(1, Window.unboundedFollowing)
    known = F.col("ret").isNotNull()
    valued = (
        returns.select(*PF_KEYS, "period", "ret", F.row_number().over(by_month).alias("at"), F.count_if(~known).over(by_month).alias("run"))
        .withColumn("value", F.when(known, F.product(F.when(known, 1 + F.col("ret"))).over(upto)))
        .withColumn("high", F.greatest(F.lit(1.0), F.max("value").over(upto)))
        .withColumn("start", F.add_months(F.min(F.when(known, F.col("period"))).over(run.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)), -1))
    )
    # A value reaches the high again where it is itself the highest so far.
    top = F.when(F.col("value") >= F.col("high"), F.struct("period", "at"))
    falls = valued.select(
        *PF_KEYS,
        "ret",
        F.when(known, F.col("value") / F.col("high") - 1).alias("fall"),
        F.struct(
            F.coalesce(F.last(top, ignorenulls=True).over(upto)["period"], F.col("start")).alias("peak"),
            F.col("period").alias("trough"),
            F.first(top, ignorenulls=True).over(after).alias("back"),
            "at",
        ).alias("dates"),
    )
    deepest = falls.groupBy(*PF_KEYS).agg(
        F.count("ret").cast("int").alias("months"),
        F.min("fall").alias("max_drawdown"),
        F.min(F.when(F.col("fall") < 0, F.struct("fall", F.col("dates.trough"), "dates")))["dates"].alias("d"),
    )
    return deepest.select(
        *PF_KEYS,
        "months",
        "max_drawdown",
        "d.peak",
        "d.trough",
        F.col("d.back.period").alias("recovery"),
        (F.col("d.back.at") - F.col("d.at")).cast("int").alias("recovery_months"),
    )


PORTFOLIO_DRAWDOWN_SQL = f"""
WITH r AS (
  SELECT portfolio_id, version, period, ret,
         row_number() OVER (PARTITION BY portfolio_id, version ORDER BY period) AS place,
         count(*) FILTER (ret IS NULL) OVER (PARTITION BY portfolio_id, version ORDER BY period) AS run
  FROM ({PORTFOLIO_RETURNS_SQL})),
ends AS (
  SELECT portfolio_id, version, run, place, period, ret FROM r WHERE ret IS NOT NULL
  UNION ALL
  SELECT portfolio_id, version, run, min(place) - 1, (min(period) - INTERVAL 1 MONTH)::DATE, 0.0
  FROM r WHERE ret IS NOT NULL GROUP BY ALL),
v AS (
  SELECT *, product(1 + ret) OVER (PARTITION BY portfolio_id, version, run ORDER BY period
                                   ROWS UNBOUNDED PRECEDING) AS value FROM ends),
h AS (
  SELECT *, max(value) OVER (PARTITION BY portfolio_id, version, run ORDER BY period) AS high FROM v),
worst AS (
  SELECT portfolio_id, version, run, place, period, high, value / high - 1 AS fall FROM h WHERE value < high
  QUALIFY row_number() OVER (PARTITION BY portfolio_id, version ORDER BY value / high - 1, period) = 1),
dated AS (
  SELECT w.portfolio_id, w.version, w.fall, w.period AS trough,
         max(h.period) FILTER (h.period < w.period AND h.value >= w.high) AS peak,
         min(h.period) FILTER (h.period > w.period AND h.value >= w.high) AS recovery,
         min(h.place) FILTER (h.period > w.period AND h.value >= w.high) - w.place AS recovery_months
  FROM worst w JOIN h USING (portfolio_id, version, run) GROUP BY w.portfolio_id, w.version, w.fall, w.period, w.place)
SELECT portfolio_id, version, count(r.ret)::INT AS months,
       CASE WHEN count(r.ret) > 0 THEN coalesce(any_value(d.fall), 0.0) END AS max_drawdown,
       any_value(d.peak) AS peak, any_value(d.trough) AS trough, any_value(d.recovery) AS recovery,
       any_value(d.recovery_months)::INT AS recovery_months
FROM r LEFT JOIN dated d USING (portfolio_id, version) GROUP BY portfolio_id, version
"""
