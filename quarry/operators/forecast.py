"""Purchase forecast examples: what was known of each user at several dates, and
whether a purchase followed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.features import user_features


def feature_snapshots(events: DataFrame, moments: list[dt.datetime]) -> DataFrame:
    """The user feature table as it was at each of the ``moments`` (UTC), from the
    events before it; a row for every user with one. All come from one pass:
    an event counts for every moment after it."""
    later = F.filter(F.array(*[F.lit(m.strftime("%Y-%m-%dT%H:%M:%SZ")).cast("timestamp") for m in moments]), lambda m: F.col("event_time") < m)
    return user_features(events.withColumn("moment", F.explode(later)), ["moment", "user_id"])


def labelled_examples(snapshots: DataFrame, cutoffs: list[dt.datetime], days: int = 7) -> DataFrame:
    """Snapshots at the ``cutoffs`` with ``label``, 1 if the user purchased in the
    ``days`` that follow, else 0. ``snapshots`` must also hold the moments at
    which these end: the purchases known then and not at the cutoff lie between."""
    at = [c.strftime("%Y-%m-%dT%H:%M:%SZ") for c in cutoffs]
    then = snapshots.select("user_id", (F.col("moment") - F.make_dt_interval(F.lit(days))).alias("moment"), F.col("purchase_count").alias("__then"))
    known = snapshots.where(F.col("moment").isin(*[F.lit(x).cast("timestamp") for x in at]))
    label = (F.col("__then") > F.col("purchase_count")).cast("int").alias("label")
    return known.join(then, ["moment", "user_id"]).select(F.col("moment").alias("cutoff"), *[c for c in snapshots.columns if c not in ("moment", "did_purchase")], label)
