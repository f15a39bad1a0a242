"""Spark session settings and shared-storage helpers.

Every job in the package runs on a plain SparkSession. The settings below are
the ones the operators rely on: UTC session time (event times are UTC), ANSI
mode (errors instead of silent overflow; the operators use ``try_divide`` where
a zero denominator is legal), and adaptive execution so shuffle partition counts
and skewed joins are re-planned at runtime.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # The JVM never compiles a method of more than 8,000 bytes: wide projections,
    # as of decoded messages, are to be generated in smaller ones.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Of a repeated field in a JSON message the last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "quarry",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the package's required settings.

    On a cluster leave ``master`` unset so the launcher decides; pass
    ``shuffle_partitions`` sized to the data (AQE coalesces small ones).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_session_defaults(spark)
    return spark


def apply_session_defaults(spark: SparkSession) -> None:
    """Set the runtime SQL settings the operators depend on."""
    for key, value in SESSION_DEFAULTS.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and staged tables.

    Read from the SparkContext or ``spark.checkpoint.dir``. There is no local
    fallback on purpose: a machine-local folder would not survive the loss of
    an executor, so the caller (or the cluster config) must name one.
    """
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return str(found)
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir
    raise RuntimeError(
        "No checkpoint folder: set spark.checkpoint.dir to a shared location "
        "(or call SparkContext.setCheckpointDir) before running this job."
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"
