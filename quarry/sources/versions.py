"""A small table that is replaced as a whole, so readers never see half a change.

Every version is a folder of its own. It counts once Spark has marked it as
complete, and readers take the newest complete one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def latest_version(spark: SparkSession, root: str, below: int | None = None) -> int | None:
    """The newest complete version, if asked for below a number."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    path = hadoop.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    names = [(s.getPath(), s.getPath().getName()) for s in fs.listStatus(path) if s.isDirectory()]
    numbers = sorted((int(n[1:]), p) for p, n in names if n[:1] == "v" and n[1:].isdigit())
    for number, folder in reversed(numbers):
        if (below is None or number < below) and fs.exists(hadoop.Path(folder, "_SUCCESS")):
            return number
    return None


def read_version(spark: SparkSession, root: str, schema: str, below: int | None = None) -> DataFrame:
    """The newest complete version; an empty table if there is none."""
    number = latest_version(spark, root, below)
    if number is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/v{number}")


def write_version(df: DataFrame, root: str, number: int) -> None:
    """Write a version; the same number again replaces it."""
    df.write.mode("overwrite").parquet(f"{root}/v{number}")
