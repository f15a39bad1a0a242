"""Corpus pipeline: from raw documents to packed training sequences.

Toxic documents and those of poor quality go, lines that a source repeats are
cut, one document of each group of near copies stays, and what is left is packed.
Every stage works on all documents that the stages before it have kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.boilerplate import drop_frequent_lines
from quarry.llm.packing import pack_documents
from quarry.llm.quality_forest import fit_quality, rate_quality
from quarry.llm.set_join import similar_groups
from quarry.llm.staging import staged
from quarry.llm.subwords import tokenizer_json
from quarry.llm.toxicity import judge_toxicity


def _keep(docs: DataFrame, rate: Callable[[DataFrame, list[str]], DataFrame], good: Column) -> DataFrame:
    """The documents whose rating is good, with their own columns; these are
    renamed meanwhile, so that none can clash with a rating's."""
    names = {c: f"__{c}" for c in docs.columns if c not in ("doc_id", "text", "lang")}
    rated = docs.withColumnsRenamed(names)
    kept = rate(rated, rated.columns).where(good).select(*rated.columns)
    return kept.withColumnsRenamed({v: k for k, v in names.items()})


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxicity threshold of their language."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return _keep(docs, lambda d, keep: judge_toxicity(d, labels, keep), ~F.col("toxic"))


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    forest = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _keep(docs, lambda d, keep: rate_quality(d, forest, keep), F.col("kept"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that their source repeats; ``n_chars``
    follows the text."""
    names = {c: f"__{c}" for c in docs.columns if c not in ("text", "source")}
    cut = drop_frequent_lines(docs.withColumnsRenamed(names)).withColumnRenamed("dropped_lines", "__dropped")
    size = F.when(F.col("__dropped") > 0, F.length("text")).otherwise(F.col("__n_chars")).cast(docs.schema["n_chars"].dataType)
    return cut.withColumn("__n_chars", size).drop("__dropped").withColumnsRenamed({v: k for k, v in names.items()}).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that of the smallest doc_id, of each group whose sets of
    five-word n-grams are linked by a similarity of 0.8 or more. Documents
    without an id stay. Rows with the same doc_id and text count as one document
    and one of them stays; different texts with the same doc_id are different
    documents."""
    keyed = docs.withColumn("__row", F.xxhash64("doc_id", "text"))
    groups = similar_groups(keyed.select(F.col("__row").alias("doc_id"), "text"), size=5, percent=80)
    groups = groups.select(F.col("doc_id").alias("__row"), F.col("component_id").alias("component")).distinct()
    rows = keyed.where("doc_id is not null").groupBy("__row").agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("n"))
    rows = staged(rows.join(groups, "__row"), "copy-rows")
    first = rows.groupBy("component").agg(F.min(F.struct("id", "__row")).alias("first")).select(F.col("first.__row").alias("__row"))
    left = keyed.join(rows.join(first, "__row", "left_anti").select("__row"), "__row", "left_anti")
    again = rows.where("n > 1").select("__row")
    once = left.join(again, "__row", "left_semi").dropDuplicates(["__row"])
    return left.join(again, "__row", "left_anti").unionByName(once).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 4096 tokens."""
    return pack_documents(docs, tokenizer_json())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor),
    ("line dedup", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to a folder's documents; each one's result is written to
    the shared checkpoint folder and read by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
