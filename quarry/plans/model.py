"""Purchase-model jobs: split, train, evaluate, score, save, register.

Training is the expensive step (200 boosting rounds), so one trained model
per session and input folder is kept in-process and shared by the jobs that
need it; every job still derives its inputs from the tables with Spark.
"""

from __future__ import annotations

import hashlib
import json
import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import drift, evaluation, features, model
from quarry.plans.shop import shop_events
from quarry.session import checkpoint_root, scratch_path
from quarry.sources.tables import read_table

REGISTERED_NAME = "purchase-predictor"


@dataclass
class TrainedPurchaseModel:
    features: DataFrame
    split: DataFrame
    train: DataFrame
    test: DataFrame
    layout: model.FeatureLayout
    model: object


_LOG = logging.getLogger(__name__)
_TRAINED: dict[tuple[str, str], TrainedPurchaseModel] = {}


def feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The per-user feature table, cut from its lineage (checkpointed to the
    shared checkpoint folder) because every model step reads it again."""
    return features.user_features(shop_events(spark, base_dir)).checkpoint(eager=True)


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Digest of the input files (path, length, modification time) and the
    training settings: a saved model is reused only for identical inputs."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = [json.dumps(model.GBT_PARAMS, sort_keys=True)]
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        for status in fs.listStatus(path):
            parts.append(f"{status.getPath().toString()}|{status.getLen()}|{status.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(parts)).encode()).hexdigest()[:24]


def model_store(spark: SparkSession, base_dir: str) -> str:
    topic = f"{base_dir.rstrip('/')}/shop_topic.parquet"
    return f"{checkpoint_root(spark).rstrip('/')}/purchase-models/{input_fingerprint(spark, [topic])}"


def trained_purchase_model(spark: SparkSession, base_dir: str, train_anew: bool = False) -> TrainedPurchaseModel:
    """Split, vocabulary and boosted trees for the feature table of
    ``base_dir``. The fitted model is saved as version 1 of a store keyed by
    the input fingerprint; later runs load it instead of training again, unless
    they ask to ``train_anew``."""
    store = model_store(spark, base_dir)
    key = (spark.sparkContext.applicationId, store)
    if train_anew or key not in _TRAINED:
        feats = feature_table(spark, base_dir)
        split = model.stratified_split(feats).checkpoint(eager=True)
        labeled = feats.join(split.select("user_id", "split"), "user_id")
        train = labeled.filter(F.col("split") == "train").drop("split")
        test = labeled.filter(F.col("split") == "test").drop("split")
        if not train_anew and model.saved_version_exists(spark, store, 1):
            fitted, layout = model.load_model(spark, store, 1)
        else:
            layout = model.learn_layout(train)
            fitted = model.train_classifier(model.design_matrix(train, layout))
            if not model.saved_version_exists(spark, store, 1):
                model.save_model(fitted, layout, store, 1)
        _TRAINED[key] = TrainedPurchaseModel(feats, split, train, test, layout, fitted)
    return _TRAINED[key]


def stratified_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the train and test feature tables; return each user's split."""
    train, test = run_split(spark, base_dir)
    label = lambda df, name: df.select("user_id", "did_purchase", F.lit(name).alias("split"))
    return label(train, "train").unionByName(label(test, "test"))


def run_split(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Write the train and test feature tables; return them as read back."""
    out_dir = out_dir or scratch_path(spark, "split")
    feats = feature_table(spark, base_dir)
    split = model.stratified_split(feats)
    labeled = feats.join(split.select("user_id", "split"), "user_id")
    labeled.write.mode("overwrite").partitionBy("split").parquet(out_dir)
    read = spark.read.parquet(out_dir)
    return read.filter(F.col("split") == "train").drop("split"), read.filter(F.col("split") == "test").drop("split")


def dataset_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    split = model.stratified_split(feature_table(spark, base_dir))
    rows = split.select("user_id", "did_purchase", "split")
    both = rows.unionByName(rows.withColumn("split", F.lit("all")))
    return evaluation_summary(both)


def evaluation_summary(rows: DataFrame) -> DataFrame:
    """Rows, users and share per split and label, plus a per-split total row
    with a null label (``rollup``)."""
    agg = rows.rollup("split", "did_purchase").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("user_id").alias("users")
    ).filter(F.col("split").isNotNull())
    totals = agg.filter(F.col("did_purchase").isNull()).select("split", F.col("rows").alias("__total"))
    return agg.join(totals, "split").select(
        "split",
        F.col("did_purchase").cast("int"),
        F.col("rows").cast("bigint"),
        F.col("users").cast("bigint"),
        (F.col("rows") / F.col("__total")).alias("share"),
    )


def select_model_inputs(spark: SparkSession, base_dir: str) -> DataFrame:
    return model.select_model_inputs(features.user_features(shop_events(spark, base_dir)))


def one_hot_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    return model.one_hot_vocabulary(features.user_features(shop_events(spark, base_dir)))


def design_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    feats = feature_table(spark, base_dir)
    return model.design_matrix(feats, model.learn_layout(feats)).select("user_id", "features", "did_purchase")


def train_purchase_model(spark: SparkSession, base_dir: str) -> DataFrame:
    t = trained_purchase_model(spark, base_dir)
    matrix = model.design_matrix(t.test, t.layout)
    return model.score(t.model, matrix, ["user_id", "did_purchase"], round_to=None)


def validation_loss_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    t = trained_purchase_model(spark, base_dir)
    return model.loss_curve(t.model, model.design_matrix(t.test, t.layout))


def score_users(spark: SparkSession, base_dir: str) -> DataFrame:
    t = trained_purchase_model(spark, base_dir)
    return model.score(t.model, model.design_matrix(t.features, t.layout, ["user_id"]), ["user_id"])


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    t = trained_purchase_model(spark, base_dir)
    return model.feature_importance(t.model, t.layout)


def model_save_load(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Save under a new version, load it in a new session, score both ways."""
    t = trained_purchase_model(spark, base_dir)
    root = root or scratch_path(spark, "models")
    version = 1
    model.save_model(t.model, t.layout, root, version)
    fresh = spark.newSession()
    loaded, layout = model.load_model(fresh, root, version)
    if layout != t.layout:
        raise RuntimeError("reloaded column list differs from the saved one")
    before = model.score(t.model, model.design_matrix(t.features, t.layout, ["user_id"]), ["user_id"])
    after = model.score(loaded, model.design_matrix(t.features, layout, ["user_id"]), ["user_id"]).select(
        "user_id", F.col("probability").alias("reloaded_probability")
    )
    return before.select("user_id", "probability").join(after, "user_id").withColumn(
        "same", F.col("probability") == F.col("reloaded_probability")
    )


def resolve_model_version(spark: SparkSession, base_dir: str, errors: str | None = None) -> DataFrame:
    """The version to deploy per name; names without one are written to the
    ``errors`` table and logged."""
    registry = read_table(spark, base_dir, "model_registry")
    versions = model.resolve_model_version(registry)
    errors = errors or scratch_path(spark, "unresolved_names")
    model.unresolved_names(registry, versions).write.parquet(errors)
    if missing := spark.read.parquet(errors).count():
        _LOG.error("%d model names have no ready version; see %s", missing, errors)
    return versions


@dataclass
class TrainingRun:
    run: DataFrame
    version: int
    out_dir: str


def run_purchase_model_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> TrainingRun:
    """Split (writing train and test), train, evaluate on the test rows, log
    the run, save the model with its columns and register a new version.

    ``out_dir`` keeps the runs, models and registered versions of all runs."""
    out_dir = out_dir or f"{checkpoint_root(spark).rstrip('/')}/purchase-runs/{input_fingerprint(spark, [f'{base_dir}/shop_topic.parquet'])}"
    run_id = uuid.uuid4().hex
    t = trained_purchase_model(spark, base_dir, train_anew=True)
    labeled = t.features.join(t.split.select("user_id", "split"), "user_id")
    labeled.write.mode("overwrite").partitionBy("split").parquet(f"{out_dir}/splits/{run_id}")
    scored = model.score(t.model, model.design_matrix(t.test, t.layout), ["user_id", "did_purchase"], round_to=None)
    scored = scored.withColumnRenamed("did_purchase", "label")
    counts = evaluation.metrics_from_counts(evaluation.confusion_matrix(scored))
    auc = evaluation.roc_auc(scored, score="probability").select("auc")
    sizes = t.split.agg(
        F.count_if(F.col("split") == "train").alias("train_size"),
        F.count_if(F.col("split") == "test").alias("test_size"),
    )
    run = counts.select(
        sizes.select("train_size").scalar().alias("train_size"),
        sizes.select("test_size").scalar().alias("test_size"),
        F.lit(len(t.layout.names)).cast("int").alias("n_features"),
        "tn", "fp", "fn", "tp", "accuracy", "precision", "recall", "f1",
        auc.scalar().alias("auc"),
    )
    params = {k: str(v) for k, v in model.GBT_PARAMS.items()}
    logged = run.withColumn("params", F.create_map(*[x for kv in params.items() for x in (F.lit(kv[0]), F.lit(kv[1]))]))
    logged.write.parquet(f"{out_dir}/runs/run_id={run_id}")
    registry = read_table(spark, base_dir, "model_registry")
    own = f"{out_dir}/registry"
    if model.path_exists(spark, own):
        registry = registry.unionByName(spark.read.schema(registry.schema).parquet(own))
    version = model.next_version(registry, REGISTERED_NAME)
    model.save_model(t.model, t.layout, f"{out_dir}/models", version)
    new_row = spark.createDataFrame(
        [(REGISTERED_NAME, str(version), "READY", f"{out_dir}/models/v{version}")],
        "name string, version string, status string, source string",
    ).select(
        "name", "version", F.lit(run_id).alias("run_id"), "status",
        F.current_timestamp().alias("created_at"), "source",
    )
    new_row.write.mode("append").parquet(own)
    return TrainingRun(spark.read.parquet(f"{out_dir}/runs/run_id={run_id}").drop("params"), version, out_dir)


def purchase_model_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_purchase_model_job(spark, base_dir).run


def score_requests_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deploy step as a batch job: resolve each model name's latest ready
    version, then score every request body with the saved model."""
    out_dir = scratch_path(spark, "request_scores")
    t = trained_purchase_model(spark, base_dir)
    registry = read_table(spark, base_dir, "model_registry")
    versions = model.resolve_model_version(registry)
    unresolved = model.unresolved_names(registry, versions)
    unresolved.write.mode("overwrite").parquet(f"{out_dir}/unresolved_names")
    requests = read_table(spark, base_dir, "scoring_requests")
    scored = model.score_requests(requests, versions, t.model, t.layout)
    scored.write.mode("overwrite").parquet(f"{out_dir}/scores")
    return spark.read.parquet(f"{out_dir}/scores")


@dataclass
class DriftRun:
    """The drift table as written, and each model's requests with an unreadable
    body; the folder also holds the counted ``values``."""

    drift: DataFrame
    invalid: dict[str, int]
    out_dir: str


def run_scoring_drift(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DriftRun:
    """Compare the inputs of all scoring requests with the user features that
    models learn from. Messages and request bodies are read once."""
    out_dir = out_dir or scratch_path(spark, "scoring_drift")
    numeric, texts = list(model.NUMERIC_INPUTS), list(model.CATEGORY_COLUMNS)
    learned = model.select_model_inputs(features.user_features(shop_events(spark, base_dir)))
    requests = read_table(spark, base_dir, "scoring_requests").select("model_name", "body")
    asked = model.request_inputs(requests, model.FeatureLayout(tuple(numeric), ()), number_text=model.JSON_NUMBER_PATTERN)
    counts = drift.count_values(learned, numeric, texts).unionByName(
        drift.count_values(asked, numeric, texts, F.col("model_name"), F.col("__valid"))
    )
    drift.deal_in_order(counts).write.mode("overwrite").parquet(f"{out_dir}/values")
    counts = spark.read.parquet(f"{out_dir}/values")
    drift.input_drift(counts, numeric + texts).write.mode("overwrite").parquet(f"{out_dir}/drift")
    drift.invalid_bodies(counts).write.mode("overwrite").parquet(f"{out_dir}/invalid_bodies")
    invalid = {r.model_name: r.invalid for r in spark.read.parquet(f"{out_dir}/invalid_bodies").collect()}
    _LOG.info("requests with an unreadable body, by model: %s", invalid)
    return DriftRun(spark.read.parquet(f"{out_dir}/drift"), invalid, out_dir)


def scoring_drift_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each model's requests are from the data behind it, per input."""
    return run_scoring_drift(spark, base_dir).drift
