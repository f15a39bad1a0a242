"""Purchase model: stratified split, design matrix, boosted trees, scoring,
model versions.

* The split is exact and reproducible without a window over each label (which
  would put a whole label in one task): rows are ordered by a seeded 64-bit
  hash of the key, counted per (label, hash bucket), and only the one bucket
  where a label's quota ends is ranked row by row.
* The design matrix is one ``select`` of casts and equality tests against the
  saved vocabulary; unseen categories encode as all zeros.
* Training is ``pyspark.ml``'s ``GBTClassifier``; scoring is a plain
  ``transform``, row by row, so it also runs on streams.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from quarry.operators.features import FEATURE_COLUMNS, PRIMARY_ATTRIBUTES

LABEL = "did_purchase"
DROP_COLUMNS = ["user_id", "purchase_count"]
CATEGORY_COLUMNS = [out for _, out in PRIMARY_ATTRIBUTES]
NUMERIC_INPUTS = [
    c for c in FEATURE_COLUMNS if c not in DROP_COLUMNS and c != LABEL and c not in CATEGORY_COLUMNS
]

# Boosted-tree settings of the purchase model.
GBT_PARAMS = {
    "maxIter": 200,
    "maxDepth": 5,
    "stepSize": 0.1,
    "subsamplingRate": 0.8,
    "featureSubsetStrategy": "0.8",
    "lossType": "logistic",
    "seed": 42,
}

#: Training rows in one partition.
TRAIN_PARTITION_ROWS = 25_000

_HASH_BUCKET_BITS = 10


def split_quotas(counts: dict[int, int], test_size: float) -> dict[int, int]:
    """Test rows per label: ceil(test_size * n) shared out by largest
    remainder, ties to the smaller label."""
    n = sum(counts.values())
    n_test = math.ceil(test_size * n - 1e-12) if n else 0
    exact = {lab: n_test * c / n for lab, c in counts.items()} if n else {}
    quotas = {lab: math.floor(v) for lab, v in exact.items()}
    left = n_test - sum(quotas.values())
    order = sorted(exact, key=lambda lab: (-(exact[lab] - quotas[lab]), lab))
    for lab in order[:left]:
        quotas[lab] += 1
    return quotas


def stratified_split(
    features: DataFrame, label: str = LABEL, key: str = "user_id", test_size: float = 0.1, seed: int = 42
) -> DataFrame:
    """``key, label, split``: exactly the quota of each label goes to test,
    chosen by a seeded hash of the key (independent of partitioning)."""
    h = F.xxhash64(F.lit(seed), F.col(key))
    rows = features.select(key, label).withColumn("__h", h).withColumn(
        "__bucket", F.shiftrightunsigned(F.col("__h").bitwiseXOR(F.lit(-(2**63))), 64 - _HASH_BUCKET_BITS)
    )
    # Label counts are the only values that reach the driver (one per label).
    counts = {r[label]: r["n"] for r in rows.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = split_quotas(counts, test_size)
    spark = features.sparkSession
    quota_df = spark.createDataFrame([(k, v) for k, v in quotas.items()], f"{label} int, __quota long")
    per_bucket = rows.groupBy(label, "__bucket").agg(F.count(F.lit(1)).alias("__bn"))
    w = Window.partitionBy(label).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = per_bucket.withColumn("__cum", F.sum("__bn").over(w)).withColumn("__before", F.col("__cum") - F.col("__bn"))
    cum = cum.join(F.broadcast(quota_df), label, "left").fillna(0, ["__quota"])
    # Per label and bucket: all rows test, none, or the first (quota - before) by hash.
    plan = cum.select(
        label,
        "__bucket",
        F.when(F.col("__cum") <= F.col("__quota"), F.lit(-1))
        .when(F.col("__before") >= F.col("__quota"), F.lit(0))
        .otherwise(F.col("__quota") - F.col("__before"))
        .alias("__take"),
    )
    joined = rows.join(F.broadcast(plan), [label, "__bucket"])
    inner = Window.partitionBy(label, "__bucket").orderBy("__h", key)
    boundary = joined.filter(F.col("__take") > 0).withColumn("__rank", F.row_number().over(inner))
    settled = joined.filter(F.col("__take") <= 0).withColumn("__rank", F.lit(None).cast("int"))
    both = settled.unionByName(boundary)
    is_test = (F.col("__take") == -1) | ((F.col("__take") > 0) & (F.col("__rank") <= F.col("__take")))
    return both.select(key, F.col(label).cast("int").alias(label), F.when(is_test, "test").otherwise("train").alias("split"))


def select_model_inputs(features: DataFrame, label: str = LABEL, drop: list[str] | None = None) -> DataFrame:
    """The 22 numeric inputs, the four category columns and the label."""
    drop = DROP_COLUMNS if drop is None else drop
    numeric = [c for c in NUMERIC_INPUTS if c not in drop]
    return features.select(*numeric, *CATEGORY_COLUMNS, label)


def one_hot_vocabulary(train: DataFrame, numeric: list[str] | None = None) -> DataFrame:
    """Indicator columns learned from training rows: per category column the
    distinct non-null values in code-point order, first dropped; positions
    follow the numeric inputs."""
    numeric = NUMERIC_INPUTS if numeric is None else numeric
    pairs = F.explode(
        F.array(*[F.struct(F.lit(i).alias("ci"), F.lit(c).alias("source_column"), F.col(c).alias("value"))
                  for i, c in enumerate(CATEGORY_COLUMNS)])
    ).alias("p")
    values = train.select(pairs).select("p.*").filter(F.col("value").isNotNull()).distinct()
    per_col = Window.partitionBy("ci").orderBy("value")
    kept = values.withColumn("__r", F.row_number().over(per_col)).filter(F.col("__r") > 1)
    # The vocabulary has one row per category value: small, so one ordered window.
    ordered = kept.withColumn("position", F.row_number().over(Window.orderBy("ci", "value")) + F.lit(len(numeric)))
    return ordered.select(
        F.col("position").cast("int"),
        F.concat(F.col("source_column"), F.lit("_"), F.col("value")).alias("feature"),
        "source_column",
        "value",
    )


@dataclass(frozen=True)
class FeatureLayout:
    """Ordered design-matrix columns: numeric inputs, then indicators
    ``(feature, source_column, value)``."""

    numeric: tuple[str, ...]
    indicators: tuple[tuple[str, str, str], ...]

    @property
    def names(self) -> list[str]:
        return list(self.numeric) + [f for f, _, _ in self.indicators]

    def to_json(self) -> str:
        return json.dumps({"numeric": list(self.numeric), "indicators": [list(x) for x in self.indicators]})

    @staticmethod
    def from_json(text: str) -> "FeatureLayout":
        d = json.loads(text)
        return FeatureLayout(tuple(d["numeric"]), tuple(tuple(x) for x in d["indicators"]))


def learn_layout(train: DataFrame) -> FeatureLayout:
    """Collect the vocabulary (tens of rows) into a layout."""
    vocab = one_hot_vocabulary(train).orderBy("position").collect()
    return FeatureLayout(tuple(NUMERIC_INPUTS), tuple((r.feature, r.source_column, r.value) for r in vocab))


def design_columns(df: DataFrame, layout: FeatureLayout) -> list:
    """Column expressions of the design matrix in layout order."""
    present = set(df.columns)
    cols = []
    for c in layout.numeric:
        cols.append(F.coalesce(F.col(c).cast("double"), F.lit(0.0)) if c in present else F.lit(0.0))
    for _, source, value in layout.indicators:
        if source in present:
            cols.append(F.when(F.col(source) == F.lit(value), F.lit(1.0)).otherwise(F.lit(0.0)))
        else:
            cols.append(F.lit(0.0))
    return cols


def design_matrix(df: DataFrame, layout: FeatureLayout, keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns plus ``features`` (array<double> in layout order)."""
    keep = ["user_id", LABEL] if keep is None else keep
    return df.select(*keep, F.array(*design_columns(df, layout)).alias("features"))


def to_vectors(matrix: DataFrame) -> DataFrame:
    return matrix.withColumn("features", array_to_vector("features"))


def train_classifier(train_matrix: DataFrame, label: str = LABEL, params: dict | None = None) -> GBTClassificationModel:
    """Fit boosted trees on a design matrix. The input is hash-partitioned by
    key and sorted, so the seeded row sampling sees the same partitions on
    every run.

    Every level of every tree is a job over all partitions, over a thousand jobs
    in all, so their number follows the rows and not the session's setting: small
    partitions would take longer to start than to read. The matrix is written to
    the shared checkpoint folder first, or every task of every job would carry the
    whole plan that made it."""
    params = {**GBT_PARAMS, **(params or {})}
    spark = train_matrix.sparkSession
    parts = max(1, math.ceil(train_matrix.count() / TRAIN_PARTITION_ROWS))
    data = to_vectors(train_matrix).withColumn("label", F.col(label).cast("double"))
    data = data.repartition(parts, "user_id").sortWithinPartitions("user_id").select("features", "label")
    data = data.checkpoint()
    gbt = GBTClassifier(featuresCol="features", labelCol="label", **params)
    spark.sparkContext.setJobDescription("train boosted trees")
    try:
        return gbt.fit(data)
    finally:
        spark.sparkContext.setJobDescription(None)


def score(model: GBTClassificationModel, matrix: DataFrame, keep: list[str], round_to: int | None = 4) -> DataFrame:
    """``keep`` columns plus ``prediction`` (unrounded probability > 0.5) and
    ``probability`` of class 1 (rounded to ``round_to`` places)."""
    out = model.transform(to_vectors(matrix))
    p = vector_to_array(F.col("probability"))[1]
    prob = F.round(p, round_to) if round_to is not None else p
    return out.select(*keep, (p > 0.5).cast("int").alias("prediction"), prob.alias("probability"))


def loss_curve(model: GBTClassificationModel, test_matrix: DataFrame, label: str = LABEL) -> DataFrame:
    """Held-out mean log loss after each boosting round. Spark reports the
    logistic loss as 2*log(1+exp(-2ym)), twice the usual log loss."""
    data = to_vectors(test_matrix).withColumn("label", F.col(label).cast("double"))
    losses = model.evaluateEachIteration(data.select("features", "label"))
    spark = test_matrix.sparkSession
    return spark.createDataFrame([(i + 1, float(v) / 2.0) for i, v in enumerate(losses)], "round int, logloss double")


def feature_importance(model: GBTClassificationModel, layout: FeatureLayout, k: int = 15) -> DataFrame:
    """Top ``k`` design-matrix columns by normalised importance."""
    imp = model.featureImportances.toArray()
    total = float(imp.sum())
    rows = [(name, float(v) / total if total > 0 else 0.0) for name, v in zip(layout.names, imp)]
    rows.sort(key=lambda r: (-r[1], r[0]))
    spark = SparkSession.getActiveSession()
    return spark.createDataFrame([(i + 1, n, v) for i, (n, v) in enumerate(rows[:k])], "rank int, feature string, importance double")


def save_model(model: GBTClassificationModel, layout: FeatureLayout, root: str, version: int) -> str:
    """Save the model and its column list under ``<root>/v<version>``."""
    path = f"{root.rstrip('/')}/v{version}"
    model.write().overwrite().save(f"{path}/model")
    spark = SparkSession.getActiveSession()
    spark.createDataFrame([(layout.to_json(),)], "layout string").write.mode("overwrite").json(f"{path}/columns")
    return path


def load_model(spark: SparkSession, root: str, version: int) -> tuple[GBTClassificationModel, FeatureLayout]:
    path = f"{root.rstrip('/')}/v{version}"
    model = GBTClassificationModel.load(f"{path}/model")
    layout = FeatureLayout.from_json(spark.read.json(f"{path}/columns").first()["layout"])
    return model, layout


def resolve_model_version(registry: DataFrame, pins: dict[str, int] | None = None) -> DataFrame:
    """Per model name: the highest numeric READY version, or the pinned one.
    Names without such a version give no row."""
    ready = registry.filter(F.col("status") == "READY").withColumn(
        "__v", F.col("version").try_cast("decimal(38,0)")
    ).filter(F.col("__v").isNotNull())
    if pins:
        pin_df = ready.sparkSession.createDataFrame(list(pins.items()), "name string, __pin long")
        ready = ready.join(F.broadcast(pin_df), "name", "left").filter(
            F.col("__pin").isNull() | (F.col("__v") == F.col("__pin"))
        )
    best = ready.groupBy("name").agg(F.max_by(F.struct("__v", "run_id", "source"), "__v").alias("b"))
    return best.select("name", F.col("b.__v").cast("int").alias("version"), F.col("b.run_id"), F.col("b.source"))


def unresolved_names(registry: DataFrame, resolved: DataFrame) -> DataFrame:
    """Names with no deployable version (reported as errors)."""
    return registry.select("name").distinct().join(resolved.select("name"), "name", "left_anti")


def next_version(registry: DataFrame, name: str) -> int:
    """One above the highest numeric version registered under ``name``."""
    row = registry.filter(F.col("name") == name).agg(
        F.max(F.col("version").try_cast("decimal(38,0)")).alias("v")
    ).first()
    return int(row["v"]) + 1 if row and row["v"] is not None else 1


def saved_version_exists(spark: SparkSession, root: str, version: int) -> bool:
    return path_exists(spark, f"{root.rstrip('/')}/v{version}/columns/_SUCCESS")


def path_exists(spark: SparkSession, name: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
    return bool(path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path))


# A cast alone also takes text such as "12d" or "NaN".
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"


#: Text that is itself a number as JSON writes it.
JSON_NUMBER_PATTERN = r"^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?\z"


def request_inputs(
    requests: DataFrame, layout: FeatureLayout, body: str = "body", number_text: str = NUMBER_PATTERN
) -> DataFrame:
    """Model inputs read by name from a JSON request body. Numbers, or text
    that matches ``number_text``, count as numbers; anything else as 0 (through
    the design matrix). Category fields must be JSON strings. Adds ``__valid``."""
    from quarry.functions.json_fields import is_json_object, json_fields, json_value, parse_json, variant_text

    keep = [c for c in requests.columns if c != body]
    parsed = requests.withColumn("__doc", parse_json(F.col(body)))
    valid = is_json_object(F.col(body), F.col("__doc"))
    found = json_fields(F.col("__doc"), {c: "number" for c in layout.numeric} | {c: "text" for c in CATEGORY_COLUMNS})
    parsed = parsed.select(*keep, valid.alias("__valid"), found.alias("__fields"))
    cols = []
    for c in layout.numeric:
        field = F.col("__fields")[c]
        text = variant_text(field)
        number = F.when(text.rlike(number_text), text.try_cast("double"))
        cols.append(F.coalesce(json_value(field, "number", "double"), number).alias(c))
    for c in CATEGORY_COLUMNS:
        cols.append(json_value(F.col("__fields")[c], "text").alias(c))
    return parsed.select(*keep, "__valid", *cols)


def score_requests(requests: DataFrame, versions: DataFrame, fitted: GBTClassificationModel, layout: FeatureLayout) -> DataFrame:
    """``request_id, model_name, model_version, status, prediction,
    probability`` for scoring requests; status is scored, invalid (body not
    one JSON object) or no_model (no deployable version)."""
    inputs = request_inputs(requests, layout)
    with_version = inputs.join(
        F.broadcast(versions.select(F.col("name").alias("model_name"), F.col("version").alias("model_version"))),
        "model_name",
        "left",
    )
    matrix = design_matrix(with_version, layout, ["request_id", "model_name", "model_version", "__valid"])
    scored = score(fitted, matrix, ["request_id", "model_name", "model_version", "__valid"])
    status = (
        F.when(F.col("model_version").isNull(), F.lit("no_model"))
        .when(~F.col("__valid"), F.lit("invalid"))
        .otherwise(F.lit("scored"))
    )
    ok = status == F.lit("scored")
    return scored.select(
        "request_id",
        "model_name",
        F.col("model_version").cast("int"),
        status.alias("status"),
        F.when(ok, F.col("prediction")).alias("prediction"),
        F.when(ok, F.col("probability")).alias("probability"),
    )


# ---------------------------------------------------------------------------
# DuckDB statements.
# ---------------------------------------------------------------------------

RESOLVE_MODEL_VERSION_SQL = """
SELECT name, CAST(v AS INTEGER) AS version, run_id, source FROM (
  SELECT *, TRY_CAST(version AS HUGEINT) AS v,
         row_number() OVER (PARTITION BY name ORDER BY TRY_CAST(version AS HUGEINT) DESC) AS rn
  FROM model_registry WHERE status = 'READY' AND TRY_CAST(version AS HUGEINT) IS NOT NULL) r
WHERE rn = 1
"""


def _model_sql():
    from quarry.operators.features import USER_FEATURES_SQL

    cats = " UNION ALL ".join(
        f"SELECT {i} AS ci, '{c}' AS source_column, {c} AS value FROM f" for i, c in enumerate(CATEGORY_COLUMNS)
    )
    vocab = f"""
WITH f AS ({USER_FEATURES_SQL}),
v AS (SELECT DISTINCT ci, source_column, value FROM ({cats}) u WHERE value IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY ci ORDER BY value) AS r FROM v)
SELECT CAST({len(NUMERIC_INPUTS)} + row_number() OVER (ORDER BY ci, value) AS INTEGER) AS position,
       source_column || '_' || value AS feature, source_column, value
FROM k WHERE r > 1
"""
    inputs = f"SELECT {', '.join(NUMERIC_INPUTS + CATEGORY_COLUMNS + [LABEL])} FROM ({USER_FEATURES_SQL}) f"
    return vocab, inputs


ONE_HOT_VOCABULARY_SQL, SELECT_MODEL_INPUTS_SQL = _model_sql()
