"""Match-outcome and season models of boosted trees, and their saved bundles.

The match model is three binary classifiers, one per result, whose
positive-class probabilities are normalised to sum to 1. Season points and
position are two regressors. Features are z-scored with the training rows'
mean and population deviation (a constant feature scales to 0), which is
fitted with one aggregate and kept in the bundle with the feature order.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.operators import boosting
from matchday.operators.metrics import LABELS, fit_scaler

# Boosting settings of the published models: 200 rounds, depth 6, rate 0.1, seed 42. Training draws nothing at
# random, so the seed only names the model.
BOOSTING = {"maxIter": 200, "maxDepth": 6, "stepSize": 0.1, "seed": 42}
CLASS_COLUMNS = {"H": "p_home", "D": "p_draw", "A": "p_away"}
# Rows in several tasks take a Spark job per tree level, more than a thousand in all, so a task takes this many.
ROWS_PER_TASK = 100_000


@dataclass
class Bundle:
    """A fitted model set: scaler statistics, estimators, labels and feature order."""
    features: list[str]
    stats: dict[str, tuple[float, float]]
    models: dict[str, boosting.Trees]
    labels: list[str] = field(default_factory=list)
    kind: str = "match"

    def scaled(self, df: DataFrame) -> DataFrame:
        """df with a 'features' vector of z-scored columns in training order."""
        cols = [((F.col(f) - F.lit(self.stats[f][0])) / F.lit(self.stats[f][1])).alias(f"z_{f}")
                for f in self.features]
        z = df.select("*", *cols)
        return VectorAssembler(inputCols=[f"z_{f}" for f in self.features],
                               outputCol="features").transform(z).drop(
            *[f"z_{f}" for f in self.features])


def training_frame(df: DataFrame, features: list[str], stats, *targets: Column | str) -> DataFrame:
    """The scaled features and targets, kept in memory in as many partitions as the number of rows calls for."""
    wide = Bundle(features, stats, {}).scaled(df).select("features", *targets).persist()
    frame = wide.repartition(max(1, -(-wide.count() // ROWS_PER_TASK))).persist()
    frame.count()
    wide.unpersist()
    return frame


def fitted(train: DataFrame, features: list[str], targets: dict[str, Column], kind: str, params: dict | None) -> Bundle:
    """A bundle with one set of trees per target, fitted together on z-scored features."""
    params = {k: v for k, v in {**BOOSTING, **(params or {})}.items() if k != "seed"}
    stats = fit_scaler(train, features)
    frame = training_frame(train, features, stats, F.array(*targets.values()).alias("targets"))
    rows = frame.select(vector_to_array("features").alias("x"), "targets")
    trees = boosting.fit(rows, len(features), len(targets), kind == "match", **params)
    frame.unpersist()
    return Bundle(features, stats, dict(zip(targets, trees)), list(targets), kind)


def scored(bundle: Bundle, df: DataFrame, key: str) -> DataFrame:
    """(key, scores): the sum of each model's trees, in the order of the labels."""
    trees = [bundle.models[name] for name in bundle.labels]
    inputs = [F.col(f).cast("double") for f in bundle.features]
    return df.select(key, boosting.scores(trees, inputs, [bundle.stats[f] for f in bundle.features]).alias("scores"))


def train_match_model(train: DataFrame, features: list[str], label: str = "result",
                      params: dict | None = None) -> Bundle:
    """Fit one binary boosted-tree model per result on z-scored features."""
    is_it = {lab: 2 * (F.col(label) == lab).cast("double") - 1 for lab in LABELS}
    return fitted(train, features, is_it, "match", params)


def predict_match_probs(bundle: Bundle, df: DataFrame, key: str) -> DataFrame:
    """(key, p_home, p_draw, p_away): each class model's probability, normalised."""
    raw = {lab: 1 / (1 + F.exp(-2 * F.col("scores")[i])) for i, lab in enumerate(bundle.labels)}
    total = sum(raw.values(), F.lit(0.0))
    return scored(bundle, df, key).select(key, *[F.when(total > 0, raw[lab] / total)
                                                 .otherwise(F.lit(1.0 / len(bundle.labels)))
                                                 .alias(CLASS_COLUMNS[lab]) for lab in ("H", "D", "A")])


def argmax_label(p_home: Column, p_draw: Column, p_away: Column) -> Column:
    """The label with the highest probability (ties toward H, then A)."""
    return (F.when((p_home >= p_draw) & (p_home >= p_away), "H")
            .when(p_away >= p_draw, "A").otherwise("D"))


def train_season_models(train: DataFrame, features: list[str],
                        targets: tuple[str, ...] = ("points", "position"),
                        params: dict | None = None) -> Bundle:
    """Fit one boosted-tree regressor per target on z-scored features."""
    return fitted(train, features, {t: F.col(t).cast("double") for t in targets}, "season", params)


def predict_season_values(bundle: Bundle, df: DataFrame, key: str) -> DataFrame:
    """(key, predicted_<target>...) as unrounded, unclamped doubles."""
    return scored(bundle, df, key).select(
        key, *[F.col("scores")[i].alias(f"predicted_{t}") for i, t in enumerate(bundle.labels)])


def feature_importance(bundle: Bundle, spark: SparkSession, top: int,
                       model_name: str | None = None) -> DataFrame:
    """Features ranked by importance (mean over a bundle's class models), top k."""
    groups = ({model_name or "match": list(bundle.models.values())} if bundle.kind == "match"
              else {t: [bundle.models[t]] for t in bundle.labels})
    rows = []
    for name, models in groups.items():
        imp = [0.0] * len(bundle.features)
        for m in models:
            for i, v in enumerate(m.importances(len(bundle.features))):
                imp[i] += float(v) / len(models)
        ranked = sorted(zip(bundle.features, imp), key=lambda x: (-x[1], x[0]))[:top]
        rows += [(name, r + 1, f, v) for r, (f, v) in enumerate(ranked)]
    return spark.createDataFrame(rows, "model string, rank int, feature string, importance double")


def save_bundle(bundle: Bundle, path: str) -> None:
    """Write the models and a metadata file (features, statistics, labels) to path."""
    spark = SparkSession.getActiveSession()
    boosting.save(spark, bundle.models, os.path.join(path, "trees"))
    meta = {"kind": bundle.kind, "features": bundle.features, "labels": bundle.labels,
            "stats": {k: list(v) for k, v in bundle.stats.items()}}
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1) \
        .write.mode("errorifexists").text(os.path.join(path, "bundle"))


def stored_bundle(spark: SparkSession, store: str) -> str | None:
    """The path of a complete bundle in a folder of bundles, or None."""
    try:
        found = spark.read.text(os.path.join(store, "*", "bundle")).select(F.min(F.input_file_name())).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return found and found.rsplit("/", 2)[0]


def load_bundle(spark: SparkSession, path: str) -> Bundle:
    """Read a bundle written by save_bundle; a path without one is an error."""
    try:
        text = spark.read.text(os.path.join(path, "bundle")).first()
    except Exception as err:
        raise FileNotFoundError(f"no model bundle at {path}") from err
    if text is None:
        raise FileNotFoundError(f"no model bundle at {path}")
    meta = json.loads(text[0])
    models = boosting.load(spark, os.path.join(path, "trees"))
    return Bundle(meta["features"], {k: tuple(v) for k, v in meta["stats"].items()}, models,
                  meta["labels"], meta["kind"])
