"""Model properties: valid probabilities, a planted signal is learned, bundles round-trip."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from compare import data_root
from matchday.operators import boosting, metrics, models
from matchday.plans import training as T
from matchday.sources.tables import Catalog


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


def test_heldout_probabilities_and_accuracy(spark, folder):
    rows = T.train_match_model(spark, folder).collect()
    assert rows
    for r in rows:
        total = r.p_home + r.p_draw + r.p_away
        assert abs(total - 1) < 1e-6
        assert all(0 <= p <= 1 for p in (r.p_home, r.p_draw, r.p_away))
    acc = sum(r.result == r.predicted for r in rows) / len(rows)
    majority = max(sum(r.result == lab for r in rows) for lab in "HDA") / len(rows)
    assert acc >= majority


def test_bundle_round_trip_and_missing_bundle(spark, folder, scratch_dir):
    out = T.save_load_model(spark, folder).collect()
    assert out and all(r.p_home == r.p_home_loaded and r.p_draw == r.p_draw_loaded
                       and r.p_away == r.p_away_loaded for r in out)
    with pytest.raises(FileNotFoundError):
        models.load_bundle(spark, os.path.join(scratch_dir, "no-bundle-here"))


def test_feature_importance_shape(spark, folder):
    rows = T.feature_importance(spark, folder).collect()
    by_model = {}
    for r in rows:
        by_model.setdefault(r.model, []).append(r)
    assert {m: len(v) for m, v in by_model.items()} == {"match": 15, "points": 10,
                                                          "position": 10}
    for v in by_model.values():
        assert all(r.importance >= 0 for r in v) and sum(r.importance for r in v) <= 1 + 1e-9
        assert [r.rank for r in v] == list(range(1, len(v) + 1))


def test_planted_signal_beats_majority(spark):
    # Made-up training rows: the home side wins exactly when its form is higher.
    rnd = random.Random(7)
    rows = []
    for i in range(300):
        hf, af = rnd.random(), rnd.random()
        rows.append((i, "H" if hf > af + 0.1 else ("A" if af > hf + 0.1 else "D"), hf, af))
    df = spark.createDataFrame(rows, "match_id long, result string, home_form double, "
                                     "away_form double")
    train, test = df.where(F.col("match_id") < 240), df.where(F.col("match_id") >= 240)
    bundle = models.train_match_model(train, ["home_form", "away_form"])
    probs = models.predict_match_probs(bundle, test, "match_id").join(test, "match_id")
    scored = probs.select("result", models.argmax_label(F.col("p_home"), F.col("p_draw"),
                                                        F.col("p_away")).alias("p")).collect()
    acc = sum(r.result == r.p for r in scored) / len(scored)
    majority = max(sum(r.result == lab for r in scored) for lab in "HDA") / len(scored)
    assert acc > majority


def test_training_takes_as_many_tasks_as_its_rows_need(spark, monkeypatch):
    rows = spark.range(0, 1000, 1, 8).select(F.col("id").cast("double").alias("x"), F.lit("H").alias("result"))
    stats = metrics.fit_scaler(rows, ["x"])
    for size, tasks in ((models.ROWS_PER_TASK, 1), (300, 4)):
        monkeypatch.setattr(models, "ROWS_PER_TASK", size)
        frame = models.training_frame(rows, ["x"], stats, "result")
        assert frame.rdd.getNumPartitions() == tasks and frame.count() == 1000
        frame.unpersist()


def test_trees_agree_with_those_of_spark_ml(spark):
    # Made-up rows: two features decide the class and the value, a third one is noise.
    rnd = random.Random(3)
    rows = [(i, *(rnd.choice(range(20)) / 4 for _ in range(3))) for i in range(600)]
    df = spark.createDataFrame(rows, "id long, a double, b double, c double").withColumn(
        "result", F.when(F.col("a") > F.col("b") + 0.6, "H").when(F.col("a") * F.col("b") > 3, "A").otherwise("D"))
    df = df.withColumn("points", F.col("a") * 3 - F.col("b") * F.col("b") + F.col("c") / 10).repartition(3).persist()
    size, names = {"maxIter": 8, "maxDepth": 3, "stepSize": 0.1}, ["a", "b", "c"]
    ours = models.train_match_model(df, names, params=size)
    table = ours.scaled(df).withColumn("y", (F.col("result") == "H").cast("double"))
    theirs = GBTClassifier(labelCol="y", **size).fit(table)
    chance = 1 / (1 + F.exp(-2 * F.col("scores")[ours.labels.index("H")]))
    both = models.scored(ours, df, "id").withColumn("ours", chance).join(
        theirs.transform(table).select("id", vector_to_array("probability")[1].alias("theirs")), "id")
    assert both.where(F.abs(F.col("ours") - F.col("theirs")) < 1e-6).count() == 600
    assert max(abs(x - y) for x, y in zip(ours.models["H"].importances(3), theirs.featureImportances.toArray())) < 1e-6
    values = models.train_season_models(df, names, ("points",), size)
    expected = GBTRegressor(labelCol="points", **size).fit(table).transform(table).select("id", "prediction")
    both = models.predict_season_values(values, df, "id").join(expected, "id")
    assert both.where(F.abs(F.col("predicted_points") - F.col("prediction")) < 1e-6).count() == 600


def test_more_rounds_need_no_more_jobs_while_one_task_holds_the_rows(spark, monkeypatch):
    rows = spark.range(0, 200, 1, 2).select(F.col("id").cast("double").alias("x"), F.col("id"),
                                            F.when(F.col("id") % 70 < 30, "H").otherwise("A").alias("result"))
    jobs = []
    for rounds in (2, 6):
        spark.sparkContext.setJobGroup(f"training-{rounds}", "training")
        whole = models.train_match_model(rows, ["x"], params={"maxIter": rounds, "maxDepth": 3})
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"training-{rounds}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[0] == jobs[1]
    monkeypatch.setattr(models, "ROWS_PER_TASK", 90)
    parts = models.train_match_model(rows, ["x"], params={"maxIter": 6, "maxDepth": 3})
    one, other = (sorted(models.predict_match_probs(m, rows, "id").collect()) for m in (whole, parts))
    assert all(abs(x - y) < 1e-9 for r, s in zip(one, other) for x, y in zip(r, s))


def test_training_rows_are_computed_once(spark, folder):
    for name, rows in (("match", T.match_training_rows(Catalog(spark, folder))),
                       ("season", T.season_training_rows(Catalog(spark, folder)))):
        spark.sparkContext.setJobGroup(f"{name}-rows", "rows")
        assert rows.where(F.col("is_test")).count() == -(-rows.count() // 5)
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup(f"{name}-rows")
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert len(jobs) <= 4  # a scan and a sum for each count, and no join


def test_trees_score_rows_as_if_each_row_went_down_each_tree():
    # Made-up trees; an infinite cut sends every row to the left.
    rnd = np.random.default_rng(5)
    feature, cut = rnd.integers(0, 4, (30, 7)), rnd.choice([-1.0, 0.0, 0.5, np.inf], (30, 7))
    trees = boosting.Trees(feature, cut, np.zeros((30, 7)), rnd.normal(size=(30, 8)))
    for size in (0, 1, 8, 77):
        x = rnd.choice([-2.0, -1.0, 0.0, 0.25, 0.5, 3.0], (size, 4))
        walked = np.zeros(size)
        for f, c, value in zip(feature, cut, trees.value):
            walked += value[boosting.nodes(x, f, c, 3)]
        assert (trees.score(x) == walked).all()


def test_season_predictions_are_doubles_per_request(spark, folder):
    preds = T.predict_seasons(spark, folder)
    assert dict(preds.dtypes)["predicted_points"] == "double"
    assert preds.count() == preds.select("request_id").distinct().count()


def test_season_grading_rule(spark):
    # Model (80, 3): guesses (84, 4), (85, 3), (80, 5) earn 1, 0, 0 points.
    df = spark.createDataFrame([(1, 84, 4), (2, 85, 3), (3, 80, 5), (4, 0, 3)],
                               "id int, gp int, gpos int")
    right = lambda points: metrics.season_guess_is_right(F.col("gp"), F.col("gpos"), F.lit(points), F.lit(3.0))
    got = {r.id: r.ok for r in df.select("id", right(80.0).alias("ok")).collect()}
    assert got == {1: True, 2: False, 3: False, 4: False}
    assert not any(r.ok for r in df.select(right(0.0).alias("ok")).collect())
