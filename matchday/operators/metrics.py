"""Splitting, scaling, outcome picking and model-quality metrics.

Metrics are aggregates over scored rows (a confusion table for classes,
sums of errors for regressions); nothing is collected row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchday.operators.features import MATCH_FEATURES

LABELS = ["A", "D", "H"]  # class numbers 0, 1, 2 in alphabetical order

# Split rows are spread over this many hash buckets per stratum; only the one
# bucket that straddles a stratum's quota is ranked row by row.
SPLIT_BUCKETS = 1 << 16


def split_train_test(df: DataFrame, key: str, test_share: float = 0.2, seed: int = 42,
                     stratum: str | None = None) -> DataFrame:
    """Reproducible hold-out: (key, stratum, is_test) with exact per-stratum quotas.

    The test total is ceil(share x rows); each stratum gets floor(share x its
    rows) plus one for the strata with the largest remainders, so every
    stratum is within one of its share. Rows are taken in the order of a
    seeded hash of the key: whole hash buckets below a stratum's cut go to
    test, and only the bucket holding the cut is ranked exactly.
    """
    strat = F.col(stratum) if stratum else F.lit("all")
    h = F.xxhash64(F.lit(seed), F.col(key))
    keyed = df.select(F.col(key).alias("key"), strat.alias("stratum"), h.alias("h"))
    keyed = keyed.withColumn("bucket", F.pmod(F.col("h"), F.lit(SPLIT_BUCKETS)))
    sizes = keyed.groupBy("stratum").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(F.lit(1)))
    want = F.ceil(F.lit(float(test_share)) * total - F.lit(1e-9))
    quota = sizes.withColumn("exact", F.col("n") * F.lit(test_share))
    quota = quota.withColumn("base", F.floor("exact").cast("long"))
    quota = quota.withColumn("frac", F.col("exact") - F.col("base"))
    extra = want - F.sum("base").over(Window.partitionBy(F.lit(1)))
    order = Window.partitionBy(F.lit(1)).orderBy(F.col("frac").desc(), F.col("stratum"))
    quota = quota.withColumn("quota", F.col("base") + (F.row_number().over(order) <= extra)
                             .cast("long")).select("stratum", "quota")
    counts = keyed.groupBy("stratum", "bucket").agg(F.count(F.lit(1)).alias("c"))
    running = Window.partitionBy("stratum").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    counts = counts.withColumn("before", F.coalesce(F.sum("c").over(running), F.lit(0)))
    counts = counts.join(quota, "stratum").withColumn("take", F.greatest(
        F.lit(0), F.least(F.col("c"), F.col("quota") - F.col("before"))))
    rows = keyed.join(counts.select("stratum", "bucket", "c", "take"), ["stratum", "bucket"])
    within = Window.partitionBy("stratum", "bucket").orderBy("h", "key")
    is_test = (F.when(F.col("take") >= F.col("c"), F.lit(True))
               .when(F.col("take") <= 0, F.lit(False))
               .otherwise(F.row_number().over(within) <= F.col("take")))
    out = rows.select(F.col("key").alias(key), F.col("stratum"), is_test.alias("is_test"))
    return out if stratum else out.drop("stratum")


def label_index(result: Column) -> Column:
    """Class number of a result: A=0, D=1, H=2."""
    return (F.when(result == "A", 0).when(result == "D", 1).when(result == "H", 2)).cast("int")


def fit_scaler(train: DataFrame, features: list[str]) -> dict[str, tuple[float, float]]:
    """Mean and population deviation of each feature over the training rows.

    A zero (or undefined) deviation is replaced by 1, so constant features
    scale to 0. The statistics are one small row, brought to the driver like
    any fitted model.
    """
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"m_{f}"), F.stddev_pop(f).alias(f"s_{f}")]
    row = train.agg(*aggs).first()
    stats = {}
    for f in features:
        mean = row[f"m_{f}"] or 0.0
        sd = row[f"s_{f}"]
        stats[f] = (float(mean), float(sd) if sd and sd > 0 else 1.0)
    return stats


def scaled_vector(stats: dict[str, tuple[float, float]], features: list[str]) -> Column:
    """array<double> of the z-scored features in the given order."""
    return F.array(*[(F.col(f) - F.lit(stats[f][0])) / F.lit(stats[f][1]) for f in features])


def encode_and_scale(features: DataFrame, train_mask: Column) -> DataFrame:
    """(match_id, label, features): class numbers and z-scores fitted on training rows."""
    stats = fit_scaler(features.where(train_mask), MATCH_FEATURES)
    return features.select("match_id", label_index(F.col("result")).alias("label"),
                           scaled_vector(stats, MATCH_FEATURES).alias("features"))


def pick_outcome_column(home: Column, draw: Column, away: Column) -> Column:
    """H if home is at least both others; else A if away is at least draw; else D."""
    return (F.when((home >= draw) & (home >= away), F.lit("H"))
            .when(away >= draw, F.lit("A")).otherwise(F.lit("D")))


def pick_outcome(probs: DataFrame) -> DataFrame:
    """Add the outcome chosen from p_home, p_draw, p_away (missing classes as 0)."""
    h, d, a = (F.coalesce(F.col(c), F.lit(0.0)) for c in ("p_home", "p_draw", "p_away"))
    return probs.withColumn("outcome", pick_outcome_column(h, d, a))


def season_guess_is_right(points: Column, position: Column, model_points: Column, model_position: Column) -> Column:
    """Whether a guess lies within 5 % of the model's points and one place of its position.

    Without positive model points no guess is right.
    """
    near = (F.abs(points - model_points) / model_points <= 0.05) & (F.abs(position - model_position) <= 1)
    return F.coalesce(F.when(model_points > 0, near), F.lit(False))


def override_mismatch(scored: DataFrame, margin: int = 10) -> DataFrame:
    """Force H or A when one side leads on points by more than margin, else pick.

    Expects home_points, away_points and p_home, p_draw, p_away.
    """
    hp, ap = F.col("home_points"), F.col("away_points")
    home_lead = hp > ap + margin
    away_lead = ap > hp + margin
    forced = home_lead | away_lead
    p_home = F.when(home_lead, 0.85).when(away_lead, 0.05).otherwise(F.col("p_home"))
    p_draw = F.when(forced, 0.10).otherwise(F.col("p_draw"))
    p_away = F.when(home_lead, 0.05).when(away_lead, 0.85).otherwise(F.col("p_away"))
    picked = pick_outcome_column(F.coalesce(F.col("p_home"), F.lit(0.0)),
                                 F.coalesce(F.col("p_draw"), F.lit(0.0)),
                                 F.coalesce(F.col("p_away"), F.lit(0.0)))
    outcome = F.when(home_lead, "H").when(away_lead, "A").otherwise(picked)
    return scored.select("*", outcome.alias("outcome"), p_home.alias("o_home"),
                         p_draw.alias("o_draw"), p_away.alias("o_away"),
                         F.coalesce(forced, F.lit(False)).alias("overridden"))


def confusion_matrix(scored: DataFrame, actual: str = "actual",
                     predicted: str = "predicted") -> DataFrame:
    """Counts of rows per (actual, predicted) label."""
    return scored.groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("predicted")) \
        .agg(F.count(F.lit(1)).alias("count"))


def classification_metrics(scored: DataFrame, actual: str = "actual",
                           predicted: str = "predicted",
                           labels: list[str] | None = None) -> DataFrame:
    """Accuracy; per-label precision, recall, F1, support; macro and weighted means."""
    labels = labels or LABELS
    cm = confusion_matrix(scored, actual, predicted)
    aggs = [F.sum("count").alias("n"),
            F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("count"))).alias("right")]
    for lab in labels:
        aggs += [
            F.sum(F.when((F.col("actual") == lab) & (F.col("predicted") == lab),
                         F.col("count"))).alias(f"tp_{lab}"),
            F.sum(F.when(F.col("predicted") == lab, F.col("count"))).alias(f"pp_{lab}"),
            F.sum(F.when(F.col("actual") == lab, F.col("count"))).alias(f"sup_{lab}")]
    t = cm.agg(*aggs)
    cols = []
    for lab in labels:
        tp = F.coalesce(F.col(f"tp_{lab}"), F.lit(0)).cast("double")
        pp = F.coalesce(F.col(f"pp_{lab}"), F.lit(0)).cast("double")
        sup = F.coalesce(F.col(f"sup_{lab}"), F.lit(0)).cast("double")
        p = F.when(pp > 0, tp / pp).otherwise(0.0)
        r = F.when(sup > 0, tp / sup).otherwise(0.0)
        cols += [p.alias(f"p_{lab}"), r.alias(f"r_{lab}"), sup.alias(f"s_{lab}")]
    t = t.select("n", "right", *cols)
    for lab in labels:
        p, r = F.col(f"p_{lab}"), F.col(f"r_{lab}")
        t = t.withColumn(f"f_{lab}", F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(0.0))
    n = F.coalesce(F.col("n"), F.lit(0)).cast("double")
    k = float(len(labels))

    def mean(prefix: str) -> Column:
        return sum((F.col(f"{prefix}_{lab}") for lab in labels), F.lit(0.0)) / F.lit(k)

    def weighted(prefix: str) -> Column:
        s = sum((F.col(f"{prefix}_{lab}") * F.col(f"s_{lab}") for lab in labels), F.lit(0.0))
        return F.when(n > 0, s / n).otherwise(0.0)

    acc = F.when(n > 0, F.coalesce(F.col("right"), F.lit(0)) / n).otherwise(0.0)
    rows = [F.struct(F.lit(lab).alias("label"), F.col(f"p_{lab}").alias("precision"),
                     F.col(f"r_{lab}").alias("recall"), F.col(f"f_{lab}").alias("f1"),
                     F.col(f"s_{lab}").cast("bigint").alias("support")) for lab in labels]
    rows += [
        F.struct(F.lit("accuracy").alias("label"), acc.alias("precision"), acc.alias("recall"),
                 acc.alias("f1"), n.cast("bigint").alias("support")),
        F.struct(F.lit("macro avg").alias("label"), mean("p").alias("precision"),
                 mean("r").alias("recall"), mean("f").alias("f1"),
                 n.cast("bigint").alias("support")),
        F.struct(F.lit("weighted avg").alias("label"), weighted("p").alias("precision"),
                 weighted("r").alias("recall"), weighted("f").alias("f1"),
                 n.cast("bigint").alias("support"))]
    return t.select(F.inline(F.array(*rows)))


def regression_metrics(scored: DataFrame, pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """MAE, RMSE and R² per target; ``pairs`` maps target -> (actual, predicted) columns.

    R² is 1 - SSE/SST with SST around the actual mean, NULL when SST is 0;
    SST comes from the sums of y and y² so each target is one aggregate pass.
    """
    parts = []
    for target, (y, yhat) in pairs.items():
        a, p = F.col(y).cast("double"), F.col(yhat).cast("double")
        agg = scored.agg(
            F.count(F.lit(1)).alias("rows"), F.avg(F.abs(a - p)).alias("mae"),
            F.avg((a - p) * (a - p)).alias("mse"), F.sum((a - p) * (a - p)).alias("sse"),
            F.sum(a).alias("sy"), F.sum(a * a).alias("syy"))
        sst = F.col("syy") - F.col("sy") * F.col("sy") / F.col("rows")
        parts.append(agg.select(
            F.lit(target).alias("target"), "mae", F.sqrt("mse").alias("rmse"),
            F.when(F.abs(sst) > 1e-9, 1 - F.col("sse") / sst).alias("r2"),
            F.col("rows").cast("bigint").alias("rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def best_and_worst(scored: DataFrame, error: str, key: str, k: int = 5) -> DataFrame:
    """The k rows with the smallest and the k with the largest error (ties by key)."""
    best = scored.orderBy(F.col(error).asc(), F.col(key).asc()).limit(k)
    worst = scored.orderBy(F.col(error).desc(), F.col(key).asc()).limit(k)
    wb = Window.orderBy(F.col(error).asc(), F.col(key).asc())
    ww = Window.orderBy(F.col(error).desc(), F.col(key).asc())
    return (best.select(F.lit("best").alias("which"), F.row_number().over(wb).cast("int")
                        .alias("rank"), "*")
            .unionByName(worst.select(F.lit("worst").alias("which"),
                                      F.row_number().over(ww).cast("int").alias("rank"), "*")))


def predicted_table(scored: DataFrame, points: str = "predicted_points") -> DataFrame:
    """Number each season's teams 1..n by predicted points, then team id."""
    w = Window.partitionBy("season_id").orderBy(F.col(points).desc(), F.col("team_id").asc())
    return scored.select("season_id", "team_id", F.col(points).alias("predicted_points"),
                         F.row_number().over(w).cast("int").alias("predicted_position"))
