"""Forecasts of the running season from the newest stored pages and the trained models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchday.operators import features, forecasts, metrics, models
from matchday.plans.training import match_bundle, season_bundle
from matchday.sources.tables import Catalog


def forecast_season_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final table of each league's current season, by the points that the model gives each team."""
    c = Catalog(spark, data_dir)
    now = forecasts.latest_season(forecasts.newest_standings(c.web_pages)).withColumn(
        "key", F.struct("league_source_id", "team_key"))
    points = models.predict_season_values(season_bundle(c), now.select("key", *features.season_feature_columns()), "key")
    order = Window.partitionBy("league_source_id").orderBy(F.col("predicted_points").desc(), "team_key")
    return now.join(points.select("key", "predicted_points"), "key").select(
        "league_source_id", "season_label", "team_key", "team_name", "points", "predicted_points",
        F.row_number().over(order).cast("int").alias("predicted_position"))


def forecasted_fixtures(c: Catalog) -> tuple[DataFrame, DataFrame]:
    """(chances of every fixture still to be played, fixtures rejected because a side has no standings)."""
    fixtures, rejected = forecasts.with_both_standings(
        forecasts.open_fixtures(c.web_pages), forecasts.newest_standings(c.web_pages))
    fixtures = fixtures.withColumn("key", F.struct("page_id", "row_index"))
    probs = models.predict_match_probs(match_bundle(c), fixtures.select("key", *features.match_feature_columns("both")), "key")
    return metrics.pick_outcome(fixtures.join(probs, "key")), rejected


def forecast_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chances of a home win, a draw and an away win for every fixture still to be played."""
    found, _ = forecasted_fixtures(Catalog(spark, data_dir))
    return found.select("page_id", "row_index", "match_date", "home_team", "away_team", "home_source_id", "away_source_id",
                        "p_home", "p_draw", "p_away", F.col("outcome").alias("predicted"))
