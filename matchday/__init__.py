"""matchday: football league analytics on Spark.

Turns stored league, squad, fixture and match-report pages into keyed tables,
queries and maintains those tables, derives standings, player statistics and
model features, trains and scores match-outcome and season models, and grades
fans' predictions into a leaderboard, in batch or as a stream.

Every job is a function of DataFrames (``matchday.operators``); the
``matchday.plans`` modules wire them to a folder of Parquet tables.
"""

from matchday.session import get_session

__all__ = ["get_session"]
