"""League statistics: team game results and standings per league season."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyfeed.functions.dates import iso_date
from tidyfeed.sources.json import json_records
from tidyfeed.tables import read_table

GAME = (
    "struct<gameDate: string, teamFullName: string, teamId: bigint, wins: int, losses: int, otLosses: int, "
    "points: int, goalsFor: int, goalsAgainst: int, gameTypeId: int>"
)
REGULAR_SEASON = 2
RANGE_START = "2012-10-01"
RANGE_END = "2019-06-30"


def results(responses: DataFrame, start: str = RANGE_START, end: str = RANGE_END, game_type: int = REGULAR_SEASON) -> DataFrame:
    """Regular-season results dated within the range, with the response url kept."""
    answered = responses.where((F.col("endpoint") == "games") & (F.col("status") == 200))
    g = json_records(answered, "body", "data", GAME, keep=["url"])
    out = g.select(
        "url",
        iso_date(F.substring(F.col("gameDate"), 1, 10)).alias("game_date"),
        F.col("teamFullName").alias("team_full_name"),
        F.col("teamId").alias("team_id"),
        "wins",
        "losses",
        F.col("otLosses").alias("ot_losses"),
        "points",
        F.col("goalsFor").alias("goals_for"),
        F.col("goalsAgainst").alias("goals_against"),
        F.col("gameTypeId").alias("game_type_id"),
    )
    return out.where(
        (F.col("game_type_id") == game_type)
        & F.col("game_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    )


def game_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results ordered by date, nulls last (order among equal dates is open)."""
    r = results(read_table(spark, tables_dir, "api_responses")).drop("url")
    return r.orderBy(F.asc_nulls_last("game_date"))


def standings(results_df: DataFrame) -> DataFrame:
    """Per response url (a league season): teams by points, then wins, both descending."""
    g = results_df.groupBy("url", "team_id").agg(
        F.min("team_full_name").alias("team_full_name"),
        F.sum("points").cast("long").alias("points"),
        F.sum("wins").cast("long").alias("wins"),
    )
    w = Window.partitionBy("url").orderBy(F.desc("points"), F.desc("wins"), F.asc("team_id"))
    return g.select("url", "team_id", "team_full_name", "points", "wins", F.row_number().over(w).cast("int").alias("rank"))


def team_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return standings(results(read_table(spark, tables_dir, "api_responses")))
