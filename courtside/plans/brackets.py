"""Bracket and seed-report jobs over a folder of raw tables.

Jobs that need win probabilities take them as a `(season, lo, hi, prob)`
DataFrame, for example the output of a fitted model scored on field pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators import bracket as br
from courtside.operators import reports as rp
from courtside.sources import brackets as docs
from courtside.sources.tables import Tables

# Season and text of the default team search.
SEARCH_SEASON = 2026
SEARCH_TEXT = "or"


def field_of(t: Tables) -> DataFrame:
    return br.bracket_field(t.tourney_seeds, t.teams)


def bracket_field(spark: SparkSession, data_dir: str) -> DataFrame:
    return field_of(Tables(spark, data_dir))


def first_round(spark: SparkSession, data_dir: str) -> DataFrame:
    return br.first_round(field_of(Tables(spark, data_dir)))


def search_teams(spark: SparkSession, data_dir: str, season: int = SEARCH_SEASON, text: str = SEARCH_TEXT,
                 exclude_region: str = "W", exclude_seed: int = 1) -> DataFrame:
    """Field teams of `season` whose name contains `text`, leaving out the team at the given seed."""
    field = field_of(Tables(spark, data_dir)).where(F.col("season") == season)
    excluded = field.where((F.col("seed_region") == exclude_region) & (F.col("seed_num") == exclude_seed))
    return br.search_teams(field, text, excluded.select("team_id"))


def seed_matchup_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return rp.seed_matchup_rates(t.tourney_results, t.tourney_seeds)


def seed_matchup_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.seed_matchup_matrix(seed_matchup_rates(spark, data_dir))


def publish_brackets(spark: SparkSession, data_dir: str, preds: DataFrame, out_dir: str) -> DataFrame:
    """Field, pair probabilities, filled and graded bracket, and one document per season.

    Writes the documents to `out_dir` and returns one row per season with the
    number of games, the grading and the champions.
    """
    t = Tables(spark, data_dir)
    field = field_of(t)
    pairs = br.pair_probabilities(field, preds)
    games = br.advance_bracket(field, pairs, br.tournament_winners(t.tourney_results))
    docs.write_bracket_documents(docs.bracket_documents(games, field, pairs), out_dir)
    n_games = games.groupBy("season").agg(F.count(F.lit(1)).alias("n_games"))
    return (
        field.select("season").distinct()
        .join(n_games, "season", "left")
        .join(br.bracket_accuracy(games), "season", "left")
        .join(br.bracket_champions(games, field), "season", "left")
        .select(
            "season", F.coalesce("n_games", F.lit(0)).alias("n_games"), "correct", "total", "pct",
            "predicted_champion", "actual_champion", "agree",
        )
    )
