"""Feature jobs over a folder of raw tables.

Each function takes a SparkSession and the folder holding the raw tables
and returns the result DataFrame lazily.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators import coaches as co
from courtside.operators import games as ga
from courtside.operators import margins as ma
from courtside.operators import matchups as mu
from courtside.operators import opponents as op
from courtside.operators import profile as pr
from courtside.operators import ratings as ra
from courtside.operators import schedule as sc
from courtside.operators import seeds as se
from courtside.session import materialize
from courtside.sources.tables import Tables


def profile_of(t: Tables, profile_seeds: DataFrame | None = None, seasons: list[int] | None = None) -> DataFrame:
    """The team profile, computed once and stored under the work folder.

    The season stats are stored first (four parts of the profile read
    them), then the profile itself: every matchup table joins it twice (once
    per side), and Spark cannot share the two copies of so wide a plan.

    With `seasons`, only these are profiled, and games and rankings of others are not read; coaches keep
    their full history.
    """
    of = lambda table: table if seasons is None else table.where(F.col("season").isin(seasons))
    detailed = of(t.detailed_results)
    stats = materialize(ga.team_season_stats(detailed), "season-stats")
    profile = pr.team_profile(
        detailed, of(t.compact_results), t.tourney_seeds, of(t.system_rankings), t.team_coaches,
        profile_seeds=profile_seeds, stats=stats,
    )
    return materialize(profile, "profile")


def team_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return ga.team_games(Tables(spark, data_dir).compact_results)


def game_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    return ga.game_efficiency(Tables(spark, data_dir).detailed_results)


def team_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ga.team_season_stats(Tables(spark, data_dir).detailed_results)


def league_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ga.league_averages(ga.team_season_stats(Tables(spark, data_dir).detailed_results))


def last_n_games(spark: SparkSession, data_dir: str) -> DataFrame:
    views = ga.box_score_views(Tables(spark, data_dir).detailed_results)
    return ga.last_n_games(views.select("season", "team_id", "day_num", "opp_id", "won"), 10)


def recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    return ga.recent_form(Tables(spark, data_dir).detailed_results, 10)


def parse_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return se.parse_seeds(Tables(spark, data_dir).tourney_seeds)


def consensus_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    return se.consensus_ranks(Tables(spark, data_dir).system_rankings)


def strength_of_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return sc.strength_of_schedule(ga.team_games(t.compact_results), ga.team_season_stats(t.detailed_results))


def adjusted_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    views = ga.box_score_views(Tables(spark, data_dir).detailed_results)
    stats = materialize(ga.team_season_stats_from_views(views), "season-stats")
    return sc.adjusted_efficiency(views, stats, ga.league_averages(stats))


def head_coaches(spark: SparkSession, data_dir: str) -> DataFrame:
    return co.head_coaches(Tables(spark, data_dir).team_coaches)


def coach_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return co.coach_experience(t.team_coaches, t.tourney_seeds)


def coach_career_table(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return co.coach_career_table(t.team_coaches, t.tourney_seeds)


def rating_system_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ra.rating_system_backtest(t.system_rankings, t.compact_results, t.tourney_results)


def margin_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ma.margin_ratings(Tables(spark, data_dir).compact_results)


def common_opponents(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return op.common_opponents(t.matchup_requests, t.compact_results)


def team_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_of(Tables(spark, data_dir))


def canonical_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return mu.canonical_games(Tables(spark, data_dir).tourney_results)


def training_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return mu.training_matchups(t.tourney_results, profile_of(t))


def parse_matchup_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return mu.parse_matchup_ids(Tables(spark, data_dir).matchup_requests)


def scoring_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return mu.scoring_matchups(t.matchup_requests, profile_of(t))


def impute_neutral(spark: SparkSession, data_dir: str) -> DataFrame:
    return mu.impute_neutral(scoring_matchups(spark, data_dir))


def infer_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return se.infer_seeds(Tables(spark, data_dir).system_rankings)


def resolve_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return se.resolve_seeds(t.tourney_seeds, t.system_rankings)


def training_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return mu.training_summary(training_matchups(spark, data_dir))


def scoring_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return mu.scoring_coverage(scoring_matchups(spark, data_dir))
