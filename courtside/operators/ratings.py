"""Which rating systems deserve trust: how often each one's better-ranked team won."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.operators.seeds import SELECTION_DAY


def rank_periods(rankings: DataFrame, day_cutoff: int = SELECTION_DAY) -> DataFrame:
    """Each rank with the days on which it was a system's latest one for the team: after `since`, up to `until`.

    `until` is null for the last rank up to the cutoff. Of several ranks on one day the smallest stays. Rows are dealt and
    sorted by season and team once, which serves the joins with games too.
    """
    dealt = rankings.where(F.col("ranking_day_num") <= day_cutoff).repartition("season", "team_id").select(
        "season", "system_name", "team_id", F.col("ranking_day_num").alias("since"), F.col("ordinal_rank").alias("rank"))
    order = Window.partitionBy("season", "team_id", "system_name").orderBy("since", F.desc_nulls_first("rank"))
    return dealt.withColumn("until", F.lead("since").over(order)).where("until is null or until > since")


def rating_system_backtest(rankings: DataFrame, regular: DataFrame, tourney: DataFrame) -> DataFrame:
    """season, stage, system_name, n_games, n_right, n_tied and hit_rate of every system that judged a game.

    A system judges a game by each team's latest rank from before the game's day, and only if it has
    ranked both. Equal ranks count as half right. Repeated rows of a game count once.
    """
    game = ["season", "stage", "day_num", "w_team_id", "l_team_id"]
    games = regular.withColumn("stage", F.lit("regular")).select(game).union(tourney.withColumn("stage", F.lit("tourney")).select(game)).distinct()
    holds = lambda since, until: (F.col("day_num") > since) & (until.isNull() | (F.col("day_num") <= until))
    periods = rank_periods(rankings.where("system_name is not null"))
    # the winner's ranks are listed once for its season: listed for each game, they fill a task with games times systems
    listed = periods.groupBy("season", F.col("team_id").alias("w_team_id")).agg(
        F.collect_list(F.struct("system_name", "rank", "since", "until")).alias("ranks"), F.min("since").alias("first"))
    latest = F.transform(F.filter("ranks", lambda r: holds(r["since"], r["until"])), lambda r: F.struct(r["system_name"], r["rank"]))
    # a game carries them to the loser's as one row, not one for each system
    winners = games.join(listed, ["season", "w_team_id"]).where("day_num > first").select(*game, F.map_from_entries(latest).alias("winners"))
    judged = winners.join(periods.withColumnRenamed("team_id", "l_team_id"), ["season", "l_team_id"]).where(holds(F.col("since"), F.col("until"))).select(
        "season", "stage", "system_name", F.try_element_at("winners", F.col("system_name")).alias("winner"), F.col("rank").alias("loser")
    ).where("winner is not null and loser is not null")
    counts = judged.groupBy("season", "stage", "system_name").agg(
        F.count(F.lit(1)).alias("n_games"), F.count_if(F.col("winner") < F.col("loser")).alias("n_right"),
        F.count_if(F.col("winner") == F.col("loser")).alias("n_tied"))
    return counts.withColumn("hit_rate", (F.col("n_right") + F.col("n_tied") / 2) / F.col("n_games"))


# DuckDB SQL over the raw tables, used by the tests.

RATING_SYSTEM_BACKTEST_SQL = """
WITH games AS (
    SELECT DISTINCT season, 'regular' AS stage, day_num, w_team_id, l_team_id FROM compact_results
    UNION SELECT DISTINCT season, 'tourney', day_num, w_team_id, l_team_id FROM tourney_results
),
ranks AS (SELECT DISTINCT * FROM system_rankings WHERE ranking_day_num <= 133),
w AS (
    SELECT g.*, system_name, arg_max(ordinal_rank, ranking_day_num) AS w_rank FROM games g
    JOIN ranks r ON r.season = g.season AND r.team_id = g.w_team_id AND r.ranking_day_num < g.day_num GROUP BY ALL
),
l AS (
    SELECT g.*, system_name, arg_max(ordinal_rank, ranking_day_num) AS l_rank FROM games g
    JOIN ranks r ON r.season = g.season AND r.team_id = g.l_team_id AND r.ranking_day_num < g.day_num GROUP BY ALL
)
SELECT season, stage, system_name, count(*)::BIGINT AS n_games, count_if(w_rank < l_rank)::BIGINT AS n_right,
       count_if(w_rank = l_rank)::BIGINT AS n_tied, avg(CASE WHEN w_rank < l_rank THEN 1 WHEN w_rank = l_rank THEN 0.5 ELSE 0 END) AS hit_rate
FROM w JOIN l USING (season, stage, day_num, w_team_id, l_team_id, system_name) GROUP BY season, stage, system_name
"""
