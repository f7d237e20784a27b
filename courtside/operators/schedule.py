"""Opponent-based features: strength of schedule and adjusted efficiency.

Both look up each opponent's season values, one term per game. The game
views are joined to the team-season table on (season, opp_id); the join
strategy is left to adaptive execution, which broadcasts the team-season
side only when its measured size is under the broadcast threshold and
otherwise sort-merges, splitting skewed opponents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.games import BOX_SCORE_VIEWS_SQL, TEAM_GAMES_SQL, TEAM_SEASON_STATS_SQL


def strength_of_schedule(views: DataFrame, stats: DataFrame) -> DataFrame:
    """sos: mean full-season win_rate of a team's opponents, one term per game.

    `views` are team views (season, team_id, opp_id) of regular-season games,
    for example `team_games(compact_results)`; `stats` holds win_rate per
    (season, team_id). Opponents without a win_rate are skipped; the result
    is null when none is known.
    """
    opp = stats.select("season", F.col("team_id").alias("opp_id"), F.col("win_rate").alias("_opp_wr"))
    return (
        views.select("season", "team_id", "opp_id")
        .join(opp, ["season", "opp_id"], "left")
        .groupBy("season", "team_id")
        .agg(F.avg("_opp_wr").alias("sos"))
    )


def adjusted_efficiency(views: DataFrame, stats: DataFrame, league: DataFrame) -> DataFrame:
    """Opponent-adjusted efficiencies in one pass (no iteration).

    adj_off_eff = off_eff - mean(opponent def_eff) + league_def_eff,
    adj_def_eff = def_eff - mean(opponent off_eff) + league_off_eff,
    adj_net_eff = adj_off_eff - adj_def_eff. Opponent means are over the
    team's detailed-game views, one term per game, nulls skipped.
    """
    opp = stats.select(
        "season",
        F.col("team_id").alias("opp_id"),
        F.col("off_eff").alias("_opp_off"),
        F.col("def_eff").alias("_opp_def"),
    )
    opp_means = (
        views.select("season", "team_id", "opp_id")
        .join(opp, ["season", "opp_id"], "left")
        .groupBy("season", "team_id")
        .agg(F.avg("_opp_def").alias("_opp_def"), F.avg("_opp_off").alias("_opp_off"))
    )
    adj_off = F.col("off_eff") - F.col("_opp_def") + F.col("league_def_eff")
    adj_def = F.col("def_eff") - F.col("_opp_off") + F.col("league_off_eff")
    return (
        opp_means.join(stats.select("season", "team_id", "off_eff", "def_eff"), ["season", "team_id"], "left")
        .join(F.broadcast(league), "season", "left")
        .select(
            "season",
            "team_id",
            adj_off.alias("adj_off_eff"),
            adj_def.alias("adj_def_eff"),
            (adj_off - adj_def).alias("adj_net_eff"),
        )
    )


# DuckDB SQL over the raw tables, used by the tests.

STRENGTH_OF_SCHEDULE_SQL = f"""
SELECT g.season, g.team_id, avg(s.win_rate) AS sos
FROM ({TEAM_GAMES_SQL}) g
LEFT JOIN ({TEAM_SEASON_STATS_SQL}) s ON s.season = g.season AND s.team_id = g.opp_id
GROUP BY g.season, g.team_id
"""

ADJUSTED_EFFICIENCY_SQL = f"""
WITH s AS ({TEAM_SEASON_STATS_SQL}),
lg AS (SELECT season, avg(off_eff) AS lo, avg(def_eff) AS ld FROM s GROUP BY season),
o AS (
  SELECT v.season, v.team_id, avg(s.def_eff) AS opp_def, avg(s.off_eff) AS opp_off
  FROM ({BOX_SCORE_VIEWS_SQL}) v
  LEFT JOIN s ON s.season = v.season AND s.team_id = v.opp_id
  GROUP BY v.season, v.team_id
)
SELECT o.season, o.team_id,
       s.off_eff - o.opp_def + lg.ld AS adj_off_eff,
       s.def_eff - o.opp_off + lg.lo AS adj_def_eff,
       (s.off_eff - o.opp_def + lg.ld) - (s.def_eff - o.opp_off + lg.lo) AS adj_net_eff
FROM o LEFT JOIN s ON s.season = o.season AND s.team_id = o.team_id
LEFT JOIN lg ON lg.season = o.season
"""
