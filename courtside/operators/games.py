"""Per-team views of games and the team-season box-score measures.

Every game row holds both teams. The views unpivot it into one row per team
with `inline(array(winner, loser))`, so a table is scanned once and each row
yields exactly two views; repeated input rows stay repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from courtside.functions.columns import possessions, safe_div
from courtside.schemas import BOX_SCORE_COUNTS

_OPP_COUNTS = ["fga", "oreb", "tov", "fta"]


def _side(me: str, opp: str, won: int, box: bool) -> Column:
    fields = [
        F.col(f"{me}_team_id").alias("team_id"),
        F.col(f"{opp}_team_id").alias("opp_id"),
        F.lit(won).cast("int").alias("won"),
        F.col(f"{me}_score").alias("score"),
        F.col(f"{opp}_score").alias("score_allowed"),
    ]
    if box:
        fields += [F.col(f"{me}_{c}").alias(c) for c in BOX_SCORE_COUNTS]
        fields += [F.col(f"{opp}_{c}").alias(f"opp_{c}") for c in _OPP_COUNTS]
    return F.struct(*fields)


def team_games(games: DataFrame) -> DataFrame:
    """Winner's and loser's view of every game: one row per team per game.

    Output: season, day_num, team_id, opp_id, won (1 for the winner's view),
    score, score_allowed. The output has exactly twice the input rows.
    """
    return games.select(
        "season", "day_num", F.inline(F.array(_side("w", "l", 1, False), _side("l", "w", 0, False)))
    )


def box_score_views(detailed: DataFrame) -> DataFrame:
    """Team views of detailed games with own box-score counts and efficiencies.

    Adds poss (own possessions), opp_poss, off_eff = score / poss * 100 and
    def_eff = score_allowed / opp_poss * 100. A null count or a zero
    denominator makes the dependent values null.
    """
    views = detailed.select(
        "season", "day_num", F.inline(F.array(_side("w", "l", 1, True), _side("l", "w", 0, True)))
    )
    poss = possessions("fga", "oreb", "tov", "fta")
    opp_poss = possessions("opp_fga", "opp_oreb", "opp_tov", "opp_fta")
    return (
        views.withColumn("poss", poss)
        .withColumn("opp_poss", opp_poss)
        .withColumn("off_eff", safe_div("score", "poss") * F.lit(100.0))
        .withColumn("def_eff", safe_div("score_allowed", "opp_poss") * F.lit(100.0))
    )


def game_efficiency(detailed: DataFrame) -> DataFrame:
    """Possessions and offensive/defensive efficiency of each team view of each detailed game."""
    return box_score_views(detailed).select(
        "season", "day_num", "team_id", "opp_id", "won", "poss", "opp_poss", "off_eff", "def_eff"
    )


STAT_COLUMNS = [
    "num_games", "win_rate", "avg_score", "avg_score_allowed", "avg_margin", "off_eff", "def_eff", "net_eff",
    "tempo", "fg_pct", "fg3_pct", "ft_pct", "oreb_rate", "ast_to_ratio", "stl_per_game", "blk_per_game",
]


def team_season_stats_from_views(views: DataFrame) -> DataFrame:
    """The sixteen season measures from `box_score_views` rows (one partial aggregate)."""
    agg = views.groupBy("season", "team_id").agg(
        F.count(F.lit(1)).alias("num_games"),
        F.avg("won").alias("win_rate"),
        F.avg("score").alias("avg_score"),
        F.avg("score_allowed").alias("avg_score_allowed"),
        F.avg("off_eff").alias("off_eff"),
        F.avg("def_eff").alias("def_eff"),
        F.sum("poss").alias("_poss"),
        *[F.sum(c).alias(f"_{c}") for c in BOX_SCORE_COUNTS],
    )
    return agg.select(
        "season",
        "team_id",
        "num_games",
        "win_rate",
        "avg_score",
        "avg_score_allowed",
        (F.col("avg_score") - F.col("avg_score_allowed")).alias("avg_margin"),
        "off_eff",
        "def_eff",
        (F.col("off_eff") - F.col("def_eff")).alias("net_eff"),
        safe_div("_poss", "num_games").alias("tempo"),
        safe_div("_fgm", "_fga").alias("fg_pct"),
        safe_div("_fgm3", "_fga3").alias("fg3_pct"),
        safe_div("_ftm", "_fta").alias("ft_pct"),
        safe_div("_oreb", F.col("_oreb") + F.col("_dreb")).alias("oreb_rate"),
        safe_div("_ast", "_tov").alias("ast_to_ratio"),
        safe_div("_stl", "num_games").alias("stl_per_game"),
        safe_div("_blk", "num_games").alias("blk_per_game"),
    )


def team_season_stats(detailed: DataFrame) -> DataFrame:
    """Sixteen box-score measures per (season, team_id) from detailed regular-season games.

    Means of per-view values: win_rate, avg_score, avg_score_allowed, off_eff,
    def_eff; differences of those means: avg_margin, net_eff; ratios of season
    sums: tempo, fg_pct, fg3_pct, ft_pct, oreb_rate, ast_to_ratio,
    stl_per_game, blk_per_game. Nulls are skipped; zero denominators give null.
    """
    return team_season_stats_from_views(box_score_views(detailed))


def league_averages(stats: DataFrame) -> DataFrame:
    """Per season, the unweighted mean over teams of season off_eff and def_eff."""
    return stats.groupBy("season").agg(
        F.avg("off_eff").alias("league_off_eff"),
        F.avg("def_eff").alias("league_def_eff"),
    )


def _latest_first() -> Window:
    return Window.partitionBy("season", "team_id").orderBy(F.col("day_num").desc())


def last_n_games(views: DataFrame, n: int = 10) -> DataFrame:
    """Each team-season's n latest views by day_num, with recency 1 for the latest.

    `row_number() <= n` over a per-team window is planned as a group limit,
    so each task keeps at most n rows per team-season before the shuffle;
    a team-season with very many games does not overload one task.
    """
    ranked = views.withColumn("recency", F.row_number().over(_latest_first()).cast("int"))
    return ranked.where(F.col("recency") <= n)


def recent_form_from_views(views: DataFrame, n_games: int = 10) -> DataFrame:
    """Recent and full-season form from `box_score_views` rows."""
    full = views.groupBy("season", "team_id").agg(
        F.avg("won").alias("_wr"), F.avg("off_eff").alias("_off"), F.avg("def_eff").alias("_def")
    )
    recent = (
        last_n_games(views.select("season", "team_id", "day_num", "won", "off_eff", "def_eff"), n_games)
        .groupBy("season", "team_id")
        .agg(F.avg("won").alias("_rwr"), F.avg("off_eff").alias("_roff"), F.avg("def_eff").alias("_rdef"))
    )
    recent_net = F.col("_roff") - F.col("_rdef")
    return full.join(recent, ["season", "team_id"]).select(
        "season",
        "team_id",
        F.col("_rwr").alias("recent_win_rate"),
        recent_net.alias("recent_net_eff"),
        (F.col("_rwr") - F.col("_wr")).alias("trend_win_rate"),
        (recent_net - (F.col("_off") - F.col("_def"))).alias("trend_net_eff"),
    )


def recent_form(detailed: DataFrame, n_games: int = 10) -> DataFrame:
    """Win rate and net efficiency over each team's last n games and their change from the full season.

    recent_* are means over the n latest views; trend_* subtract the
    full-season value, which includes those games.
    """
    return recent_form_from_views(box_score_views(detailed), n_games)


# DuckDB SQL over the raw tables, used by the tests as an independent statement
# of what each operator returns.

TEAM_GAMES_SQL = """
SELECT season, day_num, w_team_id AS team_id, l_team_id AS opp_id, 1 AS won,
       w_score AS score, l_score AS score_allowed
FROM compact_results
UNION ALL
SELECT season, day_num, l_team_id, w_team_id, 0, l_score, w_score
FROM compact_results
"""

BOX_SCORE_VIEWS_SQL = """
SELECT *, score / nullif(poss, 0) * 100 AS off_eff, score_allowed / nullif(opp_poss, 0) * 100 AS def_eff
FROM (
  SELECT season, day_num, w_team_id AS team_id, l_team_id AS opp_id, 1 AS won,
         w_score AS score, l_score AS score_allowed,
         w_fgm AS fgm, w_fga AS fga, w_fgm3 AS fgm3, w_fga3 AS fga3, w_ftm AS ftm, w_fta AS fta,
         w_oreb AS oreb, w_dreb AS dreb, w_ast AS ast, w_tov AS tov, w_stl AS stl, w_blk AS blk,
         w_fga - w_oreb + w_tov + 0.475::DOUBLE * w_fta AS poss,
         l_fga - l_oreb + l_tov + 0.475::DOUBLE * l_fta AS opp_poss
  FROM detailed_results
  UNION ALL
  SELECT season, day_num, l_team_id, w_team_id, 0, l_score, w_score,
         l_fgm, l_fga, l_fgm3, l_fga3, l_ftm, l_fta, l_oreb, l_dreb, l_ast, l_tov, l_stl, l_blk,
         l_fga - l_oreb + l_tov + 0.475::DOUBLE * l_fta,
         w_fga - w_oreb + w_tov + 0.475::DOUBLE * w_fta
  FROM detailed_results
) v
"""

GAME_EFFICIENCY_SQL = f"""
SELECT season, day_num, team_id, opp_id, won, poss, opp_poss, off_eff, def_eff
FROM ({BOX_SCORE_VIEWS_SQL}) v
"""

TEAM_SEASON_STATS_SQL = f"""
SELECT season, team_id, num_games, win_rate, avg_score, avg_score_allowed,
       avg_score - avg_score_allowed AS avg_margin, off_eff, def_eff, off_eff - def_eff AS net_eff,
       s_poss / nullif(num_games, 0) AS tempo,
       s_fgm / nullif(s_fga, 0) AS fg_pct, s_fgm3 / nullif(s_fga3, 0) AS fg3_pct,
       s_ftm / nullif(s_fta, 0) AS ft_pct, s_oreb / nullif(s_oreb + s_dreb, 0) AS oreb_rate,
       s_ast / nullif(s_tov, 0) AS ast_to_ratio,
       s_stl / nullif(num_games, 0) AS stl_per_game, s_blk / nullif(num_games, 0) AS blk_per_game
FROM (
  SELECT season, team_id, count(*)::BIGINT AS num_games, avg(won)::DOUBLE AS win_rate,
         avg(score)::DOUBLE AS avg_score, avg(score_allowed)::DOUBLE AS avg_score_allowed,
         avg(off_eff) AS off_eff, avg(def_eff) AS def_eff, sum(poss) AS s_poss,
         sum(fgm)::DOUBLE AS s_fgm, sum(fga)::DOUBLE AS s_fga, sum(fgm3)::DOUBLE AS s_fgm3,
         sum(fga3)::DOUBLE AS s_fga3, sum(ftm)::DOUBLE AS s_ftm, sum(fta)::DOUBLE AS s_fta,
         sum(oreb)::DOUBLE AS s_oreb, sum(dreb)::DOUBLE AS s_dreb, sum(ast)::DOUBLE AS s_ast,
         sum(tov)::DOUBLE AS s_tov, sum(stl)::DOUBLE AS s_stl, sum(blk)::DOUBLE AS s_blk
  FROM ({BOX_SCORE_VIEWS_SQL}) v
  GROUP BY season, team_id
) a
"""

LEAGUE_AVERAGES_SQL = f"""
SELECT season, avg(off_eff) AS league_off_eff, avg(def_eff) AS league_def_eff
FROM ({TEAM_SEASON_STATS_SQL}) s
GROUP BY season
"""

LAST_N_GAMES_SQL = f"""
SELECT season, team_id, day_num, opp_id, won, recency::INTEGER AS recency
FROM (
  SELECT season, team_id, day_num, opp_id, won,
         row_number() OVER (PARTITION BY season, team_id ORDER BY day_num DESC) AS recency
  FROM ({BOX_SCORE_VIEWS_SQL}) v
) r
WHERE recency <= 10
"""

RECENT_FORM_SQL = f"""
WITH v AS ({BOX_SCORE_VIEWS_SQL}),
r AS (
  SELECT *, row_number() OVER (PARTITION BY season, team_id ORDER BY day_num DESC) AS rn FROM v
),
a AS (
  SELECT season, team_id,
         avg(won) AS wr, avg(off_eff) AS off_e, avg(def_eff) AS def_e,
         avg(won) FILTER (WHERE rn <= 10) AS rwr,
         avg(off_eff) FILTER (WHERE rn <= 10) AS roff,
         avg(def_eff) FILTER (WHERE rn <= 10) AS rdef
  FROM r GROUP BY season, team_id
)
SELECT season, team_id, rwr::DOUBLE AS recent_win_rate, roff - rdef AS recent_net_eff,
       (rwr - wr)::DOUBLE AS trend_win_rate, (roff - rdef) - (off_e - def_e) AS trend_net_eff
FROM a
"""
