"""Declared schemas of the raw tables and the feature list.

Raw tables are always read by column name and cast to these types; extra
columns are ignored and a missing column is an error.
"""

from __future__ import annotations

from pyspark.sql import types as T

_BOX = ["fgm", "fga", "fgm3", "fga3", "ftm", "fta", "oreb", "dreb", "ast", "tov", "stl", "blk"]

_GAME = [
    ("season", T.IntegerType()),
    ("day_num", T.IntegerType()),
    ("w_team_id", T.LongType()),
    ("w_score", T.IntegerType()),
    ("l_team_id", T.LongType()),
    ("l_score", T.IntegerType()),
    ("w_loc", T.StringType()),
    ("num_ot", T.IntegerType()),
]


def _struct(fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


BOX_SCORE_COUNTS = _BOX

RAW_TABLES: dict[str, T.StructType] = {
    "teams": _struct([
        ("team_id", T.LongType()),
        ("team_name", T.StringType()),
        ("first_d1_season", T.IntegerType()),
        ("last_d1_season", T.IntegerType()),
    ]),
    "detailed_results": _struct(
        _GAME
        + [(f"w_{c}", T.IntegerType()) for c in _BOX]
        + [(f"l_{c}", T.IntegerType()) for c in _BOX]
        + [("ingested_at", T.TimestampType())]
    ),
    "compact_results": _struct(_GAME + [("ingested_at", T.TimestampType())]),
    "tourney_results": _struct(_GAME),
    "tourney_seeds": _struct([
        ("season", T.IntegerType()),
        ("seed", T.StringType()),
        ("team_id", T.LongType()),
    ]),
    "system_rankings": _struct([
        ("season", T.IntegerType()),
        ("ranking_day_num", T.IntegerType()),
        ("system_name", T.StringType()),
        ("team_id", T.LongType()),
        ("ordinal_rank", T.IntegerType()),
    ]),
    "team_coaches": _struct([
        ("season", T.IntegerType()),
        ("team_id", T.LongType()),
        ("first_day_num", T.IntegerType()),
        ("last_day_num", T.IntegerType()),
        ("coach_name", T.StringType()),
    ]),
    "matchup_requests": _struct([
        ("id", T.StringType()),
        ("pred", T.DoubleType()),
    ]),
}

# The 28 team-season stats, in feature-vector order.
FEATURES = [
    "win_rate", "avg_score", "avg_score_allowed", "avg_margin", "off_eff", "def_eff", "net_eff", "tempo",
    "recent_win_rate", "recent_net_eff", "trend_win_rate", "trend_net_eff", "fg_pct", "fg3_pct", "ft_pct",
    "oreb_rate", "ast_to_ratio", "stl_per_game", "blk_per_game", "seed_num", "ordinal_rank_mean",
    "ordinal_rank_min", "sos", "adj_off_eff", "adj_def_eff", "adj_net_eff", "coach_exp_years",
    "coach_tourney_apps",
]

DIFF_FEATURES = [f"diff_{f}" for f in FEATURES]

# Differentials that a forecast treats as neutral (0) when a team has no seed,
# ranking, schedule or coach history yet.
NEUTRAL_FILL = [
    "diff_seed_num", "diff_ordinal_rank_mean", "diff_ordinal_rank_min", "diff_sos", "diff_adj_off_eff",
    "diff_adj_def_eff", "diff_adj_net_eff", "diff_coach_exp_years", "diff_coach_tourney_apps",
]

GAME_KEY = ["season", "day_num", "t1", "t2"]
TEAM_SEASON = ["season", "team_id"]
