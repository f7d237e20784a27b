"""The 28-feature team-season profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.coaches import COACH_EXPERIENCE_SQL, coach_experience
from courtside.operators.games import (
    RECENT_FORM_SQL,
    TEAM_SEASON_STATS_SQL,
    box_score_views,
    league_averages,
    recent_form_from_views,
    team_games,
    team_season_stats_from_views,
)
from courtside.operators.schedule import (
    ADJUSTED_EFFICIENCY_SQL,
    STRENGTH_OF_SCHEDULE_SQL,
    adjusted_efficiency,
    strength_of_schedule,
)
from courtside.operators.seeds import (
    CONSENSUS_RANKS_SQL,
    PARSE_SEEDS_SQL,
    SELECTION_DAY,
    consensus_ranks,
    parse_seeds,
)
from courtside.schemas import FEATURES

PROFILE_COLUMNS = ["season", "team_id", "num_games", "seed_region"] + FEATURES


def team_profile(
    detailed: DataFrame,
    compact: DataFrame,
    seeds: DataFrame,
    rankings: DataFrame,
    coaches: DataFrame,
    profile_seeds: DataFrame | None = None,
    n_games: int = 10,
    day_cutoff: int = SELECTION_DAY,
    stats: DataFrame | None = None,
) -> DataFrame:
    """One row per team-season with detailed games: num_games, seed_region and the 28 stats.

    `seeds` are the official tourney seeds (they also define the coaches'
    tournament appearances). `profile_seeds`, when given, replaces them as
    the source of seed_num and seed_region, for example seeds inferred for a
    season that has none yet. Every feature table is keyed by (season,
    team_id) and left-joined, so a team without a seed, ranking or coach row
    gets nulls for those features.

    `stats`, when given, is `team_season_stats(detailed)` computed once
    beforehand (for example written to shared storage). The season stats
    feed four consumers (the profile itself, schedule strength, adjusted
    efficiency and league averages), each of which prunes different columns,
    so Spark cannot share one computation between them; passing the stored
    table keeps the game table to two scans (stats aside).
    """
    views = box_score_views(detailed)
    if stats is None:
        stats = team_season_stats_from_views(views)
    form = recent_form_from_views(views, n_games)
    seed_table = profile_seeds if profile_seeds is not None else parse_seeds(seeds)
    seed_cols = seed_table.select("season", "team_id", "seed_num", "seed_region")
    ranks = consensus_ranks(rankings, day_cutoff)
    sos = strength_of_schedule(team_games(compact), stats)
    adj = adjusted_efficiency(views, stats, league_averages(stats))
    coach = coach_experience(coaches, seeds)

    key = ["season", "team_id"]
    joined = (
        stats.join(form, key, "left")
        .join(seed_cols, key, "left")
        .join(ranks, key, "left")
        .join(sos, key, "left")
        .join(adj, key, "left")
        .join(coach, key, "left")
    )
    return joined.select(
        "season",
        "team_id",
        "num_games",
        "seed_region",
        *[F.col(f).cast("double").alias(f) for f in FEATURES],
    )


# DuckDB SQL over the raw tables, used by the tests.
TEAM_PROFILE_SQL = f"""
WITH s AS ({TEAM_SEASON_STATS_SQL}),
f AS ({RECENT_FORM_SQL}),
sd AS ({PARSE_SEEDS_SQL}),
r AS ({CONSENSUS_RANKS_SQL}),
so AS ({STRENGTH_OF_SCHEDULE_SQL}),
a AS ({ADJUSTED_EFFICIENCY_SQL}),
c AS ({COACH_EXPERIENCE_SQL})
SELECT s.season, s.team_id, s.num_games, sd.seed_region,
       s.win_rate, s.avg_score, s.avg_score_allowed, s.avg_margin, s.off_eff, s.def_eff, s.net_eff, s.tempo,
       f.recent_win_rate, f.recent_net_eff, f.trend_win_rate, f.trend_net_eff,
       s.fg_pct, s.fg3_pct, s.ft_pct, s.oreb_rate, s.ast_to_ratio, s.stl_per_game, s.blk_per_game,
       sd.seed_num::DOUBLE AS seed_num, r.ordinal_rank_mean, r.ordinal_rank_min::DOUBLE AS ordinal_rank_min,
       so.sos, a.adj_off_eff, a.adj_def_eff, a.adj_net_eff,
       c.coach_exp_years::DOUBLE AS coach_exp_years, c.coach_tourney_apps::DOUBLE AS coach_tourney_apps
FROM s
LEFT JOIN f USING (season, team_id)
LEFT JOIN sd USING (season, team_id)
LEFT JOIN r USING (season, team_id)
LEFT JOIN so USING (season, team_id)
LEFT JOIN a USING (season, team_id)
LEFT JOIN c USING (season, team_id)
"""
