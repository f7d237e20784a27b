"""Feature and matchup jobs agree with independent DuckDB SQL on the shared tables."""

import pytest

from courtside.operators import coaches, games, matchups, profile, schedule, seeds
from courtside.plans import features as fp
from tests.oracle import assert_matches_sql

CASES = [
    ("team_games", games.TEAM_GAMES_SQL),
    ("game_efficiency", games.GAME_EFFICIENCY_SQL),
    ("team_season_stats", games.TEAM_SEASON_STATS_SQL),
    ("league_averages", games.LEAGUE_AVERAGES_SQL),
    ("last_n_games", games.LAST_N_GAMES_SQL),
    ("recent_form", games.RECENT_FORM_SQL),
    ("parse_seeds", seeds.PARSE_SEEDS_SQL),
    ("consensus_ranks", seeds.CONSENSUS_RANKS_SQL),
    ("infer_seeds", seeds.INFER_SEEDS_SQL),
    ("resolve_seeds", seeds.RESOLVE_SEEDS_SQL),
    ("strength_of_schedule", schedule.STRENGTH_OF_SCHEDULE_SQL),
    ("adjusted_efficiency", schedule.ADJUSTED_EFFICIENCY_SQL),
    ("head_coaches", coaches.HEAD_COACHES_SQL),
    ("coach_experience", coaches.COACH_EXPERIENCE_SQL),
    ("team_profile", profile.TEAM_PROFILE_SQL),
    ("canonical_games", matchups.CANONICAL_GAMES_SQL),
    ("training_matchups", matchups.TRAINING_MATCHUPS_SQL),
    ("parse_matchup_ids", matchups.PARSE_MATCHUP_IDS_SQL),
    ("scoring_matchups", matchups.SCORING_MATCHUPS_SQL),
    ("impute_neutral", matchups.IMPUTE_NEUTRAL_SQL),
    ("training_summary", matchups.TRAINING_SUMMARY_SQL),
    ("scoring_coverage", matchups.SCORING_COVERAGE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, which, name, sql):
    data_dir = request.getfixturevalue(which)
    df = getattr(fp, name)(spark, data_dir)
    if name == "last_n_games":
        # Copies of one game tie on day; compare the multiset of kept views.
        df = df.drop("recency")
        sql = f"SELECT season, team_id, day_num, opp_id, won FROM ({sql}) q"
    assert_matches_sql(df, data_dir, sql)
