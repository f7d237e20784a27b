"""Pairwise matchup tables: oriented games, requested pairs and their differentials.

Orientation rule: t1 is the lower team id of a game, every differential is
t1's value minus t2's, and label means "the lower id won". Requested pairs
keep the order in which they were written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.profile import TEAM_PROFILE_SQL as _PROFILE_SQL
from courtside.schemas import DIFF_FEATURES, FEATURES, GAME_KEY, NEUTRAL_FILL


def canonical_games(tourney: DataFrame) -> DataFrame:
    """season, day_num, t1 = lower id, t2 = higher id, label = 1 when the lower id won."""
    return tourney.select(
        "season",
        "day_num",
        F.least("w_team_id", "l_team_id").alias("t1"),
        F.greatest("w_team_id", "l_team_id").alias("t2"),
        (F.col("w_team_id") < F.col("l_team_id")).cast("int").alias("label"),
    )


def _sides(profile: DataFrame, stats: list[str]):
    def side(tag: str) -> DataFrame:
        return profile.select(
            F.col("season"),
            F.col("team_id").alias(tag),
            F.lit(True).alias(f"_{tag}_present"),
            *[F.col(s).alias(f"_{tag}_{s}") for s in stats],
        )

    return side("t1"), side("t2")


def stat_differentials(stats: list[str] = FEATURES) -> list:
    """diff_s = t1's s minus t2's s, as double, for joined `_t1_s` / `_t2_s` columns."""
    return [(F.col(f"_t1_{s}") - F.col(f"_t2_{s}")).cast("double").alias(f"diff_{s}") for s in stats]


def training_matchups(tourney: DataFrame, profile: DataFrame) -> DataFrame:
    """One labelled differential row per tournament game; games missing a profile are dropped.

    Null differentials and repeated pairings are kept.
    """
    p1, p2 = _sides(profile, FEATURES)
    games = canonical_games(tourney)
    return (
        games.join(p1, ["season", "t1"], "inner")
        .join(p2, ["season", "t2"], "inner")
        .select(*GAME_KEY, "label", *stat_differentials())
    )


def complete_cases(df: DataFrame, features: list[str] = DIFF_FEATURES) -> DataFrame:
    """Rows that have every feature (no null).

    The test is one predicate over an array of the features rather than one
    IS NOT NULL per column: with 28 conjuncts over joined, aliased
    differences the optimizer's constraint inference grows without bound.
    """
    return df.where(has_all_features(features))


def _id_part(parts, i: int):
    return F.try_element_at(parts, F.lit(i))


def parse_matchup_ids(requests: DataFrame, keep: list[str] | tuple = ()) -> DataFrame:
    """Split `id` = 'season_t1_t2' into integers, keeping the written team order.

    An id that is not exactly three unsigned integers separated by
    underscores raises an error (it is never silently dropped). Columns in
    `keep` are carried along unchanged.
    """
    parts = F.split(F.col("id"), "_", -1)
    ok = (F.size(parts) == 3)
    for i in (1, 2, 3):
        ok = ok & F.coalesce(_id_part(parts, i).rlike("^[0-9]+$"), F.lit(False))
    bad = F.raise_error(F.concat(F.lit("malformed matchup id: "), F.coalesce(F.col("id"), F.lit("NULL"))))

    def part(i: int, typ: str):
        return F.when(ok, _id_part(parts, i).cast(typ)).otherwise(bad.cast(typ))

    return requests.select(
        "id",
        part(1, "int").alias("season"),
        part(2, "bigint").alias("t1"),
        part(3, "bigint").alias("t2"),
        *keep,
    )


def scoring_matchups(requests: DataFrame, profile: DataFrame, keep: list[str] | tuple = ()) -> DataFrame:
    """Differentials for every request row, kept even when a profile is missing.

    When either team has no profile the row keeps only `id` (and any `keep`
    columns, carried on the same row); season, t1, t2 and every differential
    are null. Profiles are looked up with two equi-joins on (season, team);
    adaptive execution broadcasts the profile when its measured size allows
    and otherwise shuffles both sides on the team key.
    """
    p1, p2 = _sides(profile, FEATURES)
    parsed = parse_matchup_ids(requests, keep)
    joined = parsed.join(p1, ["season", "t1"], "left").join(p2, ["season", "t2"], "left")
    both = F.col("_t1_present").isNotNull() & F.col("_t2_present").isNotNull()
    return joined.select(
        "id",
        F.when(both, F.col("season")).alias("season"),
        F.when(both, F.col("t1")).alias("t1"),
        F.when(both, F.col("t2")).alias("t2"),
        *[F.when(both, c).alias(name) for c, name in zip(stat_differentials(), DIFF_FEATURES)],
        *keep,
    )


def impute_neutral(scoring: DataFrame, columns: list[str] = NEUTRAL_FILL) -> DataFrame:
    """Null becomes 0 in the neutral-fill differentials of rows that have a season."""
    has_season = F.col("season").isNotNull()
    return scoring.select(
        *[
            F.when(has_season, F.coalesce(F.col(c), F.lit(0.0))).otherwise(F.col(c)).alias(c)
            if c in columns
            else F.col(c)
            for c in scoring.columns
        ]
    )


def training_summary(train: DataFrame, n_features: int = len(FEATURES)) -> DataFrame:
    """Games, feature count, distinct seasons and rows per label of a training table."""
    return train.agg(
        F.count(F.lit(1)).alias("n_games"),
        F.lit(n_features).cast("int").alias("n_features"),
        F.count_distinct("season").alias("n_seasons"),
        F.count_if(F.col("label") == 1).alias("n_pos"),
        F.count_if(F.col("label") == 0).alias("n_neg"),
    )


def has_all_features(features: list[str] = DIFF_FEATURES):
    """True when every feature column is non-null (a single array predicate)."""
    return F.forall(F.array(*[F.col(c).cast("double") for c in features]), lambda x: x.isNotNull())


def scoring_coverage(scoring: DataFrame) -> DataFrame:
    """Request rows that can be modelled (all 28 differentials present) versus those that default to 0.5."""
    full = has_all_features()
    return scoring.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(full).alias("n_modelled"),
        F.count_if(~full).alias("n_default"),
    )


def align_predictions(requests: DataFrame, preds: DataFrame) -> DataFrame:
    """Every request row with its prediction; a missing one becomes 0.5.

    `preds` must hold at most one row per id (id, pred).
    """
    p = preds.select("id", F.col("pred").alias("_pred"))
    return requests.select("id").join(p, "id", "left").select(
        "id", F.coalesce("_pred", F.lit(0.5)).cast("double").alias("pred")
    )


# DuckDB SQL over the raw tables, used by the tests.

_DIFFS_SQL = ", ".join(f"(a.{s} - b.{s})::DOUBLE AS diff_{s}" for s in FEATURES)

CANONICAL_GAMES_SQL = """
SELECT season, day_num, least(w_team_id, l_team_id) AS t1, greatest(w_team_id, l_team_id) AS t2,
       (w_team_id < l_team_id)::INTEGER AS label
FROM tourney_results
"""

TRAINING_MATCHUPS_SQL = f"""
WITH p AS ({_PROFILE_SQL})
SELECT g.season, g.day_num, g.t1, g.t2, g.label, {_DIFFS_SQL}
FROM ({CANONICAL_GAMES_SQL}) g
JOIN p a ON a.season = g.season AND a.team_id = g.t1
JOIN p b ON b.season = g.season AND b.team_id = g.t2
"""

PARSE_MATCHUP_IDS_SQL = """
SELECT id, split_part(id, '_', 1)::INTEGER AS season, split_part(id, '_', 2)::BIGINT AS t1,
       split_part(id, '_', 3)::BIGINT AS t2
FROM matchup_requests
"""

_SCORING_COLS_SQL = ", ".join(
    ["CASE WHEN a.team_id IS NOT NULL AND b.team_id IS NOT NULL THEN r.season END AS season",
     "CASE WHEN a.team_id IS NOT NULL AND b.team_id IS NOT NULL THEN r.t1 END AS t1",
     "CASE WHEN a.team_id IS NOT NULL AND b.team_id IS NOT NULL THEN r.t2 END AS t2"]
    + [f"CASE WHEN a.team_id IS NOT NULL AND b.team_id IS NOT NULL THEN (a.{s} - b.{s})::DOUBLE END AS diff_{s}"
       for s in FEATURES]
)

SCORING_MATCHUPS_SQL = f"""
WITH p AS ({_PROFILE_SQL})
SELECT r.id, {_SCORING_COLS_SQL}
FROM ({PARSE_MATCHUP_IDS_SQL}) r
LEFT JOIN p a ON a.season = r.season AND a.team_id = r.t1
LEFT JOIN p b ON b.season = r.season AND b.team_id = r.t2
"""

IMPUTE_NEUTRAL_SQL = "SELECT " + ", ".join(
    ["id", "season", "t1", "t2"]
    + [f"CASE WHEN season IS NOT NULL THEN coalesce({c}, 0.0) ELSE {c} END AS {c}" if c in NEUTRAL_FILL else c
       for c in DIFF_FEATURES]
) + f" FROM ({SCORING_MATCHUPS_SQL}) s"

TRAINING_SUMMARY_SQL = f"""
SELECT count(*)::BIGINT AS n_games, 28 AS n_features, count(DISTINCT season)::BIGINT AS n_seasons,
       count(*) FILTER (WHERE label = 1)::BIGINT AS n_pos, count(*) FILTER (WHERE label = 0)::BIGINT AS n_neg
FROM ({TRAINING_MATCHUPS_SQL}) t
"""

_ALL_PRESENT_SQL = " AND ".join(f"{c} IS NOT NULL" for c in DIFF_FEATURES)

SCORING_COVERAGE_SQL = f"""
SELECT count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE {_ALL_PRESENT_SQL})::BIGINT AS n_modelled,
       count(*) FILTER (WHERE NOT ({_ALL_PRESENT_SQL}))::BIGINT AS n_default
FROM ({SCORING_MATCHUPS_SQL}) s
"""
