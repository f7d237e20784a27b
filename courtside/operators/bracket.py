"""Knockout-bracket tables for every season at once.

A bracket is filled from a table of pair probabilities `(season, lo, hi,
prob)`, where `prob` is the probability that the lower id `lo` beats `hi`.
Each season's field holds at most 64 teams (four regions of seeds 1-16), so
per-season pair tables (at most 2,016 rows) and per-season documents are
bounded by construction, however many seasons or teams the raw tables hold.

Rounds: 1 is the round of 64 (per region, slots 0-7), 2-4 advance within the
region, 5 holds the semifinals (W-X as slot 0, Y-Z as slot 1, region null)
and 6 the final. Games carry prob_t1 (P(t1 beats t2)), prob = the larger of
prob_t1 and 1 - prob_t1, predicted_winner (1 or 2) and actual_winner.
actual_winner marks the side that won *some* tournament game that season
while the other won none; it is not the result of that very game, so a
final between the two real finalists stays ungraded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from courtside.functions.columns import round_half_even, round_half_up
from courtside.operators.seeds import parse_seeds
from courtside.session import materialize

# Region letters and their display names.
REGION_NAMES = {"W": "West", "X": "East", "Y": "South", "Z": "Midwest"}

# Round-of-64 seed pairings per region, in slot order.
FIRST_ROUND_PAIRS = [(1, 16), (8, 9), (5, 12), (4, 13), (6, 11), (3, 14), (7, 10), (2, 15)]

# Semifinal slot and side of each region's winner: W meets X, Y meets Z.
SEMIFINAL_SIDES = {"W": (0, 0), "X": (0, 1), "Y": (1, 0), "Z": (1, 1)}

GAME_COLUMNS = [
    "season", "round", "region", "slot", "t1", "t2", "prob_t1", "prob", "predicted_winner", "actual_winner",
]


def bracket_field(seeds: DataFrame, teams: DataFrame) -> DataFrame:
    """One team per (season, seed_region, seed_num) with its display name.

    The team whose full seed string sorts first is taken, so play-in team
    'a' enters whoever won the play-in. name is team_name exactly as stored,
    or 'Team <id>' when the team is unknown.
    """
    first = (
        parse_seeds(seeds)
        .groupBy("season", "seed_region", "seed_num")
        .agg(F.min(F.struct("seed", "team_id")).alias("_f"))
        .select("season", "seed_region", "seed_num", F.col("_f.seed").alias("seed"),
                F.col("_f.team_id").alias("team_id"))
    )
    names = teams.select("team_id", "team_name")
    return first.join(names, "team_id", "left").select(
        "season", "seed_region", "seed_num", "seed", "team_id",
        F.coalesce("team_name", F.concat(F.lit("Team "), F.col("team_id").cast("string"))).alias("name"),
    )


def field_pairs(field: DataFrame) -> DataFrame:
    """Every unordered pair (lo < hi) of field teams per season (at most 2,016 per season)."""
    a = field.select("season", F.col("team_id").alias("lo"))
    b = field.select("season", F.col("team_id").alias("hi"))
    return a.join(b, "season").where(F.col("lo") < F.col("hi"))


def pair_probabilities(field: DataFrame, preds: DataFrame) -> DataFrame:
    """P(lo beats hi) for every pair of field teams, 0.5 when no prediction exists, to 4 decimals.

    `preds` is (season, lo, hi, prob) with at most one row per pair. The
    result is the bounded lookup table every later bracket step joins to.
    """
    p = preds.select("season", "lo", "hi", F.col("prob").alias("_p"))
    return (
        field_pairs(field)
        .join(p, ["season", "lo", "hi"], "left")
        .select(
            "season",
            F.concat_ws("_", F.col("lo").cast("string"), F.col("hi").cast("string")).alias("pair_key"),
            "lo",
            "hi",
            round_half_even(F.coalesce("_p", F.lit(0.5)), 4).alias("prob"),
        )
    )


def with_oriented_probability(requests: DataFrame, preds: DataFrame, a: str, b: str, out: str = "p") -> DataFrame:
    """Add `out` = P(a beats b) from (season, lo, hi, prob) predictions; 0.5 when absent.

    The stored probability is for the lower id; when `a` is the higher id the
    result is 1 - prob. Request rows are kept one for one (preds must be
    unique per pair).
    """
    p = preds.select("season", F.col("lo").alias("_lo"), F.col("hi").alias("_hi"), F.col("prob").alias("_prob"))
    keyed = requests.withColumn("_lo", F.least(a, b)).withColumn("_hi", F.greatest(a, b))
    joined = keyed.join(p, ["season", "_lo", "_hi"], "left")
    prob = F.coalesce("_prob", F.lit(0.5))
    return joined.withColumn(out, F.when(F.col(a) <= F.col(b), prob).otherwise(F.lit(1.0) - prob)).drop(
        "_lo", "_hi", "_prob"
    )


def oriented_probability(requests: DataFrame, preds: DataFrame) -> DataFrame:
    """P(a beats b) for ordered requests (season, day_num, a, b); swapping a and b gives 1 - p."""
    return with_oriented_probability(requests, preds, "a", "b", "p").select("season", "day_num", "a", "b", "p")


def first_round(field: DataFrame) -> DataFrame:
    """Round-of-64 games per season and region in the fixed seed order.

    t1 is the better seed. A pairing missing either team is skipped and the
    later games close up, so slots number the games actually kept.
    """
    spark = field.sparkSession
    template = F.broadcast(spark.createDataFrame(
        [(i, a, b) for i, (a, b) in enumerate(FIRST_ROUND_PAIRS)], "pos int, s1 int, s2 int"
    ))
    f1 = field.select("season", F.col("seed_region").alias("region"), F.col("seed_num").alias("s1"),
                      F.col("team_id").alias("t1"))
    f2 = field.select("season", F.col("seed_region").alias("region"), F.col("seed_num").alias("s2"),
                      F.col("team_id").alias("t2"))
    games = f1.join(template, "s1").join(f2, ["season", "region", "s2"])
    # At most eight games per (season, region).
    slot = F.row_number().over(Window.partitionBy("season", "region").orderBy("pos")) - 1
    return games.select(
        "season", "region", slot.cast("int").alias("slot"), "t1", "t2",
        F.col("s1").cast("int").alias("t1_seed"), F.col("s2").cast("int").alias("t2_seed"),
    )


def tournament_winners(tourney: DataFrame) -> DataFrame:
    """Distinct (season, team_id) of teams that won at least one tournament game."""
    return tourney.select("season", F.col("w_team_id").alias("team_id")).distinct()


def pick_games(games: DataFrame, pair_probs: DataFrame, winners: DataFrame) -> DataFrame:
    """Pick and grade games (season, round, region, slot, t1, t2).

    prob_t1 = P(t1 beats t2) and prob = max(prob_t1, 1 - prob_t1), both to 4
    decimals (half to even); predicted_winner is 1 when prob_t1 >= 0.5.
    actual_winner is 1 when t1 won some tournament game that season and t2
    won none, 2 for the reverse, else null.
    """
    w1 = winners.select("season", F.col("team_id").alias("t1"), F.lit(True).alias("_w1"))
    w2 = winners.select("season", F.col("team_id").alias("t2"), F.lit(True).alias("_w2"))
    scored = with_oriented_probability(games, pair_probs, "t1", "t2", "_p")
    graded = scored.join(w1, ["season", "t1"], "left").join(w2, ["season", "t2"], "left")
    t1_won = F.coalesce("_w1", F.lit(False))
    t2_won = F.coalesce("_w2", F.lit(False))
    p = F.col("_p")
    return graded.select(
        "season",
        F.col("round").cast("int").alias("round"),
        F.col("region").cast("string").alias("region"),
        F.col("slot").cast("int").alias("slot"),
        "t1",
        "t2",
        round_half_even(p, 4).alias("prob_t1"),
        round_half_even(F.greatest(p, F.lit(1.0) - p), 4).alias("prob"),
        F.when(p >= 0.5, 1).otherwise(2).cast("int").alias("predicted_winner"),
        F.when(t1_won & ~t2_won, 1).when(t2_won & ~t1_won, 2).cast("int").alias("actual_winner"),
    )


def _winner() -> Column:
    return F.when(F.col("predicted_winner") == 1, F.col("t1")).otherwise(F.col("t2"))


def _pair_up(winners: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Pair two consecutive winners per group: the one with the smaller `order` is t1.

    Groups holding a single winner produce no game.
    """
    return (
        winners.groupBy(*keys)
        .agg(
            F.min_by("winner", order).alias("t1"),
            F.max_by("winner", order).alias("t2"),
            F.count(F.lit(1)).alias("_n"),
        )
        .where(F.col("_n") == 2)
        .drop("_n")
    )


def advance_bracket(field: DataFrame, pair_probs: DataFrame, winners: DataFrame) -> DataFrame:
    """Fill every season's bracket by advancing predicted winners (63 games for a full field).

    Rounds 2-4 pair the predicted winners of slots (0,1), (2,3), ... of the
    previous round within a region, the earlier slot's winner as t1; an
    unpaired last winner is dropped. Semifinals pair the W and X winners
    (slot 0) and the Y and Z winners (slot 1); the final pairs the two
    semifinal winners. Each round is a grouped aggregate over the previous
    one, materialized before it feeds the next.
    """
    pair_probs = materialize(pair_probs)
    r1 = first_round(field).select("season", F.lit(1).alias("round"), "region", "slot", "t1", "t2")
    rounds = [materialize(pick_games(r1, pair_probs, winners))]
    for rnd in (2, 3, 4):
        prev = rounds[-1].select("season", "region", "slot", _winner().alias("winner"))
        nxt = _pair_up(prev.withColumn("_next", F.floor(F.col("slot") / 2)), ["season", "region", "_next"], "slot")
        games = nxt.select("season", F.lit(rnd).alias("round"), "region", F.col("_next").alias("slot"), "t1", "t2")
        rounds.append(materialize(pick_games(games, pair_probs, winners)))

    sides = F.broadcast(field.sparkSession.createDataFrame(
        [(r, s, p) for r, (s, p) in SEMIFINAL_SIDES.items()], "region string, _semi int, _side int"
    ))
    champs = rounds[-1].select("season", "region", _winner().alias("winner")).join(sides, "region")
    semis = _pair_up(champs, ["season", "_semi"], "_side").select(
        "season", F.lit(5).alias("round"), F.lit(None).cast("string").alias("region"),
        F.col("_semi").alias("slot"), "t1", "t2",
    )
    rounds.append(materialize(pick_games(semis, pair_probs, winners)))

    finalists = rounds[-1].select("season", "slot", _winner().alias("winner"))
    final = _pair_up(finalists, ["season"], "slot").select(
        "season", F.lit(6).alias("round"), F.lit(None).cast("string").alias("region"), F.lit(0).alias("slot"),
        "t1", "t2",
    )
    rounds.append(materialize(pick_games(final, pair_probs, winners)))

    out = rounds[0]
    for r in rounds[1:]:
        out = out.unionByName(r)
    return out.select(*GAME_COLUMNS)


def bracket_accuracy(games: DataFrame) -> DataFrame:
    """Per season: graded picks (actual_winner set), correct ones and the whole-number percent.

    pct rounds half up and is null when nothing was graded. Because
    actual_winner only says which side won some tournament game, this is not
    true game accuracy.
    """
    graded = F.col("actual_winner").isNotNull()
    agg = games.groupBy("season").agg(
        F.count_if(graded & (F.col("predicted_winner") == F.col("actual_winner"))).alias("correct"),
        F.count_if(graded).alias("total"),
    )
    pct = F.when(F.col("total") > 0, F.floor(F.col("correct") * 100.0 / F.col("total") + 0.5)).cast("bigint")
    return agg.select("season", "correct", "total", pct.alias("pct"))


def graded_bracket(games: DataFrame, field: DataFrame) -> DataFrame:
    """Every game of `advance_bracket` as a reader sees it: both teams with name and seed, the pick and whether it was right.

    `correct` is null for games that were not graded; see `bracket_accuracy` for what grading means.
    """
    side = lambda t: field.select("season", F.col("team_id").alias(t), F.col("name").alias(f"{t}_name"), F.col("seed_num").alias(f"{t}_seed"))
    named = games.join(side("t1"), ["season", "t1"]).join(side("t2"), ["season", "t2"])
    return named.select("season", "round", "region", "slot", "t1", "t1_name", "t1_seed", "t2", "t2_name", "t2_seed",
                        _winner().alias("pick"), "prob", (F.col("predicted_winner") == F.col("actual_winner")).alias("correct"))


def bracket_champions(games: DataFrame, field: DataFrame) -> DataFrame:
    """Predicted and actual champion per season with a field, and whether they agree.

    Taken from the round-6 game; all three values are null without a final.
    """
    final = games.where(F.col("round") == 6).select(
        "season",
        _winner().alias("predicted_champion"),
        F.when(F.col("actual_winner") == 1, F.col("t1"))
        .when(F.col("actual_winner") == 2, F.col("t2"))
        .alias("actual_champion"),
    )
    seasons = field.select("season").distinct()
    return seasons.join(final, "season", "left").select(
        "season",
        "predicted_champion",
        "actual_champion",
        (F.col("predicted_champion") == F.col("actual_champion")).alias("agree"),
    )


def head_to_head(requests: DataFrame, pair_probs: DataFrame, field: DataFrame) -> DataFrame:
    """Batch head-to-head lookups for requested ids 'season_t1_t2' (written order kept).

    A request naming team 0, the same team twice, or an id that is not three
    integers is flagged error = 'invalid' with every other value null. For a
    valid one p = P(t1 beats t2) when both teams are in that season's field,
    else 0.5; prob_t1 and prob_t2 = 1 - p round half up to 3 decimals,
    favored is 't1' when p >= 0.5 (before rounding), confidence is the larger
    rounded value. Names, seeds and regions come from the field, or
    'Unknown', 0 and '' outside it.
    """
    parts = F.split(F.col("id"), "_", -1)
    season = F.try_element_at(parts, F.lit(1)).try_cast("int")
    t1 = F.try_element_at(parts, F.lit(2)).try_cast("bigint")
    t2 = F.try_element_at(parts, F.lit(3)).try_cast("bigint")
    parsed = requests.select(
        "id", season.alias("_season"), t1.alias("_t1"), t2.alias("_t2"),
        ((F.size(parts) == 3) & season.isNotNull() & t1.isNotNull() & t2.isNotNull()
         & (t1 != 0) & (t2 != 0) & (t1 != t2)).alias("_valid"),
    ).select("id", F.col("_season").alias("season"), F.col("_t1").alias("t1"), F.col("_t2").alias("t2"), "_valid")

    def side(tag: str) -> DataFrame:
        return field.select(
            "season", F.col("team_id").alias(tag), F.col("name").alias(f"{tag}_name"),
            F.col("seed_num").alias(f"{tag}_seed"), F.col("seed_region").alias(f"{tag}_region"),
        )

    looked = with_oriented_probability(parsed, pair_probs, "t1", "t2", "_p")
    joined = looked.join(side("t1"), ["season", "t1"], "left").join(side("t2"), ["season", "t2"], "left")
    in_field = F.col("t1_name").isNotNull() & F.col("t2_name").isNotNull()
    p = F.when(in_field, F.col("_p")).otherwise(F.lit(0.5))
    prob_t1 = round_half_up(p, 3)
    prob_t2 = round_half_up(F.lit(1.0) - p, 3)
    ok = F.col("_valid")

    def valid(c: Column) -> Column:
        return F.when(ok, c)

    return joined.select(
        "id",
        valid(F.col("season")).alias("season"),
        valid(F.col("t1")).alias("t1"),
        valid(F.col("t2")).alias("t2"),
        valid(prob_t1).alias("prob_t1"),
        valid(prob_t2).alias("prob_t2"),
        valid(F.when(p >= 0.5, "t1").otherwise("t2")).alias("favored"),
        valid(F.greatest(prob_t1, prob_t2)).alias("confidence"),
        valid(F.coalesce("t1_name", F.lit("Unknown"))).alias("t1_name"),
        valid(F.coalesce("t1_seed", F.lit(0)).cast("int")).alias("t1_seed"),
        valid(F.coalesce("t1_region", F.lit(""))).alias("t1_region"),
        valid(F.coalesce("t2_name", F.lit("Unknown"))).alias("t2_name"),
        valid(F.coalesce("t2_seed", F.lit(0)).cast("int")).alias("t2_seed"),
        valid(F.coalesce("t2_region", F.lit(""))).alias("t2_region"),
        F.when(~ok, F.lit("invalid")).alias("error"),
    )


def search_teams(field: DataFrame, text: str, exclude: DataFrame | int | None = None) -> DataFrame:
    """Field teams whose name contains `text` (case-insensitive literal match), minus excluded teams.

    `field` is one season's field. `exclude` is a team id or a DataFrame of
    team_id values to leave out. Output is ordered by region then seed and
    numbered from 1; an empty text matches every team.
    """
    hits = field.where(F.lower(F.col("name")).contains(F.lit(text.lower())))
    if isinstance(exclude, DataFrame):
        hits = hits.join(exclude.select("team_id"), "team_id", "left_anti")
    elif exclude is not None:
        hits = hits.where(~F.col("team_id").eqNullSafe(F.lit(exclude)))
    # One season's field holds at most 64 teams, so a global order is cheap.
    pos = F.row_number().over(Window.orderBy("seed_region", "seed_num", "team_id"))
    return hits.select(pos.cast("int").alias("position"), "team_id", "name", "seed_region", "seed_num")


def region_table(spark: SparkSession) -> DataFrame:
    """Region letter to display name."""
    return spark.createDataFrame(list(REGION_NAMES.items()), "region string, region_name string")


# DuckDB SQL over the raw tables, used by the tests.

BRACKET_FIELD_SQL = """
WITH s AS (
    SELECT season, substr(seed, 1, 1) AS seed_region, substr(seed, 2, 2)::INTEGER AS seed_num, seed, team_id
    FROM tourney_seeds
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY season, seed_region, seed_num ORDER BY seed, team_id) AS rn FROM s
)
SELECT r.season, r.seed_region, r.seed_num, r.seed, r.team_id,
       coalesce(t.team_name, 'Team ' || r.team_id::VARCHAR) AS name
FROM ranked r LEFT JOIN teams t ON t.team_id = r.team_id
WHERE rn = 1
"""

FIRST_ROUND_SQL = f"""
WITH field AS ({BRACKET_FIELD_SQL}),
tpl AS (SELECT * FROM (VALUES {", ".join(f"({i}, {a}, {b})" for i, (a, b) in enumerate(FIRST_ROUND_PAIRS))})
        t(pos, s1, s2)),
games AS (
    SELECT a.season, a.seed_region AS region, tpl.pos, a.team_id AS t1, b.team_id AS t2,
           a.seed_num AS t1_seed, b.seed_num AS t2_seed
    FROM tpl JOIN field a ON a.seed_num = tpl.s1
    JOIN field b ON b.season = a.season AND b.seed_region = a.seed_region AND b.seed_num = tpl.s2
)
SELECT season, region, (row_number() OVER (PARTITION BY season, region ORDER BY pos) - 1)::INTEGER AS slot,
       t1, t2, t1_seed, t2_seed
FROM games
"""

SEARCH_TEAMS_SQL = f"""
WITH field AS ({BRACKET_FIELD_SQL}),
season_field AS (SELECT * FROM field WHERE season = 2026),
excluded AS (SELECT team_id FROM season_field WHERE seed_region = 'W' AND seed_num = 1)
SELECT row_number() OVER (ORDER BY seed_region, seed_num, team_id)::INTEGER AS position,
       team_id, name, seed_region, seed_num
FROM season_field
WHERE contains(lower(name), 'or') AND team_id NOT IN (SELECT team_id FROM excluded)
"""
