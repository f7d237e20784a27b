"""Tournament odds: how likely each team is to reach and win every round.

A filled bracket follows one winner per game. Here every team that can reach a game is carried
along with its probability, round by round, for all seasons at once. A season's field has at most
64 teams, so a game of the final round has at most 32 on each side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.bracket import SEMIFINAL_SIDES, first_round, with_oriented_probability
from courtside.session import materialize

_GAME = ["season", "region", "slot"]


def _played(entrants: DataFrame, pair_probs: DataFrame) -> DataFrame:
    """`entrants` of games that have teams on both sides, with their probability to win."""
    opponents = entrants.select(*_GAME, (1 - F.col("side")).alias("side"), F.col("team_id").alias("opponent"), F.col("reach_prob").alias("met"))
    met = with_oriented_probability(entrants.join(opponents, [*_GAME, "side"]), pair_probs, "team_id", "opponent", "_p")
    return met.groupBy(*_GAME, "side", "team_id", "reach_prob").agg((F.col("reach_prob") * F.sum(F.col("met") * F.col("_p"))).alias("win_prob"))


def tournament_odds(field: DataFrame, pair_probs: DataFrame) -> DataFrame:
    """season, round, team_id, name, seed_num, reach_prob and win_prob for every round a field team can play in.

    Games, and which games their winners meet in, are those of `bracket.advance_bracket`; they are independent.
    `reach_prob` is 1 in the first round and then the round before's `win_prob`, which sums to 1 in each
    game. `pair_probs` (season, lo, hi, prob) gives the lower id's chance; pairs without one are even.
    """
    pair_probs = materialize(pair_probs, "pair-probs")
    sides = F.inline(F.array(*[F.struct(F.lit(i).alias("side"), F.col(t).alias("team_id")) for i, t in enumerate(("t1", "t2"))]))
    entrants = first_round(field).select(*_GAME, sides).withColumn("reach_prob", F.lit(1.0))
    half = F.floor(F.col("slot") / 2).cast("int")
    semifinal, semifinal_side = (F.create_map(*[F.lit(v) for region, place in SEMIFINAL_SIDES.items() for v in (region, place[i])])
                                 for i in (0, 1))
    national = F.lit("")
    moves = {  # where the winners of each round play next: region, slot and side
        **{number: (F.col("region"), half, F.col("slot") % 2) for number in (1, 2, 3)},
        4: (national, semifinal[F.col("region")], semifinal_side[F.col("region")]),
        5: (national, F.lit(0), F.col("slot")),
    }
    rounds = []
    for number in range(1, 7):
        games = materialize(_played(entrants, pair_probs), "odds")
        rounds.append(games.select("season", F.lit(number).alias("round"), "team_id", "reach_prob", "win_prob"))
        if number in moves:
            region, slot, side = moves[number]
            entrants = games.select("season", region.alias("region"), slot.alias("slot"), side.alias("side"), "team_id",
                                    F.col("win_prob").alias("reach_prob"))
    every = rounds[0]
    for games in rounds[1:]:
        every = every.unionByName(games)
    return every.join(field.select("season", "team_id", "name", "seed_num"), ["season", "team_id"]).select(
        "season", "round", "team_id", "name", "seed_num", "reach_prob", "win_prob")
