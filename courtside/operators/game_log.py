"""One table of regular-season games from two result feeds, contradictory games set aside."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.schemas import BOX_SCORE_COUNTS
from courtside.session import materialize

RESULT = ["w_team_id", "w_score", "l_team_id", "l_score", "w_loc", "num_ot"]
BOX = [f"{side}_{count}" for side in ("w", "l") for count in BOX_SCORE_COUNTS]


@dataclass
class GameLog:
    """Sound games, one row each, and all rows of the unsound ones as each feed delivered them."""

    games: DataFrame
    unsound_compact: DataFrame
    unsound_detailed: DataFrame


def _key() -> list[Column]:
    """What makes two rows the same game: season, day and teams, whichever is named as the winner."""
    return [F.col("season"), F.col("day_num"), F.least("w_team_id", "l_team_id").alias("lo"), F.greatest("w_team_id", "l_team_id").alias("hi")]


def _rows_of(feed: DataFrame, games: DataFrame) -> DataFrame:
    renamed = games.toDF(*[f"_{name}" for name in games.columns])
    same = [key.eqNullSafe(F.col(name)) for key, name in zip(_key(), renamed.columns, strict=True)]
    return feed.join(renamed, same, "left_semi")


def reconcile_games(compact: DataFrame, detailed: DataFrame) -> GameLog:
    """Every game of both feeds, either in `games` or with all its rows set aside.

    A game is sound if all its rows agree in winner, scores, place and overtimes, its teams differ and the
    winner scored more. It has its box score (`has_box`, 24 counts) if the detailed feed has it; missing counts
    don't make it unsound. Both feeds are reduced to one row per game before they meet. The judged games are stored, so
    that this happens once, and the keys of the unsound ones apart, so that Spark knows how many there are when it joins them.
    """
    result = F.struct(*[c for c in RESULT if c != "l_team_id"])  # the key holds both teams
    box = lambda value: F.struct(*[value(c).alias(c) for c in BOX])
    both = compact.select(*_key(), result.alias("result"), F.lit(None).cast(detailed.select(box(F.col)).schema[0].dataType).alias("box")).union(
        detailed.select(*_key(), result.alias("result"), box(F.col).alias("box")))
    judged = both.groupBy("season", "day_num", "lo", "hi").agg(
        F.min("result").alias("result"), F.max("result").alias("other"), F.max("box").alias("box"))
    sound = F.coalesce(F.col("result").eqNullSafe(F.col("other")) & (F.col("lo") != F.col("hi")) & F.expr("result.w_score > result.l_score"), F.lit(False))
    loser = F.when(F.col("result.w_team_id") == F.col("lo"), F.col("hi")).otherwise(F.col("lo"))
    stored = materialize(judged.select(
        "season", "day_num", "lo", "hi", sound.alias("sound"), "result.*", loser.alias("l_team_id"),
        F.col("box").isNotNull().alias("has_box"), "box.*"), "judged-games")
    games = stored.where("sound").select("season", "day_num", *RESULT, "has_box", *BOX)
    unsound = materialize(stored.where("not sound").select("season", "day_num", "lo", "hi"), "unsound-games")
    return GameLog(games, _rows_of(compact, unsound), _rows_of(detailed, unsound))


# DuckDB SQL over the raw tables, used by the tests.

CLEAN_GAME_LOG_SQL = f"""
WITH rows AS (
    SELECT season, day_num, {", ".join(RESULT)} FROM compact_results
    UNION ALL SELECT season, day_num, {", ".join(RESULT)} FROM detailed_results
),
sound AS (
    SELECT season, day_num, any_value(w_team_id) AS w_team_id, any_value(l_team_id) AS l_team_id FROM rows
    GROUP BY season, day_num, least(w_team_id, l_team_id), greatest(w_team_id, l_team_id)
    HAVING count(DISTINCT ({", ".join(RESULT)})) = 1 AND bool_and(w_score > l_score AND w_team_id <> l_team_id)
),
results AS (SELECT DISTINCT * FROM rows),
boxes AS (SELECT DISTINCT season, day_num, w_team_id, l_team_id, {", ".join(BOX)} FROM detailed_results)
SELECT r.*, b.season IS NOT NULL AS has_box, {", ".join(f"b.{c}" for c in BOX)}
FROM sound JOIN results r USING (season, day_num, w_team_id, l_team_id)
LEFT JOIN boxes b USING (season, day_num, w_team_id, l_team_id)
"""
