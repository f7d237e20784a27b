"""Two teams compared by their meetings and by their results against opponents that both have faced."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.matchups import parse_matchup_ids


def season_records(games: DataFrame) -> DataFrame:
    """season, team_id and two maps in the order of opponent ids: `met` has games and wins, `margins` the mean score margin.

    Repeated rows of a game count once. A team plays at most once a day, so a map has at most a season's days.
    """
    played = games.select("season", "day_num", "w_team_id", "l_team_id", (F.col("w_score") - F.col("l_score")).alias("by")).distinct()
    side = lambda team, opponent, margin: F.struct(F.col(team).alias("team_id"), F.col(opponent).alias("opp_id"), margin.alias("margin"))
    views = played.select("season", F.inline(F.array(side("w_team_id", "l_team_id", F.col("by")), side("l_team_id", "w_team_id", -F.col("by")))))
    against = views.groupBy("season", "team_id", "opp_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("margin") > 0).alias("wins"), F.avg("margin").alias("margin"))
    entries = F.array_sort(F.collect_list(F.struct("opp_id", "n", "wins", "margin")))
    return against.groupBy("season", "team_id").agg(entries.alias("faced")).select(
        "season", "team_id", F.map_from_arrays("faced.opp_id", F.transform("faced", lambda f: F.struct(f["n"], f["wins"]))).alias("met"),
        F.map_from_arrays("faced.opp_id", "faced.margin").alias("margins"))


def common_opponents(requests: DataFrame, games: DataFrame) -> DataFrame:
    """One row per distinct id: meetings, common opponents, both teams' mean margin against these, and the edge.

    Every common opponent weighs once, however often it was played. Margins and edge are null without one.
    """
    asked = parse_matchup_ids(requests.select("id").distinct())
    seasons = F.broadcast(asked.select("season").distinct())  # a few years, however many games and requests there are
    records = season_records(games.join(seasons, "season", "left_semi"))
    of = lambda team: records.select("season", F.col("team_id").alias(team), "met", F.col("margins").alias(f"{team}_margins"))
    # only the margins go on to the second team's: the meetings are read where the first team's record is at hand
    one = asked.join(of("t1"), ["season", "t1"], "left").withColumn("meetings", F.try_element_at("met", F.col("t2"))).drop("met")
    both = one.join(of("t2").drop("met"), ["season", "t2"], "left")
    shared = F.array_except(F.array_intersect(F.map_keys("t1_margins"), F.map_keys("t2_margins")), F.array("t1", "t2"))
    compared = both.withColumn("shared", F.coalesce(shared, F.array().cast("array<bigint>")))
    total = lambda margins: F.aggregate("shared", F.lit(0.0), lambda sum_, opponent: sum_ + F.element_at(margins, opponent))
    mean = lambda margins: F.when(F.size("shared") > 0, total(margins) / F.size("shared"))
    count = lambda name: F.coalesce(F.col("meetings")[name], F.lit(0)).cast("bigint")
    return compared.select(
        "id", "season", "t1", "t2", count("n").alias("n_meetings"), count("wins").alias("t1_wins"),
        F.size("shared").cast("bigint").alias("n_common"), mean("t1_margins").alias("t1_margin"), mean("t2_margins").alias("t2_margin"),
    ).withColumn("edge", F.col("t1_margin") - F.col("t2_margin"))


# DuckDB SQL over the raw tables, used by the tests.

COMMON_OPPONENTS_SQL = """
WITH games AS (SELECT DISTINCT season, day_num, w_team_id, l_team_id, w_score - l_score AS margin FROM compact_results),
views AS (
    SELECT season, w_team_id AS team, l_team_id AS opp, margin FROM games
    UNION ALL SELECT season, l_team_id, w_team_id, -margin FROM games
),
met AS (SELECT season, team, opp, count(*) AS n, count_if(margin > 0) AS wins, avg(margin) AS margin FROM views GROUP BY ALL),
asked AS (
    SELECT DISTINCT id, split_part(id, '_', 1)::INTEGER AS season, split_part(id, '_', 2)::BIGINT AS t1, split_part(id, '_', 3)::BIGINT AS t2
    FROM matchup_requests
),
common AS (
    SELECT id, count(*) AS n_common, avg(a.margin) AS t1_margin, avg(b.margin) AS t2_margin FROM asked
    JOIN met a ON a.season = asked.season AND a.team = t1 JOIN met b ON b.season = asked.season AND b.team = t2 AND b.opp = a.opp GROUP BY id
)
SELECT id, asked.season, t1, t2, coalesce(n, 0)::BIGINT AS n_meetings, coalesce(wins, 0)::BIGINT AS t1_wins,
       coalesce(n_common, 0)::BIGINT AS n_common, t1_margin, t2_margin, t1_margin - t2_margin AS edge
FROM asked LEFT JOIN common USING (id) LEFT JOIN met ON met.season = asked.season AND team = t1 AND opp = t2
"""
