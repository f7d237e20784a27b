"""Head coaches and their experience."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def head_coaches(coaches: DataFrame) -> DataFrame:
    """Head coach per (season, team_id): the stint with the smallest first_day_num.

    Ties go to the smallest coach_name (binary order). Names are kept exactly
    as stored. A struct minimum is an ordinary partial aggregate, so no
    per-team sort or window is needed.
    """
    first = F.min(F.struct("first_day_num", "coach_name"))
    return (
        coaches.groupBy("season", "team_id")
        .agg(first.alias("_first"))
        .select("season", "team_id", F.col("_first.coach_name").alias("coach_name"))
    )


def coach_experience(coaches: DataFrame, seeds: DataFrame) -> DataFrame:
    """Prior seasons coached and prior tournament appearances of each head coach.

    coach_exp_years counts distinct seasons strictly before the row's season
    in which the coach's name has any stint (any team, interim stints
    included); coach_tourney_apps counts those in which such a team was
    seeded. Names are compared exactly. Stints are first reduced to one row
    per (coach_name, season), so the running counts per coach are bounded by
    the number of seasons, however many stints a name has.
    """
    seeded = seeds.select("season", "team_id").distinct().withColumn("_seeded", F.lit(1))
    per_season = (
        coaches.select("season", "team_id", "coach_name")
        .join(seeded, ["season", "team_id"], "left")
        .groupBy("coach_name", "season")
        .agg(F.max(F.coalesce("_seeded", F.lit(0))).alias("_seeded"))
    )
    earlier = Window.partitionBy("coach_name").orderBy("season").rowsBetween(Window.unboundedPreceding, -1)
    history = per_season.select(
        "coach_name",
        "season",
        F.count(F.lit(1)).over(earlier).alias("_years"),
        F.sum("_seeded").over(earlier).alias("_apps"),
    )
    return head_coaches(coaches).join(history, ["coach_name", "season"], "left").select(
        "season",
        "team_id",
        F.coalesce("_years", F.lit(0)).cast("bigint").alias("coach_exp_years"),
        F.coalesce("_apps", F.lit(0)).cast("bigint").alias("coach_tourney_apps"),
    )


def coach_career_table(coaches: DataFrame, seeds: DataFrame) -> DataFrame:
    """coach_name, season, team_ids, stint_days, in_tourney, coach_exp_years and coach_tourney_apps per coach and season.

    `stint_days` adds up all stints of the season, `in_tourney` says whether any of the teams was seeded.
    Experience counts the coach's earlier seasons and, of those, the ones with a seeded team, as
    `coach_experience` does for head coaches. Names are compared exactly.
    """
    seeded = seeds.select("season", "team_id", F.lit(True).alias("_seeded")).distinct()
    seasons = coaches.join(seeded, ["season", "team_id"], "left").groupBy("coach_name", "season").agg(
        F.array_sort(F.collect_set("team_id")).alias("team_ids"),
        F.sum(F.col("last_day_num") - F.col("first_day_num") + 1).cast("bigint").alias("stint_days"),
        F.coalesce(F.bool_or("_seeded"), F.lit(False)).alias("in_tourney"))
    earlier = Window.partitionBy("coach_name").orderBy("season").rowsBetween(Window.unboundedPreceding, -1)
    return seasons.withColumns({
        "coach_exp_years": F.count(F.lit(1)).over(earlier), "coach_tourney_apps": F.count_if("in_tourney").over(earlier)})


# DuckDB SQL over the raw tables, used by the tests.

HEAD_COACHES_SQL = """
SELECT season, team_id, arg_min(coach_name, (first_day_num, coach_name)) AS coach_name
FROM team_coaches
GROUP BY season, team_id
"""

COACH_EXPERIENCE_SQL = f"""
WITH h AS ({HEAD_COACHES_SQL}),
cs AS (
  SELECT DISTINCT c.coach_name, c.season,
         (EXISTS (SELECT 1 FROM tourney_seeds s WHERE s.season = c.season AND s.team_id = c.team_id)) AS seeded
  FROM team_coaches c
),
cy AS (SELECT coach_name, season, max(seeded::INT) AS seeded FROM cs GROUP BY coach_name, season)
SELECT h.season, h.team_id,
       (SELECT count(*) FROM cy WHERE cy.coach_name = h.coach_name AND cy.season < h.season)::BIGINT
         AS coach_exp_years,
       coalesce((SELECT sum(seeded) FROM cy WHERE cy.coach_name = h.coach_name AND cy.season < h.season), 0)::BIGINT
         AS coach_tourney_apps
FROM h
"""

COACH_CAREER_TABLE_SQL = """
WITH t AS (
    SELECT coach_name, season, list_sort(list(DISTINCT team_id)) AS team_ids, sum(last_day_num - first_day_num + 1)::BIGINT AS stint_days,
           bool_or((season, team_id) IN (SELECT (season, team_id) FROM tourney_seeds)) AS in_tourney
    FROM team_coaches GROUP BY coach_name, season
)
SELECT a.*, count(b.season)::BIGINT AS coach_exp_years, count(CASE WHEN b.in_tourney THEN 1 END)::BIGINT AS coach_tourney_apps
FROM t a LEFT JOIN t b ON b.coach_name = a.coach_name AND b.season < a.season GROUP BY ALL
"""
