"""Seeds and rankings: parsing official seeds, consensus ranks, inferred seeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Region letters in seeding order.
REGIONS = "WXYZ"

# Last regular-season day; rankings published after it are not used.
SELECTION_DAY = 133


def parse_seeds(seeds: DataFrame) -> DataFrame:
    """seed_region = first character of seed, seed_num = characters 2-3 as an integer.

    A play-in suffix (a/b) is ignored and both play-in teams keep their rows.
    Characters 2-3 that are not digits raise an error.
    """
    digits = F.substring("seed", 2, 2)
    num = F.when(digits.rlike("^[0-9]{2}$"), digits.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit("malformed seed: "), F.coalesce(F.col("seed"), F.lit("NULL"))))
    )
    return seeds.select(
        "season",
        "team_id",
        "seed",
        F.substring("seed", 1, 1).alias("seed_region"),
        num.cast("int").alias("seed_num"),
    )


def consensus_ranks(rankings: DataFrame, day_cutoff: int = SELECTION_DAY) -> DataFrame:
    """Mean and best ordinal rank per team-season over all systems and days up to the cutoff.

    The filter on ranking_day_num is pushed to the scan; the aggregate is
    keyed by team-season, so one system publishing most rows causes no skew.
    """
    return (
        rankings.where(F.col("ranking_day_num") <= day_cutoff)
        .groupBy("season", "team_id")
        .agg(
            F.avg("ordinal_rank").alias("ordinal_rank_mean"),
            F.min("ordinal_rank").cast("bigint").alias("ordinal_rank_min"),
        )
    )


def infer_seeds(rankings: DataFrame, n_teams: int = 68, day_cutoff: int = SELECTION_DAY) -> DataFrame:
    """Seed the n best teams of every season by mean ordinal rank.

    Teams are ordered by mean rank, then team_id. At zero-based position i the
    region is 'WXYZ'[i mod 4] and seed_num is i div 4 + 1, so with 68 teams
    the last four get seed 17. The per-season `row_number() <= n` runs as a
    group limit: each task keeps n rows per season before the shuffle.
    """
    ranks = consensus_ranks(rankings, day_cutoff)
    order = Window.partitionBy("season").orderBy("ordinal_rank_mean", "team_id")
    top = ranks.withColumn("_i", F.row_number().over(order)).where(F.col("_i") <= n_teams)
    top = top.withColumn("_i", F.col("_i") - 1)
    region = F.substring(F.lit(REGIONS), (F.col("_i") % 4 + 1).cast("int"), 1)
    seed_num = (F.floor(F.col("_i") / 4) + 1).cast("int")
    return top.select(
        "season",
        "team_id",
        F.format_string("%s%02d", region, seed_num).alias("seed"),
        region.alias("seed_region"),
        seed_num.alias("seed_num"),
    )


def resolve_seeds(seeds: DataFrame, rankings: DataFrame, n_teams: int = 68,
                  day_cutoff: int = SELECTION_DAY) -> DataFrame:
    """Official seeds for seasons that have any, inferred seeds for the others.

    The choice is per season: a season with even one official seed uses only
    official seeds. `source` is 'official' or 'inferred'.
    """
    official = parse_seeds(seeds).withColumn("source", F.lit("official"))
    official_seasons = seeds.select("season").distinct()
    inferred = (
        infer_seeds(rankings, n_teams, day_cutoff)
        .join(official_seasons, "season", "left_anti")
        .withColumn("source", F.lit("inferred"))
    )
    return official.unionByName(inferred)


# DuckDB SQL over the raw tables, used by the tests.

PARSE_SEEDS_SQL = """
SELECT season, team_id, seed, substr(seed, 1, 1) AS seed_region, substr(seed, 2, 2)::INTEGER AS seed_num
FROM tourney_seeds
"""

CONSENSUS_RANKS_SQL = """
SELECT season, team_id, avg(ordinal_rank)::DOUBLE AS ordinal_rank_mean, min(ordinal_rank)::BIGINT AS ordinal_rank_min
FROM system_rankings WHERE ranking_day_num <= 133
GROUP BY season, team_id
"""

INFER_SEEDS_SQL = f"""
SELECT season, team_id,
       substr('WXYZ', (i % 4 + 1)::INTEGER, 1) || lpad((i // 4 + 1)::VARCHAR, 2, '0') AS seed,
       substr('WXYZ', (i % 4 + 1)::INTEGER, 1) AS seed_region,
       (i // 4 + 1)::INTEGER AS seed_num
FROM (
  SELECT season, team_id,
         row_number() OVER (PARTITION BY season ORDER BY ordinal_rank_mean, team_id) - 1 AS i
  FROM ({CONSENSUS_RANKS_SQL}) r
) x
WHERE i < 68
"""

RESOLVE_SEEDS_SQL = f"""
SELECT *, 'official' AS source FROM ({PARSE_SEEDS_SQL}) o
UNION ALL
SELECT *, 'inferred' AS source FROM ({INFER_SEEDS_SQL}) i
WHERE i.season NOT IN (SELECT DISTINCT season FROM tourney_seeds)
"""
