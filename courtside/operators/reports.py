"""Diagnostic reports over predictions and tournament results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from courtside.operators.logistic import LogisticModel
from courtside.operators.seeds import parse_seeds


def _edge(lo: Column, width: Column, i) -> Column:
    """Edge i of a histogram starting at lo with bins of the given width."""
    return lo + F.lit(i).cast("double") * width


def prediction_histogram(preds: DataFrame, col: str = "pred", bins: int = 60) -> DataFrame:
    """Counts of `col` in `bins` equal-width bins spanning the observed min to max.

    Bin i covers [min + i*w, min + (i+1)*w), the last bin also holds the max.
    A constant column is widened to [v - 0.5, v + 0.5]. Empty bins are
    reported with n = 0. The minimum and maximum are scalar subqueries, so
    the values are never collected; rows are counted with a partial
    aggregate keyed by bin.
    """
    spark = preds.sparkSession
    # One scalar subquery for both ends, so the input is scanned once for them.
    ends = preds.select(F.struct(F.min(col).alias("mn"), F.max(col).alias("mx"))).scalar()
    mn, mx = ends.getField("mn"), ends.getField("mx")
    lo = F.when(mn == mx, mn - F.lit(0.5)).otherwise(mn)
    hi = F.when(mn == mx, mx + F.lit(0.5)).otherwise(mx)
    width = (hi - lo) / F.lit(float(bins))
    x = F.col(col)
    guess = F.least(F.greatest(F.floor((x - lo) / width), F.lit(0)), F.lit(bins - 1)).cast("int")
    # Place the value exactly by the computed edges.
    b = (
        F.when(x < _edge(lo, width, guess), guess - 1)
        .when((guess < bins - 1) & (x >= _edge(lo, width, guess + 1)), guess + 1)
        .otherwise(guess)
    )
    counts = preds.where(x.isNotNull()).select(b.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("_n"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return grid.join(counts, "bin", "left").select(
        "bin",
        _edge(lo, width, F.col("bin")).alias("lower"),
        _edge(lo, width, F.col("bin") + 1).alias("upper"),
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("n"),
    )


def win_prob_by_seed_gap(scored: DataFrame, pred: str = "pred", max_gap: int = 15) -> DataFrame:
    """Mean prediction of the first-named team per integer seed-number gap in [-max_gap, max_gap].

    `scored` holds, per request row, the prediction and that row's
    `diff_seed_num`; rows without a gap drop out.
    """
    gap = F.col("diff_seed_num")
    return (
        scored.where(gap.isNotNull() & gap.between(-max_gap, max_gap))
        .groupBy(gap.cast("int").alias("seed_gap"))
        .agg(F.avg(pred).alias("mean_pred"), F.count(F.lit(1)).alias("n"))
    )


def seed_matchup_rates(tourney: DataFrame, seeds: DataFrame) -> DataFrame:
    """Over all seasons, games and the better seed's win rate per (better_seed, worse_seed).

    Games with an unseeded team drop out; play-in games count when both are
    seeded. A game between equal seed numbers counts as not won by the
    better seed.
    """
    s = parse_seeds(seeds).select("season", "team_id", "seed_num")
    ws = s.select("season", F.col("team_id").alias("w_team_id"), F.col("seed_num").alias("_ws"))
    ls = s.select("season", F.col("team_id").alias("l_team_id"), F.col("seed_num").alias("_ls"))
    games = tourney.select("season", "w_team_id", "l_team_id").join(ws, ["season", "w_team_id"]).join(
        ls, ["season", "l_team_id"]
    )
    return games.groupBy(
        F.least("_ws", "_ls").cast("int").alias("better_seed"),
        F.greatest("_ws", "_ls").cast("int").alias("worse_seed"),
    ).agg(
        F.count(F.lit(1)).alias("games"),
        F.avg((F.col("_ws") < F.col("_ls")).cast("double")).alias("better_seed_win_rate"),
    )


def seed_matchup_matrix(rates: DataFrame, n_seeds: int = 16) -> DataFrame:
    """Dense n x n matrix of better-seed win rates; only cells above the diagonal are filled."""
    spark = rates.sparkSession
    upper = rates.where(F.col("worse_seed") > F.col("better_seed"))
    wide = upper.groupBy("better_seed").pivot("worse_seed", list(range(1, n_seeds + 1))).agg(
        F.first("better_seed_win_rate")
    )
    grid = spark.range(1, n_seeds + 1).select(F.col("id").cast("int").alias("better_seed"))
    return grid.join(wide, "better_seed", "left").select(
        "better_seed", *[F.col(str(k)).cast("double").alias(f"worse_{k}") for k in range(1, n_seeds + 1)]
    )


# Inner edges of ten uniform probability bins.
CALIBRATION_EDGES = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]


def calibration_curve(scored: DataFrame, p: str = "p", label: str = "label",
                      edges: list[float] = CALIBRATION_EDGES) -> DataFrame:
    """Mean prediction and positive rate per right-closed bin; empty bins are omitted.

    bin = number of inner edges strictly below p, so p = 0.1 is bin 0.
    """
    b = sum((F.col(p) > F.lit(e)).cast("int") for e in edges)
    return scored.groupBy(b.cast("int").alias("bin")).agg(
        F.avg(p).alias("mean_pred"),
        F.avg(F.col(label).cast("double")).alias("frac_pos"),
        F.count(F.lit(1)).alias("n"),
    )


def closest_matchups(scored: DataFrame, n: int = 20, max_gap: float = 4) -> DataFrame:
    """The n requested matchups closest to even among near-equal seeds in the latest season.

    `scored` holds id, season, pred and diff_seed_num; ids are taken once.
    Rows with |diff_seed_num| <= max_gap are kept, then only the latest season
    among them, then the n smallest |pred - 0.5| (ties by id). Output is
    numbered by pred then id and carries edge = pred - 0.5.
    """
    near = scored.select("id", "season", "pred", "diff_seed_num").distinct().where(
        F.abs(F.col("diff_seed_num")) <= max_gap
    )
    latest_first = near.orderBy(F.desc("season"), F.abs(F.col("pred") - 0.5), "id").limit(n)
    # The windows see only the n rows kept by the limit.
    top = latest_first.withColumn("_latest", F.max("season").over(Window.partitionBy())).where("season = _latest")
    pos = F.row_number().over(Window.orderBy("pred", "id"))
    return top.select(
        pos.cast("int").alias("position"), "id", "season", "pred", (F.col("pred") - 0.5).alias("edge")
    )


def explain_log_odds(model: LogisticModel, rows: DataFrame) -> DataFrame:
    """id, log_odds and one effect per differential: what it adds to the log odds that the first-named team wins.

    An effect is the coefficient times the differential's z-score; effects and intercept sum to `log_odds`.
    """
    effects = [
        (F.lit(float(w)) * (F.col(c) - float(mean)) / float(deviation)).alias(c.replace("diff_", "effect_", 1))
        for c, w, mean, deviation in zip(model.features, model.weights, model.means, model.deviations, strict=True)
    ]
    parts = rows.select("id", *effects)
    names = parts.columns[1:]
    return parts.select("id", sum(map(F.col, names), F.lit(float(model.intercept))).alias("log_odds"), *names)


def feature_importance(coefs: DataFrame) -> DataFrame:
    """Rank features by mean absolute coefficient over fitted models.

    `coefs` holds (term, coefficient) rows, one per model and feature.
    feature is the term without its `diff_` prefix and with underscores as
    spaces; rank 1 is the least important (ties by feature).
    """
    label = F.replace(F.regexp_replace("term", "^diff_", ""), F.lit("_"), F.lit(" "))
    imp = coefs.groupBy(label.alias("feature")).agg(F.avg(F.abs("coefficient")).alias("importance"))
    # One row per feature: a single window partition is small.
    rank = F.row_number().over(Window.orderBy("importance", "feature")).cast("int")
    return imp.select("feature", "importance", rank.alias("rank"))


# DuckDB SQL over the raw tables, used by the tests.

SEED_MATCHUP_RATES_SQL = """
WITH s AS (SELECT season, team_id, substr(seed, 2, 2)::INTEGER AS seed_num FROM tourney_seeds),
g AS (
    SELECT ws.seed_num AS w_seed, ls.seed_num AS l_seed
    FROM tourney_results r
    JOIN s ws ON ws.season = r.season AND ws.team_id = r.w_team_id
    JOIN s ls ON ls.season = r.season AND ls.team_id = r.l_team_id
)
SELECT least(w_seed, l_seed) AS better_seed, greatest(w_seed, l_seed) AS worse_seed, count(*)::BIGINT AS games,
       avg((w_seed < l_seed)::DOUBLE) AS better_seed_win_rate
FROM g GROUP BY 1, 2
"""

SEED_MATCHUP_MATRIX_SQL = f"""
WITH rates AS ({SEED_MATCHUP_RATES_SQL}),
b AS (SELECT range::INTEGER AS better_seed FROM range(1, 17))
SELECT b.better_seed,
       {", ".join(
           f"max(CASE WHEN r.worse_seed = {k} AND {k} > b.better_seed THEN r.better_seed_win_rate END) AS worse_{k}"
           for k in range(1, 17))}
FROM b LEFT JOIN rates r ON r.better_seed = b.better_seed
GROUP BY b.better_seed
"""
