"""End-to-end jobs: features, model training and scoring, season forecast.

Each job reads the raw tables by column name with declared types (a
missing table or column stops it), writes its results as headed tables
(nulls stay empty fields, which read back as nulls) and returns the main
result read back from what it wrote.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.operators import bracket as br
from courtside.operators import ensemble as en
from courtside.operators import learners as ln
from courtside.operators import matchups as mu
from courtside.operators import seeds as se
from courtside.operators.game_log import reconcile_games
from courtside.operators.odds import tournament_odds
from courtside.plans import brackets as bp
from courtside.plans.features import profile_of
from courtside.schemas import DIFF_FEATURES, GAME_KEY
from courtside.session import materialize, packed
from courtside.sources.tables import Tables, read_written, write_table

log = logging.getLogger(__name__)

TRAIN_SCHEMA = T.StructType(
    [T.StructField("season", T.IntegerType()), T.StructField("day_num", T.IntegerType()),
     T.StructField("t1", T.LongType()), T.StructField("t2", T.LongType()),
     T.StructField("label", T.IntegerType())]
    + [T.StructField(c, T.DoubleType()) for c in DIFF_FEATURES]
)
SCORING_SCHEMA = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("season", T.IntegerType()),
     T.StructField("t1", T.LongType()), T.StructField("t2", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in DIFF_FEATURES]
)
PREDICTION_SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("pred", T.DoubleType())])

REPORT_SCHEMA = "season int, n_requests bigint, n_modelled bigint, n_default bigint, seed_field array<struct<seed: string, team_id: bigint>>"

# Season scored by `forecast_season` when none is given.
FORECAST_SEASON = 2027


@dataclass
class FeatureTables:
    train: DataFrame
    scoring: DataFrame
    summary: dict


def build_features(spark: SparkSession, data_dir: str, out_dir: str, fmt: str = "parquet",
                   sink: str = "csv") -> FeatureTables:
    """Raw tables to the labelled training table and the request scoring table.

    The team profile is computed once (written to the shared work folder)
    and feeds both tables. Both are written under `out_dir` (`train`,
    `scoring`) and returned as read back from there, together with the
    training summary counts (games, features, seasons, rows per label),
    which are written as `training_summary` and logged.
    """
    t = Tables(spark, data_dir, fmt)
    profile = profile_of(t)
    train = mu.training_matchups(t.tourney_results, profile)
    scoring = mu.scoring_matchups(t.matchup_requests, profile)
    write_table(train, f"{out_dir}/train", sink)
    write_table(scoring, f"{out_dir}/scoring", sink)
    train_back = read_written(spark, f"{out_dir}/train", TRAIN_SCHEMA, sink)
    scoring_back = read_written(spark, f"{out_dir}/scoring", SCORING_SCHEMA, sink)
    summary_table = mu.training_summary(train_back)
    write_table(summary_table, f"{out_dir}/training_summary", sink)
    summary = summary_table.first().asDict()
    log.info("training table: %s", summary)
    return FeatureTables(train_back, scoring_back, summary)


def train_and_score(spark: SparkSession, train: DataFrame, scoring: DataFrame, out_dir: str,
                    sink: str = "csv", learners=ln.LEARNERS) -> DataFrame:
    """Evaluate, fit the stacked ensemble on all complete training rows, save it and score every request.

    Writes `model_comparison`, the saved model under `model` and
    `predictions` (id, pred; one row per request row) to `out_dir`. The
    requests are scored with the model reloaded from storage, so the
    written predictions are exactly what a later run of the saved model
    gives.
    """
    complete = packed(materialize(mu.complete_cases(train).select(*GAME_KEY, "label", *DIFF_FEATURES), "train"))
    model, comparison = en.fit_ensemble(complete, learners, compare=True)
    write_table(comparison, f"{out_dir}/model_comparison", sink)
    model_path = f"{out_dir}/model"
    model.save(model_path)
    model = en.StackedEnsembleModel.load(spark, model_path)
    write_table(en.score_matchups(model, scoring), f"{out_dir}/predictions", sink)
    return read_written(spark, f"{out_dir}/predictions", PREDICTION_SCHEMA, sink)


def fit_and_save(train: DataFrame, model_path: str, learners=ln.LEARNERS) -> None:
    """Fit the stacked ensemble on the complete rows of `train` and save it (no evaluation)."""
    complete = packed(materialize(mu.complete_cases(train).select(*GAME_KEY, "label", *DIFF_FEATURES), "train"))
    en.fit_ensemble(complete, learners)[0].save(model_path)


def season_scoring(t: Tables, *seasons: int) -> DataFrame:
    """Scoring rows of these seasons' requests with resolved seeds and neutral fills.

    Seeds are official when the season has any and inferred from the
    rankings otherwise, so unseeded teams still get a profile and are
    modelled. The requests are filtered on their id prefix, which Spark
    pushes into the scan.
    """
    of = F.col("season").isin(*seasons)
    seeds = se.resolve_seeds(t.tourney_seeds.where(of), t.system_rankings.where(of))
    profile = profile_of(t, seeds, list(seasons)).where(of)
    requests = t.matchup_requests.where(reduce(or_, [F.col("id").startswith(f"{season}_") for season in seasons]))
    return mu.impute_neutral(mu.scoring_matchups(requests, profile))


def forecast_season(spark: SparkSession, data_dir: str, model_path: str, out_dir: str,
                    season: int = FORECAST_SEASON, fmt: str = "parquet", sink: str = "csv") -> DataFrame:
    """Score one season's requests with a saved ensemble; writes `forecast` (id, pred) to `out_dir`."""
    model = en.StackedEnsembleModel.load(spark, model_path)
    scored = en.score_matchups(model, season_scoring(Tables(spark, data_dir, fmt), season))
    write_table(scored, f"{out_dir}/forecast", sink)
    return read_written(spark, f"{out_dir}/forecast", PREDICTION_SCHEMA, sink)


def season_forecast_report(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """season, n_requests, n_modelled, n_default and seed_field for every requested season without official seeds.

    Says what `forecast_season` does for the season: how many requests it models, how many lack a team's
    profile or a measure and get 0.5, and the seeds it infers, best team first.
    """
    t = Tables(spark, data_dir, fmt)
    requested = mu.parse_matchup_ids(t.matchup_requests).select("season").distinct()
    seasons = [r["season"] for r in requested.join(t.tourney_seeds, "season", "left_anti").where("season is not null").collect()]
    if not seasons:
        return spark.createDataFrame([], REPORT_SCHEMA)
    counts = season_scoring(t, *seasons).groupBy("season").agg(
        F.count(F.lit(1)).alias("n_requests"), F.count_if(mu.has_all_features()).alias("n_modelled"))
    inferred = se.infer_seeds(t.system_rankings.where(F.col("season").isin(seasons)))
    placed = F.array_sort(F.collect_list(F.struct("seed_num", "seed_region", "seed", "team_id")))
    fields = inferred.groupBy("season").agg(F.transform(placed, lambda s: F.struct(s["seed"].alias("seed"), s["team_id"].alias("team_id"))).alias("seed_field"))
    return counts.join(fields, "season", "left").select(
        "season", "n_requests", "n_modelled", (F.col("n_requests") - F.col("n_modelled")).alias("n_default"),
        F.coalesce("seed_field", F.array().cast("array<struct<seed: string, team_id: bigint>>")).alias("seed_field"))


def clean_game_log(spark: SparkSession, data_dir: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Reconcile both regular-season feeds into `games`; rows of contradictory games go to `unsound_compact` and `unsound_detailed`."""
    t = Tables(spark, data_dir, fmt)
    log = reconcile_games(t.compact_results, t.detailed_results)
    for name, table in vars(log).items():
        write_table(table, f"{out_dir}/{name}", "parquet")
    return spark.read.parquet(f"{out_dir}/games")


def model_odds(spark: SparkSession, data_dir: str, model_path: str, fmt: str = "parquet") -> DataFrame:
    """Every season's tournament odds from a saved ensemble's pair probabilities."""
    t = Tables(spark, data_dir, fmt)
    field = br.bracket_field(t.tourney_seeds, t.teams)
    preds = field_pair_predictions(en.StackedEnsembleModel.load(spark, model_path), profile_of(t), field)
    return tournament_odds(field, br.pair_probabilities(field, preds))


def field_pair_predictions(model, profile: DataFrame, field: DataFrame) -> DataFrame:
    """(season, lo, hi, prob): the ensemble's P(lo beats hi) for every pair of a season's bracket field.

    Pairs are keyed as requests 'season_lo_hi' and scored like any request,
    so a pair whose profile is incomplete gets 0.5. At most 2,278 pairs per
    season (68 teams), whatever the size of the game tables.
    """
    pairs = br.field_pairs(field).select(
        "season", "lo", "hi", F.concat_ws("_", F.col("season").cast("string"), F.col("lo").cast("string"),
                                          F.col("hi").cast("string")).alias("id")
    )
    scored = en.score_matchups(model, mu.scoring_matchups(pairs.select("id"), profile))
    return pairs.join(scored, "id").select("season", "lo", "hi", F.col("pred").alias("prob"))


def publish_model_brackets(spark: SparkSession, data_dir: str, model_path: str, out_dir: str,
                           fmt: str = "parquet") -> DataFrame:
    """Fill, grade and publish every season's bracket from a saved ensemble's pair probabilities.

    Writes one JSON document per season under `out_dir` and returns one
    summary row per season (games, grading, champions).
    """
    t = Tables(spark, data_dir, fmt)
    model = en.StackedEnsembleModel.load(spark, model_path)
    field = br.bracket_field(t.tourney_seeds, t.teams)
    preds = materialize(field_pair_predictions(model, profile_of(t), field), "pair-preds")
    return bp.publish_brackets(spark, data_dir, preds, out_dir)
