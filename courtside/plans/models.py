"""Model jobs over a folder of raw tables.

Training rows are the labelled tournament matchups whose 28 differentials
are all present. Tournament fields do not grow with the number of teams, so
the training table stays small (about 67 games per season) even when the
game and ranking tables are huge; it is checkpointed once per job and every
fit reads the checkpoint, never the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators import ensemble as en
from courtside.operators import evaluation as ev
from courtside.operators import learners as ln
from courtside.operators import matchups as mu
from courtside.operators import reports as rp
from courtside.operators import validation as va
from courtside.plans.features import profile_of
from courtside.schemas import DIFF_FEATURES, GAME_KEY
from courtside.session import materialize, packed, work_dir
from courtside.sources.tables import Tables

# Seasons up to this one fit the z-score constants of `standardize_features`.
STANDARDIZE_FIT_UNTIL = 2018


def training_rows(t: Tables, profile: DataFrame | None = None) -> DataFrame:
    """Complete labelled training rows, computed once and checkpointed.

    The team profile comes from `profile_of`, which stores it once.
    """
    if profile is None:
        profile = profile_of(t)
    train = mu.complete_cases(mu.training_matchups(t.tourney_results, profile))
    return packed(materialize(train.select(*GAME_KEY, "label", *DIFF_FEATURES)))


def walk_forward_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.walk_forward_folds(training_rows(Tables(spark, data_dir)), 5)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    folded = ev.stratified_folds(training_rows(Tables(spark, data_dir)), GAME_KEY, k=5, seed=42)
    return folded.select(*GAME_KEY, "label", "fold")


def standardize_features(spark: SparkSession, data_dir: str, fit_until: int = STANDARDIZE_FIT_UNTIL) -> DataFrame:
    """Every training row z-scored with constants fitted on seasons <= `fit_until` only."""
    train = training_rows(Tables(spark, data_dir))
    _, stats = ln.scaler_stats(train.where(F.col("season") <= fit_until))
    return train.select(*GAME_KEY, "label", *ln.standardized(stats))


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the standardized L2 logistic regression on all training rows."""
    fitted = ln.fit_learner(ln.LOGISTIC, training_rows(Tables(spark, data_dir)))
    return spark.createDataFrame(fitted.coefficients(), "term string, coefficient double")


def _in_sample(spark: SparkSession, data_dir: str, spec: ln.LearnerSpec) -> DataFrame:
    train = training_rows(Tables(spark, data_dir))
    return ln.fit_learner(spec, train).transform(train, prob="p").select(*GAME_KEY, "label", "p")


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _in_sample(spark, data_dir, ln.FOREST)


def fit_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    return _in_sample(spark, data_dir, ln.BOOSTING)


def _calibrated_logistic(train: DataFrame) -> ln.CalibratedLearner:
    folded = materialize(ev.stratified_folds(train, GAME_KEY, k=5, seed=None))
    return ln.calibrate(ln.LOGISTIC, folded, k=5)


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold isotonic-calibrated logistic learner, scored on every training row."""
    train = training_rows(Tables(spark, data_dir))
    return _calibrated_logistic(train).transform(train, prob="p").select(*GAME_KEY, "label", "p")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute standardized coefficient of the five calibration-fold logistic models."""
    calibrated = _calibrated_logistic(training_rows(Tables(spark, data_dir)))
    rows = [
        (j, term, coef)
        for j, learner in enumerate(calibrated.learners)
        for term, coef in learner.coefficients()
        if term != "intercept"
    ]
    coefs = spark.createDataFrame(rows, "fold int, term string, coefficient double")
    return rp.feature_importance(coefs)


def oof_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return va.oof_predictions(training_rows(Tables(spark, data_dir)))


def blend_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    train = training_rows(Tables(spark, data_dir))
    names = [s.name for s in ln.LEARNERS]
    meta = en.fit_blend(en.blend_inputs(train, va.oof_predictions(train), names), names)
    return en.blend_weights_table(spark, meta, names)


def stacked_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save, reload and score the training games with the reloaded ensemble."""
    train = training_rows(Tables(spark, data_dir))
    model, _ = en.fit_ensemble(train)
    path = work_dir(spark, "ensemble")
    model.save(path)
    reloaded = en.StackedEnsembleModel.load(spark, path)
    return reloaded.transform(train, prob="p").select(*GAME_KEY, "label", "p")


def walk_forward_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return va.walk_forward_scores(va.oof_predictions(training_rows(Tables(spark, data_dir))))


def kfold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return va.kfold_scores(training_rows(Tables(spark, data_dir)))


def mean_blend_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return va.mean_blend_scores(va.oof_predictions(training_rows(Tables(spark, data_dir))))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    train = training_rows(Tables(spark, data_dir))
    folded = materialize(ev.stratified_folds(train, GAME_KEY, k=5, seed=42))
    seasons = va.earlier_seasons(train)
    fitted = ln.fit_subsets(ln.LEARNERS, folded, {**seasons, **ln.other_folds(5)})
    oof = va.season_predictions(folded, {key: learner for key, learner in fitted.items() if key[0] in seasons})
    kfold = va.fold_scores(folded, {key: learner for key, learner in fitted.items() if key[0] not in seasons})
    return va.model_comparison(va.walk_forward_scores(oof), kfold, va.mean_blend_scores(oof))


def walk_forward_season_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk-forward metrics per learner and validated season (the rows behind their season mean)."""
    return va.per_season_scores(va.oof_predictions(training_rows(Tables(spark, data_dir))))


# DuckDB SQL over the raw tables, used by the tests.

_COMPLETE_TRAINING_SQL = (
    f"SELECT * FROM ({mu.TRAINING_MATCHUPS_SQL}) t WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in DIFF_FEATURES)
)

WALK_FORWARD_FOLDS_SQL = f"""
WITH c AS ({_COMPLETE_TRAINING_SQL}),
per AS (SELECT season, count(*)::BIGINT AS n_rows FROM c GROUP BY season),
ranked AS (SELECT *, row_number() OVER (ORDER BY season) AS k FROM per),
vals AS (SELECT season AS val_season FROM ranked WHERE k > 5)
SELECT v.val_season, r.season, CASE WHEN r.season = v.val_season THEN 'validate' ELSE 'train' END AS role, r.n_rows
FROM vals v JOIN ranked r ON r.season <= v.val_season
"""

STANDARDIZE_FEATURES_SQL = f"""
WITH c AS ({_COMPLETE_TRAINING_SQL}),
s AS (SELECT {", ".join(f"avg({c}) AS m_{c}, coalesce(nullif(stddev_pop({c}), 0), 1) AS s_{c}" for c in DIFF_FEATURES)}
      FROM c WHERE season <= {STANDARDIZE_FIT_UNTIL})
SELECT season, day_num, t1, t2, label, {", ".join(f"(c.{c} - s.m_{c}) / s.s_{c} AS {c}" for c in DIFF_FEATURES)}
FROM c, s
"""
