"""Learners, calibration, folds and the stacked ensemble on small tables built here.

The matchup rows are made up for the tests: 28 random differentials and a
label drawn from a known logistic model, spread over ten seasons.
"""

import json
import os
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from courtside.operators import evaluation as ev
from courtside.operators import learners as ln
from courtside.operators.boosting import _node_splits, _splits, fit_boosted
from courtside.operators.logistic import fit_logistic
from courtside.plans import models
from courtside.schemas import DIFF_FEATURES, GAME_KEY

N_ROWS = 400
SMALL_FOREST = ln.FOREST.with_params(num_trees=10)
SMALL_BOOSTING = ln.BOOSTING.with_params(rounds=5)
SMALL = (ln.LOGISTIC, SMALL_FOREST, SMALL_BOOSTING)


def _matchups(seed=7, n=N_ROWS):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, len(DIFF_FEATURES))) * rng.uniform(0.5, 20, size=len(DIFF_FEATURES))
    w = rng.normal(size=len(DIFF_FEATURES)) / 10
    z = (x - x.mean(0)) / x.std(0)
    y = (rng.uniform(size=n) < 1 / (1 + np.exp(-(z @ w + 0.2)))).astype(int)
    season = 2010 + (np.arange(n) % 10)
    rows = [
        (int(season[i]), 130 + i % 20, 1000 + i, 5000 + i, int(y[i]), *map(float, x[i]))
        for i in range(n)
    ]
    return x, y, season, rows


@pytest.fixture(scope="module")
def table(spark):
    x, y, season, rows = _matchups()
    schema = "season int, day_num int, t1 bigint, t2 bigint, label int, " + ", ".join(
        f"{c} double" for c in DIFF_FEATURES
    )
    return x, y, season, spark.createDataFrame(rows, schema).cache()


def _newton_logistic(x, y, C):
    """Minimise sum log loss + ||w||^2 / (2C), intercept unpenalised, by Newton's method."""
    z = (x - x.mean(0)) / x.std(0)
    a = np.hstack([z, np.ones((len(z), 1))])
    beta = np.zeros(a.shape[1])
    pen = np.full(a.shape[1], 1.0 / C)
    pen[-1] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-(a @ beta)))
        grad = a.T @ (p - y) + pen * beta
        hess = (a * (p * (1 - p))[:, None]).T @ a + np.diag(pen)
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.abs(step).max() < 1e-12:
            break
    return beta


def test_logistic_matches_newton_solution(table):
    x, y, _, df = table
    fitted = ln.fit_learner(ln.LOGISTIC, df)
    got = np.array([c for _, c in fitted.coefficients()])
    want = _newton_logistic(x, y, ln.LOGISTIC.params["C"])
    assert np.allclose(got, want, atol=1e-5), np.abs(got - want).max()


def test_regressions_fitted_together_match_mllib_and_fits_of_one_subset(table):
    _, _, _, df = table
    early, few = F.col("season") < 2015, F.col("t1") < 1060
    C = ln.LOGISTIC.params["C"]
    together = fit_logistic(df, [early, few], C, DIFF_FEATURES)
    for rows, fitted in zip([early, few], together, strict=True):
        got = np.array([c for _, c in fitted.coefficients()])
        alone = fit_logistic(df.where(rows).repartition(3), [F.lit(True)], C, DIFF_FEATURES)[0]
        assert np.allclose(got, [c for _, c in alone.coefficients()], atol=1e-9)
        _, stats = ln.scaler_stats(df.where(rows))
        data = df.where(rows).select(array_to_vector(F.array(*ln.standardized(stats))).alias("x"), F.col("label").cast("double").alias("y"))
        mllib = LogisticRegression(featuresCol="x", labelCol="y", regParam=1 / (C * data.count()), standardization=False, tol=1e-12, maxIter=500).fit(data)
        assert np.allclose(got, [*mllib.coefficients, mllib.intercept], atol=1e-5)


def test_a_regression_on_one_label_predicts_it(table):
    _, _, _, df = table
    fitted = fit_logistic(df, [F.col("label") == 1], 1.0, DIFF_FEATURES)[0]
    assert not fitted.weights.any() and fitted.intercept > 3


def test_scaler_uses_population_deviation_and_unit_for_constants(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "a double, b double")
    n, stats = ln.scaler_stats(df, ["a", "b"])
    assert n == 2
    assert stats["a"] == (2.0, 1.0)
    assert stats["b"] == (5.0, 1.0)


def test_tree_learners_give_probabilities_that_rank_well(table):
    _, _, _, df = table
    for spec in (SMALL_FOREST, SMALL_BOOSTING):
        scored = ln.fit_learner(spec, df).transform(df, prob="p")
        pmin, pmax = scored.agg(F.min("p"), F.max("p")).first()
        assert 0.0 <= pmin <= pmax <= 1.0
        auc = ev.roc_auc(scored.withColumn("g", F.lit(1)), ["g"]).first()["auc"]
        assert auc > 0.6, (spec.name, auc)


def test_stratified_folds_laws(table):
    _, _, _, df = table
    for seed in (42, None):
        folded = ev.stratified_folds(df, GAME_KEY, k=5, seed=seed)
        sizes = folded.groupBy("label", "fold").count().collect()
        assert folded.count() == N_ROWS
        for label in (0, 1):
            counts = [r["count"] for r in sizes if r["label"] == label]
            assert len(counts) == 5 and max(counts) - min(counts) <= 1
    a = ev.stratified_folds(df, GAME_KEY, seed=42).select(*GAME_KEY, "fold").collect()
    b = ev.stratified_folds(df.repartition(3), GAME_KEY, seed=42).select(*GAME_KEY, "fold").collect()
    assert sorted(a) == sorted(b)


def test_isotonic_calibration_is_monotone_in_each_fold_score(table):
    _, _, _, df = table
    folded = ev.stratified_folds(df, GAME_KEY, k=5, seed=None)
    calibrated = ln.calibrate(ln.LOGISTIC, folded, k=5)
    assert len(calibrated.members) == 5
    for member in calibrated.members:
        assert (np.diff(member.scores) > 0).all()
        assert (np.diff(member.probabilities) >= -1e-12).all()
        assert ((member.probabilities >= 0) & (member.probabilities <= 1)).all()


def test_walk_forward_never_trains_on_its_own_or_later_season(table):
    _, _, season, df = table
    folds = ev.walk_forward_folds(df, 5).collect()
    seasons = sorted(set(season.tolist()))
    assert {r["val_season"] for r in folds} == set(seasons[5:])
    for r in folds:
        assert r["season"] <= r["val_season"]
        assert (r["role"] == "validate") == (r["season"] == r["val_season"])


def test_boosted_trees_of_a_subset_do_not_depend_on_the_others_or_on_partitions(table):
    _, _, _, df = table
    early, late = F.col("season") < 2015, F.col("season") >= 2015
    params = {**SMALL_BOOSTING.params, "rounds": 3}
    _, together = fit_boosted(df, [early, late], params, DIFF_FEATURES)
    (alone,) = fit_boosted(df.where(late).repartition(5), [F.lit(True)], params, DIFF_FEATURES)
    assert together.trees[:2] == alone.trees[:2]
    assert np.allclose(together.trees[2], alone.trees[2])


def test_boosting_splits_on_the_one_feature_that_decides(spark):
    rows = [(float(i), float(i % 3), int(i >= 60)) for i in range(100)]
    df = spark.createDataFrame(rows, "a double, b double, label int")
    params = {"rounds": 1, "max_depth": 1, "learning_rate": 1.0, "subsample": 1.0, "seed": 1}
    (fitted,) = fit_boosted(df, [F.lit(True)], params, ["a", "b"])
    (feature,), (threshold,), (value,) = fitted.trees
    assert feature == [0] and 55 <= threshold[0] <= 62
    margin = {r["a"]: r["m"] for r in fitted.transform(df, prob=None, score="m").collect()}
    assert np.isclose(fitted.start, np.log(0.4 / 0.6))
    assert np.isclose(margin[0.0], fitted.start + value[0]) and np.isclose(margin[99.0], fitted.start + value[1])
    assert value[0] < 0 < value[1]


def test_splits_of_sums_held_by_several_tasks_are_those_of_their_total(spark):
    sums = np.random.default_rng(3).uniform(0, 9, size=(5, 3, 2, 4, 6, 32))  # task, weight, subset, node, feature, bin
    found = _node_splits(spark.sparkContext.parallelize(range(5), 5), lambda task: sums[task], 2, 4)
    for part, whole in zip(found, _splits(np.add.reduce(list(sums))), strict=True):
        np.testing.assert_array_equal(part, whole)


def test_few_training_rows_from_many_files_are_read_by_one_task(table, monkeypatch):
    games = table[-1]
    monkeypatch.setattr(models.mu, "training_matchups", lambda results, profile: games.repartition(12))
    rows = models.training_rows(SimpleNamespace(tourney_results=None), profile=games)
    assert rows.rdd.getNumPartitions() == 1
    assert sorted(rows.collect()) == sorted(games.select(rows.columns).collect())
