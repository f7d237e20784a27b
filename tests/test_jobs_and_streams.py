"""Streaming team stats, the load-once store, table reads and the feature, model and forecast jobs."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from courtside.operators import games as ga
from courtside.operators import learners as ln
from courtside.operators import matchups as mu
from courtside.plans import jobs
from courtside.plans.features import profile_of
from courtside.sources import tables as tb
from courtside.streaming import team_stats as ts
from tests.oracle import assert_frames_match


def _land(df, folder, years):
    for y in years:
        df.where(F.year("ingested_at") == y).write.mode("overwrite").parquet(f"{folder}/arrived-{y}")


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_stream_equals_batch_across_a_restart(spark, request, scratch_dir, which):
    data_dir = request.getfixturevalue(which)
    detailed = tb.read_table(spark, data_dir, "detailed_results")
    years = sorted(r[0] for r in detailed.select(F.year("ingested_at")).distinct().collect())
    landing, sink, ck = (os.path.join(scratch_dir, x) for x in ("landing", "sink", "ck"))
    source = f"{landing}/*/*.parquet"
    half = len(years) // 2
    for part in (years[:half], years[half:]):
        _land(detailed, landing, part)
        ts.start_team_stats(spark, source, sink, ck, files_per_trigger=3).awaitTermination()
    # A third run with nothing new must not change anything.
    ts.start_team_stats(spark, source, sink, ck).awaitTermination()
    got = ts.current_team_stats(spark, sink).toPandas()
    want = ga.team_season_stats(detailed).toPandas()
    assert_frames_match(got, want, rtol=1e-12, atol=1e-9)


def test_load_once_reuses_copy_and_redoes_unfinished_write(spark, sf_dir, scratch_dir):
    dest = os.path.join(scratch_dir, "rankings")
    first = tb.load_once(spark, sf_dir, "system_rankings", dest)
    n = tb.read_table(spark, sf_dir, "system_rankings").count()
    assert first.count() == n
    # A later run reads the stored copy even if the source folder is gone.
    again = tb.load_once(spark, os.path.join(scratch_dir, "no-such-folder"), "system_rankings", dest)
    assert again.count() == n
    # A copy without its commit marker counts as unfinished and is rewritten.
    os.remove(os.path.join(dest, "_SUCCESS"))
    redone = tb.load_once(spark, sf_dir, "system_rankings", dest)
    assert redone.count() == n and os.path.exists(os.path.join(dest, "_SUCCESS"))


def test_missing_table_or_column_stops_the_read(spark, sf_dir, scratch_dir):
    with pytest.raises(Exception):
        tb.read_table(spark, scratch_dir, "teams").count()
    teams = tb.read_table(spark, sf_dir, "teams").drop("team_name")
    with pytest.raises(tb.MissingColumnsError):
        tb.conform(teams, tb.RAW_TABLES["teams"], "teams")


def test_csv_tables_are_read_by_header_name(spark, sf_dir, scratch_dir):
    teams = tb.read_table(spark, sf_dir, "teams")
    shuffled = teams.select("last_d1_season", "team_name", "team_id", "first_d1_season", F.lit("x").alias("extra"))
    tb.write_table(shuffled, os.path.join(scratch_dir, "teams.csv"), "csv")
    back = tb.read_table(spark, scratch_dir, "teams", fmt="csv")
    assert sorted(back.collect()) == sorted(teams.collect())


def test_feature_job_writes_and_returns_the_matchup_tables(spark, odd_dir, scratch_dir):
    out = jobs.build_features(spark, odd_dir, os.path.join(scratch_dir, "features"))
    t = tb.Tables(spark, odd_dir)
    profile = profile_of(t)
    assert_frames_match(out.train.toPandas(), mu.training_matchups(t.tourney_results, profile).toPandas())
    assert_frames_match(out.scoring.toPandas(), mu.scoring_matchups(t.matchup_requests, profile).toPandas())
    assert out.summary["n_games"] == out.train.count()
    assert out.scoring.count() == t.matchup_requests.count()


def test_ingested_tables_read_back_unchanged(spark, odd_dir, scratch_dir):
    dest = os.path.join(scratch_dir, "raw")
    counts = {r["table_name"]: r["row_count"] for r in tb.ingest_raw_tables(spark, odd_dir, dest).collect()}
    src, stored = tb.Tables(spark, odd_dir), tb.Tables(spark, dest)
    for name in tb.RAW_TABLES:
        a = getattr(src, name)
        b = getattr(stored, name)
        assert counts[name] == a.count()
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


SMALL = (ln.LOGISTIC, ln.FOREST.with_params(num_trees=10), ln.BOOSTING.with_params(rounds=5))


@pytest.fixture(scope="module")
def model_run(spark, odd_dir):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feats = jobs.build_features(spark, odd_dir, os.path.join(scratch, "features"))
    out = os.path.join(scratch, "model-run")
    preds = jobs.train_and_score(spark, feats.train, feats.scoring, out, learners=SMALL)
    return feats, out, preds


def test_forecast_models_unseeded_teams_of_the_season(spark, odd_dir, scratch_dir, model_run):
    _, out, _ = model_run
    forecast = jobs.forecast_season(spark, odd_dir, os.path.join(out, "model"), os.path.join(scratch_dir, "fc"),
                                    season=2027)
    requests = tb.Tables(spark, odd_dir).matchup_requests.where(F.col("id").startswith("2027_"))
    assert forecast.count() == requests.count()
    assert forecast.where((F.col("pred") < 0) | (F.col("pred") > 1)).count() == 0
    # 2027 has no official seeds; inferred seeds let its teams be modelled rather than defaulted.
    assert forecast.where(F.col("pred") != 0.5).count() > 0


def test_model_odds_add_up_in_every_round(spark, odd_dir, model_run):
    _, out, _ = model_run
    totals = jobs.model_odds(spark, odd_dir, os.path.join(out, "model")).groupBy("season", "round").agg(
        F.sum("reach_prob").alias("reach"), F.sum("win_prob").alias("win")).collect()
    assert totals and all(abs(r["reach"] - 2 * r["win"]) < 1e-9 or r["round"] > 1 for r in totals)
    assert all(abs(r["win"] - round(r["win"])) < 1e-9 for r in totals)
