"""Laws the operators must obey whatever the data: symmetry, monotone history, partition independence."""

from pyspark.sql import functions as F

from courtside.operators import bracket as br
from courtside.operators import coaches as co
from courtside.operators import games as ga
from courtside.operators import matchups as mu
from courtside.plans.features import profile_of
from courtside.schemas import DIFF_FEATURES
from courtside.sources.tables import Tables
from tests.oracle import assert_frames_match


def test_team_games_doubles_rows_and_half_are_wins(spark, odd_dir):
    compact = Tables(spark, odd_dir).compact_results
    views = ga.team_games(compact)
    n = compact.count()
    assert views.count() == 2 * n
    assert views.where(F.col("won") == 1).count() == n


def test_swapping_teams_negates_every_differential(spark, sf_dir):
    t = Tables(spark, sf_dir)
    profile = profile_of(t)
    requests = t.matchup_requests.select("id").distinct()
    parts = F.split("id", "_")
    swapped = requests.select(
        "id", F.concat_ws("_", parts[0], parts[2], parts[1]).alias("swapped_id")
    )
    a = mu.scoring_matchups(swapped.select("id"), profile)
    b = mu.scoring_matchups(swapped.select(F.col("swapped_id").alias("id")), profile)
    b = b.select(*[F.col(c).alias(f"b_{c}") for c in ["id", *DIFF_FEATURES]])
    joined = a.join(swapped, "id").join(b, F.col("swapped_id") == F.col("b_id"))
    bad = joined.where(
        F.exists(
            F.array(*[F.abs(F.coalesce(F.col(c) + F.col(f"b_{c}"), F.lit(0.0))) for c in DIFF_FEATURES]),
            lambda x: x > 1e-9,
        )
    )
    assert joined.count() == requests.count()
    assert bad.count() == 0


def test_both_directions_of_a_pair_sum_to_one(spark):
    preds = spark.createDataFrame(
        [(2024, 1101, 1203, 0.7312), (2024, 1102, 1103, 0.5)], "season int, lo bigint, hi bigint, prob double"
    )
    requests = spark.createDataFrame(
        [(2024, 1, 1101, 1203), (2024, 1, 1203, 1101), (2024, 2, 1103, 1102), (2024, 3, 1900, 1901)],
        "season int, day_num int, a bigint, b bigint",
    )
    got = {(r["a"], r["b"]): r["p"] for r in br.oriented_probability(requests, preds).collect()}
    assert abs(got[(1101, 1203)] + got[(1203, 1101)] - 1.0) < 1e-12
    assert got[(1101, 1203)] == 0.7312
    assert got[(1103, 1102)] == 0.5 and got[(1900, 1901)] == 0.5


def test_adding_later_seasons_never_changes_coach_history(spark, odd_dir):
    t = Tables(spark, odd_dir)
    cut = 2015
    full = co.coach_experience(t.team_coaches, t.tourney_seeds).where(F.col("season") <= cut)
    early = co.coach_experience(
        t.team_coaches.where(F.col("season") <= cut), t.tourney_seeds.where(F.col("season") <= cut)
    )
    assert_frames_match(full.toPandas(), early.toPandas())


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    t = Tables(spark, odd_dir)
    detailed = t.detailed_results
    a = ga.team_season_stats(detailed).toPandas()
    b = ga.team_season_stats(detailed.repartition(7, "w_team_id")).toPandas()
    assert_frames_match(a, b, rtol=1e-12, atol=1e-9)
    c = ga.recent_form(detailed.repartition(5)).toPandas()
    d = ga.recent_form(detailed.coalesce(1)).toPandas()
    assert_frames_match(c, d, rtol=1e-12, atol=1e-9)


def test_team_search_is_a_case_insensitive_literal_match(spark):
    # Made-up field of one season, with a regex metacharacter and mixed case in the names.
    field = spark.createDataFrame(
        [(2026, "W", 1, 11, "North Oregon"), (2026, "X", 2, 12, "ORANGE State"), (2026, "Y", 3, 13, "A.B Tech"),
         (2026, "Z", 4, 14, "Lakeside")],
        "season int, seed_region string, seed_num int, team_id bigint, name string",
    )
    def ids(text, exclude=None):
        rows = sorted(br.search_teams(field, text, exclude).collect(), key=lambda r: r["position"])
        return [r["team_id"] for r in rows]

    assert ids("") == [11, 12, 13, 14]
    assert ids("OR") == [11, 12]
    assert ids("or", exclude=11) == [12]
    assert ids(".b") == [13]
    excluded = field.where(F.col("seed_region") == "X").select("team_id")
    got = sorted(br.search_teams(field, "", exclude=excluded).collect(), key=lambda r: r["position"])
    assert [(r["position"], r["team_id"]) for r in got] == [(1, 11), (2, 13), (3, 14)]


def test_auc_of_very_large_classes_does_not_overflow(spark):
    import courtside.operators.evaluation as evaluation

    counts = spark.createDataFrame([(4_000_000_000, 4_000_000_000)], "_P long, _N long").withColumn("_num", F.lit(8e18))
    assert counts.select(evaluation.auc_of_counts()).first()[0] == 0.5
