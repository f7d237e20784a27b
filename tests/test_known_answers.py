"""Results worked out by hand for small tables made up for these tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtside.operators import bracket as br
from courtside.operators import coaches as co
from courtside.operators import evaluation as ev
from courtside.operators import games as ga
from courtside.operators import reports as rp
from courtside.operators import schedule as sc
from courtside.operators import seeds as se
from courtside.schemas import BOX_SCORE_COUNTS, RAW_TABLES


@pytest.fixture(scope="module")
def four_games(spark):
    """Every side has 10 offensive rebounds, 10 turnovers and 40 free throws, so 19 possessions more than shots."""
    rows = [(10, 1101, 80, 61, 1102, 70, 51), (20, 1103, 75, 41, 1101, 60, 61), (30, 1102, 90, 56, 1103, 63, 51), (40, 1101, 88, 61, 1102, 60, 56)]
    side = lambda p, shots: {f"{p}_{c}": {"fga": shots, "fta": 40}.get(c, 10) for c in BOX_SCORE_COUNTS}
    games = [{"season": 2001, "day_num": day, "w_team_id": w, "w_score": ws, "l_team_id": l, "l_score": ls, "w_loc": "N", "num_ot": 0,
              **side("w", wf), **side("l", lf), "ingested_at": None} for day, w, ws, wf, l, ls, lf in rows]
    return spark.createDataFrame(games, RAW_TABLES["detailed_results"]).cache()


def _by_team(df, column):
    found = {r["team_id"]: r[column] for r in df.collect()}
    return [found[t] for t in (1101, 1102, 1103)]


def test_season_measures_of_four_games(four_games):
    views = ga.box_score_views(four_games)
    stats = ga.team_season_stats(four_games).cache()
    assert _by_team(stats, "win_rate") == pytest.approx([2 / 3, 1 / 3, 0.5])
    assert _by_team(stats, "off_eff") == pytest.approx([95, 100, 107.5])
    assert _by_team(stats, "def_eff") == pytest.approx([101.666667, 100, 97.5])
    assert _by_team(stats, "tempo") == pytest.approx([80, 73.333333, 65])
    assert _by_team(sc.strength_of_schedule(ga.team_games(four_games), stats), "sos") == pytest.approx([0.388889, 0.611111, 0.5], abs=1e-6)
    adjusted = sc.adjusted_efficiency(views, stats, ga.league_averages(stats)).cache()
    assert _by_team(adjusted, "adj_off_eff") == pytest.approx([95.555556, 99.444444, 106.388889])
    assert _by_team(adjusted, "adj_def_eff") == pytest.approx([100, 101.666667, 100.833333])
    recent = ga.recent_form(four_games, 2).cache()
    assert _by_team(recent, "recent_win_rate") == pytest.approx([0.5, 0.5, 0.5])
    assert _by_team(recent, "recent_net_eff") == pytest.approx([-10, 0, 10])
    assert _by_team(recent, "trend_net_eff") == pytest.approx([-3.333333, 0, 0])


def test_an_interim_stint_counts_as_experience(spark):
    stints = [(2020, 1101, 0, 154, "coach_a"), (2021, 1101, 0, 79, "coach_a"), (2021, 1101, 80, 154, "coach_b"),
              (2022, 1101, 0, 154, "coach_b"), (2022, 1102, 0, 154, "coach_a")]
    coaches = spark.createDataFrame(stints, RAW_TABLES["team_coaches"])
    seeds = spark.createDataFrame([(2021, "W01", 1101)], RAW_TABLES["tourney_seeds"])
    found = {(r.season, r.team_id): (r.coach_exp_years, r.coach_tourney_apps) for r in co.coach_experience(coaches, seeds).collect()}
    assert found == {(2020, 1101): (0, 0), (2021, 1101): (1, 0), (2022, 1101): (1, 1), (2022, 1102): (2, 1)}


SCORED = [(0, 0.1), (0, 0.4), (1, 0.4), (0, 0.5), (1, 0.8), (1, 1.0)]


def test_ranks_after_selection_day_are_left_out(spark):
    ranks = spark.createDataFrame([(2001, d, "A", 1, r) for d, r in ((100, 10), (133, 20), (134, 1))], RAW_TABLES["system_rankings"])
    assert se.consensus_ranks(ranks).first()[2:] == (15.0, 10)


def test_a_field_without_predictions_goes_to_the_first_seed(spark):
    field = spark.createDataFrame([(2001, r, s, f"{r}{s:02}", 100 * i + s, "t") for i, r in enumerate("WXYZ") for s in range(1, 17)],
                                  "season int, seed_region string, seed_num int, seed string, team_id bigint, name string")
    none = spark.createDataFrame([], "season int, lo bigint, hi bigint, prob double")
    winners = spark.createDataFrame([], "season int, team_id bigint")
    fill = lambda f: br.advance_bracket(f, br.pair_probabilities(f, none), winners)
    games = fill(field).cache()
    assert games.count() == 63 and games.where("prob != 0.5").count() == 0
    assert br.bracket_champions(games, field).first()["predicted_champion"] == 1
    fewer = {r["round"]: r["count"] for r in fill(field.where("seed != 'W16'")).groupBy("round").count().collect()}
    assert sum(fewer.values()) == 57 and fewer[5] == 1 and 6 not in fewer


# --- validation reports -------------------------------------------------------------------------

GAME = "season int, day_num int, t1 bigint, t2 bigint, label int"


class Copier:
    """Stands in for a fitted learner: its probability is a column of the table."""

    def __init__(self, column):
        self.column = column

    def transform(self, df, prob):
        return df.withColumn(prob, F.col(self.column))


def _plain_scores(rows):
    y, p = (np.array(c, float) for c in zip(*rows, strict=True))
    pairs = [(a > b) + (a == b) / 2 for a in p[y == 1] for b in p[y == 0]]
    q = np.clip(p, 2.220446049250313e-16, 1 - 2.220446049250313e-16)
    return [np.mean((p >= 0.5) == (y == 1)), np.mean(pairs), -np.mean(y * np.log(q) + (1 - y) * np.log(1 - q)), np.mean((p - y) ** 2)]


def test_importance_is_the_mean_size_of_a_coefficient(spark):
    coefs = spark.createDataFrame([("diff_seed_num", -3.0), ("diff_seed_num", 1.0), ("diff_sos", 0.5), ("diff_sos", 0.7)], "term string, coefficient double")
    assert sorted(map(tuple, rp.feature_importance(coefs).collect())) == [("seed num", 2.0, 2), ("sos", 0.6, 1)]
