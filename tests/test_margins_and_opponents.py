"""Margin ratings, common opponents and explained forecasts. The small tables in this file are made up for the tests."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtside.operators import margins, opponents, reports
from courtside.operators.logistic import LogisticModel
from courtside.plans import features as fp
from tests.oracle import assert_matches_sql

GAMES = "season int, day_num int, w_team_id bigint, w_score int, l_team_id bigint, l_score int"


@pytest.fixture(scope="module")
def games():
    """Two seasons; the first has two pools of teams that never meet, and a game delivered twice."""
    rng, rows = random.Random(5), []
    for season, pools in ((2001, [range(1, 9), range(20, 24)]), (2002, [range(1, 7)])):
        for teams in pools:
            for day in range(12):
                a, b = rng.sample(list(teams), 2)
                low = rng.randint(50, 80)
                rows.append((season, day, a, low + rng.randint(1, 30), b, low))
            rows += [(season, 50 + i, t, 70, teams[i], 60) for i, t in enumerate(teams[1:])]
    return [*rows, rows[0]]


def test_margin_ratings_are_the_least_squares_solution(spark, games):
    found = {(r.season, r.team_id): r for r in margins.margin_ratings(spark.createDataFrame(games, GAMES)).collect()}
    for season, pool in ((2001, range(1, 9)), (2001, range(20, 24)), (2002, range(1, 7))):
        played = [g for g in set(games) if g[0] == season and g[2] in pool]
        design = np.array([[(t == g[2]) - (t == g[4]) for t in pool] for g in played], float)
        exact = np.linalg.lstsq(design, np.array([g[3] - g[5] for g in played], float), rcond=None)[0]
        for team, rating in zip(pool, exact - exact.mean(), strict=True):
            row = found.pop((season, team))
            assert row.rating == pytest.approx(rating, abs=1e-7)
            assert row.rating == pytest.approx(row.avg_margin + row.opp_rating, abs=1e-7)
            assert row.pool_id == min(pool)
            assert row.n_games == sum(team in (g[2], g[4]) for g in played)
    assert not found
    assert margins.margin_ratings(spark.createDataFrame([], GAMES)).count() == 0


def test_ratings_do_not_depend_on_how_teams_are_dealt_into_blocks(spark, games):
    table = spark.createDataFrame(games, GAMES)
    whole, cut = ({(r.season, r.team_id): r for r in margins.margin_ratings(table, block=size).collect()} for size in (50_000, 3))
    assert whole.keys() == cut.keys()
    for key, row in whole.items():
        assert cut[key].pool_id == row.pool_id
        assert cut[key].rating == pytest.approx(row.rating, abs=1e-9)


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_common_opponents_match_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(fp.common_opponents(spark, data_dir), data_dir, opponents.COMMON_OPPONENTS_SQL)


def test_naming_the_teams_in_the_other_order_negates_the_edge(spark, games):
    asked = spark.createDataFrame([("2001_1_2",), ("2001_2_1",), ("2001_1_20",), ("2001_1_999",)], "id string")
    rows = {r.id: r for r in opponents.common_opponents(asked, spark.createDataFrame(games, GAMES)).collect()}
    one, other = rows["2001_1_2"], rows["2001_2_1"]
    assert one.n_common > 0 and one.edge == -other.edge and one.t1_margin == other.t2_margin
    assert one.n_meetings == other.n_meetings == one.t1_wins + other.t1_wins
    for apart in (rows["2001_1_20"], rows["2001_1_999"]):
        assert (apart.n_meetings, apart.n_common, apart.t1_margin, apart.edge) == (0, 0, None, None)



def test_only_games_of_requested_seasons_are_compared(spark, sf_dir, capsys):
    fp.common_opponents(spark, sf_dir).explain()
    assert re.search(r"BroadcastHashJoin \[season.*LeftSemi", capsys.readouterr().out)


def test_odd_games_and_requests_are_compared_as_any_other(spark):
    played = [(2001, 1, 1, 70, 3, 60), (2001, 1, 1, 70, 3, 60), (2001, 2, 2, 80, 3, 60), (2001, 3, 1, None, 4, 60), (2001, 4, 2, 66, 4, 60),
              (2001, 5, 2, 90, 1, 60), (None, 6, 1, 70, 2, 60), (2002, 1, 1, 70, 2, 60), (2003, 1, 5, 71, 6, 70), (2003, 2, 7, 75, 6, 70)]
    asked = spark.createDataFrame([("2001_1_2",), ("2001_1_2",), ("2001_3_4",), ("2003_5_7",), ("2009_1_2",)], "id string")
    found = {r.id: tuple(r)[4:] for r in opponents.common_opponents(asked, spark.createDataFrame(played, GAMES)).collect()}
    assert found == {"2001_1_2": (1, 0, 2, None, 13.0, None), "2001_3_4": (0, 0, 2, -15.0, None, None),
                     "2003_5_7": (0, 0, 1, 1.0, 5.0, -4.0), "2009_1_2": (0, 0, 0, None, None, None)}
    assert opponents.common_opponents(asked.limit(0), spark.createDataFrame(played, GAMES)).count() == 0


def test_effects_add_up_to_the_log_odds(spark):
    model = LogisticModel(["diff_sos", "diff_tempo"], np.array([1.0, 2.0]), np.array([2.0, 4.0]), np.array([0.5, -1.0]), 0.25)
    rows = spark.createDataFrame([("2001_1_2", 3.0, 10.0)], "id string, diff_sos double, diff_tempo double")
    row = reports.explain_log_odds(model, rows).first()
    assert row.asDict() == {"id": "2001_1_2", "log_odds": -1.25, "effect_sos": 0.5, "effect_tempo": -2.0}
    assert model.transform(rows, score="s").select(F.round("s", 12)).first()[0] == row.log_odds
