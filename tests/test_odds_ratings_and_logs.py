"""Tournament odds, rating backtest, reconciled games, coach careers and the forecast report.

The small tables in this file are made up for the tests.
"""

import itertools
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from courtside.operators import bracket as br
from courtside.operators import coaches, game_log, ratings
from courtside.operators.odds import tournament_odds
from courtside.operators.seeds import infer_seeds
from courtside.plans import features as fp
from courtside.plans import jobs
from courtside.sources.tables import Tables
from tests.oracle import assert_frames_match, assert_matches_sql, duck_frame

FIELD = "season int, seed_region string, seed_num int, seed string, team_id bigint, name string"


def _field(spark, regions, seeds=range(1, 17), season=2001):
    rows = [(season, r, s, f"{r}{s:02}", 100 * i + s, f"{r}{s}") for i, r in enumerate(regions) for s in seeds]
    return rows, spark.createDataFrame(rows, FIELD)


def _chances(spark, teams, season=2001, seed=1):
    rng = random.Random(seed)
    chance = {(a, b): round(rng.uniform(0.05, 0.95), 4) for a, b in itertools.combinations(sorted(teams), 2)}
    table = spark.createDataFrame([(season, a, b, p) for (a, b), p in chance.items()], "season int, lo bigint, hi bigint, prob double")
    return lambda a, b: chance[a, b] if a < b else 1 - chance[b, a], table


def test_odds_of_eight_teams_match_all_outcomes(spark):
    first = [(1, 16), (8, 9), (5, 12), (4, 13)]
    _, field = _field(spark, "W", sorted(s for pair in first for s in pair))
    chance, table = _chances(spark, [s for pair in first for s in pair])
    expected = defaultdict(float)
    for outcome in itertools.product((0, 1), repeat=7):
        picks, alive, p, won = iter(outcome), [t for pair in first for t in pair], 1.0, []
        for number in (1, 2, 3):
            winners = []
            for a, b in zip(alive[::2], alive[1::2], strict=True):
                winner, loser = (a, b) if next(picks) else (b, a)
                p *= chance(winner, loser)
                winners.append(winner)
            won += [(number, w) for w in winners]
            alive = winners
        for key in won:
            expected[key] += p
    found = {(r["round"], r.team_id): r.win_prob for r in tournament_odds(field, table).collect()}
    assert found.keys() == expected.keys()
    assert all(abs(found[k] - expected[k]) < 1e-12 for k in found)


def test_odds_of_a_full_field_add_up(spark):
    rows, field = _field(spark, "WXYZ")
    chance, table = _chances(spark, [r[4] for r in rows])
    found = tournament_odds(field, table).collect()
    by_round = defaultdict(dict)
    for r in found:
        by_round[r["round"]][r.team_id] = r
    assert [len(by_round[n]) for n in range(1, 7)] == [64] * 6
    for number, teams in by_round.items():
        assert abs(sum(r.win_prob for r in teams.values()) - 64 / 2**number) < 1e-9
        assert all(abs(r.reach_prob - (by_round[number - 1][t].win_prob if number > 1 else 1)) < 1e-12 for t, r in teams.items())
    west, east = ({r[4] for r in rows if r[1] in pair} for pair in ("WX", "YZ"))
    one = next(iter(west))
    meet = sum(by_round[6][t].reach_prob * chance(one, t) for t in east)
    assert abs(by_round[6][one].win_prob - by_round[6][one].reach_prob * meet) < 1e-12


def test_games_without_an_opponent_end_a_way(spark):
    _, field = _field(spark, "W", [1, 16, 8, 9, 5, 12])
    _, table = _chances(spark, [1, 16, 8, 9, 5, 12])
    found = tournament_odds(field, table)
    assert {r["round"]: r["count"] for r in found.groupBy("round").count().collect()} == {1: 6, 2: 4}
    assert tournament_odds(field.limit(0), table).count() == 0


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_tables_match_sql(spark, request, scratch_dir, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(fp.rating_system_backtest(spark, data_dir), data_dir, ratings.RATING_SYSTEM_BACKTEST_SQL)
    assert_matches_sql(fp.coach_career_table(spark, data_dir), data_dir, coaches.COACH_CAREER_TABLE_SQL)
    assert_matches_sql(jobs.clean_game_log(spark, data_dir, scratch_dir), data_dir, game_log.CLEAN_GAME_LOG_SQL)


def test_later_ranks_never_change_how_a_game_is_judged(spark):
    ranks = [(2001, 10, "A", 1, 5), (2001, 20, "A", 1, 9), (2001, 10, "A", 2, 7), (2001, 10, "B", 1, 3), (2001, 10, "B", 2, 3), (2001, 10, "C", 1, 1)]
    table = lambda rows: spark.createDataFrame(rows, "season int, ranking_day_num int, system_name string, team_id bigint, ordinal_rank int")
    games = spark.createDataFrame([(2001, 15, 1, 2), (2001, 20, 1, 2), (2001, 21, 1, 2), (2001, 21, 1, 2)],
                                  "season int, day_num int, w_team_id bigint, l_team_id bigint")
    judge = lambda rows: sorted(ratings.rating_system_backtest(table(rows), games, games.limit(0)).collect())
    expected = [(2001, "regular", "A", 3, 2, 0, 2 / 3), (2001, "regular", "B", 3, 0, 3, 0.5)]
    assert [tuple(r) for r in judge(ranks)] == expected
    assert [tuple(r) for r in judge([*ranks, (2001, 21, "A", 2, 1), (2001, 134, "A", 2, 1), (2001, 21, "C", 2, 9)])] == expected


def test_contradictory_games_are_set_aside_with_all_their_rows(spark, odd_dir):
    t = Tables(spark, odd_dir)
    detailed = t.detailed_results.dropDuplicates(["season", "day_num", "w_team_id", "l_team_id"]).limit(6).cache()
    games = detailed.collect()
    changed = lambda i, **new: spark.createDataFrame([{**games[i].asDict(), **new}], detailed.schema)
    swapped = changed(1, w_team_id=games[1].l_team_id, l_team_id=games[1].w_team_id)
    feed = detailed.select(t.compact_results.columns)
    compact = feed.union(feed.limit(1)).union(swapped.select(feed.columns)).union(changed(2, num_ot=7).select(feed.columns))
    both = detailed.union(changed(3, w_score=1, l_score=2)).union(changed(4, w_fgm=None))
    log = game_log.reconcile_games(compact, both)
    sound = {(r.season, r.day_num, r.w_team_id) for r in log.games.collect()}
    assert sound == {(games[i].season, games[i].day_num, games[i].w_team_id) for i in (0, 4, 5)}
    assert log.unsound_compact.count() == 5 and log.unsound_detailed.count() == 4
    only_compact = game_log.reconcile_games(feed, detailed.limit(0)).games
    assert only_compact.count() == 6 and only_compact.where("has_box or w_fgm is not null").count() == 0


def test_experience_of_head_coaches_is_in_their_career_table(spark, sf_dir):
    t = Tables(spark, sf_dir)
    heads = coaches.head_coaches(t.team_coaches).join(coaches.coach_experience(t.team_coaches, t.tourney_seeds), ["season", "team_id"])
    career = coaches.coach_career_table(t.team_coaches, t.tourney_seeds)
    columns = ["coach_name", "season", "coach_exp_years", "coach_tourney_apps"]
    assert heads.select(columns).exceptAll(heads.join(career, columns, "left_semi").select(columns)).count() == 0


def test_graded_picks_count_as_in_the_accuracy_report(spark, sf_dir):
    t = Tables(spark, sf_dir)
    field = br.bracket_field(t.tourney_seeds, t.teams)
    even = br.pair_probabilities(field, spark.createDataFrame([], "season int, lo bigint, hi bigint, prob double"))
    games = br.advance_bracket(field, even, br.tournament_winners(t.tourney_results)).cache()
    graded = br.graded_bracket(games, field).cache()
    assert graded.count() == games.count() and graded.where("pick != t1 and pick != t2 or t1_name is null").count() == 0
    counts = graded.groupBy("season").agg(F.count_if("correct").alias("correct"), F.count("correct").alias("total"))
    assert_frames_match(counts.toPandas(), br.bracket_accuracy(games).select("season", "correct", "total").toPandas())


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_the_forecast_report_covers_every_request(spark, request, which):
    data_dir = request.getfixturevalue(which)
    report = jobs.season_forecast_report(spark, data_dir).collect()
    asked = duck_frame(data_dir, """SELECT split_part(id, '_', 1)::INT AS season, count(*) AS n FROM matchup_requests
        WHERE split_part(id, '_', 1)::INT NOT IN (SELECT season FROM tourney_seeds) GROUP BY 1""")
    assert {r.season: r.n_requests for r in report} == dict(zip(asked["season"], asked["n"], strict=True))
    for r in report:
        assert r.n_modelled + r.n_default == r.n_requests and r.n_modelled > 0
        seeds = infer_seeds(Tables(spark, data_dir).system_rankings).where(F.col("season") == r.season)
        assert [(s.seed, s.team_id) for s in r.seed_field] == [
            (s.seed, s.team_id) for s in seeds.orderBy("seed_num", "seed_region").collect()]


def test_games_are_not_shuffled_once_for_each_rating_system(spark, sf_dir, capsys):
    fp.rating_system_backtest(spark, sf_dir).explain()
    dealt = re.findall(r"hashpartitioning\(([^)]*)\)", capsys.readouterr().out)
    assert dealt and not [keys for keys in dealt if "w_team_id" in keys and "system_name" in keys]


def test_ranks_are_listed_once_for_a_season_not_for_each_game(spark, sf_dir, capsys):
    fp.rating_system_backtest(spark, sf_dir).explain()
    grouped = re.findall(r"ObjectHashAggregate\(keys=\[([^\]]*)\]", capsys.readouterr().out)
    assert grouped and not [keys for keys in grouped if "day_num" in keys]


def test_odd_ranks_are_read_as_the_smallest_of_their_day(spark):
    ranks = [(2001, 10, "A", 1, 5), (2001, 10, "A", 1, 8), (2001, 10, "A", 1, 5), (2001, 10, "A", 1, None), (2001, 10, "A", 2, 6),
             (2001, 10, "B", 1, 3), (2001, 12, "B", 1, None), (2001, 10, "B", 2, 4), (2001, 10, None, 1, 1), (2001, 10, None, 2, 2),
             (None, 10, "A", 1, 1), (2001, None, "A", 1, 1), (2001, 10, "A", None, 1)]
    games = [(2001, 11, 1, 2), (2001, 13, 2, 1), (2001, 10, 1, 2), (None, 11, 1, 2), (2001, None, 1, 2), (2001, 11, None, 2), (2001, 11, 1, 1)]
    table = spark.createDataFrame(ranks, "season int, ranking_day_num int, system_name string, team_id bigint, ordinal_rank int")
    played = spark.createDataFrame(games, "season int, day_num int, w_team_id bigint, l_team_id bigint")
    found = sorted(tuple(r) for r in ratings.rating_system_backtest(table, played, played.limit(0)).collect())
    assert found == [(2001, "regular", "A", 3, 1, 1, 0.5), (2001, "regular", "B", 2, 1, 1, 0.75)]


def test_few_contradictory_games_are_found_without_dealing_out_both_feeds(spark, sf_dir, capsys):
    t = Tables(spark, sf_dir)
    log = game_log.reconcile_games(t.compact_results, t.detailed_results)
    for table in (log.games, log.unsound_compact, log.unsound_detailed):
        table.explain()
    plans = capsys.readouterr().out
    assert "Scan parquet" in plans and "hashpartitioning" not in plans


def test_games_with_missing_values_are_judged_as_any_other(spark, sf_dir):
    """The games are made up for the test: (season, day, winner, score, loser, score, place, overtimes)."""
    t = Tables(spark, sf_dir)
    sound = [(2001, 1, 7, 70, 3, 60, None, None), (None, 1, 3, 70, 7, 60, "H", 0), (2001, None, 3, 70, 7, 60, "H", 0)]
    unsound = [(2001, 2, None, 70, 3, 60, "H", 0), (2001, 3, 3, 70, None, 60, "H", 0), (2001, 4, None, 70, None, 60, "H", 0), (2001, 5, 3, None, 7, 60, "H", 0),
               (2001, 6, 3, 70, 3, 60, "H", 0), (2001, 7, 3, 60, 7, 60, "H", 0), (2001, 8, 3, 70, 7, 60, "H", 0), (2001, 8, 3, 70, 7, 60, None, 0)]
    feed = spark.createDataFrame([(*g, None) for g in [*sound, *sound, *unsound, unsound[0]]], t.compact_results.schema)
    log = game_log.reconcile_games(feed, t.detailed_results.limit(0))
    rows = lambda table: sorted((tuple(r)[:8] for r in table.collect()), key=str)
    assert rows(log.games.select(feed.columns[:8])) == sorted(sound, key=str)
    assert rows(log.unsound_compact) == sorted([*unsound, unsound[0]], key=str)
    assert log.unsound_detailed.count() == 0
