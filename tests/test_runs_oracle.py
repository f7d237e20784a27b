"""Fold grid, standardization, table utilities and the feature job agree with DuckDB SQL."""

import pytest

from courtside.operators import games as ga
from courtside.sources import tables as tb
from courtside.streaming import team_stats as ts
from tests.oracle import assert_matches_sql


def test_static_running_stats_equal_the_batch_sql(spark, sf_dir):
    detailed = tb.read_table(spark, sf_dir, "detailed_results")
    assert_matches_sql(ts.running_team_stats(detailed), sf_dir, ga.TEAM_SEASON_STATS_SQL)
