"""Bracket field, first round, team search and seed reports agree with DuckDB SQL."""

import pytest

from courtside.operators import bracket as br
from courtside.operators import reports as rp
from courtside.plans import brackets as bp
from tests.oracle import assert_matches_sql

CASES = [
    ("bracket_field", br.BRACKET_FIELD_SQL),
    ("first_round", br.FIRST_ROUND_SQL),
    ("search_teams", br.SEARCH_TEAMS_SQL),
    ("seed_matchup_rates", rp.SEED_MATCHUP_RATES_SQL),
    ("seed_matchup_matrix", rp.SEED_MATCHUP_MATRIX_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, which, name, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(getattr(bp, name)(spark, data_dir), data_dir, sql)
