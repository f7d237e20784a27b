"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "teams", "detailed_results", "compact_results", "tourney_results", "tourney_seeds",
    "system_rankings", "team_coaches", "matchup_requests",
]


def duck_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in df.columns:
        s = df[c].reset_index(drop=True)
        if pd.api.types.is_bool_dtype(s) or pd.api.types.is_numeric_dtype(s):
            out[c] = pd.to_numeric(s.astype(object).where(s.notna(), None), errors="coerce").astype("float64")
        else:
            out[c] = s.astype(object).where(s.notna(), None)
    return out


def _sorted(df: pd.DataFrame, float_digits: int = 6) -> pd.DataFrame:
    keys = pd.DataFrame(index=df.index)
    for c in df.columns:
        if df[c].dtype == "float64":
            keys[c] = df[c].round(float_digits).fillna(-1e300)
        else:
            keys[c] = df[c].fillna("\x00").astype(str)
    order = keys.sort_values(list(keys.columns), kind="mergesort").index
    return df.loc[order].reset_index(drop=True)


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9, atol: float = 1e-9):
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a = _sorted(_normalise(actual))
    e = _sorted(_normalise(expected))
    for c in a.columns:
        if a[c].dtype == "float64":
            ok = np.isclose(a[c].to_numpy(), e[c].to_numpy(), rtol=rtol, atol=atol, equal_nan=True)
            assert ok.all(), f"column {c} differs at rows {np.where(~ok)[0][:5]}: " \
                f"{a[c].to_numpy()[~ok][:5]} vs {e[c].to_numpy()[~ok][:5]}"
        else:
            diff = [(x, y) for x, y in zip(a[c], e[c]) if x != y]
            assert not diff, f"column {c} differs: {diff[:5]}"


def assert_matches_sql(df, data_dir: str, sql: str, **kw):
    assert_frames_match(df.toPandas(), duck_frame(data_dir, sql), **kw)
