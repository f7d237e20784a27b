"""Scalar column helpers. All are built-in Spark expressions (no Python UDF)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Free-throw weight in the possessions estimate.
FREE_THROW_WEIGHT = 0.475

# Machine epsilon of float64; log loss clips probabilities to [EPS, 1 - EPS].
EPS = 2.220446049250313e-16


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def safe_div(num, den) -> Column:
    """num / den as double, null when den is 0 or either side is null."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


def possessions(fga, oreb, tov, fta) -> Column:
    """Possessions estimate: fga - oreb + tov + 0.475 * fta (null if any count is null)."""
    return _c(fga) - _c(oreb) + _c(tov) + F.lit(FREE_THROW_WEIGHT) * _c(fta)


def round_half_even(x, digits: int) -> Column:
    """Round half to even at `digits` decimals, as array rounding does (scale, rint, unscale)."""
    scale = 10.0 ** digits
    return F.rint(_c(x) * F.lit(scale)) / F.lit(scale)


def round_half_up(x, digits: int) -> Column:
    """Round half up at `digits` decimals: floor(x * 10^d + 0.5) / 10^d."""
    scale = 10.0 ** digits
    return F.floor(_c(x) * F.lit(scale) + F.lit(0.5)).cast("double") / F.lit(scale)


def clip_prob(p) -> Column:
    """Clip a probability to [EPS, 1 - EPS] for log loss."""
    return F.least(F.greatest(_c(p), F.lit(EPS)), F.lit(1.0 - EPS))
