"""Column expressions shared by the operators: ratios, rounding, metrics."""

from courtside.functions.columns import (
    clip_prob,
    possessions,
    round_half_even,
    round_half_up,
    safe_div,
)

__all__ = [
    "clip_prob",
    "possessions",
    "round_half_even",
    "round_half_up",
    "safe_div",
]
