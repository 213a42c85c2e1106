"""Column expressions shared by the operators and jobs."""

from feedrecon.functions.scalars import (
    abs_difference,
    difference,
    effective_year,
    eq_text,
    exact_avg,
    exact_difference,
    exact_sum,
    round_half_away,
    safe_divide,
    status_flag,
    to_megatonnes,
)

__all__ = [
    "abs_difference",
    "difference",
    "effective_year",
    "eq_text",
    "exact_avg",
    "exact_difference",
    "exact_sum",
    "round_half_away",
    "safe_divide",
    "status_flag",
    "to_megatonnes",
]
