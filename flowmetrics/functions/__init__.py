"""Column expressions shared by the operators; all are Spark built-ins."""

from flowmetrics.functions.stats import (
    attainment_pct,
    discrete_percentiles,
    round_half_even,
    round_half_up,
)
from flowmetrics.functions.time import (
    day_start,
    minutes_between,
    minutes_between_exact,
    parse_iso_instant,
    window_start,
)

__all__ = [
    "attainment_pct",
    "day_start",
    "discrete_percentiles",
    "minutes_between",
    "minutes_between_exact",
    "parse_iso_instant",
    "round_half_even",
    "round_half_up",
    "window_start",
]
