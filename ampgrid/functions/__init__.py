"""Column expressions shared by the operators; all run inside the JVM."""

from ampgrid.functions.codes import is_renewable, production_type_name, trim_code
from ampgrid.functions.numeric import exact_mean_rounded, round_half_up
from ampgrid.functions.time import (
    day_name,
    hour_of_day,
    month_start,
    parse_instant,
    step_minutes,
    utc_date,
)

__all__ = [
    "trim_code",
    "production_type_name",
    "is_renewable",
    "round_half_up",
    "exact_mean_rounded",
    "utc_date",
    "month_start",
    "hour_of_day",
    "day_name",
    "parse_instant",
    "step_minutes",
]
