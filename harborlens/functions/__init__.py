"""Column functions: each returns a ``Column`` made of Spark built-ins."""

from harborlens.functions.dates import (
    MICROS_PER_DAY,
    abs_lead_time,
    instant_micros,
    lead_micros,
    lead_time,
)
from harborlens.functions.numbers import (
    round_half_away,
    rounded_mean,
    total_cost,
    uniform_amount,
)
from harborlens.functions.text import (
    MISSING_TOKENS,
    ROUTE_ARROW,
    as_text,
    is_missing,
    null_if_missing,
    route_label,
)

__all__ = [
    "MICROS_PER_DAY",
    "MISSING_TOKENS",
    "ROUTE_ARROW",
    "abs_lead_time",
    "as_text",
    "instant_micros",
    "is_missing",
    "lead_micros",
    "lead_time",
    "null_if_missing",
    "round_half_away",
    "rounded_mean",
    "route_label",
    "total_cost",
    "uniform_amount",
]
