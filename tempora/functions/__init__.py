"""Column-level helpers shared by the operators."""

from tempora.functions.dates import (
    OPEN_END,
    micros_between,
    minutes_between,
    month_calendar,
    quarter_calendar,
    yearmonth,
)
from tempora.functions.hashing import content_hash
from tempora.functions.numeric import exact_mean

__all__ = [
    "OPEN_END",
    "content_hash",
    "exact_mean",
    "micros_between",
    "minutes_between",
    "month_calendar",
    "quarter_calendar",
    "yearmonth",
]
