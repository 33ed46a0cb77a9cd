"""Column expressions shared across jobs. They use only built-in functions, so they run in generated JVM code."""

from neolake.functions.days import (
    calendar,
    date_text_within,
    loaded_since,
    month_of,
    over_calendar,
    timestamp,
    valid_day,
    within,
)
from neolake.functions.values import (
    clean_text,
    finite,
    finite_numbers,
    hazard_label,
    is_earth,
    is_number_text,
    is_positive,
    is_true,
    parse_number,
    positive,
    short_message,
)

__all__ = [
    "calendar",
    "clean_text",
    "date_text_within",
    "finite",
    "finite_numbers",
    "hazard_label",
    "is_earth",
    "is_number_text",
    "is_positive",
    "is_true",
    "loaded_since",
    "month_of",
    "over_calendar",
    "parse_number",
    "positive",
    "short_message",
    "timestamp",
    "valid_day",
    "within",
]
