"""``Column`` expressions. Every helper returns a JVM-side expression, so the
work stays inside whole-stage code generation; there is no Python UDF."""

from cohortlens.functions.text import (
    first_lesson_pair,
    is_lesson_view,
    is_login,
    lesson_number,
    lesson_title,
    normalise_email,
    trim_ws,
)
from cohortlens.functions.time import (
    duration_seconds,
    parse_french_timestamp,
    week_label,
    week_start,
)
from cohortlens.functions.numbers import (
    first_decimal_hours,
    leading_integer,
    rounded_mean,
)

__all__ = [
    "duration_seconds", "first_decimal_hours", "first_lesson_pair", "is_lesson_view",
    "is_login", "leading_integer", "lesson_number", "lesson_title", "normalise_email",
    "parse_french_timestamp", "rounded_mean", "trim_ws", "week_label", "week_start",
]
