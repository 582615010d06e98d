"""Date and time expressions: the platform's French event times, ``HH:MM:SS``
durations, and week keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# French weekday names as the platform writes them (lower case, Monday first).
FRENCH_WEEKDAYS = ["lundi", "mardi", "mercredi", "jeudi", "vendredi", "samedi", "dimanche"]

# French month names with their accents, January to December.
FRENCH_MONTHS = ["janvier", "février", "mars", "avril", "mai", "juin", "juillet",
                 "août", "septembre", "octobre", "novembre", "décembre"]

_EVENT_TIME = (
    "^(?:" + "|".join(FRENCH_WEEKDAYS) + ") "
    r"(\d{1,2}) "
    "(" + "|".join(FRENCH_MONTHS) + ") "
    r"(\d{4}) ([01]\d|2[0-3])h([0-5]\d)\z"
)


def parse_french_timestamp(c="fait_le") -> Column:
    """Parse ``'lundi 4 novembre 2024 11h29'`` into a ``timestamp_ntz``.

    The text must be exactly weekday, day (1-2 digits), month, year (4 digits) and
    ``HHhMM`` separated by single spaces, with lower-case names and accents.
    Anything else, including an impossible date such as 31 février, gives
    ``NULL`` rather than an error. The weekday is not checked against the date.
    Having no time zone, the value never moves with the session zone.

    One anchored pattern validates the text and its groups give the parts. The
    optimiser copies this expression into the filters that use the time; a
    regular expression stays cheap there, while split- or substring-based
    forms, though faster in a projection, multiply their work per copy.
    """
    text = _col(c)

    def group(i: int) -> Column:
        return F.regexp_extract(text, _EVENT_TIME, i)

    month = F.array_position(F.array(*[F.lit(m) for m in FRENCH_MONTHS]), group(2))
    ts = F.try_make_timestamp_ntz(
        group(3).cast("int"), month.cast("int"), group(1).cast("int"),
        group(4).cast("int"), group(5).cast("int"), F.lit(0),
    )
    return F.when(text.rlike(_EVENT_TIME), ts)


_DURATION = r"^(\d{2}):([0-5]\d):([0-5]\d)\z"


def duration_seconds(c="duree_action") -> Column:
    """``HH:MM:SS`` text as whole seconds (``bigint``).

    Only exactly two digits, a colon, two digits, a colon and two digits with
    minutes and seconds at most 59 are read; empty text, ``'1:5'``, ``'--:--:--'``
    or ``'00:90:00'`` give ``NULL``. No white space is trimmed.
    """
    text = _col(c)

    def part(i: int) -> Column:
        return F.regexp_extract(text, _DURATION, i).cast("long")

    return F.when(text.rlike(_DURATION), part(1) * 3600 + part(2) * 60 + part(3))


def week_label(c) -> Column:
    """``'S-'`` followed by the two-digit ISO week number, with no year."""
    return F.concat(F.lit("S-"), F.lpad(F.weekofyear(_col(c)).cast("string"), 2, "0"))


def week_start(c) -> Column:
    """The Monday on or before the date."""
    return F.date_trunc("week", _col(c)).cast("date")
