"""Text predicates and extractors over event actions and emails."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.config import LESSON_VIEW_PREFIX, LOGIN_ACTION


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c) -> Column:
    """Remove leading and trailing white space of any kind, no-break spaces included.

    ``F.trim`` only strips spaces, while logins also arrive as ``"Connexion\\t"``.
    """
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+\z", "")


def normalise_email(c) -> Column:
    """Email trimmed of white space and lower-cased; ``NULL`` stays ``NULL``."""
    return F.lower(trim_ws(c))


def is_login(action="action", label: str = LOGIN_ACTION) -> Column:
    """The trimmed action equals ``Connexion`` (case-sensitive)."""
    return trim_ws(action) == F.lit(label)


def is_lesson_view(action="action", trimmed: bool = False,
                   prefix: str = LESSON_VIEW_PREFIX) -> Column:
    """A lesson view. Untrimmed: the raw action starts with the prefix.
    Trimmed: the trimmed action starts with the prefix and a space."""
    if trimmed:
        return trim_ws(action).startswith(prefix + " ")
    return _col(action).startswith(prefix)


def lesson_title(action="action") -> Column:
    """Action text from its first digit to the end of that line (a line ends at a
    line feed only), else ``NULL``."""
    return F.regexp_substr(_col(action), F.lit(r"(?d)\d.*"))


def lesson_number(action="action") -> Column:
    """First ``digits.digits`` in the action read as a number (2.10 equals 2.1)."""
    return F.regexp_substr(_col(action), F.lit(r"\d+\.\d+")).cast("double")


def first_lesson_pair(action="action") -> Column:
    """First ``digits.digits`` read as a (chapter, number) struct of longs, so that
    2.10 ranks above 2.9. ``NULL`` when the action has no such pattern."""
    token = F.regexp_substr(_col(action), F.lit(r"\d+\.\d+"))
    parts = F.split(token, r"\.")
    return F.when(token.isNotNull(), F.struct(
        parts.getItem(0).try_cast("decimal(38,0)").alias("chapter"),
        parts.getItem(1).try_cast("decimal(38,0)").alias("number"),
    ))
