"""Defaults shared by every job. Each one is also a keyword argument of the jobs."""

from __future__ import annotations

import datetime as _dt

# As-of date of the newest export run; every indicator is computed "as of" a date.
DEFAULT_AS_OF = _dt.date(2025, 2, 2)

# The tracked programme.
DEFAULT_PROGRAMME = "Cursus Analyste Données"

# Action labels written by the platform.
LOGIN_ACTION = "Connexion"
LESSON_VIEW_PREFIX = "Consultation de la leçon"

# An event dated at most this many days before the as-of date keeps a member "actif".
ACTIVE_DAYS = 4

# Follow-up labels.
STATUS_ACTIVE = "actif"
STATUS_REMIND = "à relancer"
STATUS_NONE = "sans activité"

# Platform default durations (seconds) that the views treat specially.
SECONDS_90 = 90
SECONDS_1H = 3600


def as_date(value) -> _dt.date:
    """Accept a ``date``, ``datetime`` or ISO text and return a ``date``."""
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))
