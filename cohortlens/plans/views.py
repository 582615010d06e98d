"""The dashboard's indicator views as jobs over a table folder."""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_PROGRAMME, as_date
from cohortlens.functions import parse_french_timestamp
from cohortlens.functions.time import duration_seconds as seconds_of
from cohortlens.operators import indicators as ind
from cohortlens.operators import model, snapshots
from cohortlens.operators.timeseries import recent_history
from cohortlens.session import shared_dir
from cohortlens.sources.tables import read_table


def load_member_events(spark: SparkSession, root: str, as_of=None, reduce=None) -> DataFrame:
    """The central fact for ``as_of`` from the tables under ``root``; for ``reduce`` see
    :func:`model.member_events`."""
    events = read_table(spark, root, "activity_log")
    return model.member_events(events, *[read_table(spark, root, n)
                                         for n in ("members", "roster", "progression")], as_of, reduce=reduce)


def shared_member_events(spark: SparkSession, root: str, as_of, columns) -> DataFrame:
    """The central fact narrowed to ``columns`` and checkpointed, for a job that
    reads it four times or more. Without it each branch would scan, parse and join
    the event log again. The checkpoint goes to the shared checkpoint folder, so it
    also outlives a lost executor."""
    shared_dir(spark)
    return load_member_events(spark, root, as_of).select(*columns).checkpoint()


def cohort_averages(spark: SparkSession, root: str) -> DataFrame:
    """Per cohort mean progress and whole hours (see :func:`model.cohort_averages`)."""
    return model.cohort_averages(read_table(spark, root, "progression"), read_table(spark, root, "roster"))


def member_events(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Every event known at ``as_of`` with its member context."""
    return load_member_events(spark, root, as_of)


def member_activity(spark: SparkSession, root: str, as_of=None,
                    programme: str = DEFAULT_PROGRAMME) -> DataFrame:
    """Each member's latest qualifying programme event and follow-up status."""
    latest = partial(ind.latest_qualifying_events, programme=programme)
    return ind.member_activity(load_member_events(spark, root, as_of, latest), programme)


def member_activity_by_email(spark: SparkSession, root: str, as_of=None,
                             programme: str = DEFAULT_PROGRAMME) -> DataFrame:
    """The reminder list keyed by email, keeping namesakes apart."""
    latest = partial(ind.latest_qualifying_events, programme=programme)
    return ind.member_activity(load_member_events(spark, root, as_of, latest), programme, key="email_du_membre")


def lesson_progress(spark: SparkSession, root: str, as_of=None,
                    programme: str = DEFAULT_PROGRAMME) -> DataFrame:
    """Each member's furthest recent lesson with its curriculum section."""
    return ind.lesson_progress(load_member_events(spark, root, as_of),
                               read_table(spark, root, "curriculum"), as_of, programme)


def lesson_progress_by_chapter(spark: SparkSession, root: str, as_of=None,
                               programme: str = DEFAULT_PROGRAMME) -> DataFrame:
    """As :func:`lesson_progress`, ranking lessons by (chapter, number)."""
    return ind.lesson_progress(load_member_events(spark, root, as_of),
                               read_table(spark, root, "curriculum"), as_of, programme, by_chapter=True)


def logins_per_day(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Logins per member and day over all history."""
    return ind.logins_per_day(load_member_events(spark, root, as_of))


def last_days(as_of, days: int, **keys):
    """Reduce events to what indicators of the ``days`` days before ``as_of`` need."""
    last = as_date(as_of)
    return partial(recent_history, start=last - dt.timedelta(days=days), end=last - dt.timedelta(days=1), **keys)


def logins_7d(spark: SparkSession, root: str, as_of=None, programme: str = DEFAULT_PROGRAMME) -> DataFrame:
    """Dense 7-day counts of logins that follow a programme event."""
    return ind.logins_7d(load_member_events(spark, root, as_of, last_days(as_of, 7)), as_of, programme)


def logins_31d(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Dense 31-day login counts."""
    return ind.logins_31d(load_member_events(spark, root, as_of), as_of)


def weekly_login_rate(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Share of login days per ISO week over the last 61 days."""
    return ind.weekly_login_rate(load_member_events(spark, root, as_of, ind.login_days), as_of)


def worked_days_ratio(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Login days over the last 32 days ÷ 31."""
    return ind.worked_days_ratio(load_member_events(spark, root, as_of, ind.login_days), as_of)


def attendance_calendar(spark: SparkSession, root: str, as_of=None,
                        programme: str = DEFAULT_PROGRAMME) -> DataFrame:
    """Dense 60-day attendance calendar."""
    return ind.attendance_calendar(load_member_events(spark, root, as_of, last_days(as_of, 60)), as_of, programme)


def attendance_pivot(spark: SparkSession, root: str, as_of=None, days: int = 31,
                     programme: str = DEFAULT_PROGRAMME) -> DataFrame:
    """One row per member with a 0/1 column for each of the last ``days`` days."""
    return ind.attendance_pivot(attendance_calendar(spark, root, as_of, programme), as_of, days)


def attendance_calendar_with_lessons(spark: SparkSession, root: str, as_of=None,
                                     programme: str = DEFAULT_PROGRAMME) -> DataFrame:
    """Attendance calendar where lesson views count too."""
    return ind.attendance_calendar_with_lessons(load_member_events(spark, root, as_of, last_days(as_of, 60)), as_of, programme)


def progression_week_ago(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The progress copy dated exactly seven days before ``as_of``."""
    return snapshots.progression_week_ago(read_table(spark, root, "progression_history"), as_of)


def time_spent_7d(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Hours spent in the last week per roster name and cohort."""
    week_ago = snapshots.progression_week_ago(read_table(spark, root, "progression_history"), as_of)
    return snapshots.time_spent_7d(read_table(spark, root, "roster"),
                                   read_table(spark, root, "progression"), week_ago)


def time_spent_7d_fallback(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Weekly hours against the newest copy on or before seven days ago."""
    before = snapshots.progression_on_or_before(read_table(spark, root, "progression_history"), as_of)
    return snapshots.time_spent_7d(read_table(spark, root, "roster"),
                                   read_table(spark, root, "progression"), before)


def last_update(spark: SparkSession, root: str) -> DataFrame:
    """Newest write time among the current files."""
    return snapshots.last_update(read_table(spark, root, "manifest"))


def parse_event_times(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct event-time text with the timestamp it names, or NULL."""
    texts = read_table(spark, root, "activity_log").select("fait_le").where(F.col("fait_le").isNotNull()).distinct()
    return texts.select("fait_le", parse_french_timestamp("fait_le").alias("timestamp_connexion"))


def duration_seconds(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct duration text with its whole seconds, or NULL."""
    texts = (read_table(spark, root, "activity_log").select("duree_action")
             .where(F.col("duree_action").isNotNull()).distinct())
    return texts.select("duree_action", seconds_of("duree_action").alias("seconds"))
