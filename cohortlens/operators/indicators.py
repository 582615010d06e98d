"""Indicator views over the central fact (``member_events``).

Members are keyed by ``full_name`` as the dashboard shows them: namesakes merge
and a NULL name is a group of its own where the view says so. Every function
takes the as-of date ``as_of`` and programme explicitly, so results are
reproducible for any past date.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_PROGRAMME, LOGIN_ACTION, SECONDS_1H, SECONDS_90, as_date
from cohortlens.functions import (
    first_lesson_pair, is_lesson_view, is_login, lesson_number, lesson_title, trim_ws,
)
from cohortlens.functions.time import week_label
from cohortlens.operators.timeseries import (
    EVENT_ORDER, day_range, dense_grid, latest_row, previous_event_hits, recent_events,
)

_TIES = ("action", "programme", "duree_action", "email_du_membre", "group_number")


def _days(d: _dt.date, n: int) -> _dt.date:
    return d - _dt.timedelta(days=n)


# --- latest qualifying event -------------------------------------------------

def _qualifying_programme_events(me: DataFrame, programme: str,
                                 excluded_seconds=(0, SECONDS_1H)) -> DataFrame:
    sec = F.col("duree_action")
    return me.where((F.col("programme") == F.lit(programme)) & sec.isNotNull()
                    & ~sec.isin(*excluded_seconds))


def latest_qualifying_events(events: DataFrame, programme: str = DEFAULT_PROGRAMME) -> DataFrame:
    """The one event of each email that :func:`member_activity` can choose."""
    top = latest_row(_qualifying_programme_events(events, programme), ["email_du_membre"],
                     ["timestamp_connexion", "action", "programme", "duree_action"], ["espace"])
    return top.select("email_du_membre", "_top.*")


def member_activity(me: DataFrame, programme: str = DEFAULT_PROGRAMME,
                    key: str = "full_name") -> DataFrame:
    """Who needs a reminder: per member, the latest event in ``programme`` whose
    duration is known and is neither 0 s nor 3600 s (platform defaults).

    The latest is by time (NULL times last), then greatest action, programme,
    duration, email, cohort. Columns: ``full_name, suivi, last_connexion,
    group_number``. With ``key='email_du_membre'`` members are kept apart by
    email and the email leads the columns.
    """
    q = _qualifying_programme_events(me, programme)
    payload = ["suivi", "full_name"] if key != "full_name" else ["suivi"]
    top = latest_row(q, [key], ["timestamp_connexion", *_TIES], payload)
    cols = [F.col(key)]
    if key != "full_name":
        cols.append(F.col("_top.full_name").alias("full_name"))
    cols += [F.col("_top.suivi").alias("suivi"),
             F.to_date("_top.timestamp_connexion").alias("last_connexion"),
             F.col("_top.group_number").alias("group_number")]
    return top.select(*cols)


def lesson_progress(me: DataFrame, curriculum: DataFrame, as_of=None,
                    programme: str = DEFAULT_PROGRAMME, by_chapter: bool = False,
                    recent_days: int = 7) -> DataFrame:
    """Each member's furthest lesson among recent, long-enough events.

    Events last more than 90 s, not exactly 3600 s, and are dated after
    ``as_of - recent_days``. The furthest is the highest ``chapter.number`` in the
    action -- read as a decimal number (2.10 equals 2.1), or with ``by_chapter``
    as (chapter, number) so 2.10 follows 2.9 -- then the latest time and greatest
    action, programme, duration, email, cohort. The member is kept only when that
    event is a lesson view in ``programme``; its section comes from the
    curriculum (case- and space-insensitive title match, any programme).
    """
    d = as_date(as_of)
    sec = F.col("duree_action")
    recent = me.where((sec > SECONDS_90) & (sec != SECONDS_1H)
                      & (F.to_date("timestamp_connexion") > F.lit(_days(d, recent_days))))
    rank = first_lesson_pair("action") if by_chapter else lesson_number("action")
    top = latest_row(recent, ["full_name"], [rank.alias("_rank"), "timestamp_connexion", *_TIES])
    kept = (top.where((F.col("_top.programme") == F.lit(programme))
                      & is_lesson_view(F.col("_top.action")))
            .select("full_name",
                    F.to_date("_top.timestamp_connexion").alias("date"),
                    F.col("_top.programme").alias("programme"),
                    lesson_title(F.col("_top.action")).alias("lesson"),
                    F.col("_top.group_number").alias("group_number")))
    return (attach_sections(kept, curriculum)
            .select("full_name", "date", "programme", "section", "lesson", "group_number"))


def attach_sections(rows: DataFrame, curriculum: DataFrame, lesson_col: str = "lesson") -> DataFrame:
    """Left-join curriculum sections on ``lower(trim(lesson))``; the programme is
    not compared, so a title shared by two programmes gives two rows."""
    plan = curriculum.select(F.lower(trim_ws("lesson")).alias("_lesson_key"), "section")
    return (rows.withColumn("_lesson_key", F.lower(trim_ws(lesson_col)))
            .join(plan, "_lesson_key", "left").drop("_lesson_key"))


# --- login counts ------------------------------------------------------------

def logins_per_day(me: DataFrame) -> DataFrame:
    """Logins per member and calendar day over all history, no zero rows.

    ``day`` is the event date as a midnight timestamp; ``group_number`` is the
    greatest cohort of the rows, compared as text.
    """
    logins = me.where(is_login("action"))
    day = F.to_date("timestamp_connexion").cast("timestamp_ntz")
    return (logins.groupBy(day.alias("day"), "full_name")
            .agg(F.count("*").alias("number_of_connexion"), F.max("group_number").alias("group_number"))
            .select("number_of_connexion", "day", "full_name", "group_number"))


def member_pairs(me: DataFrame) -> DataFrame:
    """The calendar views' population: distinct (full_name, group_number)."""
    return me.select("full_name", "group_number").distinct()


def _daily_logins(me: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    day = F.to_date("timestamp_connexion")
    return (me.where(is_login("action") & F.col("full_name").isNotNull()
                     & day.between(F.lit(start), F.lit(end)))
            .groupBy("full_name", day.alias("date")).agg(F.count("*").alias("_n")))


def _dense_counts(pairs: DataFrame, daily: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    grid = dense_grid(pairs, start, end)
    total = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    return (grid.join(daily, ["full_name", "date"], "left")
            .select("full_name", "group_number", "date", total.alias("total_connexions"),
                    F.when(total > 0, 1).otherwise(0).cast("long").alias("binary_connexion")))


def logins_31d(me: DataFrame, as_of=None, days: int = 31) -> DataFrame:
    """Dense daily login counts per (name, cohort) over ``as_of - days`` …
    ``as_of - 1``; namesakes in two cohorts each get the combined count, and a
    NULL name gets its rows with a NULL date."""
    d = as_date(as_of)
    start, end = _days(d, days), _days(d, 1)
    return _dense_counts(member_pairs(me), _daily_logins(me, start, end), start, end)


def _previous_in_programme(programme: str, timed: bool):
    def test(prev: Column) -> Column:
        ok = prev["programme"] == F.lit(programme)
        if timed:
            ok = ok & prev["duree_action"].isNotNull() & (prev["duree_action"] != SECONDS_90)
        return ok
    return test


def logins_7d(me: DataFrame, as_of=None, programme: str = DEFAULT_PROGRAMME, days: int = 7) -> DataFrame:
    """Dense daily counts over the last ``days`` days of logins whose previous
    event (of any kind or age, same name) was in ``programme``."""
    d = as_date(as_of)
    start, end = _days(d, days), _days(d, 1)
    recent = recent_events(me, start, end)
    hits = previous_event_hits(recent, is_login("action"), _previous_in_programme(programme, timed=False))
    return _dense_counts(member_pairs(recent), hits.withColumnRenamed("hits", "_n"), start, end)


def login_days(events: DataFrame) -> DataFrame:
    """One login for each email and day that has any, and one other event for each email
    with any: enough for indicators that count days with a login."""
    login = is_login("action")
    day = F.when(login, F.to_date("timestamp_connexion")).cast("timestamp_ntz")
    kept = {"email_du_membre": F.col("email_du_membre"), "action": F.when(login, F.lit(LOGIN_ACTION)), "timestamp_connexion": day}
    return events.select(*(kept.get(f.name, F.lit(None).cast(f.dataType)).alias(f.name) for f in events.schema)).distinct()


def weekly_login_rate(me: DataFrame, as_of=None, days: int = 60) -> DataFrame:
    """Per (name, cohort) and ISO week label of ``as_of - days`` … ``as_of``: days
    with a login ÷ 7, rounded to 2 places; partial edge weeks still divide by 7.

    Login days are counted per (name, week) before meeting the population, so
    only member-by-week rows reach the final join.
    """
    d = as_date(as_of)
    start = _days(d, days)
    day = F.to_date("timestamp_connexion")
    weeks = sorted({f"S-{x.isocalendar()[1]:02d}" for x in day_range(start, d)})
    active = (me.where(is_login("action") & F.col("full_name").isNotNull()
                       & day.between(F.lit(start), F.lit(d)))
              .select("full_name", day.alias("date")).distinct()
              .groupBy("full_name", week_label("date").alias("week"))
              .agg(F.count("*").alias("_days")))
    grid = member_pairs(me).select("*", F.explode(F.array(*[F.lit(w) for w in weeks])).alias("week"))
    rate = F.round(F.coalesce(F.col("_days"), F.lit(0)) / F.lit(7.0), 2)
    return (grid.join(active, ["full_name", "week"], "left")
            .select("week", "full_name", "group_number", rate.alias("connexion_per_week")))


def worked_days_ratio(me: DataFrame, as_of=None, days: int = 31, divisor: int = 31) -> DataFrame:
    """Per (name, cohort) with a cohort: distinct login days in ``as_of - days`` …
    ``as_of`` (``days + 1`` dates) divided by ``divisor``, unrounded; can exceed 1."""
    d = as_date(as_of)
    day = F.to_date("timestamp_connexion")
    per_name = (me.where(is_login("action") & F.col("full_name").isNotNull()
                         & day.between(F.lit(_days(d, days)), F.lit(d)))
                .groupBy("full_name").agg(F.count_distinct(day).alias("_days")))
    pairs = member_pairs(me).where(F.col("group_number").isNotNull())
    return (pairs.join(per_name, "full_name", "left")
            .select("full_name", "group_number",
                    (F.coalesce(F.col("_days"), F.lit(0)) / F.lit(float(divisor))).alias("percent")))


def attendance_calendar(me: DataFrame, as_of=None, programme: str = DEFAULT_PROGRAMME,
                        days: int = 60, with_lessons: bool = False) -> DataFrame:
    """Dense attendance calendar over ``as_of - days`` … ``as_of - 1``.

    A day is flagged when it holds a login whose previous event (any age) was in
    ``programme`` with a known duration other than 90 s. With ``with_lessons``
    lesson views count as well as logins, and unnamed members get their calendar
    dates, weeks and a 0 percent instead of NULLs. ``connexion_per_week`` is the
    flag ÷ 7 rounded to 2 places and ``percent`` the flag ÷ 31.
    """
    d = as_date(as_of)
    start, end = _days(d, days), _days(d, 1)
    counted = is_login("action")
    if with_lessons:
        counted = counted | is_lesson_view("action", trimmed=True)
    recent = recent_events(me, start, end)
    hits = previous_event_hits(recent, counted, _previous_in_programme(programme, timed=True))
    grid = dense_grid(member_pairs(recent), start, end, null_name_date=not with_lessons)
    flag = F.col("hits").isNotNull().cast("long")
    out = grid.join(hits, ["full_name", "date"], "left").withColumn("binary_connexion", flag)
    percent = F.col("binary_connexion") / F.lit(31.0)
    if not with_lessons:
        percent = F.when(F.col("date").isNotNull(), percent)
    return out.select(
        week_label("date").alias("week"), "date", "full_name", "group_number",
        F.round(F.col("binary_connexion") / F.lit(7.0), 2).alias("connexion_per_week"),
        "binary_connexion", percent.alias("percent"),
    )


def attendance_calendar_with_lessons(me: DataFrame, as_of=None, programme: str = DEFAULT_PROGRAMME,
                                     days: int = 60) -> DataFrame:
    """The documented variant of :func:`attendance_calendar` (lesson views count;
    every row has its calendar date)."""
    return attendance_calendar(me, as_of, programme, days, with_lessons=True)


__all__ = [
    "attach_sections", "attendance_calendar", "attendance_calendar_with_lessons",
    "lesson_progress", "logins_31d", "logins_7d", "logins_per_day", "member_activity",
    "member_pairs", "weekly_login_rate", "worked_days_ratio", "EVENT_ORDER",
]


def attendance_pivot(calendar: DataFrame, as_of=None, days: int = 31) -> DataFrame:
    """The attendance calendar as a table: members down, the ``days`` days before
    ``as_of`` across (columns named by date), 1 where the member came.

    A member's days are gathered as the bits of whole numbers, 60 days to each, so
    grouping holds one short row per member and not one for each of their days."""
    last = as_date(as_of)
    age = F.datediff(F.lit(last), "date") - 1
    bit = F.when((F.col("binary_connexion") > 0) & (age >= 0),
                 F.call_function("shiftleft", F.lit(1).cast("long"), age % 60))
    members = calendar.groupBy("full_name", "group_number").agg(
        *(F.coalesce(F.bit_or(F.when(F.floor(age / 60) == n, bit)), F.lit(0).cast("long")).alias(f"_days_{n}")
          for n in range((days + 59) // 60)))
    return members.select("full_name", "group_number", *(
        F.getbit(f"_days_{n // 60}", F.lit(n % 60)).cast("int").alias((last - _dt.timedelta(days=n + 1)).isoformat())
        for n in range(days - 1, -1, -1)))
