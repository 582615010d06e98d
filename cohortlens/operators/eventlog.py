"""Analyses straight from the raw event log: load, lesson reach, sessions,
export-file quality, reconciliation with the progress archive, and
approximate sketches for very large logs.

Event times and durations are read with the same expressions as the central
fact; rows whose time is unreadable are left out where a date is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.config import LESSON_VIEW_PREFIX, as_date
from cohortlens.functions import duration_seconds, is_login, lesson_title, parse_french_timestamp, trim_ws
from cohortlens.functions.numbers import first_decimal_hours
from cohortlens.functions.time import week_start

EVENT_COLUMNS = ("email_du_membre", "action", "programme", "espace", "duree_action", "ip", "fait_le")


def timed_events(activity_log: DataFrame) -> DataFrame:
    """The log with ``event_time`` (parsed ``fait_le``) and ``seconds``
    (parsed ``duree_action``) added."""
    return activity_log.withColumns({
        "event_time": parse_french_timestamp("fait_le"),
        "seconds": duration_seconds("duree_action"),
    })


def programme_daily_activity(activity_log: DataFrame) -> DataFrame:
    """Per day and programme: events, distinct emails and recorded seconds."""
    ev = timed_events(activity_log).where(F.col("event_time").isNotNull())
    return ev.groupBy(F.to_date("event_time").alias("date"), "programme").agg(
        F.count("*").alias("events"),
        F.count_distinct("email_du_membre").alias("emails"),
        F.coalesce(F.sum("seconds"), F.lit(0)).cast("long").alias("total_seconds"))


def _lesson_key(action="action"):
    return F.lower(trim_ws(lesson_title(action)))


def lesson_popularity(activity_log: DataFrame) -> DataFrame:
    """Lesson views per normalised lesson title and week, with distinct viewers."""
    ev = (timed_events(activity_log)
          .where(F.col("action").startswith(LESSON_VIEW_PREFIX) & F.col("event_time").isNotNull()))
    return ev.groupBy(_lesson_key().alias("lesson"), week_start(F.to_date("event_time")).alias("week_start")).agg(
        F.count("*").alias("views"), F.count_distinct("email_du_membre").alias("viewers"))


def lesson_reach(activity_log: DataFrame, curriculum: DataFrame) -> DataFrame:
    """Distinct viewers of each curriculum lesson within its own programme.

    Viewers are first reduced to distinct (programme, title, email) triples, so
    the join with the curriculum sees viewer counts, not events.
    """
    viewers = (activity_log.where(F.col("action").startswith(LESSON_VIEW_PREFIX)
                                  & F.col("email_du_membre").isNotNull())
               .select("programme", _lesson_key().alias("_key"), "email_du_membre")
               .groupBy("programme", "_key").agg(F.count_distinct("email_du_membre").alias("_n")))
    lessons = curriculum.select("programme", "lesson").distinct().withColumn("_key", F.lower(trim_ws("lesson")))
    return (lessons.join(viewers, ["programme", "_key"], "left")
            .select("programme", "lesson", F.coalesce("_n", F.lit(0)).cast("long").alias("members")))


def member_first_last_activity(activity_log: DataFrame, as_of=None) -> DataFrame:
    """Per email: first and last readable event time, events and active days."""
    d = as_date(as_of)
    ev = timed_events(activity_log.where((F.col("export_date") <= F.lit(d))
                                         & F.col("email_du_membre").isNotNull()))
    return ev.groupBy("email_du_membre").agg(
        F.min("event_time").alias("first_event"), F.max("event_time").alias("last_event"),
        F.count("*").alias("events"), F.count_distinct(F.to_date("event_time")).alias("active_days"))


def _digest(columns) -> Column:
    """16 bytes that differ where any of the text ``columns`` does; NULL is a value of its own."""
    cells = [F.coalesce(F.concat(F.length(c), F.lit(":"), F.col(c)), F.lit("-")) for c in columns]
    return F.substring(F.unhex(F.sha2(F.concat(*cells), 256)), 1, 16)


def session_reconstruction(activity_log: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions per email: runs of events with no gap over ``gap_minutes``.

    Rows equal in every column but ``export_date`` are one event (the same event
    re-delivered by a later export); they are told apart by a digest, so that long
    texts are not shuffled. Events are first counted by minute, the
    precision of their times, after one shuffle by email and minute; so a very active
    account brings one row for each of its minutes to the task that builds its sessions.
    """
    ev = (timed_events(activity_log)
          .where(F.col("email_du_membre").isNotNull() & F.col("event_time").isNotNull())
          .select("email_du_membre", "event_time", "action", _digest(EVENT_COLUMNS).alias("_row"))
          .select("email_du_membre", "event_time", is_login("action").alias("_login"), "_row")
          .repartition("email_du_membre", "event_time").distinct())
    minutes = ev.groupBy("email_du_membre", "event_time").agg(
        F.count("*").alias("events"), F.count_if("_login").alias("logins"))
    sessions = minutes.groupBy("email_du_membre", F.session_window("event_time", f"{gap_minutes} minutes").alias("_s"))
    return sessions.agg(
        F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"),
        F.sum("events").alias("events"), F.sum("logins").alias("logins"),
    ).drop("_s")


def duplicate_event_report(activity_log: DataFrame) -> DataFrame:
    """Per export file: rows, distinct rows (NULLs equal) and repeated rows."""
    per_row = activity_log.groupBy(*EVENT_COLUMNS, "export_date").agg(F.count("*").alias("_n"))
    return (per_row.groupBy("export_date")
            .agg(F.sum("_n").cast("long").alias("total_rows"), F.count("*").alias("distinct_rows"))
            .withColumn("repeated_rows", F.col("total_rows") - F.col("distinct_rows")))


def late_event_report(activity_log: DataFrame, threshold_days: int = 7) -> DataFrame:
    """Per export file: rows, rows with a readable time, rows exported more than
    ``threshold_days`` after the event, and the largest delay in days."""
    ev = timed_events(activity_log)
    lag = F.datediff("export_date", F.to_date("event_time"))
    return ev.groupBy("export_date").agg(
        F.count("*").alias("total_rows"), F.count("event_time").alias("dated_rows"),
        F.count_if(lag > threshold_days).alias("late_rows"), F.max(lag).cast("int").alias("max_lag_days"))


def time_spent_reconciliation(deltas: DataFrame, activity_log: DataFrame) -> DataFrame:
    """Reported hours between successive progress copies beside the hours the
    event log recorded for the same email from ``prev_snapshot_date`` (included)
    to ``snapshot_date`` (excluded).

    Event seconds are first summed per (email, day). Each email's copy intervals
    do not overlap, so every day belongs to at most one interval: days and
    interval starts are merged in date order per email and each day takes the
    interval last opened before it (a forward fill) -- no range join, and the
    window only sees one row per active day and per copy.
    """
    ev = timed_events(activity_log).where(F.col("email_du_membre").isNotNull()
                                          & F.col("event_time").isNotNull() & F.col("seconds").isNotNull())
    daily = (ev.groupBy(F.col("email_du_membre").alias("email"), F.to_date("event_time").alias("_d"))
             .agg(F.sum("seconds").alias("_secs"))
             .select("email", "_d", "_secs", F.lit(1).alias("_kind"),
                     F.lit(None).cast("date").alias("_start"), F.lit(None).cast("date").alias("_end")))
    starts = deltas.select("email", F.col("prev_snapshot_date").alias("_d"), F.lit(None).cast("long").alias("_secs"),
                           F.lit(0).alias("_kind"), F.col("prev_snapshot_date").alias("_start"),
                           F.col("snapshot_date").alias("_end"))
    w = (Window.partitionBy("email").orderBy("_d", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    filled = (daily.unionByName(starts)
              .withColumn("_start", F.last("_start", ignorenulls=True).over(w))
              .withColumn("_end", F.last("_end", ignorenulls=True).over(w))
              .where((F.col("_kind") == 1) & F.col("_end").isNotNull() & (F.col("_d") < F.col("_end"))))
    logged = filled.groupBy("email", F.col("_end").alias("snapshot_date")).agg(F.sum("_secs").alias("_secs"))
    logged_hours = F.coalesce(F.col("_secs") / F.lit(3600.0), F.lit(0.0))
    return (deltas.join(logged, ["email", "snapshot_date"], "left")
            .select("email", "snapshot_date", "prev_snapshot_date", "hours_delta",
                    logged_hours.alias("logged_hours"),
                    (F.col("hours_delta") - logged_hours).alias("gap_hours")))


def first_week_engagement(activity_log: DataFrame, roster: DataFrame, days: int = 7) -> DataFrame:
    """Per cohort: members, mean logins in their first ``days`` days of access
    (zeros included) and the share who logged in at all.

    Logins are reduced to counts per (email, day) before meeting the roster, so
    the range condition only scans one row per active day of an email.
    """
    members = (roster.where(F.col("email").isNotNull() & F.col("date_acces").isNotNull())
               .groupBy("email", "numero_groupe").agg(F.min("date_acces").alias("_start")))
    ev = timed_events(activity_log).where(is_login("action") & F.col("event_time").isNotNull())
    daily = ev.groupBy(F.col("email_du_membre").alias("email"), F.to_date("event_time").alias("_d")).agg(
        F.count("*").alias("_n"))
    window = (F.col("_d") >= F.col("_start")) & (F.col("_d") <= F.date_add("_start", days - 1))
    per_member = (members.join(daily, (members["email"] == daily["email"]) & window, "left")
                  .groupBy(members["email"], "numero_groupe")
                  .agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("_logins")))
    return per_member.groupBy(F.col("numero_groupe").alias("group_number")).agg(
        F.count("*").alias("members"), F.avg("_logins").alias("avg_logins"),
        F.avg(F.when(F.col("_logins") > 0, 1.0).otherwise(0.0)).alias("active_share"))


def cohort_retention_curve(activity_log: DataFrame, roster: DataFrame, as_of=None,
                           weeks=(1, 2, 4, 8)) -> DataFrame:
    """Per cohort and week after access: of the members whose week ``k`` (days
    ``7k`` … ``7k + 6`` after their first access date) has ended by ``as_of``,
    how many logged in during it.

    Members are the distinct (email, cohort) pairs of the roster with an email
    and an access date. Logins are the events exported by ``as_of`` with a
    trimmed ``Connexion`` action and a readable time, reduced first to one row
    per (email, day), so the join on email meets at most one row per active day.
    """
    d = as_date(as_of)
    members = (roster.where(F.col("email").isNotNull() & F.col("date_acces").isNotNull())
               .groupBy("email", F.col("numero_groupe").alias("group_number"))
               .agg(F.min("date_acces").alias("_start")))
    week_list = F.array(*[F.lit(k) for k in weeks])
    ended = F.filter(week_list, lambda k: F.date_add(F.col("_start"), k * 7 + 6) <= F.lit(d))
    eligible = members.select("email", "group_number", F.explode(ended).alias("week"))
    ev = timed_events(activity_log.where(F.col("export_date") <= F.lit(d)))
    days = (ev.where(is_login("action") & F.col("event_time").isNotNull())
            .select(F.col("email_du_membre").alias("email"), F.to_date("event_time").alias("_day")).distinct())
    active_weeks = (members.join(days, "email")
                    .select("email", "group_number",
                            F.floor(F.datediff("_day", "_start") / F.lit(7)).cast("int").alias("week"))
                    .distinct())
    active = active_weeks.select(F.col("email").alias("_email"), F.col("group_number").alias("_group"),
                                 F.col("week").alias("_week"), F.lit(1).alias("_active"))
    same = ((eligible["email"] == active["_email"]) & (eligible["week"] == active["_week"])
            & eligible["group_number"].eqNullSafe(active["_group"]))   # the NULL cohort is a cohort too
    flagged = eligible.join(active, same, "left")
    return (flagged.groupBy("group_number", "week")
            .agg(F.count("*").alias("eligible"), F.count("_active").alias("retained"))
            .withColumn("retention", F.col("retained") / F.col("eligible")))


def _chapter(c) -> Column:
    """Chapter of the first ``digits.digits`` in the text, as a long; NULL when absent or too long."""
    return F.split(F.regexp_substr(c, F.lit(r"\d+\.\d+")), r"\.").getItem(0).try_cast("long")


def lesson_funnel(activity_log: DataFrame, curriculum: DataFrame, as_of=None) -> DataFrame:
    """Per programme and chapter: ``viewers`` (distinct emails that viewed a lesson
    of the chapter) and ``reached`` (distinct emails whose furthest viewed
    chapter in the programme is this one or later), to see where learners stop.

    Chapters are those of the curriculum and those viewed. Each member's
    furthest chapter is a partial ``max``; the funnel is then a running sum over
    the programme's few chapter rows, so no member is ever compared with every
    chapter.
    """
    d = as_date(as_of)
    views = (activity_log.where((F.col("export_date") <= F.lit(d)) & F.col("action").startswith(LESSON_VIEW_PREFIX)
                                & F.col("email_du_membre").isNotNull() & F.col("programme").isNotNull())
             .select("programme", F.col("email_du_membre").alias("email"), _chapter(F.col("action")).alias("chapter"))
             .where(F.col("chapter").isNotNull()))
    furthest = (views.groupBy("programme", "email").agg(F.max("chapter").alias("chapter"))
                .groupBy("programme", "chapter").agg(F.count("*").alias("_n")))
    viewers = views.groupBy("programme", "chapter").agg(F.count_distinct("email").alias("viewers"))
    planned = (curriculum.select("programme", _chapter(F.col("lesson")).alias("chapter"))
               .where(F.col("chapter").isNotNull()).distinct())
    chapters = planned.unionByName(viewers.select("programme", "chapter")).distinct()
    later_first = (Window.partitionBy("programme").orderBy(F.col("chapter").desc())
                   .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (chapters.join(furthest, ["programme", "chapter"], "left")
            .join(viewers, ["programme", "chapter"], "left")
            .select("programme", "chapter",
                    F.coalesce("viewers", F.lit(0)).cast("long").alias("viewers"),
                    F.sum(F.coalesce("_n", F.lit(0))).over(later_first).cast("long").alias("reached")))


# --- approximate sketches ----------------------------------------------------

def approx_daily_active_learners(activity_log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct emails logging in per day; sketches
    merge map-side, so memory per day is fixed whatever the log size."""
    ev = timed_events(activity_log).where(is_login("action") & F.col("email_du_membre").isNotNull()
                                          & F.col("event_time").isNotNull())
    return ev.groupBy(F.to_date("event_time").alias("date")).agg(
        F.approx_count_distinct("email_du_membre", rsd).alias("learners"))


def approx_distinct_ips(activity_log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct client addresses per day."""
    ev = timed_events(activity_log).where(F.col("ip").isNotNull() & F.col("event_time").isNotNull())
    return ev.groupBy(F.to_date("event_time").alias("date")).agg(F.approx_count_distinct("ip", rsd).alias("ips"))


def approx_duration_quantiles(activity_log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of positive durations per
    programme (Greenwald-Khanna summaries, rank error about 1/``accuracy``)."""
    ev = timed_events(activity_log).where(F.col("seconds") > 0)
    q = F.percentile_approx("seconds", [0.5, 0.9, 0.99], accuracy)
    return (ev.groupBy("programme").agg(q.alias("_q"))
            .select("programme", *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(("p50", "p90", "p99"))]))


def approx_time_spent_quantiles(progression: DataFrame, roster: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of lifetime hours per roster cohort."""
    hours = first_decimal_hours("time_spent", default_zero=False).cast("double")
    joined = (progression.select("email", hours.alias("_h"))
              .join(roster.select("email", "numero_groupe"), "email")
              .where(F.col("_h").isNotNull()))
    q = F.percentile_approx("_h", [0.25, 0.5, 0.75], accuracy)
    return (joined.groupBy(F.col("numero_groupe").alias("group_number")).agg(q.alias("_q"))
            .select("group_number", *[F.col("_q")[i].alias(n) for i, n in enumerate(("q1", "q2", "q3"))]))
