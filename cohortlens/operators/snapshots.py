"""Views over the dated progress archive and the file manifest.

The archive holds one full copy of the progress export per run, partitioned by
``snapshot_date``; filters on that column prune whole partitions.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.config import as_date
from cohortlens.functions import first_decimal_hours
from cohortlens.functions.time import week_start
from cohortlens.operators.timeseries import calendar_column

PROGRESS_COLUMNS = (
    "email", "first_name", "last_name", "members_progression_rate", "first_sign_in",
    "last_sign_in", "time_spent", "total_number_of_quiz_answered_by_the_member",
    "total_quiz_amount_on_this_program", "quiz_completion_rate",
)


def progression_week_ago(history: DataFrame, as_of=None, days: int = 7) -> DataFrame:
    """The archived progress copy dated exactly ``as_of - days`` (repeats kept);
    empty when that run produced no copy. The equality prunes partitions."""
    target = as_date(as_of) - _dt.timedelta(days=days)
    return history.where(F.col("snapshot_date") == F.lit(target)).select(*PROGRESS_COLUMNS, "snapshot_date")


def progression_on_or_before(history: DataFrame, as_of=None, days: int = 7) -> DataFrame:
    """All rows of the newest archived copy dated on or before ``as_of - days``.

    The newest date is a one-row aggregate joined back (a broadcast of one row),
    so nothing is collected to the driver.
    """
    target = as_date(as_of) - _dt.timedelta(days=days)
    eligible = history.where(F.col("snapshot_date") <= F.lit(target))
    newest = eligible.agg(F.max("snapshot_date").alias("snapshot_date"))
    return eligible.join(F.broadcast(newest), "snapshot_date").select(*PROGRESS_COLUMNS, "snapshot_date")


def time_spent_7d(roster: DataFrame, progression: DataFrame, week_ago: DataFrame) -> DataFrame:
    """Hours spent in the last week per roster (full_name, cohort).

    Hours are the first ``digits.digit`` of ``time_spent`` (0 when absent). Each
    roster row is left-joined on the exact email to the current and to the
    week-old copy; a missing side counts 0 and every matching pair counts. The
    sum of (now - before) is exact in decimals, rounded to 1 place; it can be
    negative after a platform reset. An empty ``week_ago`` reports lifetime hours.
    """
    now = progression.select(F.col("email").alias("_e_now"), first_decimal_hours("time_spent").alias("_now"))
    before = week_ago.select(F.col("email").alias("_e_before"),
                             first_decimal_hours("time_spent").alias("_before"))
    r = roster.select("full_name", "numero_groupe", "email")
    joined = (r.join(now, r["email"] == now["_e_now"], "left")
              .join(before, r["email"] == before["_e_before"], "left"))
    zero = F.lit(0).cast("decimal(38,1)")
    diff = F.coalesce("_now", zero) - F.coalesce("_before", zero)
    return (joined.groupBy("full_name", "numero_groupe")
            .agg(F.round(F.sum(diff), 1).cast("double").alias("time_spent_7days"))
            .select("full_name", F.col("numero_groupe").alias("group_number"), "time_spent_7days"))


def last_update(manifest: DataFrame) -> DataFrame:
    """The newest write time of the current files; always exactly one row."""
    return manifest.agg(F.max("updated").alias("last_update"))


# --- whole-archive views -----------------------------------------------------

def distinct_copies(history: DataFrame) -> DataFrame:
    """The archive with exact repeated rows counted once (rows equal in email and
    snapshot_date are copies, so one row per (email, snapshot_date) remains).

    Rows are dealt out by email alone, which also serves windows over a member's copies."""
    return history.repartition("email").dropDuplicates(["email", "snapshot_date"])


def progression_deltas(history: DataFrame) -> DataFrame:
    """For each email and archived copy after its first: the change in progress
    and in hours (first ``digits.digit``, else 0) since its previous copy.

    The window is per email over its copies, so its size is the number of runs,
    never the size of a cohort or of the event log.
    """
    base = distinct_copies(history).select(
        "email", "snapshot_date", "members_progression_rate",
        first_decimal_hours("time_spent").alias("_hours"))
    w = Window.partitionBy("email").orderBy("snapshot_date")
    return (base
            .withColumn("prev_snapshot_date", F.lag("snapshot_date").over(w))
            .withColumn("_prev_rate", F.lag("members_progression_rate").over(w))
            .withColumn("_prev_hours", F.lag("_hours").over(w))
            .where(F.col("prev_snapshot_date").isNotNull())
            .select("email", "snapshot_date", "prev_snapshot_date",
                    (F.col("members_progression_rate") - F.col("_prev_rate")).alias("progress_delta"),
                    (F.col("_hours") - F.col("_prev_hours")).cast("double").alias("hours_delta")))


def quiz_progress_consistency(history: DataFrame) -> DataFrame:
    """Platform resets: archived copies of an email whose progress, answered quizzes or
    available quizzes are lower than in its previous copy, with the three changes."""
    w = Window.partitionBy("email").orderBy("snapshot_date")
    counters = {"progress_delta": "members_progression_rate",
                "answered_delta": "total_number_of_quiz_answered_by_the_member",
                "available_delta": "total_quiz_amount_on_this_program"}
    return (distinct_copies(history)
            .select("email", "snapshot_date", F.lag("snapshot_date").over(w).alias("prev_snapshot_date"),
                    *((F.col(c) - F.lag(c).over(w)).cast("long").alias(name) for name, c in counters.items()))
            .where(F.least(*counters) < 0))


def weekly_time_spent(deltas: DataFrame) -> DataFrame:
    """Hours per email and calendar week (Monday) from successive-copy deltas."""
    return (deltas.groupBy("email", week_start("snapshot_date").alias("week_start"))
            .agg(F.sum("hours_delta").alias("hours"), F.count("*").alias("copies")))


def cohort_weekly_time_spent(weekly: DataFrame, roster: DataFrame) -> DataFrame:
    """Hours per roster cohort and week; a person in two cohorts counts in both."""
    pairs = roster.select("email", "numero_groupe").distinct()
    return (weekly.join(pairs, "email")
            .groupBy(F.col("numero_groupe").alias("group_number"), "week_start")
            .agg(F.count_distinct("email").alias("members"), F.sum("hours").alias("hours")))


def progress_velocity(history: DataFrame) -> DataFrame:
    """Progress points per week between each email's first and latest copies."""
    first_last = history.groupBy("email").agg(
        F.min(F.struct("snapshot_date", "members_progression_rate")).alias("_first"),
        F.max(F.struct("snapshot_date", "members_progression_rate")).alias("_last"))
    span = F.datediff("_last.snapshot_date", "_first.snapshot_date")
    gained = F.col("_last.members_progression_rate") - F.col("_first.members_progression_rate")
    return first_last.select(
        "email",
        F.col("_first.snapshot_date").alias("first_snapshot"),
        F.col("_last.snapshot_date").alias("last_snapshot"),
        F.col("_first.members_progression_rate").alias("first_rate"),
        F.col("_last.members_progression_rate").alias("last_rate"),
        F.when(span != 0, gained / (span / F.lit(7.0))).alias("points_per_week"))


SCHEDULED_WEEKDAYS = (3, 5, 1)  # Tuesday, Thursday, Sunday in dayofweek numbering (Sunday = 1)


def snapshot_coverage(history: DataFrame, scheduled_weekdays=SCHEDULED_WEEKDAYS) -> DataFrame:
    """Scheduled export days (Tuesday, Thursday, Sunday) between the first and
    last archived copy, with whether a copy exists and its size; unscheduled
    days that have a copy are listed too."""
    per_date = history.groupBy("snapshot_date").agg(
        F.count("*").alias("total_rows"), F.count_distinct("email").alias("emails"))
    bounds = history.agg(F.min("snapshot_date").alias("_lo"), F.max("snapshot_date").alias("_hi"))
    days = bounds.select(F.explode(F.sequence("_lo", "_hi")).alias("snapshot_date"))
    scheduled = F.dayofweek("snapshot_date").isin(*scheduled_weekdays)
    return (days.join(per_date, "snapshot_date", "left")
            .select("snapshot_date", scheduled.alias("scheduled"),
                    F.col("total_rows").isNotNull().alias("present"),
                    F.coalesce("total_rows", F.lit(0)).cast("long").alias("total_rows"),
                    F.coalesce("emails", F.lit(0)).cast("long").alias("emails"))
            .where(F.col("scheduled") | F.col("present")))


def cohort_progress_trend(history: DataFrame, roster: DataFrame) -> DataFrame:
    """Mean progress of each roster cohort at every archived copy."""
    pairs = roster.select("email", "numero_groupe").distinct()
    return (distinct_copies(history).select("email", "snapshot_date", "members_progression_rate")
            .join(pairs, "email")
            .groupBy(F.col("numero_groupe").alias("group_number"), "snapshot_date")
            .agg(F.count_distinct("email").alias("members"),
                 F.avg("members_progression_rate").alias("avg_progress")))


def progression_history_scd2(history: DataFrame) -> DataFrame:
    """Validity intervals of each email's (progress, time_spent) across copies.

    A version is a maximal run of consecutive copies with equal values (NULL
    equal to NULL): a change flag, a running sum to number the runs, then a
    grouped aggregate per run -- all windows are per email over its copies.
    """
    base = distinct_copies(history).select("email", "snapshot_date", "members_progression_rate", "time_spent")
    w = Window.partitionBy("email").orderBy("snapshot_date")
    prev_rate, prev_time = F.lag("members_progression_rate").over(w), F.lag("time_spent").over(w)
    first = F.row_number().over(w) == 1
    changed = first | ~(prev_rate.eqNullSafe(F.col("members_progression_rate"))
                        & prev_time.eqNullSafe(F.col("time_spent")))
    versions = (base.withColumn("_new", changed.cast("int"))
                .withColumn("_version", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
                .groupBy("email", "_version")
                .agg(F.min("snapshot_date").alias("valid_from"), F.count("*").alias("copies"),
                     F.first("members_progression_rate").alias("members_progression_rate"),
                     F.first("time_spent").alias("time_spent")))
    nxt = Window.partitionBy("email").orderBy("valid_from")
    return versions.select("email", "members_progression_rate", "time_spent", "valid_from",
                           F.lead("valid_from").over(nxt).alias("valid_to"), "copies")
