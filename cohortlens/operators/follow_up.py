"""Follow-up over time: what each past export run knew about every member, and
whether reminders brought members back.

Nothing is computed run by run. A member's status only changes at an export that
holds a later event of theirs, or when the idle days run out. These changes are
found in one pass over the log and added up along the run dates.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.config import ACTIVE_DAYS, DEFAULT_PROGRAMME, SECONDS_1H, as_date
from cohortlens.functions import duration_seconds, is_login, normalise_email, parse_french_timestamp

ACTIVE, REMIND, NONE = "active", "to_remind", "no_activity"


class Runs:
    """The dates of all export runs: one a day at most, so they fit a literal."""

    def __init__(self, activity_log: DataFrame):
        self.dates = sorted(r[0] for r in activity_log.select("export_date").distinct().collect() if r[0])
        self._next, after = [], iter(self.dates)
        run = next(after, None)
        for i in range((self.dates[-1] - self.dates[0]).days + 1 if self.dates else 0):
            day = self.dates[0] + _dt.timedelta(i)
            run = next(after) if day > run else run
            self._next.append(run)

    def array(self, dates=None) -> Column:
        dates = self.dates if dates is None else dates
        return F.lit(dates) if dates else F.array().cast("array<date>")

    def on_or_after(self, day: Column) -> Column:
        """The first run on or after ``day``, NULL when there is none."""
        first = self.dates[0] if self.dates else None
        return F.when(day.isNotNull(), F.get(self.array(self._next), F.greatest(F.datediff(day, F.lit(first)), F.lit(0))))


def _people(roster: DataFrame, *keys: Column) -> DataFrame:
    """Roster members by normalised email (and ``keys``) with their first access date."""
    email = normalise_email("email")
    return (roster.where(email != "").groupBy(email.alias("email"), *keys)
            .agg(F.min("date_acces").alias("access")).where(F.col("access").isNotNull()))


def status_spells(activity_log: DataFrame, people: DataFrame, runs: Runs, programme: str = DEFAULT_PROGRAMME,
                  active_days: int = ACTIVE_DAYS) -> DataFrame:
    """``people`` (email, access, …) with one row per spell of equal ``status``: it holds at the
    runs from ``since`` until before ``until`` (NULL: to the last run).

    An event counts from the run that delivered it, so one that arrives late changes no earlier run.
    """
    seconds, time = duration_seconds("duree_action"), parse_french_timestamp("fait_le")
    known = (activity_log.where((F.col("programme") == F.lit(programme)) & ~seconds.isin(0, SECONDS_1H) & time.isNotNull())
             .groupBy(normalise_email("email_du_membre").alias("email"), "export_date").agg(F.max(F.to_date(time)).alias("day")))
    w = Window.partitionBy("email").orderBy("export_date")
    steps = known.select(
        "email", "export_date", F.lead("export_date").over(w).alias("next"), F.lag("export_date").over(w).isNull().alias("first"),
        F.date_add(F.max("day").over(w), active_days + 1).alias("due"))  # the first day on which a reminder is due

    def spell(status: str, since: Column, until: Column) -> Column:
        return F.struct(F.lit(status).alias("status"), since.alias("since"), until.alias("until"))

    run = F.col("export_date")
    spells = steps.select("email", F.inline(F.array(
        spell(NONE, F.when(~F.col("first"), run), run),  # since ever; empty behind later steps
        spell(ACTIVE, run, F.greatest(run, F.least("next", "due"))),
        spell(REMIND, F.greatest(run, "due"), F.col("next")))))
    since = F.greatest("since", "access")  # a NULL is passed over
    return (people.join(spells, "email", "left")
            .where(F.col("until").isNull() | (since < F.col("until")))
            .select(*people.columns, F.coalesce("status", F.lit(NONE)).alias("status"),
                    runs.on_or_after(since).alias("since"), runs.on_or_after(F.col("until")).alias("until"))
            .where(F.col("since").isNotNull() & (F.col("until").isNull() | (F.col("since") < F.col("until")))))


def follow_up_history(activity_log: DataFrame, roster: DataFrame, programme: str = DEFAULT_PROGRAMME,
                      active_days: int = ACTIVE_DAYS) -> DataFrame:
    """Per export run and cohort: members with access, and how many of them were active, due a
    reminder or without qualifying activity, from what had been delivered by then."""
    runs = Runs(activity_log)
    people = _people(roster, F.col("numero_groupe").alias("group_number"))
    spells = status_spells(activity_log, people, runs, programme, active_days)
    changes = spells.select("group_number", "status", F.inline(F.array(
        F.struct(F.col("since").alias("run_date"), F.lit(1).alias("n")), F.struct(F.col("until").alias("run_date"), F.lit(-1).alias("n")))))
    every_run = people.select("group_number").distinct().select(
        "group_number", F.lit(None).cast("string").alias("status"), F.explode(runs.array()).alias("run_date"), F.lit(0).alias("n"))
    so_far = Window.partitionBy("group_number").orderBy("run_date")  # one row per run
    counts = (changes.where("run_date is not null").unionByName(every_run).groupBy("group_number", "run_date")
              .agg(*(F.sum(F.when(F.col("status") == s, F.col("n")).otherwise(0)).alias(s) for s in (ACTIVE, REMIND, NONE)))
              .select("run_date", "group_number", *(F.sum(s).over(so_far).alias(s) for s in (ACTIVE, REMIND, NONE))))
    members = F.col(ACTIVE) + F.col(REMIND) + F.col(NONE)
    return counts.select("run_date", "group_number", members.alias("members"), ACTIVE, REMIND, NONE).where("members > 0")


def reminder_effect(activity_log: DataFrame, roster: DataFrame, as_of=None, programme: str = DEFAULT_PROGRAMME,
                    active_days: int = ACTIVE_DAYS, days: int = 7) -> DataFrame:
    """Per export run whose following ``days`` are over: members on the reminder list of that run and
    members who had never been on it since their access, with their mean logins in those days."""
    d = as_date(as_of)
    runs = Runs(activity_log)
    statuses = (status_spells(activity_log, _people(roster), runs, programme, active_days)
                .select("email", F.col("since").alias("run_date"), (F.col("status") != ACTIVE).alias("listed"), F.lit(0).alias("logins")))
    day = F.to_date(parse_french_timestamp("fait_le"))
    daily = (activity_log.where((F.col("export_date") <= F.lit(d)) & is_login("action") & day.isNotNull())
             .groupBy(normalise_email("email_du_membre").alias("email"), day.alias("day")).agg(F.count("*").alias("logins")))
    # A login counts for each run of the days before it.
    runs_before = F.explode(F.sequence(F.date_sub("day", days), F.date_sub("day", 1)))
    logins = (daily.select("email", "logins", runs_before.alias("run_date")).where(runs.on_or_after(F.col("run_date")) == F.col("run_date"))
              .select("email", "run_date", F.lit(None).cast("boolean").alias("listed"), "logins"))
    w = Window.partitionBy("email").orderBy("run_date")
    now = (statuses.unionByName(logins).groupBy("email", "run_date").agg(F.max("listed").alias("listed"), F.sum("logins").alias("logins"))
           .select("email", "run_date", "logins", F.last("listed", ignorenulls=True).over(w).alias("listed"), (~F.max("listed").over(w)).alias("never"))
           .where("listed is not null"))  # not a member, or without access yet
    groups = ("listed", "never")
    changes = now.select("run_date", "logins", *groups, *(
        (F.col(g).cast("int") - F.coalesce(F.lag(g).over(w).cast("int"), F.lit(0))).alias(f"{g}_change") for g in groups))
    per_run = changes.groupBy("run_date").agg(
        *(F.sum(f"{g}_change").alias(f"{g}_change") for g in groups),
        *(F.sum(F.when(F.col(g), F.col("logins")).otherwise(0)).alias(f"{g}_logins") for g in groups))
    spark = activity_log.sparkSession
    so_far = Window.partitionBy(F.lit(0)).orderBy("run_date")  # one row per run
    totals = (spark.range(1).select(F.explode(runs.array()).alias("run_date")).join(per_run, "run_date", "left")
              .select("run_date", *(F.coalesce(F.sum(f"{g}_change").over(so_far), F.lit(0)).alias(g) for g in groups),
                      *(F.coalesce(f"{g}_logins", F.lit(0)).alias(f"{g}_logins") for g in groups)))
    return (totals.where(F.date_add("run_date", days) < F.lit(d))
            .select("run_date", "listed", F.try_divide("listed_logins", "listed").alias("listed_avg_logins"),
                    F.col("never").alias("never_listed"), F.try_divide("never_logins", "never").alias("never_avg_logins")))
