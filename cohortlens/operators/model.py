"""The central fact table and the cohort means it carries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.config import ACTIVE_DAYS, STATUS_ACTIVE, STATUS_REMIND, as_date
from cohortlens.functions import duration_seconds, leading_integer, parse_french_timestamp, rounded_mean


def cohort_averages(progression: DataFrame, roster: DataFrame) -> DataFrame:
    """Per roster cohort: mean progress rate ÷ 100 and mean whole hours spent.

    Progress rows are inner-joined to the roster on the exact email, so a person
    listed twice counts twice; the NULL cohort is a group of its own. Whole hours
    are the leading digits of ``time_spent`` ('12.57 h' gives 12); text that does
    not start with a digit is skipped. Both means are rounded to 2 places, halves
    away from zero on the exact value.

    Columns: ``avg_progression_rate, avg_time_spent, numero_groupe``.
    """
    joined = (progression.select("email", "members_progression_rate", "time_spent")
              .join(roster.select("email", "numero_groupe"), "email"))
    hours = leading_integer("time_spent", "long")
    sums = joined.groupBy("numero_groupe").agg(
        F.sum("members_progression_rate").alias("_rate_sum"),
        F.count("members_progression_rate").alias("_rate_n"),
        F.sum(hours).alias("_hours_sum"),
        F.count(hours).alias("_hours_n"),
    )
    return sums.select(
        rounded_mean("_rate_sum", "_rate_n", 2, divide_by=100).alias("avg_progression_rate"),
        rounded_mean("_hours_sum", "_hours_n", 2).alias("avg_time_spent"),
        "numero_groupe",
    )


MEMBER_EVENT_COLUMNS = (
    "first_name", "last_name", "full_name", "email_du_membre", "action", "programme",
    "espace", "duree_action", "timestamp_connexion", "group_number",
    "members_progression_rate", "members_progression_percent_num",
    "members_progression_percent", "time_spent", "date_acces", "avg_progression_rate",
    "avg_time_spent", "suivi", "time_spent_int", "last_connexion",
)


def member_dimension(members: DataFrame, roster: DataFrame, progression: DataFrame,
                     averages: DataFrame) -> DataFrame:
    """Everything known about an email: roster rows whose cohort has means, each
    with its account and progress rows (left joins on the exact email).

    Joining the dimensions first means the event log meets a single join.
    Duplicate emails on any side multiply rows, as they multiply events.
    """
    cohorts = (roster.select("email", "numero_groupe", "date_acces")
               .join(averages, "numero_groupe"))
    accounts = members.select("email", "first_name", "last_name")
    progress = progression.select("email", "members_progression_rate", "time_spent")
    return (cohorts.join(accounts, "email", "left")
            .join(progress, "email", "left"))


def member_events(activity_log: DataFrame, members: DataFrame, roster: DataFrame,
                  progression: DataFrame, as_of=None, active_days: int = ACTIVE_DAYS,
                  averages: DataFrame | None = None,
                  reduce: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """The central fact: every event known at ``as_of`` with its member context.

    Events are the ``activity_log`` rows exported on or before ``as_of`` (repeats
    kept). Each is joined on the exact email to the member dimension; events
    whose email has no roster row, or only rows with a NULL cohort or one without
    progress rows, are dropped. ``duree_action`` becomes seconds and ``fait_le`` a
    timestamp; ``suivi`` is ``actif`` when the event date is at most
    ``active_days`` before ``as_of`` (later dates included), else ``à relancer``.
    ``ip`` is dropped.

    ``reduce`` picks or merges events before they are joined, for indicators that need
    few of each email's: a busy account then brings few rows to the task that joins it.
    It keeps the event columns.
    """
    d = as_date(as_of)
    if averages is None:
        averages = cohort_averages(progression, roster)
    events = (activity_log.where(F.col("export_date") <= F.lit(d))
              .select("email_du_membre", "action", "programme", "espace",
                      duration_seconds("duree_action").alias("duree_action"),
                      parse_french_timestamp("fait_le").alias("timestamp_connexion")))
    if reduce is not None:
        events = reduce(events)
    dim = member_dimension(members, roster, progression, averages)
    # Members are hashed, so the events of a busy account pass by without being sorted.
    joined = events.join(dim.hint("shuffle_hash"), events["email_du_membre"] == dim["email"])
    event_day = F.to_date("timestamp_connexion")
    rate = F.col("members_progression_rate")
    return joined.select(
        "first_name", "last_name",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
        "email_du_membre", "action", "programme", "espace", "duree_action",
        "timestamp_connexion",
        F.col("numero_groupe").alias("group_number"),
        (rate / F.lit(100)).alias("members_progression_rate"),
        rate.alias("members_progression_percent_num"),
        F.concat(rate.cast("string"), F.lit(" %")).alias("members_progression_percent"),
        "time_spent", "date_acces", "avg_progression_rate", "avg_time_spent",
        F.when(F.datediff(F.lit(d), event_day) <= active_days, F.lit(STATUS_ACTIVE))
        .otherwise(F.lit(STATUS_REMIND)).alias("suivi"),
        leading_integer("time_spent").alias("time_spent_int"),
        event_day.alias("last_connexion"),
    )
