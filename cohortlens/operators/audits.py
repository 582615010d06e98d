"""Data-quality audits and contact lists that match people by email: who needs
a reminder, which events the central fact drops, roster and account checks,
the members dimension, and the event-export quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.config import ACTIVE_DAYS, DEFAULT_PROGRAMME, SECONDS_1H, as_date
from cohortlens.functions import duration_seconds, normalise_email, parse_french_timestamp, trim_ws
from cohortlens.operators.eventlog import EVENT_COLUMNS


def reminder_list(activity_log: DataFrame, roster: DataFrame, as_of=None,
                  programme: str = DEFAULT_PROGRAMME, active_days: int = ACTIVE_DAYS) -> DataFrame:
    """Roster members (by normalised email and cohort) with no qualifying
    programme event in the last ``active_days`` days, with their last event."""
    d = as_date(as_of)
    sec = duration_seconds("duree_action")
    ts = parse_french_timestamp("fait_le")
    events = (activity_log.where((F.col("export_date") <= F.lit(d)) & (F.col("programme") == F.lit(programme)))
              .where(sec.isNotNull() & ~sec.isin(0, SECONDS_1H) & ts.isNotNull())
              .groupBy(normalise_email("email_du_membre").alias("email"))
              .agg(F.max(F.to_date(ts)).alias("last_event")))
    key = normalise_email("email")
    people = (roster.where(key.isNotNull() & (key != ""))
              .groupBy(key.alias("email"), F.col("numero_groupe").alias("group_number"))
              .agg(F.min("full_name").alias("full_name")))
    idle = F.datediff(F.lit(d), F.col("last_event"))
    return (people.join(events, "email", "left")
            .select("email", "group_number", "full_name", "last_event", idle.alias("days_idle"))
            .where(F.col("last_event").isNull() | (F.col("days_idle") > active_days)))


def orphan_events(activity_log: DataFrame, roster: DataFrame, averages: DataFrame, as_of=None) -> DataFrame:
    """Per event email whose events cannot reach the central fact: the reason
    (``no_roster`` or ``no_cohort``) and how many events are lost."""
    d = as_date(as_of)
    counts = (activity_log.where(F.col("export_date") <= F.lit(d))
              .groupBy("email_du_membre").agg(F.count("*").alias("events")))
    usable = averages.select("numero_groupe", F.lit(True).alias("_usable"))
    per_email = (roster.select("email", "numero_groupe").join(usable, "numero_groupe", "left")
                 .groupBy("email").agg(F.bool_or(F.coalesce("_usable", F.lit(False))).alias("_usable")))
    reason = (F.when(F.col("email").isNull(), F.lit("no_roster"))
              .when(~F.col("_usable"), F.lit("no_cohort")))
    return (counts.join(per_email, counts["email_du_membre"] == per_email["email"], "left")
            .select("email_du_membre", reason.alias("reason"), "events")
            .where(F.col("reason").isNotNull()))


def roster_quality_report(roster: DataFrame, members: DataFrame) -> DataFrame:
    """Per normalised roster email: rows, cohorts, rows without cohort, and
    whether an account matches exactly or only after normalising."""
    exact = members.select(F.col("email").alias("_exact")).distinct()
    normalised = members.select(normalise_email("email").alias("_norm")).distinct()
    r = roster.select("email", "numero_groupe", normalise_email("email").alias("_key"))
    return (r.join(exact, r["email"] == exact["_exact"], "left")
            .join(normalised, F.col("_key") == F.col("_norm"), "left")
            .groupBy(F.col("_key").alias("email")).agg(
                F.count("*").alias("roster_rows"),
                F.count_distinct("numero_groupe").alias("cohorts"),
                F.count_if(F.col("numero_groupe").isNull()).alias("null_cohort_rows"),
                F.bool_or(F.col("_exact").isNotNull()).alias("exact_account"),
                F.bool_or(F.col("_norm").isNotNull()).alias("normalised_account")))


def email_match_audit(activity_log: DataFrame, members: DataFrame) -> DataFrame:
    """Event emails matching no account exactly, and whether trimming and
    lower-casing would match one."""
    # A left join, as Spark would run an anti join before the count, over the whole log.
    counts = (activity_log.where(F.col("email_du_membre").isNotNull())
              .groupBy("email_du_membre").agg(F.count("*").alias("events")))
    exact = members.select(F.col("email").alias("_exact")).distinct()
    normalised = members.select(normalise_email("email").alias("_norm")).distinct()
    unmatched = counts.join(exact, F.col("email_du_membre") == F.col("_exact"), "left").where("_exact is null")
    return (unmatched.join(normalised, normalise_email("email_du_membre") == F.col("_norm"), "left")
            .select("email_du_membre", F.col("_norm").isNotNull().alias("normalised_match"), "events"))


def validate_event_export(activity_log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split an event export into (accepted rows unchanged, quarantined rows with
    ``reason``): the first failing check among ``email`` (missing or blank),
    ``time`` (unreadable) and ``duration`` (present but malformed)."""
    email = F.col("email_du_membre")
    reason = (F.when(email.isNull() | (trim_ws(email) == ""), F.lit("email"))
              .when(parse_french_timestamp("fait_le").isNull(), F.lit("time"))
              .when(F.col("duree_action").isNotNull() & duration_seconds("duree_action").isNull(), F.lit("duration")))
    cols = [c for c in activity_log.columns]
    checked = activity_log.withColumn("reason", reason)
    accepted = checked.where(F.col("reason").isNull()).select(*cols)
    rejected = checked.where(F.col("reason").isNotNull()).select(*EVENT_COLUMNS, "export_date", "reason")
    return accepted, rejected
