"""Dashboard reports, audits and archive analyses as jobs over a table folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_PROGRAMME
from cohortlens.functions import normalise_email
from cohortlens.operators import audits, eventlog, follow_up, indicators, lapse, model, reports, segments, snapshots
from cohortlens.operators.timeseries import EVENT_ORDER
from cohortlens.plans.views import attendance_calendar, load_member_events, member_activity, shared_member_events, worked_days_ratio
from cohortlens.session import new_run_dir
from cohortlens.sources.store import upsert
from cohortlens.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# --- engagement page ---------------------------------------------------------

def activity_by_programme(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Actions, logins and recorded seconds per member and programme."""
    return reports.activity_by_programme(load_member_events(spark, root, as_of))


def activity_by_section(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Lesson views and their seconds per member and curriculum section."""
    return reports.activity_by_section(load_member_events(spark, root, as_of), _t(spark, root, "curriculum"))


def recent_login_totals(spark: SparkSession, root: str, as_of=None, windows=(7, 30)) -> DataFrame:
    """Logins and login days over the last 7 and 30 days per member."""
    return reports.recent_login_totals(load_member_events(spark, root, as_of), as_of, windows)


def member_vs_cohort(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Each member's progress and hours beside the cohort means."""
    return reports.member_vs_cohort(load_member_events(spark, root, as_of))


def most_engaged(spark: SparkSession, root: str, as_of=None, k: int = 3) -> DataFrame:
    """Top ``k`` members per cohort by hours spent in the last week."""
    week_ago = snapshots.progression_week_ago(_t(spark, root, "progression_history"), as_of)
    hours = snapshots.time_spent_7d(_t(spark, root, "roster"), _t(spark, root, "progression"), week_ago)
    return reports.most_engaged(hours, k)


# --- regularity page ---------------------------------------------------------

def weekly_trend(spark: SparkSession, root: str, as_of=None, programme: str = DEFAULT_PROGRAMME) -> DataFrame:
    """Active days per member and week from the attendance calendar."""
    return reports.weekly_trend(attendance_calendar(spark, root, as_of, programme))


def attendance_rate(spark: SparkSession, root: str, as_of=None, programme: str = DEFAULT_PROGRAMME) -> DataFrame:
    """Share of the last 31 days worked per member."""
    return reports.attendance_rate(attendance_calendar(spark, root, as_of, programme), as_of)


def login_streaks(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Longest run of consecutive login days per member."""
    return reports.login_streaks(load_member_events(spark, root, as_of), as_of)


def daily_active_learners(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Distinct members logging in per day and cohort."""
    return reports.daily_active_learners(load_member_events(spark, root, as_of))


def cohort_attendance_summary(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per cohort regularity over the last month."""
    return reports.cohort_attendance_summary(worked_days_ratio(spark, root, as_of))


# --- follow-up -----------------------------------------------------------------

def at_risk_members(spark: SparkSession, root: str, as_of=None, programme: str = DEFAULT_PROGRAMME) -> DataFrame:
    """Every named roster member with a follow-up status and days idle."""
    activity = member_activity(spark, root, as_of, programme)
    return reports.at_risk_members(activity, _t(spark, root, "roster"), as_of)


def reminder_list(spark: SparkSession, root: str, as_of=None, programme: str = DEFAULT_PROGRAMME) -> DataFrame:
    """Roster contacts to remind, matched by normalised email."""
    return audits.reminder_list(_t(spark, root, "activity_log"), _t(spark, root, "roster"), as_of, programme)


def follow_up_history(spark: SparkSession, root: str, programme: str = DEFAULT_PROGRAMME) -> DataFrame:
    """Per past export run and cohort: members active, due a reminder or without activity, as known then."""
    return follow_up.follow_up_history(_t(spark, root, "activity_log"), _t(spark, root, "roster"), programme)


def reminder_effect(spark: SparkSession, root: str, as_of=None, programme: str = DEFAULT_PROGRAMME) -> DataFrame:
    """Logins in the week after a run, of members on its reminder list and of members never listed."""
    return follow_up.reminder_effect(_t(spark, root, "activity_log"), _t(spark, root, "roster"), as_of, programme)


# --- progress page -------------------------------------------------------------

def section_distribution(spark: SparkSession, root: str, as_of=None, programme: str = DEFAULT_PROGRAMME) -> DataFrame:
    """Members per cohort and current section."""
    me = load_member_events(spark, root, as_of)
    return reports.section_distribution(
        indicators.lesson_progress(me, _t(spark, root, "curriculum"), as_of, programme))


def member_scorecard(spark: SparkSession, root: str, as_of=None, programme: str = DEFAULT_PROGRAMME,
                     cohorts: Sequence[str] | None = None, members: Sequence[str] | None = None) -> DataFrame:
    """One KPI row per roster name and cohort."""
    me = shared_member_events(spark, root, as_of, EVENT_ORDER + ("full_name", "suivi", "members_progression_percent_num"))
    week_ago = snapshots.progression_week_ago(_t(spark, root, "progression_history"), as_of)
    hours = snapshots.time_spent_7d(_t(spark, root, "roster"), _t(spark, root, "progression"), week_ago)
    return reports.member_scorecard(
        hours, indicators.member_activity(me, programme),
        indicators.lesson_progress(me, _t(spark, root, "curriculum"), as_of, programme),
        me, indicators.worked_days_ratio(me, as_of), cohorts, members)


def learner_segments(spark: SparkSession, root: str, as_of=None, programme: str = DEFAULT_PROGRAMME, k: int = 4) -> DataFrame:
    """Learners in ``k`` segments of similar weekly hours, progress and days worked."""
    measures = {"time_spent_7days": 0.0, "progress": 0, "worked_days": 0.0}
    rows = member_scorecard(spark, root, as_of, programme).select("full_name", "group_number", *measures).fillna(measures)
    return segments.segment_rows(rows.checkpoint(), list(measures), k)


def quiz_completion_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Quiz completion per roster cohort."""
    return reports.quiz_completion_by_cohort(_t(spark, root, "progression"), _t(spark, root, "roster"))


def cohort_progress_trend(spark: SparkSession, root: str) -> DataFrame:
    """Mean progress per cohort at every archived copy."""
    return snapshots.cohort_progress_trend(_t(spark, root, "progression_history"), _t(spark, root, "roster"))


def progression_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Progress and hours gained between successive copies per member."""
    return snapshots.progression_deltas(_t(spark, root, "progression_history"))


def quiz_progress_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Archived progress copies in which a member's progress or quiz counters dropped."""
    return snapshots.quiz_progress_consistency(_t(spark, root, "progression_history"))


def weekly_time_spent(spark: SparkSession, root: str) -> DataFrame:
    """Hours per member and week over the whole archive."""
    return snapshots.weekly_time_spent(snapshots.progression_deltas(_t(spark, root, "progression_history")))


def cohort_weekly_time_spent(spark: SparkSession, root: str) -> DataFrame:
    """Hours per cohort and week over the whole archive."""
    weekly = snapshots.weekly_time_spent(snapshots.progression_deltas(_t(spark, root, "progression_history")))
    return snapshots.cohort_weekly_time_spent(weekly, _t(spark, root, "roster"))


def progress_velocity(spark: SparkSession, root: str) -> DataFrame:
    """Progress points per week between first and latest copies."""
    return snapshots.progress_velocity(_t(spark, root, "progression_history"))


def snapshot_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Scheduled export days with and without an archived copy."""
    return snapshots.snapshot_coverage(_t(spark, root, "progression_history"))


def progression_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Validity intervals of progress and hours per member."""
    return snapshots.progression_history_scd2(_t(spark, root, "progression_history"))


def progression_upsert(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge the archived progress copies into the current progress table stored at
    ``target`` (a new one by default): each email keeps its newest row."""
    copies = _t(spark, root, "progression_history").select(
        *snapshots.PROGRESS_COLUMNS, F.col("snapshot_date").alias("last_snapshot"))
    return upsert(spark, target or new_run_dir(spark, "progression"), copies, "email", ["last_snapshot"])


def time_spent_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Reported hours between copies against durations in the event log."""
    deltas = snapshots.progression_deltas(_t(spark, root, "progression_history"))
    return eventlog.time_spent_reconciliation(deltas, _t(spark, root, "activity_log"))


# --- event log -------------------------------------------------------------------

def programme_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Events, emails and seconds per day and programme."""
    return eventlog.programme_daily_activity(_t(spark, root, "activity_log"))


def lesson_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Lesson views and viewers per lesson and week."""
    return eventlog.lesson_popularity(_t(spark, root, "activity_log"))


def lesson_reach(spark: SparkSession, root: str) -> DataFrame:
    """Distinct viewers of each curriculum lesson."""
    return eventlog.lesson_reach(_t(spark, root, "activity_log"), _t(spark, root, "curriculum"))


def member_first_last_activity(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """First and last event, events and active days per email."""
    return eventlog.member_first_last_activity(_t(spark, root, "activity_log"), as_of)


def session_reconstruction(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions per email separated by more than ``gap_minutes`` idle."""
    return eventlog.session_reconstruction(_t(spark, root, "activity_log"), gap_minutes)


def first_week_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Logins in the first week of access per cohort."""
    return eventlog.first_week_engagement(_t(spark, root, "activity_log"), _t(spark, root, "roster"))


def cohort_retention_curve(spark: SparkSession, root: str, as_of=None, weeks=(1, 2, 4, 8)) -> DataFrame:
    """Share of each cohort still logging in 1, 2, 4 and 8 weeks after access."""
    return eventlog.cohort_retention_curve(_t(spark, root, "activity_log"), _t(spark, root, "roster"), as_of, weeks)


def lesson_funnel(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Members reaching each chapter of each programme, beside its viewers."""
    return eventlog.lesson_funnel(_t(spark, root, "activity_log"), _t(spark, root, "curriculum"), as_of)


def duplicate_event_report(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeated rows per export file."""
    return eventlog.duplicate_event_report(_t(spark, root, "activity_log"))


def late_event_report(spark: SparkSession, root: str) -> DataFrame:
    """Events exported more than a week late, per export file."""
    return eventlog.late_event_report(_t(spark, root, "activity_log"))


def approx_daily_active_learners(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct emails logging in per day."""
    return eventlog.approx_daily_active_learners(_t(spark, root, "activity_log"))


def approx_distinct_ips(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct client addresses per day."""
    return eventlog.approx_distinct_ips(_t(spark, root, "activity_log"))


def approx_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate duration percentiles per programme."""
    return eventlog.approx_duration_quantiles(_t(spark, root, "activity_log"))


def approx_time_spent_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of lifetime hours per cohort."""
    return eventlog.approx_time_spent_quantiles(_t(spark, root, "progression"), _t(spark, root, "roster"))


# --- audits ------------------------------------------------------------------------

def orphan_events(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Events the central fact drops, per email and reason."""
    averages = model.cohort_averages(_t(spark, root, "progression"), _t(spark, root, "roster"))
    return audits.orphan_events(_t(spark, root, "activity_log"), _t(spark, root, "roster"), averages, as_of)


def roster_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Repeated people, missing cohorts and account matches in the roster."""
    return audits.roster_quality_report(_t(spark, root, "roster"), _t(spark, root, "members"))


def email_match_audit(spark: SparkSession, root: str) -> DataFrame:
    """Event emails without an exact account match."""
    return audits.email_match_audit(_t(spark, root, "activity_log"), _t(spark, root, "members"))


def members_upsert(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge the members export into the members dimension stored at ``target`` (a new one
    by default): each normalised email keeps its most recently created account."""
    members = _t(spark, root, "members").withColumn("email", normalise_email("email"))
    return upsert(spark, target or new_run_dir(spark, "members"), members, "email",
                  ["created_at", "status", "first_name", "last_name"])


# --- prediction ----------------------------------------------------------------------

def lapse_risk_model(spark: SparkSession, root: str, as_of=None, horizon: int = 14) -> DataFrame:
    """Probability that each recently active member stops logging in during the
    next ``horizon`` days, from a model trained on past weekly cutoffs."""
    scores, _ = lapse.lapse_risk_model(_t(spark, root, "activity_log"), _t(spark, root, "members"),
                                       _t(spark, root, "roster"), _t(spark, root, "progression_history"),
                                       as_of, horizon)
    return scores


def lapse_risk_validation(spark: SparkSession, root: str, as_of=None, horizon: int = 14) -> DataFrame:
    """Held-out area under the ROC curve of the lapse model on its latest
    labelled cutoff."""
    _, validation = lapse.lapse_risk_model(_t(spark, root, "activity_log"), _t(spark, root, "members"),
                                           _t(spark, root, "roster"), _t(spark, root, "progression_history"),
                                           as_of, horizon, validate=True)
    return validation
