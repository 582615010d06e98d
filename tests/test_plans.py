"""Physical plan checks: no Python in the hot path, no Cartesian products, and
filters and projections reaching the Parquet scan."""

import os

import pytest

from cohortlens.plans import refresh, reports, views


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


JOBS = [getattr(views, n) for n in ("member_activity", "lesson_progress", "logins_7d", "attendance_calendar",
                                    "weekly_login_rate", "time_spent_7d", "time_spent_7d_fallback")] + \
       [getattr(reports, n) for n in ("member_scorecard", "session_reconstruction", "time_spent_reconciliation",
                                      "first_week_engagement", "login_streaks", "reminder_list")]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_udf_and_no_cartesian_product(spark, data_dir, job):
    text = plan_text(job(spark, os.path.join(data_dir, "sf0.001")))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in text, forbidden


def formatted(df):
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_event_scan_reads_only_needed_columns(spark, data_dir):
    spark.catalog.clearCache()  # a cached central fact would stand in for the scan
    df = views.logins_per_day(spark, os.path.join(data_dir, "sf0.001"))
    sections = formatted(df).split("\n\n")
    scan = [s for s in sections if "Scan parquet" in s and "activity_log" in s][0]
    read_schema = [line for line in scan.splitlines() if line.startswith("ReadSchema:")][0]
    pushed = [line for line in scan.splitlines() if line.startswith("PushedFilters:")][0]
    assert "ip:" not in read_schema and "espace" not in read_schema
    assert "LessThanOrEqual(export_date,2025-02-02)" in pushed


def test_dashboard_reuses_stored_central_fact(spark, data_dir, scratch):
    counts = refresh.dashboard_refresh(spark, os.path.join(data_dir, "sf0.001"), out=scratch)
    assert counts.count() == 14
    assert spark.table("member_activity").count() == spark.read.parquet(f"{scratch}/member_activity").count() > 0
    assert spark.sql("SELECT count(*) FROM activity_log").first()[0] > 0


def test_latest_row_per_member_is_a_partial_aggregate(spark, data_dir):
    text = formatted(views.member_activity(spark, os.path.join(data_dir, "sf0.001")))
    assert "Window" not in text
    assert "partial_max" in text


def test_events_are_counted_by_minute_before_sessions(spark, data_dir):
    nodes = plan_text(reports.session_reconstruction(spark, os.path.join(data_dir, "sf0.001"))).splitlines()
    sessions = next(i for i, line in enumerate(nodes) if "MergingSessions" in line)
    assert any("partial_count" in line and "event_time" in line for line in nodes[sessions:])


@pytest.mark.parametrize("job", [views.member_activity, reports.login_streaks, reports.lesson_popularity])
def test_no_round_robin_shuffle(spark, data_dir, job):
    assert "RoundRobinPartitioning" not in plan_text(job(spark, os.path.join(data_dir, "sf0.001")))


@pytest.mark.parametrize("job", [views.logins_7d, views.attendance_calendar, reports.weekly_trend])
def test_previous_event_jobs_do_not_read_the_log_again(spark, data_dir, job):
    spark.catalog.clearCache()
    text = plan_text(job(spark, os.path.join(data_dir, "sf0.001")))
    assert "FileScan" not in text and "ExistingRDD" in text  # only the reduced recent events
