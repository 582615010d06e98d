"""Approximate results against exact brute force, and the lapse model's
held-out accuracy."""

import math
import os

import pytest
from pyspark.sql import functions as F

from cohortlens.functions import first_decimal_hours, is_login, parse_french_timestamp
from cohortlens.operators import eventlog
from cohortlens.plans import reports


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_approx_distinct_counts_within_five_percent(spark, root):
    log = spark.read.parquet(f"{root}/activity_log.parquet")
    ts = parse_french_timestamp("fait_le")
    exact = dict(log.where(is_login("action") & F.col("email_du_membre").isNotNull() & ts.isNotNull())
                 .groupBy(F.to_date(ts)).agg(F.count_distinct("email_du_membre")).collect())
    approx = dict(eventlog.approx_daily_active_learners(log).collect())
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n
    exact_ips = dict(log.where(F.col("ip").isNotNull() & ts.isNotNull())
                     .groupBy(F.to_date(ts)).agg(F.count_distinct("ip")).collect())
    for day, n in eventlog.approx_distinct_ips(log).collect():
        assert abs(n - exact_ips[day]) <= 0.05 * exact_ips[day]


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_approx_duration_quantiles_rank_error(spark, root):
    log = spark.read.parquet(f"{root}/activity_log.parquet")
    secs = eventlog.timed_events(log).where(F.col("seconds") > 0)
    groups = {}
    for prog, s in secs.select("programme", "seconds").collect():
        groups.setdefault(prog, []).append(s)
    for row in eventlog.approx_duration_quantiles(log).collect():
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert _rank_ok(groups[row.programme], q, v), (row.programme, q, v)


def test_approx_time_spent_quartiles_rank_error(spark, root):
    prog = spark.read.parquet(f"{root}/progression.parquet")
    roster = spark.read.parquet(f"{root}/roster.parquet")
    hours = (prog.select("email", first_decimal_hours("time_spent", False).cast("double").alias("h"))
             .join(roster.select("email", "numero_groupe"), "email").where("h IS NOT NULL"))
    groups = {}
    for g, h in hours.select("numero_groupe", "h").collect():
        groups.setdefault(g, []).append(h)
    for row in eventlog.approx_time_spent_quantiles(prog, roster).collect():
        for q, v in ((0.25, row.q1), (0.5, row.q2), (0.75, row.q3)):
            assert _rank_ok(groups[row.group_number], q, v)


def test_lapse_model_beats_chance_on_held_out_week(spark, root):
    validation = reports.lapse_risk_validation(spark, root).first()
    assert validation.auc > 0.7
    scores = reports.lapse_risk_model(spark, root)
    assert scores.where((F.col("lapse_probability") < 0) | (F.col("lapse_probability") > 1)).count() == 0
    assert scores.select("email").distinct().count() == scores.count() > 0
