"""Properties that must hold on the real tables whatever the data."""

import os

import pytest
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_AS_OF as D
from cohortlens.operators import indicators
from cohortlens.plans.views import load_member_events


@pytest.fixture(scope="module")
def me(spark, data_dir):
    cached = load_member_events(spark, os.path.join(data_dir, "sf0.001")).cache()
    yield cached
    cached.unpersist()


def test_grids_are_members_times_days(me):
    pairs = indicators.member_pairs(me).count()
    assert indicators.logins_7d(me, D).count() == pairs * 7
    assert indicators.logins_31d(me, D).count() == pairs * 31
    assert indicators.attendance_calendar(me, D).count() == pairs * 60


def test_attributed_logins_are_a_subset(me):
    week = indicators.logins_7d(me, D).alias("w")
    month = indicators.logins_31d(me, D).alias("m")
    joined = week.join(month, ["full_name", "group_number", "date"])
    assert joined.where(F.col("w.total_connexions") > F.col("m.total_connexions")).count() == 0
    plain = indicators.attendance_calendar(me, D).alias("p")
    wide = indicators.attendance_calendar_with_lessons(me, D).alias("l")
    both = plain.join(wide, ["full_name", "group_number", "date"])
    assert both.where(F.col("p.binary_connexion") > F.col("l.binary_connexion")).count() == 0


def test_results_do_not_depend_on_partitioning_or_time_zone(spark, me):
    base = sorted((tuple(r) for r in indicators.attendance_calendar(me, D).collect()), key=str)
    shuffled = me.repartition(13, "email_du_membre")
    assert sorted((tuple(r) for r in indicators.attendance_calendar(shuffled, D).collect()), key=str) == base
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert sorted((tuple(r) for r in indicators.attendance_calendar(me, D).collect()), key=str) == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_member_activity_matches_a_window_formulation(me):
    from pyspark.sql import Window
    q = me.where((F.col("programme") == "Cursus Analyste Données") & F.col("duree_action").isNotNull()
                 & ~F.col("duree_action").isin(0, 3600))
    w = Window.partitionBy("full_name").orderBy(*[F.col(c).desc_nulls_last() for c in (
        "timestamp_connexion", "action", "programme", "duree_action", "email_du_membre", "group_number")])
    brute = (q.withColumn("rn", F.row_number().over(w)).where("rn = 1")
             .select("full_name", "suivi", F.to_date("timestamp_connexion").alias("last_connexion"), "group_number"))
    assert sorted(map(tuple, brute.collect()), key=str) == sorted(
        map(tuple, indicators.member_activity(me).collect()), key=str)
