"""Behaviour at the edges: odd values, exports without rows, and sessions without settings.
All rows here are made up for the tests."""

import datetime as dt

import pytest

from cohortlens.functions.numbers import leading_integer
from cohortlens.functions.text import normalise_email
from cohortlens.operators import eventlog, indicators
from cohortlens.session import shared_dir


def test_long_number_is_null_instead_of_an_error(spark):
    rows = spark.createDataFrame([("9" * 60 + " h",), ("12 h",)], "t string").select(leading_integer("t", "bigint"))
    assert [r[0] for r in rows.collect()] == [None, 12]


def test_no_break_spaces_do_not_keep_emails_apart(spark):
    rows = spark.createDataFrame([("\u00a0Ana@Example.org\u2003",)], "e string").select(normalise_email("e"))
    assert rows.first()[0] == "ana@example.org"


def test_shared_folder_is_known_to_the_context(spark):
    assert shared_dir(spark)
    assert spark.sparkContext.getCheckpointDir()


def test_attendance_pivot(spark):
    day = dt.date(2025, 1, 31)
    rows = [("Ana", "1", day, 1), ("Ana", "1", dt.date(2025, 2, 1), 0), ("Ana", "1", dt.date(2024, 1, 1), 1), ("Bo", None, None, None)]
    calendar = spark.createDataFrame(rows, "full_name string, group_number string, date date, binary_connexion int")
    found = indicators.attendance_pivot(calendar, "2025-02-02", 2)
    assert found.columns == ["full_name", "group_number", "2025-01-31", "2025-02-01"]
    assert sorted(map(tuple, found.collect())) == [("Ana", "1", 1, 0), ("Bo", None, 0, 0)]


def test_attendance_pivot_groups_by_member_alone(spark):
    last = dt.date(2025, 2, 2)
    came = {1, 2, 60, 61, 64, 70}
    rows = [("Ana", "1", last - dt.timedelta(days=n), int(n in came)) for n in range(72)]
    calendar = spark.createDataFrame(rows, "full_name string, group_number string, date date, binary_connexion int")
    found = indicators.attendance_pivot(calendar, last, 70)
    assert list(found.first())[2:] == [int(n in came) for n in range(70, 0, -1)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Aggregate ") == 1


@pytest.mark.parametrize(("minutes", "sessions"), [((0, 29), 1), ((0, 31), 2)])
def test_sessions_by_hand(spark, minutes, sessions):
    rows = [("a@example.org", "Connexion", None, None, "00:01:00", None, f"lundi 4 novembre 2024 11h{m:02d}" if m < 49 else None, dt.date(2024, 11, 5)) for m in (*minutes, 0)]
    log = spark.createDataFrame(rows, "email_du_membre string, action string, programme string, espace string, duree_action string, ip string, fait_le string, export_date date")
    found = eventlog.session_reconstruction(log).collect()
    assert len(found) == sessions
    assert sum(r["events"] for r in found) == 2  # the repeated row is one event
