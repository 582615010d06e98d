import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortlens.functions import (
    duration_seconds, first_decimal_hours, first_lesson_pair, is_lesson_view, is_login, leading_integer,
    lesson_number, lesson_title, normalise_email, parse_french_timestamp, rounded_mean, week_label, week_start,
)
from cohortlens.functions.time import FRENCH_MONTHS, FRENCH_WEEKDAYS


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first().r


def test_every_month_and_weekday_parses(spark):
    rows = [(f"{w} {d} {m} 2024 09h05", i + 1, d)
            for i, m in enumerate(FRENCH_MONTHS) for w, d in zip(FRENCH_WEEKDAYS, [1, 9, 28])]
    df = spark.createDataFrame(rows, "t string, month int, day int")
    got = df.select(parse_french_timestamp("t").alias("ts"), "month", "day").collect()
    for r in got:
        assert r.ts == dt.datetime(2024, r.month, r.day, 9, 5)


@pytest.mark.parametrize("text,expected", [
    ("jeudi 29 février 2024 09h05", dt.datetime(2024, 2, 29, 9, 5)),
    ("lundi 04 novembre 2024 00h00", dt.datetime(2024, 11, 4, 0, 0)),
    ("dimanche 31 décembre 2023 23h59", dt.datetime(2023, 12, 31, 23, 59)),
    ("jeudi 31 février 2024 09h05", None),        # impossible date
    ("jeudi 29 février 2023 09h05", None),        # not a leap year
    ("lundi 4 novembre 2024 24h05", None),
    ("lundi 4 novembre 2024 11h60", None),
    ("lundi 4 fevrier 2024 11h29", None),         # accent missing
    ("Lundi 4 Novembre 2024 11h29", None),        # capitals
    ("4 novembre 2024 11h29", None),              # weekday missing
    ("lundi  4 novembre 2024 11h29", None),       # double space
    ("lundi 4 novembre 2024 11h29 ", None),
    ("lundi 4 novembre 2024 9h05", None),
    ("inconnu", None), ("", None), (None, None),
])
def test_parse_french_timestamp(spark, text, expected):
    assert one(spark, parse_french_timestamp, text) == expected


def test_parsed_time_ignores_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
        assert one(spark, parse_french_timestamp, "lundi 4 novembre 2024 11h29") == dt.datetime(2024, 11, 4, 11, 29)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("text,expected", [
    ("00:00:00", 0), ("00:01:30", 90), ("01:00:00", 3600), ("99:59:59", 359999),
    ("1:5", None), ("--:--:--", None), ("", None), ("00:90:00", None), ("00:00:60", None),
    (" 00:01:30", None), ("00:01:30\n", None), (None, None),
])
def test_duration_seconds(spark, text, expected):
    assert one(spark, duration_seconds, text) == expected


@pytest.mark.parametrize("text,whole,decimal_hours", [
    ("12.57 h", 12, 12.5), ("12 h", 12, None), ("12,5 h", 12, None), ("aucun", None, None),
    ("0 h", 0, None), ("", None, None), (None, None, None), ("3.0 h", 3, 3.0),
])
def test_time_spent_readers(spark, text, whole, decimal_hours):
    got = one(spark, leading_integer, text)
    assert (None if got is None else int(got)) == whole
    got = one(spark, lambda c: first_decimal_hours(c, default_zero=False), text)
    assert (None if got is None else float(got)) == decimal_hours
    assert float(one(spark, first_decimal_hours, text)) == (decimal_hours or 0.0)


def test_week_keys(spark):
    assert one(spark, week_label, dt.date(2024, 12, 30), "date") == "S-01"
    assert one(spark, week_label, dt.date(2021, 1, 3), "date") == "S-53"
    assert one(spark, week_label, None, "date") is None
    assert one(spark, week_start, dt.date(2025, 1, 5), "date") == dt.date(2024, 12, 30)
    assert one(spark, week_start, dt.date(2024, 12, 30), "date") == dt.date(2024, 12, 30)


@pytest.mark.parametrize("action,login", [
    ("Connexion", True), (" Connexion ", True), ("Connexion\t", True), ("\r\nConnexion\n", True),
    ("connexion", False), ("Connexion réussie", False), ("Déconnexion", False), (None, None),
])
def test_is_login(spark, action, login):
    assert one(spark, is_login, action) == login


def test_lesson_helpers(spark):
    a = "Consultation de la leçon 2.10 Fenêtres\r\nsuite"
    assert one(spark, lesson_title, a) == "2.10 Fenêtres\r"
    assert one(spark, lesson_number, a) == 2.1
    pair = one(spark, first_lesson_pair, a)
    assert (int(pair.chapter), int(pair.number)) == (2, 10)
    assert one(spark, lesson_title, "Connexion") is None
    assert one(spark, is_lesson_view, " Consultation de la leçon 1.1") is False
    assert one(spark, lambda c: is_lesson_view(c, trimmed=True), " Consultation de la leçon 1.1") is True
    assert one(spark, lambda c: is_lesson_view(c, trimmed=True), "Consultation de la leçonX") is False


def test_normalise_email(spark):
    assert one(spark, normalise_email, "  Élodie.X@Example.ORG\t") == "élodie.x@example.org"


@pytest.mark.parametrize("total,count,places,divide,expected", [
    (57, 2, 2, 100, 0.29), (1, 3, 2, 1, 0.33), (2, 3, 2, 1, 0.67), (5, 2, 0, 1, 3.0),
    (0, 4, 2, 1, 0.0), (7, 0, 2, 1, None), (1, 8, 2, 1, 0.13),
])
def test_rounded_mean_is_exact_half_up(spark, total, count, places, divide, expected):
    df = spark.createDataFrame([(total, count)], "t long, n long")
    assert df.select(rounded_mean("t", "n", places, divide).alias("r")).first().r == expected


def test_a_number_too_long_for_its_type_is_no_number(spark):
    digits = "9" * 45
    assert one(spark, first_decimal_hours, f"{digits}.5 h") == 0
    assert one(spark, lambda c: first_decimal_hours(c, default_zero=False), f"{digits}.5 h") is None
    assert one(spark, first_lesson_pair, f"Consultation de la leçon {digits}.1") == (None, 1)
