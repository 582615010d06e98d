"""Behaviours that change results, each on invented rows (see tests/example.py)."""

import datetime as dt
from cohortlens.operators.timeseries import dense_grid
from tests import example as ex

D = ex.AS_OF
A = ex.email("a")


def ev(action, programme, duration, when, who="a"):
    return (ex.email(who), action, programme, "Espace", duration, "192.0.2.1", when, ex.EXPORTED)


def test_empty_calendar_range(spark):
    pairs = spark.createDataFrame([("x", "G1")], "full_name string, group_number string")
    assert dense_grid(pairs, D, D - dt.timedelta(days=1)).count() == 0
    assert dense_grid(pairs, D, D).count() == 1
