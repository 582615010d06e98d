"""Segments of rows are checked against distances computed row by row."""

import os
import random

import numpy as np
import pytest

from cohortlens.operators.segments import segment_rows
from cohortlens.plans import reports


def misplaced(points, segments):
    """The share of rows that are nearer to the mean of another segment."""
    points, segments = np.array(points, dtype=float), np.array(segments)
    spread = points.std(axis=0)
    points = np.where(spread > 0, (points - points.mean(axis=0)) / np.where(spread > 0, spread, 1), 0)
    means = {s: points[segments == s].mean(axis=0) for s in set(segments)}
    distance = {s: np.linalg.norm(points - m, axis=1) for s, m in means.items()}
    own = np.array([distance[s][i] for i, s in enumerate(segments)])
    return np.mean(own > np.min(list(distance.values()), axis=0) + 1e-9)


def found(spark, rows, **options):
    table = spark.createDataFrame(rows, "x double, y long, segment_name string")
    return [(r["x"], r["y"], r["segment"]) for r in segment_rows(table, ["x", "y"], **options).collect()]


def test_groups_apart_are_told_apart(spark):
    rng = random.Random(3)
    corners = [(0, 0), (0, 1000), (10, 0), (10, 1000)]
    rows = [(x + rng.random(), y + rng.randrange(50), f"{x} {y}") for x, y in corners for _ in range(50)]
    table = segment_rows(spark.createDataFrame(rows, "x double, y long, corner string"), ["x", "y"])
    assert table.select("corner", "segment").distinct().count() == table.select("segment").distinct().count() == 4


def test_rows_are_with_their_nearest_mean(spark):
    rng = random.Random(5)
    rows = [(rng.gauss(0, 1) ** 3, rng.randrange(30), None) for _ in range(800)] + [(1.5, 7, None)] * 400
    out = found(spark, rows)
    assert len(out) == 1200
    assert misplaced([r[:2] for r in out], [r[2] for r in out]) <= 0.001
    assert {r[2] for r in out} == {0, 1, 2, 3}
    assert len({r[2] for r in out if r[:2] == (1.5, 7)}) == 1


@pytest.mark.parametrize("different", [0, 1, 3, 4, 5])
def test_few_different_rows(spark, different):
    out = found(spark, [(float(i), 5, None) for i in range(different) for _ in range(1 + 40 * (i == 0))])
    assert len({r[2] for r in out}) == min(different, 4)
    assert all(0 <= r[2] < 4 for r in out)
    assert len({(r[0], r[2]) for r in out}) == different


def test_nulls_count_as_zero(spark):
    out = found(spark, [(None, None, None), (0.0, 0, None), (9.0, 9, None)])
    assert len({r[2] for r in out}) == 2


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_learner_segments(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    rows = reports.learner_segments(spark, root).collect()
    assert len(rows) == reports.member_scorecard(spark, root).count()
    assert misplaced([r[2:5] for r in rows], [r["segment"] for r in rows]) <= 0.01
    assert len({r["segment"] for r in rows}) == min(4, len({r[2:5] for r in rows}))
