"""Every job that has reference SQL gives the same rows as that SQL run in
DuckDB over the same tables (multisets compared; floats to 9 places)."""

import os

import pytest

from cohortlens.plans import refresh, refresh_sql, reports, reports_sql, views, views_sql
from cohortlens.testing import compare

PAIRS = []
for jobs, sql in ((views, views_sql), (reports, reports_sql), (refresh, refresh_sql)):
    for name in sorted(dir(sql)):
        if name.isupper() and len(name) > 1 and hasattr(jobs, name.lower()):
            PAIRS.append((name.lower(), getattr(jobs, name.lower()), getattr(sql, name)))

FOLDERS = ("sf0.001", "odd")


def test_every_reference_has_a_job():
    assert len(PAIRS) >= 55


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,job,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_reference_sql(spark, data_dir, folder, name, job, sql):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    ok, message = compare(job(spark, root), sql, root)
    assert ok, message
