"""Learner-engagement analytics for an online-course platform, built on Spark.

The package turns the platform's raw exports (event log, member accounts,
progress snapshots) and two hand-kept files (cohort roster, curriculum) into
engagement, progress and regularity indicators per learner and cohort.

Layout:

* ``functions``  -- ``Column`` expressions (French date parsing, durations, labels).
* ``sources``    -- typed readers and writers for exports, snapshots and the manifest.
* ``operators``  -- DataFrame-to-DataFrame building blocks and the indicator views.
* ``plans``      -- ready-to-run jobs taking ``(spark, root)``: they load the tables
  under ``root`` and return one result ``DataFrame`` each.
* ``streaming``  -- incremental ingestion and live indicators on Structured Streaming.
"""

from cohortlens.config import DEFAULT_AS_OF, DEFAULT_PROGRAMME

__all__ = ["DEFAULT_AS_OF", "DEFAULT_PROGRAMME"]
