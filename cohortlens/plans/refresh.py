"""The recurring refresh: ingest one run's exports into the store, archive
dated copies, publish current tables, rewrite the manifest, and compute every
dashboard view for an as-of date.

Landing layout: each export run drops its files under
``<landing>/<table>/export_date=YYYY-MM-DD/`` (CSV, as the platform exports
them). Store layout: see :mod:`cohortlens.sources.store`.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence
from functools import reduce
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.config import DEFAULT_PROGRAMME, as_date
from cohortlens.functions import normalise_email
from cohortlens.operators import audits, indicators, model, snapshots
from cohortlens.plans.views import last_days
from cohortlens.session import new_run_dir
from cohortlens.sources import exports, store
from cohortlens.sources.tables import read_table, register_views, table_path

EXPORT_TABLES = ("activity_log", "members", "progression")
# Archive names: the progress archive is the progression history.
ARCHIVE_NAME = {"activity_log": "activity_log", "members": "members", "progression": "progression_history"}


def export_location(landing: str, table: str, export_date) -> str:
    return f"{landing.rstrip('/')}/{table}/export_date={as_date(export_date).isoformat()}"


def _read_landed(spark: SparkSession, landing: str, table: str, export_date) -> DataFrame:
    path = export_location(landing, table, export_date)
    try:
        return exports.read_export(spark, path, table)  # the reader checks that the path exists
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise FileNotFoundError(f"missing {table} export for {as_date(export_date)}: {path}") from exc
        raise


def ingest_event_export(spark: SparkSession, landing: str, store_root: str, export_date) -> DataFrame:
    """Clean one event export (line feeds deleted, empty cells NULL), archive it
    under its date (replacing only that date) and publish the current event table.
    Returns that table as of ``export_date``."""
    e = as_date(export_date)
    events = exports.clean_event_export(_read_landed(spark, landing, "activity_log", e))
    store.archive_snapshot(events, store_root, "activity_log", e)
    store.publish_events(spark, store_root)
    return store.current_events(spark, store_root, as_of=e)


def backfill_event_exports(spark: SparkSession, landing: str, store_root: str, before=None,
                           dates: Sequence[_dt.date] | None = None) -> DataFrame:
    """Ingest every landed event export (dated before ``before`` or on one of ``dates``,
    if given) in one job: one scan, one partitioned write. Each date is archived from all
    of its landed files. Returns the published event table."""
    schema_extra = [T.StructField("export_date", T.DateType())]
    events = exports.read_export(spark, f"{landing.rstrip('/')}/activity_log", "activity_log", schema_extra)
    if before is not None:
        events = events.where(F.col("export_date") < F.lit(as_date(before)))
    if dates is not None:
        events = events.where(F.col("export_date").isin(list(dates)))
    store.archive_snapshot(exports.clean_event_export(events), store_root, "activity_log")
    return store.publish_events(spark, store_root)


def ingest_members_export(spark: SparkSession, landing: str, store_root: str, export_date) -> DataFrame:
    """Archive the members export under its date, publish it as current, and
    return the archived copy with its ``snapshot_date``."""
    e = as_date(export_date)
    members = exports.empty_as_null(_read_landed(spark, landing, "members", e))
    store.archive_snapshot(members, store_root, "members", e)
    store.publish_current(spark, store_root, "members")
    return store.read_history(spark, store_root, "members").where(F.col("snapshot_date") == F.lit(e))


def ingest_progression_export(spark: SparkSession, landing: str, store_root: str, export_date) -> DataFrame:
    """Archive the progress export under its date in the progression history
    (replacing only that date), publish it as current, and return the whole
    history."""
    e = as_date(export_date)
    progress = exports.empty_as_null(_read_landed(spark, landing, "progression", e))
    store.archive_snapshot(progress, store_root, "progression_history", e)
    store.publish_current(spark, store_root, "progression_history", current_name="progression")
    return store.read_history(spark, store_root, "progression_history")


def refresh_run(spark: SparkSession, landing: str, store_root: str, export_date) -> DataFrame:
    """One export run end to end: check that all three exports landed (fail
    before writing anything otherwise), ingest them, archive dated copies,
    publish current tables and rewrite the manifest.

    Returns one row per table: rows archived under the run's date and rows of
    the published current copy. Re-running the same date changes nothing.
    """
    e = as_date(export_date)
    for table in EXPORT_TABLES:
        _read_landed(spark, landing, table, e)
    ingest_event_export(spark, landing, store_root, e)
    ingest_members_export(spark, landing, store_root, e)
    ingest_progression_export(spark, landing, store_root, e)
    store.file_manifest(spark, store_root)

    def counted(table: str, df: DataFrame, kind: str) -> DataFrame:
        return df.agg(F.count("*").alias("n")).select(F.lit(table).alias("table_name"), F.lit(kind).alias("kind"), "n")

    parts = []
    for table in EXPORT_TABLES:
        archive = ARCHIVE_NAME[table]
        col = store.archive_date_column(archive)
        archived = store.read_history(spark, store_root, archive).where(F.col(col) == F.lit(e))
        current = (store.current_events(spark, store_root, as_of=e) if table == "activity_log"
                   else spark.read.parquet(store.current_path(store_root, table)))
        parts += [counted(table, archived, "archived"), counted(table, current, "current")]
    return (reduce(DataFrame.unionByName, parts)
            .groupBy("table_name")
            .agg(F.sum(F.when(F.col("kind") == "archived", F.col("n"))).cast("long").alias("archived_rows"),
                 F.sum(F.when(F.col("kind") == "current", F.col("n"))).cast("long").alias("current_rows"))
            .select("table_name", F.lit(e).alias("snapshot_date"), "archived_rows", "current_rows"))


# How the platform's download names begin.
EXPORT_PREFIXES = {"activity_log": "activity_log_export", "members": "members_export", "progression": "progression_export"}


def ingest_export_folder(spark: SparkSession, folder: str, store_root: str,
                         prefixes: Mapping[str, str] = MappingProxyType(EXPORT_PREFIXES)) -> DataFrame:
    """Load the exports as the platform delivers them, all runs in one flat folder: tell the tables
    apart by name prefix, archive each export under its run's date with its file of origin, replacing
    only that date, and publish the current tables.

    Each table takes one read and one write, whatever the number of runs. A table without any file
    fails the job before anything is written. Returns a row per archived export: ``table_name``,
    ``run_date``, ``file_name`` (its dated name), ``total_rows`` and ``emails`` (distinct ones).
    """
    found = exports.find_exports(spark, folder, prefixes).collect()  # one row per export, no content
    missing = set(prefixes) - {file["table_name"] for file in found}
    if missing:
        raise FileNotFoundError(f"no export of {', '.join(sorted(missing))} in {folder}")
    results = []
    for table in prefixes:
        archive, files = ARCHIVE_NAME[table], [file for file in found if file["table_name"] == table]
        column, email = store.archive_date_column(archive), "email_du_membre" if table == "activity_log" else "email"
        clean = exports.clean_event_export if table == "activity_log" else exports.empty_as_null
        name = F.col("_metadata.file_name")
        rows = exports.read_export(spark, [file["path"] for file in files], table).select(
            "*", F.to_date(F.regexp_substr(name, F.lit(r"\d{4}-\d{2}-\d{2}"))).alias(column),
            name.alias("source_file"), F.col("_metadata.file_modification_time").alias("delivered_at"))
        store.archive_snapshot(clean(rows), store_root, archive)
        stored = store.read_history(spark, store_root, archive, origin=True)
        counts = {(r[column], r["source_file"], r["delivered_at"]): (r["total_rows"], r["emails"]) for r in
                  stored.groupBy(column, *exports.ORIGIN).agg(F.count("*").alias("total_rows"), F.count_distinct(email).alias("emails"))
                  .collect()}  # one row per export
        for file in files:
            day = file["run_date"]
            count = counts.get((day, file["source_file"], file["delivered_at"]))
            if count is None:  # an export without rows replaces its date, too
                store.archive_snapshot(stored.limit(0), store_root, archive, day)
            results.append((table, day, f"{table}_{day.isoformat()}.csv", *(count or (0, 0))))
    store.publish_events(spark, store_root)
    store.publish_current(spark, store_root, "members")
    store.publish_current(spark, store_root, "progression_history", current_name="progression")
    return spark.createDataFrame(results, "table_name string, run_date date, file_name string, total_rows long, emails long")


def purge_deleted_accounts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Remove people without a platform account from the event log, the progress export and all
    dated copies of it.

    Emails are compared trimmed and lower-cased; rows without one belong to nobody and stay. The kept
    rows are written under ``out`` (a fresh folder in the shared work folder by default), and its table
    ``purged_accounts`` comes last: once it is there, ``out`` holds every copy and can take the place
    of the tables under ``root``, which are left as they are. A rerun over ``out`` removes nothing.
    Returns ``purged_accounts``: rows removed and kept in each dated copy.
    """
    out = (out or new_run_dir(spark, "purged")).rstrip("/")
    members = read_table(spark, root, "members")
    accounts = members.select(normalise_email("email").alias("_account")).where("_account is not null").distinct()
    members.write.mode("errorifexists").parquet(table_path(out, "members"))
    counts = []
    for name, email, day in (("activity_log", "email_du_membre", F.col("export_date")),
                             ("progression_history", "email", F.col("snapshot_date")),
                             ("progression", "email", F.lit(None).cast("date"))):
        rows, key = read_table(spark, root, name), normalise_email(email)
        kept = (rows.join(accounts, key == F.col("_account"), "left")
                .where(F.coalesce(key, F.lit("")).eqNullSafe("") | F.col("_account").isNotNull()).select(*rows.columns))
        kept.write.mode("errorifexists").parquet(table_path(out, name))
        for table, sign in ((rows, 1), (read_table(spark, out, name), 0)):
            counts.append(table.groupBy(day.alias("copy_date")).agg(F.count("*").alias("n"))
                          .select(F.lit(name).alias("table_name"), "copy_date", F.lit(sign).alias("given"), "n"))
    given, left = F.sum(F.col("n") * F.col("given")), F.sum(F.col("n") * (1 - F.col("given")))
    (reduce(DataFrame.unionByName, counts).groupBy("table_name", "copy_date")
     .agg((given - left).alias("removed_rows"), left.alias("kept_rows"))
     .write.mode("errorifexists").parquet(table_path(out, "purged_accounts")))
    return read_table(spark, out, "purged_accounts")


def file_manifest(spark: SparkSession, store_root: str) -> DataFrame:
    """Rewrite and return the manifest of the store's current files."""
    return store.file_manifest(spark, store_root)


DASHBOARD_VIEWS = (
    "cohort_averages", "member_events", "member_activity", "lesson_progress", "logins_per_day",
    "logins_7d", "logins_31d", "weekly_login_rate", "worked_days_ratio", "attendance_calendar",
    "attendance_calendar_with_lessons", "progression_week_ago", "time_spent_7d", "last_update",
)


def dashboard_refresh(spark: SparkSession, root: str, out: str | None = None, as_of=None,
                      programme: str = DEFAULT_PROGRAMME) -> DataFrame:
    """Compute every dashboard view for one as-of date and programme, save each
    as a Parquet table under ``out`` (a fresh folder in the shared work folder
    by default) and register it as a temporary view of the same name, beside the tables themselves.

    The central fact is written once and read back, so the thirteen views that
    use it start from stored rows instead of re-joining the event log.
    Returns (``view_name``, ``row_count``) per view.
    """
    out = (out or new_run_dir(spark, "dashboard")).rstrip("/")
    register_views(spark, root)
    t = {n: read_table(spark, root, n) for n in
         ("activity_log", "members", "roster", "progression", "progression_history", "curriculum", "manifest")}
    averages = model.cohort_averages(t["progression"], t["roster"])
    averages.write.mode("overwrite").parquet(f"{out}/cohort_averages")
    averages = spark.read.parquet(f"{out}/cohort_averages")
    model.member_events(t["activity_log"], t["members"], t["roster"], t["progression"], as_of,
                        averages=averages).write.mode("overwrite").parquet(f"{out}/member_events")
    me = spark.read.parquet(f"{out}/member_events")
    week, calendar = (last_days(as_of, days, keys=("full_name", "group_number"))(me) for days in (7, 60))
    week_ago = snapshots.progression_week_ago(t["progression_history"], as_of)
    views = {
        "member_activity": indicators.member_activity(me, programme),
        "lesson_progress": indicators.lesson_progress(me, t["curriculum"], as_of, programme),
        "logins_per_day": indicators.logins_per_day(me),
        "logins_7d": indicators.logins_7d(week, as_of, programme),
        "logins_31d": indicators.logins_31d(me, as_of),
        "weekly_login_rate": indicators.weekly_login_rate(me, as_of),
        "worked_days_ratio": indicators.worked_days_ratio(me, as_of),
        "attendance_calendar": indicators.attendance_calendar(calendar, as_of, programme),
        "attendance_calendar_with_lessons": indicators.attendance_calendar_with_lessons(calendar, as_of, programme),
        "progression_week_ago": week_ago,
        "time_spent_7d": snapshots.time_spent_7d(t["roster"], t["progression"], week_ago),
        "last_update": snapshots.last_update(t["manifest"]),
    }
    for name, df in views.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
    counts = []
    for name in DASHBOARD_VIEWS:
        stored = spark.read.parquet(f"{out}/{name}")
        stored.createOrReplaceTempView(name)
        counts.append(stored.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("view_name"), "row_count"))
    return reduce(DataFrame.unionByName, counts)


def validate_event_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Quarantine unusable event rows with their reason and pass the others on:
    both are written under ``out``; the quarantine is returned."""
    out = (out or new_run_dir(spark, "validation")).rstrip("/")
    accepted, rejected = audits.validate_event_export(read_table(spark, root, "activity_log"))
    rejected.write.mode("overwrite").parquet(f"{out}/quarantine")
    accepted.write.mode("overwrite").parquet(f"{out}/accepted")
    return spark.read.parquet(f"{out}/quarantine")


__all__ = [
    "backfill_event_exports", "dashboard_refresh", "export_location", "file_manifest",
    "ingest_event_export", "ingest_export_folder", "ingest_members_export", "ingest_progression_export", "purge_deleted_accounts", "refresh_run",
    "validate_event_export", "as_date",
]
