"""Reference SQL (DuckDB dialect) for the dashboard refresh and the event
export validation, used by the tests."""

from cohortlens.plans import views_sql
from cohortlens.plans.refresh import DASHBOARD_VIEWS
from cohortlens.plans.views_sql import sec_sql, trim_sql, ts_sql

DASHBOARD_REFRESH = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS view_name, count(*) AS row_count FROM ({getattr(views_sql, name.upper())}) AS v{i}"
    for i, name in enumerate(DASHBOARD_VIEWS))

VALIDATE_EVENT_EXPORT = f"""
SELECT * FROM (
  SELECT email_du_membre, action, programme, espace, duree_action, ip, fait_le, export_date,
         CASE WHEN email_du_membre IS NULL OR {trim_sql('email_du_membre')} = '' THEN 'email'
              WHEN {ts_sql('fait_le')} IS NULL THEN 'time'
              WHEN duree_action IS NOT NULL AND {sec_sql('duree_action')} IS NULL THEN 'duration' END AS reason
  FROM activity_log) WHERE reason IS NOT NULL"""


def _purged(table: str, email: str, day: str) -> str:
    account = f"lower({trim_sql(email)})"
    known = f"(coalesce({account}, '') = '' OR {account} IN (SELECT lower({trim_sql('email')}) FROM members WHERE email IS NOT NULL))"
    return (f"SELECT '{table}' AS table_name, {day} AS copy_date, count(*) FILTER (WHERE NOT {known}) AS removed_rows, "
            f"count(*) FILTER (WHERE {known}) AS kept_rows FROM {table} GROUP BY 2")


PURGE_DELETED_ACCOUNTS = " UNION ALL ".join((
    _purged("activity_log", "email_du_membre", "export_date"), _purged("progression_history", "email", "snapshot_date"),
    _purged("progression", "email", "CAST(NULL AS DATE)")))
