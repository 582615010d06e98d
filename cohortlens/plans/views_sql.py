"""Reference SQL (DuckDB dialect) for the indicator views, used by the tests to
check the Spark jobs. Each constant reads the tables as views named after them
and computes, in the plain shape (full grid, join, then sum; windows over the
whole history), what the job of the same name computes. The as-of date is
2025-02-02 and the programme 'Cursus Analyste Données', the jobs' defaults.
"""

D = "DATE '2025-02-02'"
P = "'Cursus Analyste Données'"

_WEEKDAYS = "lundi|mardi|mercredi|jeudi|vendredi|samedi|dimanche"
_MONTHS = ("janvier", "février", "mars", "avril", "mai", "juin", "juillet", "août",
           "septembre", "octobre", "novembre", "décembre")
_TIME_RE = ("'^(?:" + _WEEKDAYS + r") (\d{1,2}) (" + "|".join(_MONTHS)
            + r") (\d{4}) ([01]\d|2[0-3])h([0-5]\d)$'")


def ts_sql(c: str) -> str:
    """French event-time text to a timestamp, NULL when unreadable."""
    def g(i: int) -> str:
        return f"regexp_extract({c}, {_TIME_RE}, {i})"

    months = "[" + ", ".join(f"'{m}'" for m in _MONTHS) + "]"
    return (f"(CASE WHEN regexp_matches({c}, {_TIME_RE}) THEN try_strptime("
            f"{g(3)} || '-' || CAST(list_position({months}, {g(2)}) AS VARCHAR) || '-' || {g(1)}"
            f" || ' ' || {g(4)} || ':' || {g(5)}, '%Y-%m-%d %H:%M') END)")


def sec_sql(c: str) -> str:
    """HH:MM:SS text to whole seconds, NULL when malformed."""
    return (rf"(CASE WHEN regexp_matches({c}, '^\d{{2}}:[0-5]\d:[0-5]\d$') THEN "
            f"CAST(substr({c}, 1, 2) AS BIGINT) * 3600 + CAST(substr({c}, 4, 2) AS BIGINT) * 60"
            f" + CAST(substr({c}, 7, 2) AS BIGINT) END)")


def trim_sql(c: str) -> str:
    return rf"regexp_replace({c}, '^\s+|\s+$', '', 'g')"


def login_sql(c: str = "action") -> str:
    return f"({trim_sql(c)} = 'Connexion')"


def hours_sql(c: str) -> str:
    return rf"coalesce(CAST(nullif(regexp_extract({c}, '\d+\.\d'), '') AS DECIMAL(38,1)), 0)"


COHORT_AVERAGES = r"""
SELECT CAST((2 * sum(p.members_progression_rate) + count(p.members_progression_rate))
            // (2 * count(p.members_progression_rate)) AS DOUBLE) / 100 AS avg_progression_rate,
       CAST((200 * sum(CAST(nullif(regexp_extract(p.time_spent, '^\d+'), '') AS BIGINT))
             + count(nullif(regexp_extract(p.time_spent, '^\d+'), '')))
            // nullif(2 * count(nullif(regexp_extract(p.time_spent, '^\d+'), '')), 0) AS DOUBLE) / 100
         AS avg_time_spent,
       r.numero_groupe
FROM progression p JOIN roster r ON p.email = r.email
GROUP BY r.numero_groupe
"""

MEMBER_EVENTS_CTE = f"""
WITH avgs AS ({COHORT_AVERAGES}),
me0 AS (
  SELECT m.first_name, m.last_name, m.first_name || ' ' || m.last_name AS full_name,
         e.email_du_membre, e.action, e.programme, e.espace,
         {sec_sql('e.duree_action')} AS duree_action,
         {ts_sql('e.fait_le')} AS timestamp_connexion,
         r.numero_groupe AS group_number,
         p.members_progression_rate / 100 AS members_progression_rate,
         p.members_progression_rate AS members_progression_percent_num,
         CAST(p.members_progression_rate AS VARCHAR) || ' %' AS members_progression_percent,
         p.time_spent, r.date_acces, a.avg_progression_rate, a.avg_time_spent
  FROM activity_log e
  LEFT JOIN members m ON e.email_du_membre = m.email
  LEFT JOIN roster r ON e.email_du_membre = r.email
  LEFT JOIN progression p ON e.email_du_membre = p.email
  JOIN avgs a ON r.numero_groupe = a.numero_groupe
  WHERE e.export_date <= {D}
),
me AS (
  SELECT *,
         CASE WHEN date_diff('day', CAST(timestamp_connexion AS DATE), {D}) <= 4
              THEN 'actif' ELSE 'à relancer' END AS suivi,
         CAST(nullif(regexp_extract(time_spent, '^\\d+'), '') AS DECIMAL(38,9)) AS time_spent_int,
         CAST(timestamp_connexion AS DATE) AS last_connexion
  FROM me0
)"""

MEMBER_EVENTS = MEMBER_EVENTS_CTE + "\nSELECT * FROM me"

_DESC = ("timestamp_connexion DESC NULLS LAST, action DESC NULLS LAST, programme DESC NULLS LAST, "
         "duree_action DESC NULLS LAST, email_du_membre DESC NULLS LAST, group_number DESC NULLS LAST")
_ASC = ("timestamp_connexion ASC NULLS FIRST, action ASC NULLS FIRST, programme ASC NULLS FIRST, "
        "duree_action ASC NULLS FIRST, email_du_membre ASC NULLS FIRST, group_number ASC NULLS FIRST")


def _member_activity(key: str) -> str:
    lead = "email_du_membre, full_name" if key == "email_du_membre" else "full_name"
    return MEMBER_EVENTS_CTE + f"""
SELECT {lead}, suivi, CAST(timestamp_connexion AS DATE) AS last_connexion, group_number FROM (
  SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {_DESC}) AS rn
  FROM me WHERE programme = {P} AND duree_action IS NOT NULL AND duree_action NOT IN (0, 3600)
) WHERE rn = 1"""


MEMBER_ACTIVITY = _member_activity("full_name")
MEMBER_ACTIVITY_BY_EMAIL = _member_activity("email_du_membre")


def _lesson_progress(by_chapter: bool) -> str:
    tok = r"nullif(regexp_extract(action, '\d+\.\d+'), '')"
    if by_chapter:
        rank = (f"CAST(split_part({tok}, '.', 1) AS DECIMAL(38,0)) DESC NULLS LAST, "
                f"CAST(split_part({tok}, '.', 2) AS DECIMAL(38,0)) DESC NULLS LAST")
    else:
        rank = f"CAST({tok} AS DOUBLE) DESC NULLS LAST"
    lesson = r"nullif(regexp_extract(t.action, '\d.*'), '')"
    return MEMBER_EVENTS_CTE + f"""
, top AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY full_name ORDER BY {rank}, {_DESC}) AS rn
    FROM me WHERE duree_action > 90 AND duree_action <> 3600
      AND CAST(timestamp_connexion AS DATE) > {D} - 7
  ) WHERE rn = 1
)
SELECT t.full_name, CAST(t.timestamp_connexion AS DATE) AS date, t.programme, c.section,
       {lesson} AS lesson, t.group_number
FROM top t LEFT JOIN curriculum c ON lower({trim_sql(lesson)}) = lower({trim_sql('c.lesson')})
WHERE t.programme = {P} AND starts_with(t.action, 'Consultation de la leçon')"""


LESSON_PROGRESS = _lesson_progress(False)
LESSON_PROGRESS_BY_CHAPTER = _lesson_progress(True)

LOGINS_PER_DAY = MEMBER_EVENTS_CTE + f"""
SELECT count(*) AS number_of_connexion,
       CAST(CAST(timestamp_connexion AS DATE) AS TIMESTAMP) AS day, full_name,
       max(group_number) AS group_number
FROM me WHERE {login_sql()} GROUP BY 2, 3"""

_PAIRS = ", pairs AS (SELECT DISTINCT full_name, group_number FROM me)"


def _cal(first: int, last: int) -> str:
    """Dates D - last ... D - first."""
    return f", cal AS (SELECT CAST({D} - CAST(i AS INTEGER) AS DATE) AS date FROM range({first}, {last + 1}) t(i))"


LAGGED_CTE = f"""
, lagged AS (
  SELECT full_name, action, CAST(timestamp_connexion AS DATE) AS date,
         lag(programme) OVER w AS prev_programme, lag(duree_action) OVER w AS prev_duree
  FROM me WHERE full_name IS NOT NULL
  WINDOW w AS (PARTITION BY full_name ORDER BY {_ASC})
)"""


LOGINS_31D = MEMBER_EVENTS_CTE + _PAIRS + _cal(1, 31) + f"""
, hits AS (SELECT full_name, CAST(timestamp_connexion AS DATE) AS date,
                  CASE WHEN {login_sql()} THEN 1 ELSE 0 END AS hit FROM me)
, grid AS (SELECT p.full_name, p.group_number, c.date FROM pairs p CROSS JOIN cal c)
SELECT g.full_name, g.group_number, CASE WHEN g.full_name IS NULL THEN NULL ELSE g.date END AS date,
       CAST(coalesce(sum(h.hit), 0) AS BIGINT) AS total_connexions,
       CAST(CASE WHEN coalesce(sum(h.hit), 0) > 0 THEN 1 ELSE 0 END AS BIGINT) AS binary_connexion
FROM grid g LEFT JOIN hits h ON h.full_name = g.full_name AND h.date = g.date
GROUP BY g.full_name, g.group_number, g.date"""

LOGINS_7D = MEMBER_EVENTS_CTE + _PAIRS + _cal(1, 7) + LAGGED_CTE + f"""
, hits AS (SELECT full_name, date,
                  CASE WHEN {login_sql()} AND prev_programme = {P} THEN 1 ELSE 0 END AS hit FROM lagged)
, grid AS (SELECT p.full_name, p.group_number, c.date FROM pairs p CROSS JOIN cal c)
SELECT g.full_name, g.group_number, CASE WHEN g.full_name IS NULL THEN NULL ELSE g.date END AS date,
       CAST(coalesce(sum(h.hit), 0) AS BIGINT) AS total_connexions,
       CAST(CASE WHEN coalesce(sum(h.hit), 0) > 0 THEN 1 ELSE 0 END AS BIGINT) AS binary_connexion
FROM grid g LEFT JOIN hits h ON h.full_name = g.full_name AND h.date = g.date
GROUP BY g.full_name, g.group_number, g.date"""

WEEKLY_LOGIN_RATE = MEMBER_EVENTS_CTE + _PAIRS + _cal(0, 60) + f"""
, act AS (SELECT DISTINCT full_name, CAST(timestamp_connexion AS DATE) AS date FROM me WHERE {login_sql()})
, grid AS (SELECT p.full_name, p.group_number, c.date FROM pairs p CROSS JOIN cal c)
SELECT 'S-' || lpad(CAST(weekofyear(g.date) AS VARCHAR), 2, '0') AS week, g.full_name, g.group_number,
       round(count(a.date) / 7.0, 2) AS connexion_per_week
FROM grid g LEFT JOIN act a ON a.full_name = g.full_name AND a.date = g.date
GROUP BY 1, 2, 3"""

WORKED_DAYS_RATIO = MEMBER_EVENTS_CTE + f"""
, pairs AS (SELECT DISTINCT full_name, group_number FROM me WHERE group_number IS NOT NULL)
, days AS (SELECT full_name, count(DISTINCT CAST(timestamp_connexion AS DATE)) AS n FROM me
           WHERE {login_sql()} AND CAST(timestamp_connexion AS DATE) BETWEEN {D} - 31 AND {D}
           GROUP BY full_name)
SELECT p.full_name, p.group_number, coalesce(d.n, 0) / 31.0 AS percent
FROM pairs p LEFT JOIN days d ON p.full_name = d.full_name"""


def _attendance(with_lessons: bool) -> str:
    counted = login_sql()
    if with_lessons:
        counted = f"({counted} OR starts_with({trim_sql('action')}, 'Consultation de la leçon '))"
    date = "c.date" if with_lessons else "CASE WHEN g.full_name IS NULL THEN NULL ELSE c.date END"
    percent = "flag / 31.0" if with_lessons else "CASE WHEN date IS NULL THEN NULL ELSE flag / 31.0 END"
    return MEMBER_EVENTS_CTE + _PAIRS + _cal(1, 60) + LAGGED_CTE + f"""
, hits AS (SELECT DISTINCT full_name, date FROM lagged
           WHERE {counted} AND prev_programme = {P} AND prev_duree IS NOT NULL AND prev_duree <> 90)
, grid AS (SELECT g.full_name, g.group_number, {date} AS date,
                  CAST(CASE WHEN h.full_name IS NULL THEN 0 ELSE 1 END AS BIGINT) AS flag
           FROM pairs g CROSS JOIN cal c
           LEFT JOIN hits h ON h.full_name = g.full_name AND h.date = c.date)
SELECT 'S-' || lpad(CAST(weekofyear(date) AS VARCHAR), 2, '0') AS week, date, full_name, group_number,
       round(flag / 7.0, 2) AS connexion_per_week, flag AS binary_connexion, {percent} AS percent
FROM grid"""


ATTENDANCE_CALENDAR = _attendance(False)
ATTENDANCE_CALENDAR_WITH_LESSONS = _attendance(True)

_PROGRESS_COLS = ("email, first_name, last_name, members_progression_rate, first_sign_in, last_sign_in, "
                  "time_spent, total_number_of_quiz_answered_by_the_member, "
                  "total_quiz_amount_on_this_program, quiz_completion_rate")

PROGRESSION_WEEK_AGO = f"""
SELECT {_PROGRESS_COLS}, snapshot_date FROM progression_history WHERE snapshot_date = {D} - 7"""


def _time_spent(before_filter: str) -> str:
    return f"""
WITH now AS (SELECT email, {hours_sql('time_spent')} AS h FROM progression),
before AS (SELECT email, {hours_sql('time_spent')} AS h FROM progression_history WHERE {before_filter})
SELECT r.full_name, r.numero_groupe AS group_number,
       CAST(round(sum(coalesce(n.h, 0) - coalesce(b.h, 0)), 1) AS DOUBLE) AS time_spent_7days
FROM roster r LEFT JOIN now n ON r.email = n.email LEFT JOIN before b ON r.email = b.email
GROUP BY r.full_name, r.numero_groupe"""


TIME_SPENT_7D = _time_spent(f"snapshot_date = {D} - 7")
TIME_SPENT_7D_FALLBACK = _time_spent(
    f"snapshot_date = (SELECT max(snapshot_date) FROM progression_history WHERE snapshot_date <= {D} - 7)")

LAST_UPDATE = "SELECT max(updated) AS last_update FROM manifest"

PARSE_EVENT_TIMES = f"""
SELECT DISTINCT fait_le, {ts_sql('fait_le')} AS timestamp_connexion FROM activity_log WHERE fait_le IS NOT NULL"""

DURATION_SECONDS = f"""
SELECT DISTINCT duree_action, {sec_sql('duree_action')} AS seconds FROM activity_log WHERE duree_action IS NOT NULL"""

