"""Reference SQL (DuckDB dialect) for the report, audit and archive jobs, used
by the tests. Written in the direct shape -- windows over whole histories,
range joins, exact counts -- so it also checks the jobs' rewrites. The as-of
date is 2025-02-02 and the programme 'Cursus Analyste Données'."""

from cohortlens.plans.views_sql import (
    ATTENDANCE_CALENDAR, COHORT_AVERAGES, D, LESSON_PROGRESS, MEMBER_ACTIVITY, MEMBER_EVENTS_CTE, P,
    TIME_SPENT_7D, WORKED_DAYS_RATIO, hours_sql, login_sql, sec_sql, trim_sql, ts_sql,
)


def _norm(c: str) -> str:
    return f"lower({trim_sql(c)})"


_LESSON = r"nullif(regexp_extract(action, '\d.*'), '')"

ACTIVITY_BY_PROGRAMME = MEMBER_EVENTS_CTE + f"""
SELECT full_name, programme, count(*) AS actions,
       count(*) FILTER (WHERE {login_sql()}) AS logins,
       CAST(coalesce(sum(duree_action), 0) AS BIGINT) AS total_seconds
FROM me GROUP BY full_name, programme"""

ACTIVITY_BY_SECTION = MEMBER_EVENTS_CTE + f"""
, v AS (SELECT full_name, duree_action, {_LESSON} AS lesson FROM me
        WHERE starts_with(action, 'Consultation de la leçon'))
SELECT v.full_name, c.section, count(*) AS views, CAST(coalesce(sum(v.duree_action), 0) AS BIGINT) AS total_seconds
FROM v LEFT JOIN curriculum c ON lower({trim_sql('v.lesson')}) = lower({trim_sql('c.lesson')})
GROUP BY v.full_name, c.section"""


def _recent(n: int) -> str:
    cond = f"{login_sql()} AND CAST(timestamp_connexion AS DATE) BETWEEN {D} - {n} AND {D} - 1"
    return (f"count(*) FILTER (WHERE {cond}) AS logins_{n}d, "
            f"count(DISTINCT CASE WHEN {cond} THEN CAST(timestamp_connexion AS DATE) END) AS login_days_{n}d")


RECENT_LOGIN_TOTALS = MEMBER_EVENTS_CTE + f"""
SELECT full_name, {_recent(7)}, {_recent(30)} FROM me GROUP BY full_name"""

WEEKLY_TREND = f"""
WITH cal AS ({ATTENDANCE_CALENDAR})
SELECT full_name, group_number, CAST(date_trunc('week', date) AS DATE) AS week_start,
       CAST(sum(binary_connexion) AS BIGINT) AS active_days, sum(binary_connexion) / 7.0 AS rate
FROM cal WHERE date IS NOT NULL GROUP BY 1, 2, 3"""

ATTENDANCE_RATE = f"""
WITH cal AS ({ATTENDANCE_CALENDAR})
SELECT full_name, group_number,
       coalesce(sum(CASE WHEN date BETWEEN {D} - 31 AND {D} - 1 THEN percent END), 0.0) AS attendance
FROM cal GROUP BY 1, 2"""

AT_RISK_MEMBERS = f"""
WITH act AS ({MEMBER_ACTIVITY}),
people AS (SELECT DISTINCT full_name, numero_groupe AS group_number FROM roster WHERE full_name IS NOT NULL)
SELECT p.full_name, p.group_number, coalesce(a.suivi, 'sans activité') AS status, a.last_connexion,
       CAST(date_diff('day', a.last_connexion, {D}) AS INTEGER) AS days_idle
FROM people p LEFT JOIN act a ON p.full_name = a.full_name"""

MOST_ENGAGED = f"""
WITH h AS ({TIME_SPENT_7D})
SELECT group_number, CAST(rk AS INTEGER) AS rank, full_name, time_spent_7days FROM (
  SELECT *, row_number() OVER (PARTITION BY group_number
                               ORDER BY time_spent_7days DESC NULLS LAST, full_name ASC NULLS LAST) AS rk
  FROM h) WHERE rk <= 3"""

MEMBER_VS_COHORT = MEMBER_EVENTS_CTE + """
, d AS (SELECT DISTINCT full_name, group_number, members_progression_rate, avg_progression_rate,
                        time_spent_int, avg_time_spent FROM me)
SELECT full_name, group_number, members_progression_rate, avg_progression_rate,
       CAST(CAST(members_progression_rate AS DECIMAL(38,9)) - CAST(avg_progression_rate AS DECIMAL(38,9)) AS DOUBLE)
         AS progression_gap,
       CAST(time_spent_int AS DOUBLE) AS time_spent_int, avg_time_spent,
       CAST(time_spent_int - CAST(avg_time_spent AS DECIMAL(38,9)) AS DOUBLE) AS time_gap
FROM d"""

SECTION_DISTRIBUTION = f"""
WITH lp AS ({LESSON_PROGRESS})
SELECT group_number, section, count(*) AS members FROM lp GROUP BY 1, 2"""

MEMBER_SCORECARD = f"""
WITH h AS ({TIME_SPENT_7D}),
act AS ({MEMBER_ACTIVITY}),
lp AS ({LESSON_PROGRESS}),
wd AS ({WORKED_DAYS_RATIO}),
best AS ({MEMBER_EVENTS_CTE} SELECT full_name, max(members_progression_percent_num) AS progress
         FROM me GROUP BY full_name)
SELECT h.full_name, h.group_number, h.time_spent_7days, a.suivi, a.last_connexion,
       (SELECT max(lesson) FROM lp WHERE lp.full_name = h.full_name) AS lesson,
       b.progress, w.percent AS worked_days
FROM h LEFT JOIN act a ON a.full_name = h.full_name
LEFT JOIN best b ON b.full_name = h.full_name
LEFT JOIN wd w ON w.full_name = h.full_name AND w.group_number = h.group_number"""

LOGIN_STREAKS = MEMBER_EVENTS_CTE + f"""
, days AS (SELECT DISTINCT full_name, CAST(timestamp_connexion AS DATE) AS date FROM me
           WHERE {login_sql()} AND full_name IS NOT NULL AND timestamp_connexion IS NOT NULL
             AND CAST(timestamp_connexion AS DATE) <= {D}),
runs AS (SELECT full_name, date - CAST(row_number() OVER (PARTITION BY full_name ORDER BY date) AS INTEGER) AS g,
                date FROM days),
agg AS (SELECT full_name, g, count(*) AS len, min(date) AS s, max(date) AS e FROM runs GROUP BY 1, 2)
SELECT full_name, CAST(len AS INTEGER) AS longest_streak, s AS streak_start, e AS streak_end,
       (SELECT count(*) FROM days d WHERE d.full_name = a.full_name) AS login_days
FROM (SELECT *, row_number() OVER (PARTITION BY full_name ORDER BY len DESC, s DESC) AS rk FROM agg) a
WHERE rk = 1"""

DAILY_ACTIVE_LEARNERS = MEMBER_EVENTS_CTE + f"""
SELECT CAST(timestamp_connexion AS DATE) AS date, group_number, count(DISTINCT full_name) AS learners
FROM me WHERE {login_sql()} AND timestamp_connexion IS NOT NULL AND full_name IS NOT NULL
GROUP BY 1, 2"""

COHORT_ATTENDANCE_SUMMARY = f"""
WITH w AS ({WORKED_DAYS_RATIO})
SELECT group_number, count(*) AS members, count(*) FILTER (WHERE percent > 0) AS active_members,
       avg(percent) AS avg_percent
FROM w GROUP BY group_number"""

QUIZ_COMPLETION_BY_COHORT = """
SELECT r.numero_groupe AS group_number, count(*) AS members,
       CAST(sum(p.total_number_of_quiz_answered_by_the_member) AS BIGINT) AS answered,
       CAST(sum(p.total_quiz_amount_on_this_program) AS BIGINT) AS available,
       avg(p.quiz_completion_rate) AS avg_completion
FROM progression p JOIN roster r ON p.email = r.email GROUP BY r.numero_groupe"""

_COPIES = "(SELECT DISTINCT * FROM progression_history)"

COHORT_PROGRESS_TREND = f"""
WITH h AS {_COPIES}, pairs AS (SELECT DISTINCT email, numero_groupe FROM roster)
SELECT p.numero_groupe AS group_number, h.snapshot_date, count(DISTINCT h.email) AS members,
       avg(h.members_progression_rate) AS avg_progress
FROM h JOIN pairs p ON h.email = p.email GROUP BY 1, 2"""

PROGRESSION_DELTAS = f"""
WITH h AS (SELECT email, snapshot_date, members_progression_rate, {hours_sql('time_spent')} AS hours
           FROM {_COPIES}),
l AS (SELECT *, lag(snapshot_date) OVER w AS prev_snapshot_date, lag(members_progression_rate) OVER w AS pr,
             lag(hours) OVER w AS ph
      FROM h WINDOW w AS (PARTITION BY email ORDER BY snapshot_date))
SELECT email, snapshot_date, prev_snapshot_date, members_progression_rate - pr AS progress_delta,
       CAST(hours - ph AS DOUBLE) AS hours_delta
FROM l WHERE prev_snapshot_date IS NOT NULL"""

WEEKLY_TIME_SPENT = f"""
WITH d AS ({PROGRESSION_DELTAS})
SELECT email, CAST(date_trunc('week', snapshot_date) AS DATE) AS week_start, sum(hours_delta) AS hours,
       count(*) AS copies
FROM d GROUP BY 1, 2"""

COHORT_WEEKLY_TIME_SPENT = f"""
WITH w AS ({WEEKLY_TIME_SPENT}), pairs AS (SELECT DISTINCT email, numero_groupe FROM roster)
SELECT p.numero_groupe AS group_number, w.week_start, count(DISTINCT w.email) AS members, sum(w.hours) AS hours
FROM w JOIN pairs p ON w.email = p.email GROUP BY 1, 2"""

PROGRESS_VELOCITY = """
WITH b AS (SELECT email, min(snapshot_date) AS f, max(snapshot_date) AS l FROM progression_history GROUP BY email)
SELECT b.email, b.f AS first_snapshot, b.l AS last_snapshot,
       (SELECT max(members_progression_rate) FROM progression_history h
        WHERE h.email = b.email AND h.snapshot_date = b.f) AS first_rate,
       (SELECT max(members_progression_rate) FROM progression_history h
        WHERE h.email = b.email AND h.snapshot_date = b.l) AS last_rate,
       CASE WHEN b.l = b.f THEN NULL ELSE
         ((SELECT max(members_progression_rate) FROM progression_history h WHERE h.email = b.email AND h.snapshot_date = b.l)
          - (SELECT max(members_progression_rate) FROM progression_history h WHERE h.email = b.email AND h.snapshot_date = b.f))
         / (date_diff('day', b.f, b.l) / 7.0) END AS points_per_week
FROM b"""

SNAPSHOT_COVERAGE = """
WITH b AS (SELECT min(snapshot_date) AS lo, max(snapshot_date) AS hi FROM progression_history),
days AS (SELECT CAST(b.lo + CAST(i AS INTEGER) AS DATE) AS snapshot_date FROM b, range(0, 10000) t(i)
         WHERE b.lo + CAST(i AS INTEGER) <= b.hi),
per AS (SELECT snapshot_date, count(*) AS n, count(DISTINCT email) AS e FROM progression_history GROUP BY 1)
SELECT d.snapshot_date, dayofweek(d.snapshot_date) IN (0, 2, 4) AS scheduled, per.n IS NOT NULL AS present,
       CAST(coalesce(per.n, 0) AS BIGINT) AS total_rows, CAST(coalesce(per.e, 0) AS BIGINT) AS emails
FROM days d LEFT JOIN per ON per.snapshot_date = d.snapshot_date
WHERE dayofweek(d.snapshot_date) IN (0, 2, 4) OR per.n IS NOT NULL"""

PROGRESSION_HISTORY_SCD2 = f"""
WITH h AS (SELECT email, snapshot_date, members_progression_rate, time_spent FROM {_COPIES}),
f AS (SELECT *, CASE WHEN lag(snapshot_date) OVER w IS NULL
                       OR lag(members_progression_rate) OVER w IS DISTINCT FROM members_progression_rate
                       OR lag(time_spent) OVER w IS DISTINCT FROM time_spent THEN 1 ELSE 0 END AS chg
      FROM h WINDOW w AS (PARTITION BY email ORDER BY snapshot_date)),
v AS (SELECT *, sum(chg) OVER (PARTITION BY email ORDER BY snapshot_date ROWS UNBOUNDED PRECEDING) AS ver FROM f),
g AS (SELECT email, ver, min(snapshot_date) AS valid_from, count(*) AS copies,
             any_value(members_progression_rate) AS members_progression_rate, any_value(time_spent) AS time_spent
      FROM v GROUP BY email, ver)
SELECT email, members_progression_rate, time_spent, valid_from,
       lead(valid_from) OVER (PARTITION BY email ORDER BY valid_from) AS valid_to, copies
FROM g"""

PROGRESSION_UPSERT = """
SELECT email, first_name, last_name, members_progression_rate, first_sign_in, last_sign_in, time_spent,
       total_number_of_quiz_answered_by_the_member, total_quiz_amount_on_this_program, quiz_completion_rate,
       snapshot_date AS last_snapshot
FROM (SELECT DISTINCT * FROM progression_history) h
WHERE snapshot_date = (SELECT max(snapshot_date) FROM progression_history x WHERE x.email = h.email)"""

TIME_SPENT_RECONCILIATION = f"""
WITH d AS ({PROGRESSION_DELTAS}),
ev AS (SELECT email_du_membre, CAST({ts_sql('fait_le')} AS DATE) AS day, {sec_sql('duree_action')} AS s
       FROM activity_log)
SELECT d.email, d.snapshot_date, d.prev_snapshot_date, d.hours_delta,
       coalesce(sum(ev.s) / 3600.0, 0.0) AS logged_hours,
       d.hours_delta - coalesce(sum(ev.s) / 3600.0, 0.0) AS gap_hours
FROM d LEFT JOIN ev ON ev.email_du_membre = d.email AND ev.day >= d.prev_snapshot_date
                    AND ev.day < d.snapshot_date AND ev.s IS NOT NULL
GROUP BY d.email, d.snapshot_date, d.prev_snapshot_date, d.hours_delta"""

_EV = f"(SELECT *, {ts_sql('fait_le')} AS t, {sec_sql('duree_action')} AS s FROM activity_log)"

PROGRAMME_DAILY_ACTIVITY = f"""
SELECT CAST(t AS DATE) AS date, programme, count(*) AS events, count(DISTINCT email_du_membre) AS emails,
       CAST(coalesce(sum(s), 0) AS BIGINT) AS total_seconds
FROM {_EV} e WHERE t IS NOT NULL GROUP BY 1, 2"""

LESSON_POPULARITY = f"""
SELECT lower({trim_sql(_LESSON)}) AS lesson, CAST(date_trunc('week', t) AS DATE) AS week_start,
       count(*) AS views, count(DISTINCT email_du_membre) AS viewers
FROM {_EV} e WHERE starts_with(action, 'Consultation de la leçon') AND t IS NOT NULL GROUP BY 1, 2"""

LESSON_REACH = f"""
WITH c AS (SELECT DISTINCT programme, lesson FROM curriculum)
SELECT c.programme, c.lesson, count(DISTINCT a.email_du_membre) AS members
FROM c LEFT JOIN activity_log a
  ON starts_with(a.action, 'Consultation de la leçon') AND a.programme = c.programme
 AND lower({trim_sql(_LESSON.replace('action', 'a.action'))}) = lower({trim_sql('c.lesson')})
GROUP BY c.programme, c.lesson"""

MEMBER_FIRST_LAST_ACTIVITY = f"""
SELECT email_du_membre, min(t) AS first_event, max(t) AS last_event, count(*) AS events,
       count(DISTINCT CAST(t AS DATE)) AS active_days
FROM {_EV} e WHERE export_date <= {D} AND email_du_membre IS NOT NULL GROUP BY 1"""

SESSION_RECONSTRUCTION = f"""
WITH ev AS (SELECT DISTINCT email_du_membre, action, programme, espace, duree_action, ip, fait_le,
                   {ts_sql('fait_le')} AS t FROM activity_log WHERE email_du_membre IS NOT NULL),
e AS (SELECT * FROM ev WHERE t IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS nw
      FROM e WINDOW w AS (PARTITION BY email_du_membre ORDER BY t)),
s AS (SELECT *, sum(nw) OVER (PARTITION BY email_du_membre ORDER BY t, nw DESC
                              ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT email_du_membre, min(t) AS session_start, max(t) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE {login_sql()}) AS logins
FROM s GROUP BY email_du_membre, sid"""

FIRST_WEEK_ENGAGEMENT = f"""
WITH m AS (SELECT email, numero_groupe, min(date_acces) AS start FROM roster
           WHERE email IS NOT NULL AND date_acces IS NOT NULL GROUP BY 1, 2),
l AS (SELECT email_du_membre, CAST(t AS DATE) AS day FROM {_EV} e WHERE {login_sql()} AND t IS NOT NULL),
pm AS (SELECT m.email, m.numero_groupe, count(l.day) AS n FROM m
       LEFT JOIN l ON l.email_du_membre = m.email AND l.day BETWEEN m.start AND m.start + 6
       GROUP BY m.email, m.numero_groupe)
SELECT numero_groupe AS group_number, count(*) AS members, avg(n) AS avg_logins,
       avg(CASE WHEN n > 0 THEN 1.0 ELSE 0.0 END) AS active_share
FROM pm GROUP BY 1"""

DUPLICATE_EVENT_REPORT = """
SELECT export_date, count(*) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM activity_log x WHERE x.export_date = a.export_date))
         AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM activity_log x WHERE x.export_date = a.export_date))
         AS repeated_rows
FROM activity_log a GROUP BY export_date"""

LATE_EVENT_REPORT = f"""
SELECT export_date, count(*) AS total_rows, count(t) AS dated_rows,
       count(*) FILTER (WHERE date_diff('day', CAST(t AS DATE), export_date) > 7) AS late_rows,
       CAST(max(date_diff('day', CAST(t AS DATE), export_date)) AS INTEGER) AS max_lag_days
FROM {_EV} e GROUP BY export_date"""

ORPHAN_EVENTS = f"""
WITH avgs AS ({COHORT_AVERAGES}),
ev AS (SELECT email_du_membre, count(*) AS events FROM activity_log WHERE export_date <= {D} GROUP BY 1),
r AS (SELECT r.email, bool_or(a.numero_groupe IS NOT NULL) AS usable
      FROM roster r LEFT JOIN avgs a ON r.numero_groupe = a.numero_groupe GROUP BY r.email)
SELECT ev.email_du_membre, CASE WHEN r.email IS NULL THEN 'no_roster' ELSE 'no_cohort' END AS reason, ev.events
FROM ev LEFT JOIN r ON ev.email_du_membre = r.email
WHERE r.email IS NULL OR NOT r.usable"""

ROSTER_QUALITY_REPORT = f"""
SELECT {_norm('r.email')} AS email, count(*) AS roster_rows, count(DISTINCT r.numero_groupe) AS cohorts,
       count(*) FILTER (WHERE r.numero_groupe IS NULL) AS null_cohort_rows,
       coalesce(bool_or(r.email IN (SELECT email FROM members WHERE email IS NOT NULL)), false) AS exact_account,
       coalesce(bool_or({_norm('r.email')} IN (SELECT {_norm('email')} FROM members WHERE email IS NOT NULL)), false)
         AS normalised_account
FROM roster r GROUP BY 1"""

EMAIL_MATCH_AUDIT = f"""
SELECT a.email_du_membre,
       {_norm('a.email_du_membre')} IN (SELECT {_norm('email')} FROM members WHERE email IS NOT NULL)
         AS normalised_match,
       count(*) AS events
FROM activity_log a
WHERE a.email_du_membre IS NOT NULL
  AND a.email_du_membre NOT IN (SELECT email FROM members WHERE email IS NOT NULL)
GROUP BY a.email_du_membre"""

MEMBERS_UPSERT = f"""
SELECT email, first_name, last_name, status, created_at FROM (
  SELECT {_norm('email')} AS email, first_name, last_name, status, created_at,
         row_number() OVER (PARTITION BY {_norm('email')} ORDER BY created_at DESC NULLS LAST,
                            status DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST) AS rk
  FROM members) WHERE rk = 1"""

REMINDER_LIST = f"""
WITH q AS (SELECT {_norm('email_du_membre')} AS email, max(CAST({ts_sql('fait_le')} AS DATE)) AS last_event
           FROM activity_log
           WHERE export_date <= {D} AND programme = {P} AND {sec_sql('duree_action')} NOT IN (0, 3600)
             AND {ts_sql('fait_le')} IS NOT NULL
           GROUP BY 1),
p AS (SELECT {_norm('email')} AS email, numero_groupe AS group_number, min(full_name) AS full_name
      FROM roster WHERE {_norm('email')} IS NOT NULL AND {_norm('email')} <> '' GROUP BY 1, 2)
SELECT p.email, p.group_number, p.full_name, q.last_event,
       CAST(date_diff('day', q.last_event, {D}) AS INTEGER) AS days_idle
FROM p LEFT JOIN q ON p.email = q.email
WHERE q.last_event IS NULL OR date_diff('day', q.last_event, {D}) > 4"""

COHORT_RETENTION_CURVE = f"""
WITH m AS (SELECT email, numero_groupe AS group_number, min(date_acces) AS start FROM roster
           WHERE email IS NOT NULL AND date_acces IS NOT NULL GROUP BY 1, 2),
w AS (SELECT * FROM (VALUES (1), (2), (4), (8)) t(week)),
e AS (SELECT m.email, m.group_number, m.start, w.week FROM m, w WHERE m.start + (7 * w.week + 6) <= {D}),
l AS (SELECT email_du_membre, CAST({ts_sql('fait_le')} AS DATE) AS day FROM activity_log
      WHERE export_date <= {D} AND {login_sql()} AND {ts_sql('fait_le')} IS NOT NULL)
SELECT e.group_number, e.week, count(*) AS eligible,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM l WHERE l.email_du_membre = e.email
                                      AND l.day BETWEEN e.start + 7 * e.week AND e.start + 7 * e.week + 6))
         AS retained,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM l WHERE l.email_du_membre = e.email
                                      AND l.day BETWEEN e.start + 7 * e.week AND e.start + 7 * e.week + 6))
         / count(*) AS retention
FROM e GROUP BY 1, 2"""

_CHAPTER = r"CAST(split_part(nullif(regexp_extract({c}, '\d+\.\d+'), ''), '.', 1) AS BIGINT)"

LESSON_FUNNEL = f"""
WITH v AS (SELECT programme, email_du_membre AS email, {_CHAPTER.format(c='action')} AS chapter FROM activity_log
           WHERE export_date <= {D} AND starts_with(action, 'Consultation de la leçon')
             AND email_du_membre IS NOT NULL AND programme IS NOT NULL),
v2 AS (SELECT * FROM v WHERE chapter IS NOT NULL),
top AS (SELECT programme, email, max(chapter) AS top FROM v2 GROUP BY 1, 2),
ch AS (SELECT DISTINCT programme, {_CHAPTER.format(c='lesson')} AS chapter FROM curriculum
       WHERE {_CHAPTER.format(c='lesson')} IS NOT NULL
       UNION SELECT DISTINCT programme, chapter FROM v2)
SELECT ch.programme, ch.chapter,
       (SELECT count(DISTINCT email) FROM v2 WHERE v2.programme = ch.programme AND v2.chapter = ch.chapter) AS viewers,
       (SELECT count(*) FROM top WHERE top.programme = ch.programme AND top.top >= ch.chapter) AS reached
FROM ch"""

_KNOWN = f"""runs AS (SELECT DISTINCT export_date AS run_date FROM activity_log),
q AS (SELECT {_norm('email_du_membre')} AS email, export_date, max(CAST({ts_sql('fait_le')} AS DATE)) AS day
      FROM activity_log WHERE programme = {P} AND {sec_sql('duree_action')} NOT IN (0, 3600)
      AND {ts_sql('fait_le')} IS NOT NULL GROUP BY 1, 2)"""

FOLLOW_UP_HISTORY = f"""
WITH {_KNOWN},
m AS (SELECT {_norm('email')} AS email, numero_groupe AS group_number, min(date_acces) AS access
      FROM roster WHERE {_norm('email')} <> '' GROUP BY 1, 2),
s AS (SELECT r.run_date, m.group_number, m.email, max(q.day) AS last_event
      FROM runs r JOIN m ON m.access <= r.run_date
      LEFT JOIN q ON q.email = m.email AND q.export_date <= r.run_date GROUP BY 1, 2, 3)
SELECT run_date, group_number, count(*) AS members,
       count(*) FILTER (WHERE run_date - last_event <= 4) AS active,
       count(*) FILTER (WHERE run_date - last_event > 4) AS to_remind,
       count(*) FILTER (WHERE last_event IS NULL) AS no_activity
FROM s GROUP BY 1, 2"""

REMINDER_EFFECT = f"""
WITH {_KNOWN},
m AS (SELECT {_norm('email')} AS email, min(date_acces) AS access FROM roster WHERE {_norm('email')} <> '' GROUP BY 1),
s AS (SELECT r.run_date, m.email, coalesce(r.run_date - max(q.day) > 4, true) AS listed
      FROM runs r JOIN m ON m.access <= r.run_date
      LEFT JOIN q ON q.email = m.email AND q.export_date <= r.run_date GROUP BY 1, 2),
l AS (SELECT {_norm('email_du_membre')} AS email, CAST({ts_sql('fait_le')} AS DATE) AS day, count(*) AS n
      FROM activity_log WHERE export_date <= {D} AND {login_sql()} AND {ts_sql('fait_le')} IS NOT NULL GROUP BY 1, 2),
c AS (SELECT s.run_date, s.email, s.listed,
             NOT bool_or(s.listed) OVER (PARTITION BY s.email ORDER BY s.run_date) AS never,
             coalesce((SELECT sum(n) FROM l WHERE l.email = s.email AND l.day BETWEEN s.run_date + 1 AND s.run_date + 7), 0) AS logins
      FROM s)
SELECT r.run_date, count(*) FILTER (WHERE listed) AS listed, avg(logins) FILTER (WHERE listed) AS listed_avg_logins,
       count(*) FILTER (WHERE never) AS never_listed, avg(logins) FILTER (WHERE never) AS never_avg_logins
FROM runs r LEFT JOIN c ON c.run_date = r.run_date WHERE r.run_date + 7 < {D} GROUP BY 1"""

QUIZ_PROGRESS_CONSISTENCY = """
WITH h AS (SELECT DISTINCT ON (email, snapshot_date) email, snapshot_date, members_progression_rate AS p,
                  total_number_of_quiz_answered_by_the_member AS a, total_quiz_amount_on_this_program AS t
           FROM progression_history),
c AS (SELECT email, snapshot_date, lag(snapshot_date) OVER w AS prev_snapshot_date, CAST(p - lag(p) OVER w AS BIGINT) AS progress_delta,
             CAST(a - lag(a) OVER w AS BIGINT) AS answered_delta, CAST(t - lag(t) OVER w AS BIGINT) AS available_delta
      FROM h WINDOW w AS (PARTITION BY email ORDER BY snapshot_date))
SELECT * FROM c WHERE progress_delta < 0 OR answered_delta < 0 OR available_delta < 0"""
