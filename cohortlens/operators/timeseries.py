"""Generic building blocks over event data: top row per key, calendars, dense
member-by-day grids, previous-event attribution, runs of days and sessions.

All of them are written to stay correct and balanced when one key (a demo
account, a large cohort) holds a large share of the rows: per-key "latest row"
uses a partially aggregated ``max`` over a struct instead of a window, and the
previous-event lookup only windows inside (member, hour) buckets.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.session import shared_dir


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def latest_row(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
               payload: Sequence[str] = (), name: str = "_top") -> DataFrame:
    """One row per ``keys``: the row that is greatest in ``order`` (compared left to
    right, ``NULL`` lowest), carrying ``order`` and ``payload`` fields in a struct
    column ``name``.

    A ``max`` over a struct is aggregated map-side before the shuffle, so a key
    holding a third of the rows still costs one partial row per task; a
    ``row_number`` window would put all of that key's rows in one task.
    """
    fields = [F.col(c) if isinstance(c, str) else c for c in order]
    named = {c for c in order if isinstance(c, str)}
    fields += [F.col(p) for p in payload if p not in named]
    return df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias(name))


def day_range(start: _dt.date, end: _dt.date) -> list[_dt.date]:
    """Dates from ``start`` to ``end`` inclusive; an empty list when ``end < start``."""
    n = (end - start).days
    return [start + _dt.timedelta(days=i) for i in range(n + 1)] if n >= 0 else []


def calendar_column(start: _dt.date, end: _dt.date) -> Column:
    """An array of the dates ``start`` … ``end``, to be exploded. The range is
    validated in Python: ``sequence`` would count down when ``start > end``."""
    if end < start:
        return F.array().cast("array<date>")
    return F.sequence(F.lit(start), F.lit(end))


def dense_grid(pairs: DataFrame, start: _dt.date, end: _dt.date, name_col: str = "full_name",
               null_name_date: bool = True) -> DataFrame:
    """Each row of ``pairs`` repeated for every date ``start`` … ``end`` (column
    ``date``). A generator per row, not a join: no shuffle, nothing broadcast.

    With ``null_name_date`` a row whose ``name_col`` is NULL keeps its rows but
    with a NULL date, as the calendar views report unnamed members.
    """
    grid = pairs.select("*", F.explode(calendar_column(start, end)).alias("date"))
    if null_name_date:
        grid = grid.withColumn("date", F.when(F.col(name_col).isNotNull(), F.col("date")))
    return grid


EVENT_ORDER = ("timestamp_connexion", "action", "programme", "duree_action",
               "email_du_membre", "group_number")


def _in_range(time: str, start: _dt.date, end: _dt.date) -> Column:
    # One use of the time: filters repeat its parsing for each.
    return F.coalesce(F.to_date(time).isin(day_range(start, end)), F.lit(False))


def recent_history(events: DataFrame, start: _dt.date, end: _dt.date, keys: Sequence[str] = ("email_du_membre",)) -> DataFrame:
    """What :func:`recent_events` needs of ``events``: those dated ``start`` to ``end``, and for
    each ``keys`` the latest event before ``start`` (undated ones come first), or else one after
    ``end``. Columns that say nothing about the order of events are NULL, but for ``keys``.

    Recent events are passed on as they are read; only older ones are grouped, so a task
    holds no more than those of its part of the log."""
    recent = _in_range("timestamp_connexion", start, end)
    order = [c for c in EVENT_ORDER if c in events.columns and c not in keys]
    older = F.coalesce(F.to_date("timestamp_connexion") < F.lit(start), F.lit(True))
    other = latest_row(events.where(~recent), keys, [older.alias("_older"), *order]).select(*keys, "_top.*")

    def in_full(rows: DataFrame) -> DataFrame:
        return rows.select(*(F.col(f.name) if f.name in (*keys, *order) else F.lit(None).cast(f.dataType).alias(f.name)
                             for f in events.schema))

    return in_full(events.where(recent)).unionByName(in_full(other))


# Events alike in these are counted alike, whoever of the same name they come from.
FOLLOWING_ORDER = EVENT_ORDER[:4]


def recent_events(events: DataFrame, start: _dt.date, end: _dt.date,
                  order: Sequence[str] = FOLLOWING_ORDER) -> DataFrame:
    """The events with their (``full_name``, ``group_number``): those dated ``start`` to ``end``
    as a struct ``event`` with the ``order`` fields, those before ``start`` and undated ones
    as a struct ``earlier``, later ones as neither.

    Of all but the recent events only the latest matters: leave out the others with
    :func:`recent_history` first. The result is checkpointed, as jobs use it twice.
    """
    event, recent = F.struct(*order), _in_range(order[0], start, end)
    older = F.coalesce(F.to_date(order[0]) < F.lit(start), F.lit(True))
    shared_dir(events.sparkSession)
    return events.select("full_name", "group_number", F.when(recent, event).alias("event"),
                         F.when(older, event).alias("earlier")).checkpoint()


def previous_event_hits(recent: DataFrame, counted: Column, previous_ok: Callable[[Column], Column],
                        order: Sequence[str] = FOLLOWING_ORDER) -> DataFrame:
    """Per ``full_name`` and ``date`` of :func:`recent_events`: the number of events
    (``hits``) that satisfy ``counted`` and whose previous event of the same name (any
    kind, any age) satisfies ``previous_ok``. Days without any are left out.

    Events of a name are totally ordered by ``order`` ascending with NULLs first
    (time first, so undated events come before every dated one). ``previous_ok``
    receives an event as a struct with the ``order`` fields, and ``counted``
    may use those fields only. A repeated event follows its own copy.

    Both conditions are decided before events are put in order, so that each takes over a yes
    or no from the one before it and not a copy of it. Events are put in order within an hour
    of a name; the last one then stands for the hour when hours are put in order. So no task
    sorts more of one busy account than an hour of events.
    """
    time = F.col(order[0])
    in_hour = Window.partitionBy("full_name", "hour").orderBy(*(F.col(c).asc_nulls_first() for c in order))
    so_far = in_hour.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hours = (recent.where(F.col("full_name").isNotNull())
             .select("full_name", F.col("event").isNotNull().alias("in_range"), F.coalesce("event", "earlier").alias("event"))
             .where(F.col("event").isNotNull()).select("full_name", "in_range", "event.*")
             .select("full_name", F.date_trunc("hour", time).alias("hour"), *order,
                     (F.col("in_range") & counted).alias("counts"),
                     F.coalesce(previous_ok(F.struct(*order)), F.lit(False)).alias("ok"))
             .withColumns({"previous": F.lag("ok").over(in_hour), "last": F.lead("ok").over(in_hour).isNull()})
             .withColumns({"hits": F.count_if(F.col("counts") & F.col("previous")).over(so_far),
                           "first_counts": F.first("counts").over(so_far)})
             .where("last").select("full_name", time.alias("time"), "hits", "first_counts", "ok"))
    first_hit = F.col("first_counts") & F.lag("ok").over(Window.partitionBy("full_name").orderBy("time"))
    return (hours.withColumn("hits", F.col("hits") + F.when(first_hit, 1).otherwise(0)).where(F.col("hits") > 0)
            .groupBy("full_name", F.to_date("time").alias("date")).agg(F.sum("hits").alias("hits")))


def longest_runs(days: DataFrame, key: str, date_col: str = "date") -> DataFrame:
    """Per ``key``, the longest run of consecutive dates in ``days`` (distinct
    (key, date) rows): ``longest_streak``, ``streak_start``, ``streak_end`` (the
    latest run among equally long ones) and ``login_days``.

    Consecutive dates share ``date - row_number``; runs are then a grouped count
    and the best run a partial ``max`` over (length, start) -- no collected lists.
    """
    w = Window.partitionBy(key).orderBy(date_col)
    island = F.date_sub(F.col(date_col), F.row_number().over(w).cast("int"))
    runs = (days.withColumn("_island", island)
            .groupBy(key, "_island")
            .agg(F.count("*").alias("_len"), F.min(date_col).alias("_start"),
                 F.max(date_col).alias("_end")))
    return (runs.groupBy(key)
            .agg(F.max(F.struct("_len", "_start", "_end")).alias("_best"),
                 F.sum("_len").alias("login_days"))
            .select(key,
                    F.col("_best._len").cast("int").alias("longest_streak"),
                    F.col("_best._start").alias("streak_start"),
                    F.col("_best._end").alias("streak_end"),
                    F.col("login_days").cast("long").alias("login_days")))
