"""Lapse risk: which recently active members will stop logging in during the
next two weeks.

Training examples are (email, cutoff) pairs at weekly cutoffs: members with a
login in the ``lookback`` days up to the cutoff, labelled 1 when they have no
login in the ``horizon`` days after it. Features describe the recent activity
and progress known at the cutoff. A logistic regression (Spark ML) is fitted
on past cutoffs whose horizon is complete and scores members at the as-of
date.

Events are reduced to one row per (email, day) first; each day then feeds only
the few cutoffs whose windows cover it (at most ``(lookback + horizon) / step``),
so the work grows linearly with the log and no member's history is gathered in
one place.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.config import as_date
from cohortlens.functions import duration_seconds, is_login, parse_french_timestamp
from cohortlens.session import shared_dir

FEATURES = ("logins_7d", "logins_28d", "active_days_28d", "days_since_login", "events_28d",
            "hours_28d", "progress", "progress_gain_28d", "has_account", "has_cohort")


def weekly_cutoffs(first: _dt.date, as_of: _dt.date, lookback: int, step: int) -> list[_dt.date]:
    """Cutoffs every ``step`` days ending at ``as_of``, starting once a full
    look-back window of history exists."""
    out, c = [], as_of
    while c - _dt.timedelta(days=lookback) >= first:
        out.append(c)
        c -= _dt.timedelta(days=step)
    return sorted(out)


def _covering(day: Column, cutoffs: list[_dt.date], lo: int, hi: int) -> Column:
    """Cutoffs c with ``c - hi < day <= c - lo`` (days), as an array to explode."""
    arr = F.array(*[F.lit(c) for c in cutoffs])
    return F.filter(arr, lambda c: (day > F.date_sub(c, hi)) & (day <= F.date_sub(c, lo)))


def lapse_examples(activity_log: DataFrame, members: DataFrame, roster: DataFrame,
                   history: DataFrame, cutoffs: list[_dt.date], lookback: int = 28,
                   horizon: int = 14) -> DataFrame:
    """One row per (email, cutoff) for members with a login in the look-back
    window: the ``FEATURES`` and ``future_logins`` (logins in the horizon)."""
    ts = parse_french_timestamp("fait_le")
    ev = activity_log.where(F.col("email_du_membre").isNotNull() & ts.isNotNull())
    daily = ev.groupBy(F.col("email_du_membre").alias("email"), F.to_date(ts).alias("day"), "export_date").agg(
        F.count_if(is_login("action")).alias("logins"), F.count("*").alias("events"),
        F.coalesce(F.sum(duration_seconds("duree_action")), F.lit(0)).alias("seconds"))
    past = (daily.withColumn("cutoff", F.explode(_covering(F.col("day"), cutoffs, 0, lookback)))
            .where(F.col("export_date") <= F.col("cutoff"))  # later exports were not known yet
            .groupBy("email", "day", "cutoff").agg(*(F.sum(c).alias(c) for c in ("logins", "events", "seconds")))
            .withColumn("age", F.datediff("cutoff", "day")))
    recent = past.groupBy("email", "cutoff").agg(
        F.sum(F.when(F.col("age") < 7, F.col("logins"))).alias("logins_7d"),
        F.sum("logins").alias("logins_28d"),
        F.count_if(F.col("logins") > 0).alias("active_days_28d"),
        F.min(F.when(F.col("logins") > 0, F.col("age"))).alias("days_since_login"),
        F.sum("events").alias("events_28d"),
        (F.sum("seconds") / F.lit(3600.0)).alias("hours_28d"))
    recent = recent.where(F.col("logins_28d") > 0)
    future = (daily.where(F.col("logins") > 0)
              .withColumn("cutoff", F.explode(_covering(F.col("day"), cutoffs, -horizon, 0)))
              .groupBy("email", "cutoff").agg(F.sum("logins").alias("future_logins")))

    # Progress known at each cutoff: the newest copy on or before it, and the
    # change since the newest copy on or before cutoff - lookback.
    copies = history.groupBy("email", "snapshot_date").agg(F.max("members_progression_rate").alias("rate"))
    nxt = F.lead("snapshot_date").over(Window.partitionBy("email").orderBy("snapshot_date"))
    valid = copies.withColumn("_until", F.coalesce(nxt, F.lit(_dt.date(9999, 12, 31))))

    def progress_at(shift: int, name: str) -> DataFrame:
        at = F.filter(F.array(*[F.lit(c) for c in cutoffs]),
                      lambda c: (F.date_sub(c, shift) >= F.col("snapshot_date")) & (F.date_sub(c, shift) < F.col("_until")))
        return valid.select("email", F.explode(at).alias("cutoff"), F.col("rate").alias(name))

    accounts = members.select("email", F.lit(1.0).alias("has_account")).distinct()
    cohorts = (roster.where(F.col("numero_groupe").isNotNull())
               .select("email", F.lit(1.0).alias("has_cohort")).distinct())
    return (recent.join(future, ["email", "cutoff"], "left")
            .join(progress_at(0, "progress"), ["email", "cutoff"], "left")
            .join(progress_at(lookback, "_progress_before"), ["email", "cutoff"], "left")
            .join(accounts, "email", "left").join(cohorts, "email", "left")
            .select("email", "cutoff",
                    *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in
                      ("logins_7d", "logins_28d", "active_days_28d", "events_28d", "hours_28d")],
                    F.col("days_since_login").cast("double").alias("days_since_login"),
                    F.coalesce(F.col("progress").cast("double"), F.lit(0.0)).alias("progress"),
                    F.coalesce(F.col("progress") - F.col("_progress_before"), F.lit(0)).cast("double")
                    .alias("progress_gain_28d"),
                    F.coalesce("has_account", F.lit(0.0)).alias("has_account"),
                    F.coalesce("has_cohort", F.lit(0.0)).alias("has_cohort"),
                    F.coalesce("future_logins", F.lit(0)).cast("long").alias("future_logins")))


def fit_lapse_model(examples: DataFrame, reg_param: float = 0.01):
    """Fit the pipeline (assemble, standardise, logistic regression) on labelled
    examples (``label`` = 1 for a lapse)."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=50),
    ])
    return pipeline.fit(examples)


def lapse_risk_model(activity_log: DataFrame, members: DataFrame, roster: DataFrame, history: DataFrame,
                     as_of=None, horizon: int = 14, lookback: int = 28, step: int = 7,
                     first_day: _dt.date | None = None,
                     validate: bool = False) -> tuple[DataFrame, DataFrame | None]:
    """Train on past weekly cutoffs and score members active at ``as_of``.

    Cutoffs start ``lookback`` days after ``first_day``, by default the log's first export.

    Returns ``(scores, validation)``: scores per email at ``as_of`` with the
    features and ``lapse_probability``; with ``validate``, validation holds the
    held-out area under the ROC curve on the latest labelled cutoff (from a
    model trained on earlier cutoffs only), else it is ``None``.

    The examples are checkpointed to the shared checkpoint folder: the
    optimiser passes over them many times, and the checkpoint both saves
    recomputing the log aggregation and survives the loss of an executor.
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.functions import vector_to_array

    d = as_date(as_of)
    activity_log = activity_log.where(F.col("export_date") <= F.lit(d))
    first_day = first_day or activity_log.agg(F.min("export_date")).first()[0] or d
    cutoffs = weekly_cutoffs(first_day, d, lookback, step)
    examples = lapse_examples(activity_log, members, roster, history, cutoffs, lookback, horizon)
    spark = examples.sparkSession
    shared_dir(spark)
    examples = examples.checkpoint(eager=True)
    labelled = [c for c in cutoffs if c + _dt.timedelta(days=horizon) <= d]
    train = (examples.where(F.col("cutoff").isin(labelled))
             .withColumn("label", (F.col("future_logins") == 0).cast("double")))
    validation = None
    if validate:
        holdout_cutoff = labelled[-1]
        early = fit_lapse_model(train.where(F.col("cutoff") < F.lit(holdout_cutoff)))
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(
            early.transform(train.where(F.col("cutoff") == F.lit(holdout_cutoff))))
        validation = spark.createDataFrame([(holdout_cutoff, float(auc))], "holdout_cutoff date, auc double")
    model = fit_lapse_model(train)
    current = examples.where(F.col("cutoff") == F.lit(d))
    scores = (model.transform(current)
              .select("email", F.col("cutoff").alias("as_of"), *FEATURES,
                      vector_to_array("probability")[1].alias("lapse_probability")))
    return scores, validation
