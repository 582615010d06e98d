"""Session helpers: a tuned ``SparkSession`` and the shared work folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on. AQE re-plans joins from runtime sizes (broadcast only
# when the measured side is small, split skewed partitions otherwise); timestamps
# are wall-clock times without a zone, so the session zone must not shift them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "cohortlens",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` applied.

    On a cluster leave ``master`` unset so the launcher decides; size
    ``shuffle_partitions`` to the data (about 128-256 MB per partition).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Return the folder for checkpoints and intermediate tables.

    It is the session's ``spark.checkpoint.dir``, or else the checkpoint folder
    set on the context. In local mode, where one machine does all the work, a
    missing folder is replaced with a fresh temporary one; on a cluster it is an
    error, and so is a folder that only one machine can see.
    """
    context = spark.sparkContext
    local = context.master.split("[")[0] == "local"
    value = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not value:
        if not local:
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
        value = tempfile.mkdtemp(prefix="cohortlens-")
    if not local and re.match(r"(file:/*)?/(tmp|var/tmp)(/|$)", value) and not context.master.startswith("local-cluster"):
        raise RuntimeError(f"spark.checkpoint.dir is {value}, a folder of one machine; "
                           "name one that every executor can reach")
    if not context.getCheckpointDir():
        context.setCheckpointDir(value)
    return value


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under :func:`shared_dir` for one run of a job."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"
