"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from functools import wraps

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "curata",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution on, the UTC zone and the web UI off."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session (spark.checkpoint.dir).

    When the setting is absent and Spark runs in local mode, a fresh local
    folder is made and set; on a cluster an absent setting is an error, because
    a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="curata-checkpoints-")
    sc.setCheckpointDir(local)
    return local


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of a job, under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/curata-runs/{job}-{uuid.uuid4().hex}"


def brief_shuffles(job):
    """Decorates a job (spark, ...) of many rounds: each of its queries removes its shuffle files when it ends.

    Otherwise Spark keeps them until their DataFrames are garbage, and they can fill the disks.
    """
    @wraps(job)
    def run(spark: SparkSession, *args, **kwargs):
        key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
        before = spark.conf.get(key)
        spark.conf.set(key, "true")
        try:
            return job(spark, *args, **kwargs)
        finally:
            spark.conf.set(key, before)

    return run


def spread(df, key: str):
    """Spread rows over task_slots partitions by a hash of key, ahead of a compute-heavy Python stage.

    Partitioning on a hash expression (not the bare key) keeps the explicit
    partition count even when the input is already partitioned by the key,
    so adaptive execution cannot fold a small but expensive input into one task.
    """
    from pyspark.sql import functions as F
    return df.repartition(task_slots(df.sparkSession), F.xxhash64(F.col(key)))


def task_slots(spark: SparkSession) -> int:
    """Partitions to spread compute-heavy Python stages over: the session's parallelism.

    Used with an explicit repartition before a scoring kernel, because adaptive
    execution would otherwise coalesce small (but expensive) inputs into one task.
    """
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(spark.sparkContext.defaultParallelism, shuffle)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python tasks, like `--py-files`, once per application.

    The package folder is zipped into a new temporary file on the machine that
    runs the Spark driver, and Spark distributes it to every executor.
    """
    import os
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="curata-pyfiles-")
    archive = os.path.join(folder, "curata.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
