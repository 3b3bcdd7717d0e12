"""Session helpers: building a session and finding shared folders for job output.

Jobs that write (models, exported factors, ingested tables, stream progress)
put their files under the folder the cluster names in ``spark.checkpoint.dir``.
That folder is shared storage on a cluster, so output and checkpoints survive
the loss of an executor. Only a local-mode session without that setting gets a
private folder of its own, created once per session.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "cinefactor", shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create or reuse a session configured for the jobs in this package."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _conf_value(spark: SparkSession, key: str) -> str | None:
    value = spark.sparkContext.getConf().get(key, None)
    if not value:
        value = spark.conf.get(key, None)
    return value or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering it with the SparkContext.

    The folder comes from ``spark.checkpoint.dir``. When that is unset and the
    session runs in local mode, a private folder is created; on a cluster an
    unset value is an error, because a machine-local folder would not survive
    the loss of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = _conf_value(spark, _CHECKPOINT_KEY)
    if configured is None:
        if current:
            return _parent_of_context_dir(current)
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage so that "
                "checkpoints and job output survive executor loss")
        configured = tempfile.mkdtemp(prefix="cinefactor-checkpoints-")
        spark.conf.set(_CHECKPOINT_KEY, configured)
    if not current:
        sc.setCheckpointDir(configured)
    return configured


def _parent_of_context_dir(context_dir: str) -> str:
    # SparkContext appends a per-application folder to the configured one.
    return context_dir.rstrip("/").rsplit("/", 1)[0]


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path, under the shared checkpoint folder, for one run of a job."""
    root = ensure_checkpoint_dir(spark)
    return os.path.join(root, "cinefactor-work", f"{name}-{uuid.uuid4().hex[:12]}")
