"""Session settings and the shared workspace that writing jobs use.

Jobs that write lake tables (loads, publishes, snapshots, streams, result
history) need a folder every executor can reach.  It is taken, in order, from
the session setting ``spark.lakecheck.workspace``, then from the checkpoint
directory of the cluster (``spark.checkpoint.dir`` or the SparkContext's
checkpoint dir).  Only a local-mode session without either gets a private
temporary folder, which is then also registered as its checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORKSPACE_CONF = "spark.lakecheck.workspace"


def build_session(
    master: str | None = "local[*]",
    app_name: str = "lakecheck",
    shuffle_partitions: int | None = 8,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings lakecheck relies on.

    UTC session zone (timestamps are zone-free), AQE with partition coalescing
    and skew handling, no web UI and no console progress bars.  With
    ``master=None`` the master comes from ``spark-submit`` or the environment;
    with ``shuffle_partitions=None`` the cluster's setting is kept (AQE then
    coalesces partitions to its advisory size).
    """
    builder = SparkSession.builder if master is None else SparkSession.builder.master(master)
    builder = (
        builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def workspace(spark: SparkSession) -> str:
    """Return the shared root folder for tables that jobs write."""
    root = spark.conf.get(WORKSPACE_CONF, None)
    if root:
        return root.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {WORKSPACE_CONF} or spark.checkpoint.dir to a shared folder; "
            "a machine-local folder is not reachable from every executor"
        )
    root = tempfile.mkdtemp(prefix="lakecheck-")
    spark.sparkContext.setCheckpointDir(root + "/checkpoints")
    spark.conf.set(WORKSPACE_CONF, root)
    return root


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the workspace for one job run."""
    return f"{workspace(spark)}/{label}-{uuid.uuid4().hex[:12]}"
