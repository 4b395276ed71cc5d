"""Session helpers: building a session and finding shared storage for job output.

Jobs write their tables under the folder the cluster names in
``spark.checkpoint.dir``.  On a cluster that folder must be shared storage
(HDFS, S3, ...); a machine-local folder is only created when the session runs
in local mode and no folder was configured.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_DEFAULT: dict[str, str] = {}


def build_session(master: str | None = None, app: str = "tessellate", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    ``master`` is left to ``spark-submit`` when not given.  On a cluster, raise
    ``shuffle_partitions`` so one partition stays around 100-200 MB; adaptive
    execution coalesces small ones and splits skewed joins.
    """
    builder = SparkSession.builder
    if master:
        builder = builder.master(master)
    builder = (
        builder
        .appName(app)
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


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).  Only
    a local-mode session with nothing configured gets a fresh temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            root = current
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs need a shared folder for their output")
        key = spark.sparkContext.applicationId
        if key not in _LOCAL_DEFAULT:
            _LOCAL_DEFAULT[key] = tempfile.mkdtemp(prefix="tessellate-")
        root = _LOCAL_DEFAULT[key]
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of ``job`` under the shared root."""
    return f"{checkpoint_root(spark)}/tessellate/{job}/{uuid.uuid4().hex}"


def reliable_checkpoint(df):
    """``df.checkpoint()`` into the shared checkpoint folder (made sure to exist first).

    Cuts the lineage: later stages read the saved rows, and a lost executor costs
    a re-read instead of a recomputation of everything before.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
