"""Spark session and shared work folder.

Jobs that write tables, checkpoints or stream state put them under
the folder the cluster names in `spark.checkpoint.dir`. Only a local session
without that setting (tests, a laptop) gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "paceline") -> SparkSession:
    """A local session configured like the clusters the jobs target (UTC, AQE on, no UI)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


# Runtime key remembering the folder a local session without a checkpoint folder was given.
_LOCAL_ROOT_KEY = "paceline.localWorkRoot"


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Read from `spark.checkpoint.dir`; a local session without it gets a new
    folder, which is then also used as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(_LOCAL_ROOT_KEY, None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if root:
        _use_for_checkpoints(spark, root)
        return root.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="paceline-")
    spark.conf.set(_LOCAL_ROOT_KEY, root)
    _use_for_checkpoints(spark, root)
    return root


def _use_for_checkpoints(spark: SparkSession, root: str) -> None:
    """Make `root` the context's checkpoint folder when the setting arrived after start-up."""
    try:
        context = spark.sparkContext
    except Exception:
        return  # a Spark Connect session has no SparkContext; its server owns the setting
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)


def job_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the work root for one job run."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
