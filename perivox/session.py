"""Spark session and checkpoint-folder helpers."""

from __future__ import annotations

import atexit
import contextlib
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

# Scratch folders that this process made and has not deleted, with the Hadoop
# objects that delete them (they outlive a stopped session).
_scratch: dict[str, tuple[object, object]] = {}

# Session settings the jobs are tuned for.  Adaptive execution re-plans joins
# from runtime sizes (broadcasting a side only once it is measured small) and
# splits skewed join partitions; the window-limit threshold lets Spark push the
# per-label caps of the review tables below the shuffle.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.optimizer.windowGroupLimitThreshold": "10000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Python call sites are captured for error messages on every DataFrame
    # call; plans with hundreds of calls pay seconds of driver time for it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "perivox",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextlib.contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """A session setting for the jobs that run inside the ``with`` block."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job scratch tables.

    Uses the folder the cluster names in ``spark.checkpoint.dir`` (or one set
    with ``setCheckpointDir``).  Only a local session without one gets a fresh
    folder of its own; on a cluster the setting is required, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif _is_local(spark):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="perivox-ckpt-"))
        else:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage")
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run's tables.

    It is deleted when the process ends, or earlier with ``discard``.
    """
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
    _scratch[path] = (spark._jvm.org.apache.hadoop.fs.Path(path),
                      spark.sparkContext._jsc.hadoopConfiguration())
    return path


def discard(*paths: str) -> None:
    """Delete scratch folders once no result reads them any more.

    Only folders made by ``scratch_path`` in this process are touched.
    """
    for path in paths:
        if path in _scratch:
            folder, configuration = _scratch.pop(path)
            folder.getFileSystem(configuration).delete(folder, True)


@atexit.register
def _discard_all() -> None:
    with contextlib.suppress(Exception):  # the JVM may have ended first
        discard(*_scratch)


def write_scratch(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Write ``df`` once as Parquet under the checkpoint root and read it back.

    Cuts the lineage like ``checkpoint()``, but computes the plan a single
    time and stores it columnar; the folder is on the shared checkpoint
    storage, so losing an executor loses nothing.  Returns the frame and its
    folder, for ``discard``.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def materialize(df: DataFrame, name: str) -> DataFrame:
    """``write_scratch`` for a table that is needed until the process ends."""
    return write_scratch(df, name)[0]
