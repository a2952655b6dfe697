"""Spark session defaults and the shared checkpoint folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "marketlens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    On a cluster pass ``master=None`` and let spark-submit decide; the
    defaults only switch on adaptive execution and pin the session time zone.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            # Local mode runs every task inside the driver JVM.
            builder = builder.config("spark.driver.memory", "12g")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and written tables.

    Reads ``spark.checkpoint.dir`` from the session. Only a local-mode session
    without that setting gets a fresh private folder (as in tests); on a
    cluster the setting is required, because a machine-local folder would not
    survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="marketlens-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path under the checkpoint root; ``unique`` adds a fresh run folder."""
    pieces = [checkpoint_root(spark), *parts]
    if unique:
        pieces.append(uuid.uuid4().hex)
    return os.path.join(*pieces) if not pieces[0].startswith(("hdfs:", "s3", "gs:", "abfs")) \
        else "/".join(pieces)


def absolute(path: str) -> str:
    """``path`` from the root on; addresses with a scheme (``hdfs://...``, ``file:/...``) stay as they are."""
    return path if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:/", path) else os.path.abspath(path)


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """Size and modification time of every file under ``path``, as one string.

    Saved fits are keyed by it, so a changed input is never served a model
    fitted on the old one. Uses the Hadoop file system API, so it works for
    any storage Spark can read.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return "missing"
    files = fs.listFiles(hpath, True)
    parts = []
    while files.hasNext():
        status = files.next()
        parts.append(f"{status.getPath().getName()}:{status.getLen()}:{status.getModificationTime()}")
    return "|".join(sorted(parts))
