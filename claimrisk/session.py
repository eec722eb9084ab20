"""Spark session settings and shared work folders.

Jobs that persist intermediate tables or models write them below the folder the
cluster names in ``spark.checkpoint.dir``; that folder is meant to be shared by all
executors. A default is only set when the setting is absent (local runs and tests).
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

DEFAULT_CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Per-claim stream state grows with the number of open claims: keep it on local disk
    # (RocksDB) rather than in executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app_name: str = "claimrisk",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONFIG)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a local one only when none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="claimrisk-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def _shared_root(spark: SparkSession) -> str:
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    # getCheckpointDir appends a per-application folder; use its parent.
    return os.path.dirname(ensure_checkpoint_dir(spark).rstrip("/"))


def work_folder(spark: SparkSession, *parts: str) -> str:
    """A folder for a job's persisted outputs under the shared checkpoint root."""
    return "/".join([_shared_root(spark), "claimrisk", *parts])


def hadoop_path(spark: SparkSession, path: str):
    """(Hadoop's Path class, the path and its file system), whatever store it names."""
    path_class = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    hpath = path_class(path)
    return path_class, hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def input_fingerprint(spark: SparkSession, *paths: str) -> str:
    """A short tag identifying a set of input files by full path, size and modification time.

    Jobs use it to name the folder of what they save for later jobs, so that those find it for
    the same inputs and make their own for others. Files are listed by the store that holds
    them, so replaced data gives a new tag anywhere. The library version is part of the tag.
    """
    from claimrisk import __version__
    digest = hashlib.sha1(__version__.encode())
    for path in paths:
        _, hpath, fs = hadoop_path(spark, path)
        digest.update(str(fs.makeQualified(hpath)).encode())
        if fs.exists(hpath):
            files, found = fs.listFiles(hpath, True), []
            while files.hasNext():
                f = files.next()
                found.append(f"{f.getPath()}:{f.getLen()}:{f.getModificationTime()}")
            digest.update("\n".join(sorted(found)).encode())
    return digest.hexdigest()[:16]


def source_tag(spark: SparkSession, path: str) -> str:
    """A short tag of a path alone, which stays the same while files arrive there."""
    _, hpath, fs = hadoop_path(spark, path)
    return hashlib.sha1(str(fs.makeQualified(hpath)).encode()).hexdigest()[:16]


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def fresh_folder(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder under the work folder, for outputs of one run of a job."""
    import uuid
    return work_folder(spark, *parts, f"run-{uuid.uuid4().hex[:12]}")


def publish_once(spark: SparkSession, folder: str, write) -> str:
    """The folder of a saved artifact, written by ``write(path)`` if there is none yet.

    Every writer uses a folder of its own below ``folder``. A small pointer file, which can only
    be created once, then names the one that counts. Nothing is renamed, so an artifact is whole as
    soon as it can be found, on object stores too; of two racing writers the first one wins and
    the other's copy is left unused.
    """
    import time
    import uuid
    path_class, pointer, fs = hadoop_path(spark, f"{folder}/CURRENT")
    if not fs.exists(pointer):
        name = f"copy-{uuid.uuid4().hex[:12]}"
        write(f"{folder}/{name}")
        try:
            out = fs.create(pointer, False)
        except Py4JJavaError:
            if not fs.exists(pointer):  # not another writer's doing
                raise
        else:
            out.write(bytearray(f"{name}\n".encode()))
            out.close()
    for _ in range(100):
        stream = fs.open(pointer)
        name = bytes(stream.readAllBytes()).decode()
        stream.close()
        if name.endswith("\n"):
            return f"{folder}/{name.strip()}"
        time.sleep(0.1)  # its writer has created it and is about to fill it
    raise RuntimeError(f"{folder}/CURRENT was never filled: its writer was lost; remove that file")
