"""Storage of derived tables in the shared workspace folder.

Jobs write their tables under a workspace on shared storage: the setting
``curatio.workspace`` when given, else a ``curatio`` folder inside the cluster's
checkpoint folder (``spark.checkpoint.dir``).  On a cluster one of the two must be
set; only a local-mode session without either gets a fresh local folder.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

WORKSPACE_CONF = "curatio.workspace"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; set to a new local folder only in local mode when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir (or curatio.workspace) to a shared folder")
    local = tempfile.mkdtemp(prefix="curatio-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def workspace(spark: SparkSession) -> str:
    """Root folder of derived tables for this session."""
    root = spark.conf.get(WORKSPACE_CONF, None)
    if root:
        return root.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return f"{base.rstrip('/')}/curatio"


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_fs(spark, path)
    return bool(fs.exists(p))


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Short digest of the inputs' file listings (path, length, modification time).

    Derived tables are stored under this digest, so a changed input gets new tables.
    """
    h = hashlib.sha256()
    for path in paths:
        fs, p = _hadoop_fs(spark, path)
        h.update(path.encode())
        if not fs.exists(p):
            h.update(b"missing")
            continue
        it = fs.listFiles(p, True)
        entries = []
        while it.hasNext():
            st = it.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
        for e in sorted(entries):
            h.update(e.encode())
    return h.hexdigest()[:16]


def write_marker(spark: SparkSession, path: str, note: str = "") -> None:
    """Write a small completion marker file at ``path`` (no Spark job; the note is its content)."""
    fs, p = _hadoop_fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(note.encode()))
    out.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, p = _hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]
