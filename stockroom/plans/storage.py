"""File-system operations on table locations through Hadoop's ``FileSystem`` API.

Going through the session's Hadoop configuration makes the same calls work on a local disk, HDFS or an
object store. Only the refresh job and the report publisher use this, to list the partitions they wrote
and to remove the scratch directories they created themselves.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def qualified(spark: SparkSession, path: str) -> str:
    """The path with its file system, as :func:`list_dirs` gives it."""
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toString()


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty file unless it exists."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        fs.create(p).close()


def create_new(spark: SparkSession, path: str) -> bool:
    """Create an empty file; ``False`` if there is one already."""
    fs, p = _fs(spark, path)
    return bool(fs.createNewFile(p))


def modified(spark: SparkSession, path: str) -> float:
    """When a file was last changed, in seconds since 1970; now, if it is gone."""
    fs, p = _fs(spark, path)
    return fs.getFileStatus(p).getModificationTime() / 1000 if fs.exists(p) else time.time()


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in a folder; none if there is no folder."""
    fs, p = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isFile()] if fs.exists(p) else []


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Full paths of the sub-directories of ``path`` (hidden ``_``/``.`` entries skipped)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and not name.startswith(("_", ".")):
            out.append(status.getPath().toString())
    return sorted(out)


def rename_own(spark: SparkSession, src: str, dst: str, owner: "ScratchDirs") -> None:
    """Move a directory this run created to ``dst`` (a cheap metadata operation on most file systems)."""
    if src not in owner.created and not any(src.startswith(c + "/") for c in owner.created):
        raise ValueError(f"refusing to move {src!r}: not created by this run")
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not move {src!r} to {dst!r}")


def remove_own(spark: SparkSession, path: str, owner: "ScratchDirs") -> None:
    """Recursively delete ``path``; only paths created by ``owner`` in this run may be removed."""
    if path not in owner.created:
        raise ValueError(f"refusing to remove {path!r}: not created by this run")
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
    owner.created.discard(path)


class ScratchDirs:
    """Tracks the directories one run creates, so that it removes nothing else."""

    def __init__(self) -> None:
        self.created: set[str] = set()

    def new(self, parent: str, prefix: str) -> str:
        path = join(parent, f"{prefix}-{uuid.uuid4().hex[:12]}")
        self.created.add(path)
        return path

    def claim(self, path: str) -> str:
        self.created.add(path)
        return path


def join(*parts: str) -> str:
    head, *rest = parts
    return "/".join([head.rstrip("/")] + [p.strip("/") for p in rest])


def scratch_root(spark: SparkSession) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir), if any."""
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf:
        return conf
    try:
        conf = spark.conf.get("spark.checkpoint.dir")
    except Exception:
        conf = None
    if conf:
        return conf
    return spark.sparkContext.getCheckpointDir()
