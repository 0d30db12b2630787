"""Folder operations on the cluster file system, and job workspaces.

Everything goes through Hadoop's ``FileSystem`` of the session, so the same
code works on a local disk, HDFS or an object store. Replacing a folder is a
staged swap: the new contents are written completely to a sibling folder
first and only then moved into place, so a failed write never leaves a
partial or empty table behind.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _hadoop_path(spark: SparkSession, path: str):
    return _jvm(spark).org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return _hadoop_path(spark, path).getFileSystem(conf)


def path_exists(spark: SparkSession, path: str) -> bool:
    return bool(_fs(spark, path).exists(_hadoop_path(spark, path)))


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified form of ``path`` (with scheme), as Spark reports file paths."""
    return str(_fs(spark, path).makeQualified(_hadoop_path(spark, path)).toString())


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create ``path`` and any missing parent folders."""
    _fs(spark, path).mkdirs(_hadoop_path(spark, path))


def list_children(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """``(name, is_directory)`` of the direct children of a folder."""
    fs = _fs(spark, path)
    return [
        (status.getPath().getName(), bool(status.isDirectory()))
        for status in fs.listStatus(_hadoop_path(spark, path))
    ]


def first_line(spark: SparkSession, path: str) -> str:
    """The first line of a UTF-8 text file, without its end; empty for an empty file."""
    io = _jvm(spark).java.io
    stream = _fs(spark, path).open(_hadoop_path(spark, path))
    try:
        return io.BufferedReader(io.InputStreamReader(stream, "UTF-8")).readLine() or ""
    finally:
        stream.close()


def rename(spark: SparkSession, source: str, target: str) -> None:
    fs = _fs(spark, source)
    if not fs.rename(_hadoop_path(spark, source), _hadoop_path(spark, target)):
        raise OSError(f"could not move {source} to {target}")


def delete_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job created in this run."""
    _fs(spark, path).delete(_hadoop_path(spark, path), True)


def staging_path(target: str, tag: str = "staging") -> str:
    """A fresh hidden sibling of ``target``; Spark readers skip names starting with ``_``."""
    parent, _, name = target.rstrip("/").rpartition("/")
    # No "=" in the name: readers would take such a folder for a partition.
    return f"{parent}/_{name.replace('=', '_')}.{tag}-{uuid.uuid4().hex}"


def swap_into_place(spark: SparkSession, staged: str, target: str) -> None:
    """Move a completely written folder to ``target``, replacing what was there.

    The previous contents are first moved aside under a name made in this
    call, then the staged folder takes its place, then the moved-aside copy
    is removed. Readers see either the old or the new complete folder; the
    window between the two moves is one metadata operation. One writer per
    table at a time is assumed.
    """
    parent = target.rstrip("/").rpartition("/")[0]
    make_dirs(spark, parent)
    replaced = None
    if path_exists(spark, target):
        replaced = staging_path(target, "replaced")
        rename(spark, target, replaced)
    try:
        rename(spark, staged, target)
    except Exception:
        if replaced is not None:
            rename(spark, replaced, target)
        raise
    if replaced is not None:
        delete_own_folder(spark, replaced)


def restore_interrupted_swap(spark: SparkSession, target: str) -> bool:
    """Put back a table that a stopped swap left moved aside; True when restored.

    Only writers call this (one writer per table): if ``target`` is missing
    and exactly one moved-aside copy of it exists, that copy returns.
    """
    if path_exists(spark, target):
        return False
    parent, _, name = target.rstrip("/").rpartition("/")
    if not path_exists(spark, parent):
        return False
    prefix = f"_{name.replace('=', '_')}.replaced-"
    copies = [n for n, is_dir in list_children(spark, parent) if is_dir and n.startswith(prefix)]
    if len(copies) != 1:
        return False
    rename(spark, f"{parent}/{copies[0]}", target)
    return True


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name a shared file system. Only a
    local-mode session without the setting gets a private temporary folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    local = tempfile.mkdtemp(prefix="custlake-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh, empty folder for one job run under the checkpoint root."""
    path = f"{checkpoint_root(spark)}/custlake/{name}-{uuid.uuid4().hex[:12]}"
    make_dirs(spark, path)
    return path
