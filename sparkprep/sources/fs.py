"""Small filesystem checks through Hadoop's FileSystem API.

These work on any Hadoop-compatible store the cluster uses (HDFS, object
stores, local disk) because they go through the session's own Hadoop
configuration.  Only metadata is touched; no data passes the driver.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a dataset folder carries the writer's ``_SUCCESS`` marker."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form of ``path`` (scheme included)."""
    fs, p = _fs_and_path(spark, path)
    return str(fs.makeQualified(p))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move a finished folder into place; fails if ``dst`` exists."""
    fs, s = _fs_and_path(spark, src)
    _, d = _fs_and_path(spark, dst)
    if fs.exists(d):
        raise FileExistsError(dst)
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def delete(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made itself in this run; no error if it is absent."""
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, True)
