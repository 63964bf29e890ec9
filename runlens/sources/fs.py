"""Small Hadoop FileSystem helpers (work on local disk, HDFS and object
stores alike, through the session's Hadoop configuration)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def matches(spark: SparkSession, pattern: str) -> bool:
    """Whether anything matches a glob pattern."""
    fs, hpath = _fs_and_path(spark, pattern)
    return bool(fs.globStatus(hpath))


def list_files(spark: SparkSession, pattern: str) -> list[tuple[str, int, int]]:
    """Location, size and whole-second modification time of every file that
    matches a glob pattern, empty files and names beginning with ``_`` or
    ``.`` included (Spark's own listings leave these out)."""
    fs, hpath = _fs_and_path(spark, pattern)
    return [(st.getPath().toString(), st.getLen(), st.getModificationTime() // 1000)
            for st in fs.globStatus(hpath) or [] if st.isFile()]


def first_files(spark: SparkSession, pattern: str) -> dict[str, str]:
    """Name of the first file in every non-empty folder that matches a glob
    pattern. A folder whose content Spark has replaced has another one."""
    fs, hpath = _fs_and_path(spark, pattern)
    found = {}
    for st in fs.globStatus(hpath) or []:
        files = fs.listStatus(st.getPath())
        if len(files):
            found[st.getPath().toString()] = files[0].getPath().getName()
    return found


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created earlier in the same run (for
    example a staging table once its contents are written elsewhere)."""
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)
