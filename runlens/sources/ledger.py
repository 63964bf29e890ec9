"""File ledgers: which files a load or cleaning pass has processed, with the
signature (size, whole-second mtime) they had then.

A ledger is stored as a series of complete snapshots, ``<dir>/snapshot=<n>``.
A snapshot is written to its own folder and counts only once Spark has
committed it (``_SUCCESS`` present), so a job stopped mid-write leaves the
previous snapshot in force. Readers take the newest committed snapshot.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import fs
from .tables import FILE_SCHEMA


def _committed(spark: SparkSession, ledger_dir: str) -> list[str]:
    names = [d for d in fs.list_dirs(spark, ledger_dir) if d.startswith("snapshot=")]
    return [d for d in names if fs.exists(spark, f"{ledger_dir}/{d}/_SUCCESS")]


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """The newest committed ledger snapshot (empty when there is none)."""
    snaps = _committed(spark, ledger_dir)
    if not snaps:
        return spark.createDataFrame([], FILE_SCHEMA)
    return spark.read.schema(FILE_SCHEMA).parquet(f"{ledger_dir}/{snaps[-1]}")


def snapshot_number(spark: SparkSession, ledger_dir: str) -> int:
    """Number of the newest committed snapshot, 1 when there is none. It
    changes only when a load or cleaning pass has ended."""
    snaps = _committed(spark, ledger_dir)
    return int(snaps[-1].split("=")[1]) if snaps else 1


def write_ledger(ledger: DataFrame, ledger_dir: str) -> str:
    """Write ``ledger`` as a new snapshot; it replaces the previous one only
    once completely written."""
    spark = ledger.sparkSession
    previous = _committed(spark, ledger_dir)
    number = max([int(time.time() * 1000)] + [int(s.split("=")[1]) + 1 for s in previous])
    path = f"{ledger_dir}/snapshot={number:015d}"
    ledger.select("path", "size", "mtime").write.mode("error").parquet(path)
    return path


def changed_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Listed files with no ledger row of the same path, size and mtime:
    ``new`` when the ledger lacks the path, else ``changed``. Paths are
    compared as strings."""
    seen = ledger.select("path", F.col("size").alias("_lsize"), F.col("mtime").alias("_lmtime"))
    return (files.join(seen, "path", "left")
            .where(F.col("_lsize").isNull() | (F.col("_lsize") != F.col("size"))
                   | (F.col("_lmtime") != F.col("mtime")))
            .select("path", "size", "mtime",
                    F.when(F.col("_lsize").isNull(), "new").otherwise("changed").alias("reason")))


def upsert(ledger: DataFrame, done: DataFrame) -> DataFrame:
    """Ledger after recording ``done`` files: their newest signature replaces
    the old one; other rows stay."""
    done = done.select("path", "size", "mtime")
    return ledger.join(done.select("path"), "path", "left_anti").unionByName(done)


def stale_entries(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Ledger rows whose path string equals no listed path."""
    return ledger.join(files.select("path"), "path", "left_anti").select("path", "size", "mtime")


# Reference SQL (DuckDB) over the listing and the load ledger.
CHANGED_FILES_SQL = """
SELECT f.path, f.size, f.mtime, CASE WHEN l.path IS NULL THEN 'new' ELSE 'changed' END AS reason
FROM log_files f LEFT JOIN load_ledger l ON f.path = l.path
WHERE l.path IS NULL OR l.size <> f.size OR l.mtime <> f.mtime"""

LEDGER_UPSERT_SQL = f"""
WITH changed AS ({CHANGED_FILES_SQL})
SELECT path, size, mtime FROM load_ledger WHERE path NOT IN (SELECT path FROM changed)
UNION ALL SELECT path, size, mtime FROM changed"""

STALE_LEDGER_ENTRIES_SQL = """
SELECT path, size, mtime FROM load_ledger WHERE path NOT IN (SELECT path FROM log_files)"""
