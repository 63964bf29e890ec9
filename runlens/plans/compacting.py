"""Merging the many small files that repeated loads leave in a warehouse.

A month of a table is merged in two steps: its rows are first copied to
``_compaction/<table>/`` in the warehouse, then the month is written anew from
the copy. The copy is emptied last. If a pass stops in between, the next pass or
load finds the copy complete and the month unfinished, and writes it again.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.tables import TABLE_NAMES
from ..sources import fs

#: Bytes of a month for each of which it may have a file, besides the first.
FILE_BYTES = 64 << 20
AT_ONCE = 8  # months of a table that are written at the same time
OPEN_FILES = 4  # months that a task writes side by side

_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Lets tasks write the rows of a few months as they come. Otherwise Spark
    sorts all rows by month first, also where each task has only one. Rows of
    more months than may be open are still sorted."""
    before = spark.conf.get(_OPEN_FILES)
    spark.conf.set(_OPEN_FILES, str(OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FILES, before)


def month_files(spark: SparkSession, table: str, below: str = "load=*/*") -> dict[str, list[int]]:
    """Sizes of the data files of each ``year=Y/month=M`` folder of a table."""
    sizes = defaultdict(list)
    for location, size, _ in fs.list_files(spark, f"{table}/year=*/month=*/{below}"):
        folders, name = location.split("/")[:-1], location.split("/")[-1]
        if name[0] not in "_.":
            at = len(folders) - 1 - below.count("/")
            sizes["/".join(folders[at - 1:at + 1])].append(size)
    return dict(sizes)


def has_many(sizes: list[int]) -> bool:
    return len(sizes) > 1 + sum(sizes) // FILE_BYTES


def _write_month(spark: SparkSession, copy: str, month: str, table: str, size: int) -> None:
    """Replace one month of ``table`` by its copy, with files of twice FILE_BYTES."""
    (spark.read.parquet(f"{copy}/{month}").coalesce(max(1, size // (2 * FILE_BYTES)))
     .write.partitionBy("load").mode("overwrite").option("partitionOverwriteMode", "static")
     .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(f"{table}/{month}"))


def _write_months(spark: SparkSession, copy: str, months: dict[str, list[int]], table: str) -> None:
    with ThreadPoolExecutor(AT_ONCE) as pool:
        for _ in pool.map(lambda month: _write_month(spark, copy, month, table, sum(months[month])), months):
            pass


def _empty(spark: SparkSession, copy: str) -> None:
    spark.createDataFrame([], "load bigint").write.mode("overwrite").parquet(copy)


def finish_stopped(spark: SparkSession, root: str) -> None:
    """Finish what a stopped pass left behind in the warehouse at ``root``.

    A month that was written to its end has a success mark, and so may one that
    an earlier pass merged and this one didn't reach. Both hold all their rows."""
    for name in fs.list_dirs(spark, f"{root}/_compaction"):
        copy, table = f"{root}/_compaction/{name}", f"{root}/{name}"
        if not fs.exists(spark, f"{copy}/_SUCCESS"):
            continue  # stopped while copying: no month was touched
        copied = month_files(spark, copy, "*")
        _write_months(spark, copy, {month: sizes for month, sizes in copied.items() if not fs.exists(spark, f"{table}/{month}/_SUCCESS")}, table)
        if copied:
            _empty(spark, copy)


def compact(spark: SparkSession, root: str, finished_loads: int) -> DataFrame:
    """Merge the files of every table, year and month of the warehouse at
    ``root`` that has more than one, and one more for each FILE_BYTES. Other
    months are left alone.

    Rows of the first ``finished_loads`` loads become one part. Those of a later
    load, which may have stopped part-way, stay in their own, so that its next
    attempt can still replace them. No load may run at the same time.

    Returns per table, year and month with rows: row_count, files_before,
    files_after and bytes_after.
    """
    finish_stopped(spark, root)
    counted, files = [], []
    for name in TABLE_NAMES:
        table, copy = f"{root}/{name}", f"{root}/_compaction/{name}"
        before = month_files(spark, table)
        many = [f"{table}/{month}" for month, sizes in before.items() if has_many(sizes)]
        if many:
            rows = spark.read.option("basePath", table).parquet(*many)
            load = F.when(F.col("load") < finished_loads, 0).otherwise(F.col("load")).cast("bigint")
            (rows.withColumn("load", load).hint("rebalance", "year", "month")
             .write.partitionBy("year", "month").mode("overwrite").option("partitionOverwriteMode", "static").parquet(copy))
            _write_months(spark, copy, month_files(spark, copy, "*"), table)
            _empty(spark, copy)
        after = month_files(spark, table)
        for month, sizes in after.items():
            year, number = (None if "HIVE" in part else int(part.partition("=")[2]) for part in month.split("/"))
            files.append((name, year, number, 0, len(before[month]), len(sizes), sum(sizes)))
        if after:
            counted.append(spark.read.parquet(table).groupBy(F.lit(name).alias("table"), F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"))
                           .agg(F.count(F.lit(1)).alias("row_count")))
    result = spark.createDataFrame(files, "table string, year int, month int, row_count bigint, files_before bigint, files_after bigint, bytes_after bigint")
    for counts in counted:
        result = result.unionByName(counts, allowMissingColumns=True)
    sums = [F.sum(c).alias(c) for c in result.columns[3:]]
    return result.groupBy("table", "year", "month").agg(*sums).where("row_count > 0")
