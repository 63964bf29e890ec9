"""The regular update: clean what is new, then load it from the cleaned copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.normalize import path_month, path_year
from ..operators.tables import TABLE_NAMES
from . import cleaning as Cl
from . import loading as Ld


def kept_lines(spark: SparkSession, copy_dir: str) -> DataFrame:
    """The cleaned copy as log lines: line_id, path, text."""
    return Cl.cleaned_lines(spark, copy_dir).where("kept").select("line_id", "path", F.col("clean_text").alias("text"))


def update(lines: DataFrame, files: DataFrame, copy_dir: str, clean_ledger_dir: str, wh: Ld.Warehouse) -> DataFrame:
    """Clean new and changed files into the lasting copy at ``copy_dir``, then
    bring the warehouse up to date, reading lines only from that copy.

    Each ledger is written after its data, so a stopped update is finished by
    running it again, and one without changes writes no rows. Returns, per year
    and month of ``files``, the lines of the copy and the rows of each table.
    """
    spark = lines.sparkSession
    Cl.run_cleaning(lines, files, clean_ledger_dir, copy_dir)
    clean = kept_lines(spark, copy_dir)
    Ld.incremental_load(clean, files, wh)
    counted = [("clean_lines", clean.join(files.select("path"), "path", "left_semi").select(path_year(), path_month()))]
    counted += [(name, Ld.read_table(spark, wh, name)) for name in TABLE_NAMES]
    result = files.select(path_year(), path_month()).distinct()
    for name, rows in counted:
        result = result.join(rows.groupBy("year", "month").agg(F.count(F.lit(1)).alias(name)), ["year", "month"], "left")
    return result.fillna(0)
