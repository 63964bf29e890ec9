"""Cleaning pass over raw log lines.

Files new or changed since the previous pass (against the cleaning ledger)
are cleaned; the others are skipped whole. Each non-blank line is kept when it
is exactly one JSON value (see :mod:`runlens.functions.json`), rewritten
compactly; other lines are quarantined with their file and line id. The input is never modified: cleaned lines and
the quarantine are written to a new location, and the ledger gets a new
snapshot after both are complete.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.json import allow_repeated_keys, compact_json, is_blank, strip_space, wrapped_value
from ..sources import fs
from ..sources import ledger as L


def files_to_clean(files: DataFrame, clean_ledger: DataFrame) -> DataFrame:
    """Listed files without an identical (path, size, mtime) ledger row."""
    return files.join(clean_ledger.select("path", "size", "mtime"),
                      ["path", "size", "mtime"], "left_anti")


def judge_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines with ``kept`` and the compact ``clean_text`` (NULL
    when rejected). Columns: line_id, path, kept, clean_text, text."""
    staged = (allow_repeated_keys(lines).where(~is_blank(F.col("text")))
              .select("line_id", "path", "text", strip_space(F.col("text")).alias("_s")))
    judged = staged.select("line_id", "path", "text", "_s", wrapped_value(F.col("_s")).alias("_v"))
    return judged.select("line_id", "path", F.col("_v").isNotNull().alias("kept"),
                         F.when(F.col("_v").isNotNull(), compact_json("_s", "_v")).alias("clean_text"),
                         "text")


def clean_run_logs(lines: DataFrame, files: DataFrame, clean_ledger: DataFrame) -> DataFrame:
    """Verdict per non-blank line of the files to clean:
    line_id, path, kept, clean_text."""
    todo = files_to_clean(files, clean_ledger).select("path")
    return judge_lines(lines.join(todo, "path", "left_semi")).drop("text")


def clean_stats(lines: DataFrame, files: DataFrame, clean_ledger: DataFrame) -> DataFrame:
    """Kept and rejected lines per cleaned file (empty files give 0 and 0),
    then one total row (path NULL) that also counts the files skipped as
    already clean. Blank lines count as neither."""
    marked = files.join(clean_ledger.select("path", "size", "mtime",
                                            F.lit(True).alias("_clean")),
                        ["path", "size", "mtime"], "left")
    todo = marked.where(F.col("_clean").isNull()).select("path")
    per_path = (judge_lines(lines.join(todo, "path", "left_semi"))
                .groupBy("path")
                .agg(F.count_if("kept").alias("kept"), F.count_if(~F.col("kept")).alias("rejected")))
    per_file = (todo.join(per_path, "path", "left")
                .select("path", F.coalesce("kept", F.lit(0)).cast("bigint").alias("kept"),
                        F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
                        F.lit(None).cast("bigint").alias("skipped_files")))
    skipped = marked.where(F.col("_clean")).select(
        F.lit(None).cast("string").alias("path"), F.lit(0).cast("bigint").alias("kept"),
        F.lit(0).cast("bigint").alias("rejected"), F.lit(1).cast("bigint").alias("skipped_files"))
    total = (per_file.select("path", "kept", "rejected", F.lit(0).cast("bigint").alias("skipped_files"))
             .unionByName(skipped)
             .agg(F.lit(None).cast("string").alias("path"),
                  F.coalesce(F.sum("kept"), F.lit(0)).cast("bigint").alias("kept"),
                  F.coalesce(F.sum("rejected"), F.lit(0)).cast("bigint").alias("rejected"),
                  F.coalesce(F.sum("skipped_files"), F.lit(0)).cast("bigint").alias("skipped_files")))
    return per_file.unionByName(total)


LINES_SCHEMA = "path string, line_id bigint, kept boolean, clean_text string, text string"


def run_cleaning(lines: DataFrame, files: DataFrame, ledger_dir: str, out_dir: str) -> str:
    """Clean the new or changed files, record them in the ledger, and return
    the name of the pass.

    Each pass adds ``<out_dir>/lines/pass=<name>`` (path, line_id, kept,
    clean_text, and the raw text of rejected lines) and then the list of its
    files below ``<out_dir>/files``; :func:`cleaned_lines` puts the passes
    together. Rows are range-partitioned on the raw (path, line_id) before
    parsing, so one very large file spreads over several tasks and its lines
    stay in order. The ledger is written last, so a failed pass is simply run
    again.
    """
    spark = lines.sparkSession
    ledger = L.read_ledger(spark, ledger_dir)
    todo = files_to_clean(files, ledger)
    name = f"{len(fs.list_dirs(spark, f'{out_dir}/files')):08d}-{uuid.uuid4().hex[:8]}"
    chosen = lines.join(todo.select("path"), "path", "left_semi").repartitionByRange("path", "line_id")
    judged = judge_lines(chosen).select("path", "line_id", "kept", "clean_text", F.when(~F.col("kept"), F.col("text")).alias("text"))
    judged.sortWithinPartitions("path", "line_id").write.parquet(f"{out_dir}/lines/pass={name}")
    todo.select("path").distinct().write.parquet(f"{out_dir}/files/pass={name}")
    L.write_ledger(L.upsert(ledger, todo), ledger_dir)
    return name


def cleaned_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """The lines of every file as of the last pass that cleaned it."""
    newest = (spark.read.schema("path string, pass string").parquet(f"{out_dir}/files")
              .groupBy("path").agg(F.max("pass").alias("pass")))
    return (spark.read.schema(f"{LINES_SCHEMA}, pass string").parquet(f"{out_dir}/lines")
            .join(newest, ["path", "pass"], "left_semi").drop("pass"))


def _clean_stats_sql() -> str:
    from ..operators.normalize import RUN_EVENTS_SQL
    return RUN_EVENTS_SQL + """,
marked AS (
  SELECT f.path, c.path IS NOT NULL AS clean
  FROM log_files f LEFT JOIN clean_ledger c ON f.path = c.path AND f.size = c.size AND f.mtime = c.mtime),
per_file AS (
  SELECT m.path, COUNT(l.line_id) FILTER (WHERE l.valid) AS kept,
         COUNT(l.line_id) FILTER (WHERE NOT l.valid) AS rejected
  FROM marked m LEFT JOIN checked_lines l ON l.path = m.path AND NOT l.blank
  WHERE NOT m.clean GROUP BY m.path)
SELECT path, kept, rejected, CAST(NULL AS BIGINT) AS skipped_files FROM per_file
UNION ALL
SELECT NULL, (SELECT COALESCE(SUM(kept), 0) FROM per_file)::BIGINT,
       (SELECT COALESCE(SUM(rejected), 0) FROM per_file)::BIGINT,
       (SELECT COUNT(*) FROM marked WHERE clean)::BIGINT"""


# Reference SQL (DuckDB) for the per-file cleaning counts.
CLEAN_STATS_SQL = _clean_stats_sql()
