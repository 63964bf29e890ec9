"""Loading log lines into the month-partitioned Parquet warehouse.

Layout below a warehouse root::

    runs/ master_deck/ packs_present/ pack_choices/ cards/   year=YYYY/month=M/load=N/
    _files/ _games/    what a load of a folder or of unique runs took in
    quarantine/        non-run lines (line_id, path, text),  year=YYYY/month=M/load=N/
    _ledger/           snapshots of (path, size, mtime) of loaded files
    _staging/<id>/     parsed lines of one load, removed when the load ends
    _compaction/       copies of months while their files are merged

A load parses each chosen line exactly once into a staging table; the five
tables and the quarantine are then cheap column-pruned projections of it. Rows
are brought together by month in the staging table, where a run is one row, and
not in the tables, where it is a hundred or more.

Modes:

* ``full``: every listed file; tables and ledger are rebuilt.
* ``replace`` (default for incremental loads): files new or changed against
  the ledger mark their months as affected; each affected month is rebuilt
  from *all* its current files and overwrites only its own partitions, so a
  re-loaded file is never counted twice. A month left without rows for a
  table gets an empty partition.
* ``append``: rows of the changed files are added and no earlier row is
  removed, which counts a re-loaded file's runs again. The rows lie in
  partitions of their own, ``load=N``, where N is the ledger snapshot that
  the load started from; ``full`` and ``replace`` write ``load=0``.

The ledger snapshot is written after all table writes, so a load stopped at
any point is finished by simply running it again: a second attempt starts from
the same snapshot and replaces the partitions of the first.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.json import allow_repeated_keys, is_blank, is_object_text, strip_space, wrapped_value
from ..operators.mappings import broadcast_if_small
from ..operators.normalize import normalize_values, path_date, path_month, path_year
from ..operators.players import standing_runs
from ..operators.tables import BUILDERS, TABLE_NAMES
from ..sources import fs
from ..sources import ledger as L
from ..sources.manifest import file_manifest, list_log_files, read_log_lines
from . import compacting
from .compacting import unsorted_writes

TABLE_SCHEMAS = {
    "runs": ("play_id string, ts timestamp, host string, victory boolean, ascension_level int, "
             "character string, pmversion string, expansion_enabled boolean, picked_hat string, "
             "floor_reached int, playtime int, killed_by string, master_deck_size bigint, "
             "year int, month int"),
    "master_deck": "play_id string, raw_card string, card_id string, upgrade_level int, year int, month int",
    "packs_present": "play_id string, pack string, year int, month int",
    "pack_choices": "play_id string, picked_pack string, not_picked_pack string, year int, month int",
    "cards": "play_id string, context string, card_id string, picked boolean, year int, month int",
    "quarantine": "line_id bigint, path string, text string, year int, month int",
}

OUTPUTS = TABLE_NAMES + ["quarantine"]


@dataclass(frozen=True)
class Warehouse:
    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def ledger_dir(self) -> str:
        return f"{self.root}/_ledger"

    def staging(self) -> str:
        return f"{self.root}/_staging/{uuid.uuid4().hex}"


class LoadStopped(RuntimeError):
    """Raised by a load asked to stop part-way (used to exercise restarts)."""


def compact_warehouse(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Merge the small files of all finished loads (see :mod:`.compacting`)."""
    return compacting.compact(spark, wh.root, L.snapshot_number(spark, wh.ledger_dir))


def read_table(spark: SparkSession, wh: Warehouse, name: str) -> DataFrame:
    """One warehouse table (empty when it was never written)."""
    if not fs.exists(spark, wh.table(name)):
        return spark.createDataFrame([], TABLE_SCHEMAS[name])
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(wh.table(name)).select(*columns_of(name))


def columns_of(name: str) -> list[str]:
    return [c.split()[0] for c in TABLE_SCHEMAS[name].split(", ")]


def stage_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines parsed once: ``is_run``, the raw text of non-runs and
    the typed event fields of runs."""
    stripped = (allow_repeated_keys(lines).where(~is_blank(F.col("text")))
                .select("line_id", "path", "text", strip_space(F.col("text")).alias("_s")))
    parsed = stripped.select("line_id", "path", "text", "_s",
                             wrapped_value(F.col("_s")).alias("_v"))
    flagged = parsed.select("line_id", "path", "text", F.col("_s").alias("line"), "_v",
                            (F.col("_v").isNotNull() & is_object_text(F.col("_s"))).alias("is_run"))
    values = flagged.select("line_id", "path", "line", F.col("path").alias("src_path"), "is_run",
                            F.when(~F.col("is_run"), F.col("text")).alias("raw_text"),
                            F.when(F.col("is_run"), F.col("_v")).alias("v"))
    return normalize_values(values, extra=("is_run", "raw_text", "src_path"))


def _write_outputs(stage: DataFrame, wh: Warehouse, replaced: list[str] | None = None, load: int = 0,
                   stop_after: str | None = None) -> None:
    """Write the tables and the quarantine of the staged lines. Without
    ``replaced`` all earlier rows go. Otherwise those in the partitions that
    match one of these patterns go, also where no new rows take their place."""
    events = stage.where(F.col("is_run"))
    frames = {name: BUILDERS[name](events) for name in TABLE_NAMES}
    frames["quarantine"] = (stage.where(~F.col("is_run"))
                            .select("line_id", F.col("src_path").alias("path"),
                                    F.col("raw_text").alias("text"),
                                    "year", "month"))
    spark = stage.sparkSession
    compacting.finish_stopped(spark, wh.root)
    for name in OUTPUTS:
        held = lambda: {k: v for pattern in replaced or [] for k, v in fs.first_files(spark, f"{wh.table(name)}/{pattern}").items()}
        before = held()
        df = frames[name].select(*columns_of(name), F.lit(load).cast("bigint").alias("load"))
        writer = df.write.partitionBy("year", "month", "load").mode("overwrite")
        if replaced is not None:
            writer = writer.option("partitionOverwriteMode", "dynamic")
        with unsorted_writes(spark):
            writer.parquet(wh.table(name))
        after = held()
        empty = spark.createDataFrame([], ", ".join(TABLE_SCHEMAS[name].split(", ")[:-2]))
        for partition, first in before.items():
            if after.get(partition) == first:
                empty.write.mode("overwrite").parquet(partition)
        if stop_after == name:
            raise LoadStopped(f"stopped after writing {name}")


def _write_stage(rows: DataFrame, path: str) -> DataFrame:
    """Staged lines, written so that a file holds few months."""
    rows.hint("rebalance", "year", "month").write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _stage(lines: DataFrame, wh: Warehouse) -> tuple[DataFrame, str]:
    path = wh.staging()
    return _write_stage(stage_lines(lines), path), path


def _load(lines: DataFrame, wh: Warehouse, replaced: list[str] | None = None, load: int = 0,
          stop_after: str | None = None) -> None:
    stage, stage_path = _stage(lines, wh)
    try:
        _write_outputs(stage, wh, replaced, load, stop_after)
    finally:
        fs.remove_own(lines.sparkSession, stage_path)


def _month_filter(months) -> F.Column:
    cond = F.lit(False)
    for year, month in months:
        cond = cond | ((path_year() == F.lit(year)) & (path_month() == F.lit(month)))
    return cond


def _lines_in_months(lines: DataFrame, months) -> DataFrame:
    """Lines whose file path lies in one of ``months``. When the line table
    is itself partitioned by ``year`` and ``month`` (a landing table), the
    same condition on those columns lets Spark skip other partitions."""
    if {"year", "month"} <= set(lines.columns):
        lines = lines.where(_month_filter_cols(months))
    return lines.where(_month_filter(months))


def lines_of(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The lines of the listed ``files``."""
    return lines.join(broadcast_if_small(files.select("path").distinct()), "path", "left_semi")


def full_load(lines: DataFrame, files: DataFrame, wh: Warehouse) -> int:
    """Load every listed file; rebuild the tables and write a fresh ledger.
    Returns the number of listed files (empty ones included)."""
    _load(lines_of(lines, files), wh)
    L.write_ledger(files, wh.ledger_dir)
    return files.count()


def load_folder(spark: SparkSession, root: str, wh: Warehouse) -> DataFrame:
    """Load a folder of day files as it lies on disk, like :func:`full_load`.
    Returns what was loaded of each file: path, size, year, month, lines
    (blank ones included) and runs."""
    files, lines = list_log_files(spark, root), read_log_lines(spark, root)
    stage, stage_path = _stage(lines, wh)
    try:
        _write_outputs(stage, wh)
        runs = stage.where("is_run").groupBy(F.col("src_path").alias("path")).agg(F.count(F.lit(1)).alias("runs"))
        total = lines.groupBy("path").agg(F.count(F.lit(1)).alias("lines"))
        summary = (file_manifest(files).join(total, "path", "left").join(runs, "path", "left")
                   .select("path", "size", "year", "month", F.coalesce("lines", F.lit(0)).alias("lines"), F.coalesce("runs", F.lit(0)).alias("runs")))
        summary_path = f"{wh.root}/_files/{uuid.uuid4().hex}"
        summary.write.parquet(summary_path)
    finally:
        fs.remove_own(spark, stage_path)
    L.write_ledger(files, wh.ledger_dir)
    return spark.read.schema(summary.schema).parquet(summary_path)


def load_unique_runs(lines: DataFrame, files: DataFrame, wh: Warehouse) -> DataFrame:
    """Like :func:`full_load`, but with every game once. Of the runs with the
    same play_id only the latest post is loaded: the one in the file of the
    latest day, there the one with the largest line_id. Runs without a play_id
    (NULL or empty) are all loaded. Returns the loaded runs: line_id, play_id
    and posts, the number of runs of that game."""
    spark = lines.sparkSession
    stage, stage_path = _stage(lines_of(lines, files), wh)
    unique_path = wh.staging()
    summary_path = f"{wh.root}/_games/{uuid.uuid4().hex}"
    try:
        runs = stage.where("is_run").select("line_id", "play_id", path_date("src_path").alias("day"))
        standing_runs(runs).write.parquet(summary_path)
        standing = spark.read.parquet(summary_path)
        unique = stage.where("is_run").join(standing.select("line_id"), "line_id", "left_semi").unionByName(stage.where("not is_run"))
        _write_outputs(_write_stage(unique, unique_path), wh)
    finally:
        for path in (stage_path, unique_path):
            fs.remove_own(spark, path)
    L.write_ledger(files, wh.ledger_dir)
    return standing


def seed(lines: DataFrame, files: DataFrame, ledger: DataFrame, wh: Warehouse) -> int:
    """Build the warehouse a previous load left behind: the lines of the
    files that match ``ledger`` exactly, with ``ledger`` as the ledger."""
    matched = files.join(ledger.select("path", "size", "mtime"), ["path", "size", "mtime"],
                         "left_semi")
    _load(lines_of(lines, matched), wh)
    L.write_ledger(ledger, wh.ledger_dir)
    return matched.count()


def affected_months(changed: DataFrame) -> list[tuple[int, int]]:
    """Distinct (year, month) of changed files: at most one per month of
    history, so it is small enough to bring to the driver."""
    rows = changed.select(path_year(), path_month()).distinct().collect()
    return sorted((r[0], r[1]) for r in rows if r[0] is not None and r[1] is not None)


def rebuild(lines: DataFrame, files: DataFrame, wh: Warehouse, months,
            stop_after: str | None = None) -> None:
    """Overwrite the given months of every table from all their current files."""
    months = sorted(set(months))
    month_files = files.where(_month_filter(months))
    month_lines = lines_of(_lines_in_months(lines, months), month_files)
    _load(month_lines, wh, [f"year={y}/month={m}/load=*" for y, m in months], stop_after=stop_after)


def incremental_load(lines: DataFrame, files: DataFrame, wh: Warehouse,
                     mode: str = "replace", stop_after: str | None = None) -> int:
    """Load files new or changed against the ledger; returns their number
    (0, with nothing written, when none changed)."""
    spark = lines.sparkSession
    ledger = L.read_ledger(spark, wh.ledger_dir)
    changed = L.changed_files(files, ledger).select("path", "size", "mtime")
    changed_path = f"{wh.root}/_staging/changed-{uuid.uuid4().hex}"
    changed.write.parquet(changed_path)
    try:
        changed = spark.read.parquet(changed_path)
        n = changed.count()
        if n == 0:
            return 0
        if mode == "append":
            load = L.snapshot_number(spark, wh.ledger_dir)
            _load(lines_of(lines, changed), wh, [f"year=*/month=*/load={load}"], load, stop_after)
        else:
            rebuild(lines, files, wh, affected_months(changed), stop_after)
        L.write_ledger(L.upsert(ledger, changed), wh.ledger_dir)
        return n
    finally:
        fs.remove_own(spark, changed_path)


def rebuild_months(lines: DataFrame, files: DataFrame, wh: Warehouse, months) -> DataFrame:
    """Rebuild the listed months from all their current files and record
    those files' current signatures. Returns runs per listed month."""
    spark = lines.sparkSession
    months = sorted(set((int(y), int(m)) for y, m in months))
    rebuild(lines, files, wh, months)
    ledger = L.read_ledger(spark, wh.ledger_dir)
    month_files = files.where(_month_filter(months)).select("path", "size", "mtime")
    L.write_ledger(L.upsert(ledger, month_files), wh.ledger_dir)
    listed = spark.createDataFrame(months, "year int, month int")
    counts = (read_table(spark, wh, "runs").where(_month_filter_cols(months))
              .groupBy("year", "month").agg(F.count(F.lit(1)).alias("runs")))
    return (listed.join(counts, ["year", "month"], "left")
            .select("year", "month", F.coalesce("runs", F.lit(0)).cast("bigint").alias("runs")))


def _month_filter_cols(months) -> F.Column:
    cond = F.lit(False)
    for year, month in months:
        cond = cond | ((F.col("year") == year) & (F.col("month") == month))
    return cond


def table_counts(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Row count of each warehouse table and of the ledger."""
    parts = [read_table(spark, wh, name).select(F.lit(name).alias("table")) for name in TABLE_NAMES]
    parts.append(L.read_ledger(spark, wh.ledger_dir).select(F.lit("ledger").alias("table")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    counts = union.groupBy("table").agg(F.count(F.lit(1)).alias("row_count"))
    names = spark.createDataFrame([(n,) for n in TABLE_NAMES + ["ledger"]], "table string")
    return (names.join(counts, "table", "left")
            .select("table", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")))
