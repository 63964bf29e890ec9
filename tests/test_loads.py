"""Warehouse loads: full, incremental (replace), append, restart, rebuild.

Each scenario is checked against a brute-force expectation built directly
from the table jobs over the chosen lines."""

import pytest
from pyspark.sql import functions as F

from runlens import jobs
from runlens.operators import tables as T
from runlens.operators.normalize import normalize_events, path_month, path_year
from runlens.plans import loading as Ld
from runlens.session import scratch_path
from runlens.sources import ledger as L
from runlens.sources import tables as S


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _expected(lines, name):
    return T.BUILDERS[name](normalize_events(lines))


def _cols(name):
    return [c.split()[0] for c in Ld.TABLE_SCHEMAS[name].split(", ")]


def test_full_load_matches_table_jobs(spark, sf0001):
    lines, files = S.run_lines(spark, sf0001), S.log_files(spark, sf0001)
    wh = Ld.Warehouse(scratch_path(spark, "wh"))
    assert Ld.full_load(lines, files, wh) == files.count()
    for name in T.TABLE_NAMES:
        got = Ld.read_table(spark, wh, name).select(*_cols(name))
        _same(got, _expected(lines, name).select(*_cols(name)))
    _same(L.read_ledger(spark, wh.ledger_dir), files)
    quarantined = Ld.read_table(spark, wh, "quarantine")
    scanned = jobs.scan_run_logs(spark, sf0001).where(~F.col("is_run"))
    _same(quarantined.select("line_id", "path", "text"), scanned.select("line_id", "path", "text"))


def test_incremental_replace_and_second_run(spark, sf0001):
    lines, files = S.run_lines(spark, sf0001), S.log_files(spark, sf0001)
    ledger = S.load_ledger(spark, sf0001)
    wh = Ld.Warehouse(scratch_path(spark, "wh"))
    Ld.seed(lines, files, ledger, wh)
    changed = L.changed_files(files, ledger)
    months = Ld.affected_months(changed)
    n = Ld.incremental_load(lines, files, wh)
    assert n == changed.count() and n > 0
    matched = files.join(ledger, ["path", "size", "mtime"], "left_semi").select("path")
    in_month = F.lit(False)
    for y, m in months:
        in_month = in_month | ((path_year() == y) & (path_month() == m))
    want_lines = lines.where(in_month).unionByName(
        lines.where(~in_month).join(matched, "path", "left_semi"))
    for name in T.TABLE_NAMES:
        got = Ld.read_table(spark, wh, name).select(*_cols(name))
        _same(got, _expected(want_lines, name).select(*_cols(name)))
    assert Ld.incremental_load(lines, files, wh) == 0
    _same(L.read_ledger(spark, wh.ledger_dir), L.upsert(ledger, changed))


def test_append_adds_changed_files_only(spark, sf0001):
    lines, files = S.run_lines(spark, sf0001), S.log_files(spark, sf0001)
    ledger = S.load_ledger(spark, sf0001)
    wh = Ld.Warehouse(scratch_path(spark, "wh"))
    Ld.seed(lines, files, ledger, wh)
    before = Ld.read_table(spark, wh, "runs").count()
    changed = L.changed_files(files, ledger)
    n = Ld.incremental_load(lines, files, wh, mode="append")
    assert n == changed.count()
    added = _expected(lines.join(changed.select("path"), "path", "left_semi"), "runs").count()
    assert Ld.read_table(spark, wh, "runs").count() == before + added
    assert Ld.incremental_load(lines, files, wh, mode="append") == 0
    assert Ld.read_table(spark, wh, "runs").count() == before + added


@pytest.mark.parametrize("stop_after", ["runs", "pack_choices", "quarantine"])
def test_restart_equals_uninterrupted(spark, sf0001, stop_after):
    lines, files = S.run_lines(spark, sf0001), S.log_files(spark, sf0001)
    ledger = S.load_ledger(spark, sf0001)
    one = Ld.Warehouse(scratch_path(spark, "wh"))
    Ld.seed(lines, files, ledger, one)
    Ld.incremental_load(lines, files, one)
    two = Ld.Warehouse(scratch_path(spark, "wh"))
    Ld.seed(lines, files, ledger, two)
    with pytest.raises(Ld.LoadStopped):
        Ld.incremental_load(lines, files, two, stop_after=stop_after)
    # The ledger still predates the stopped load.
    _same(L.read_ledger(spark, two.ledger_dir), ledger)
    Ld.incremental_load(lines, files, two)
    for name in T.TABLE_NAMES:
        _same(Ld.read_table(spark, two, name), Ld.read_table(spark, one, name))
    _same(L.read_ledger(spark, two.ledger_dir), L.read_ledger(spark, one.ledger_dir))


def test_rebuild_repairs_doubled_months(spark, sf0001):
    lines, files = S.run_lines(spark, sf0001), S.log_files(spark, sf0001)
    ledger = S.load_ledger(spark, sf0001)
    wh = Ld.Warehouse(scratch_path(spark, "wh"))
    Ld.seed(lines, files, ledger, wh)
    changed = L.changed_files(files, ledger)
    Ld.incremental_load(lines, files, wh, mode="append")
    months = Ld.affected_months(changed)
    got = {(r.year, r.month): r.runs for r in Ld.rebuild_months(lines, files, wh, months).collect()}
    want = (_expected(lines, "runs").groupBy("year", "month").count().collect())
    want = {(r.year, r.month): r["count"] for r in want if (r.year, r.month) in set(months)}
    assert got == {m: want.get(m, 0) for m in months}


def test_empty_month_partition_is_emptied(spark, tmp_path):
    # Made-up lines for the test: one month first holds a run with pack
    # choices, then its only file is rewritten without them.
    wh = Ld.Warehouse(str(tmp_path / "wh"))
    first = spark.createDataFrame(
        [(1, "c/2024/01/15", '{"time":1705300000,"event":{"play_id":"r1","packChoices":'
                              '[{"picked":"p","not_picked":["q"]}]}}')], S.RUN_LINES_SCHEMA)
    files1 = spark.createDataFrame([("c/2024/01/15", 10, 1)], S.FILE_SCHEMA)
    Ld.full_load(first, files1, wh)
    assert Ld.read_table(spark, wh, "pack_choices").count() == 2
    second = spark.createDataFrame(
        [(1, "c/2024/01/15", '{"time":1705300000,"event":{"play_id":"r1"}}')], S.RUN_LINES_SCHEMA)
    files2 = spark.createDataFrame([("c/2024/01/15", 11, 2)], S.FILE_SCHEMA)
    assert Ld.incremental_load(second, files2, wh) == 1
    assert Ld.read_table(spark, wh, "pack_choices").count() == 0
    assert Ld.read_table(spark, wh, "runs").count() == 1


def test_partitioned_landing_table_is_pruned(spark, sf0001, tmp_path):
    lines = S.run_lines(spark, sf0001)
    landing = str(tmp_path / "landing")
    lines.select("line_id", "path", "text", path_year(), path_month()) \
        .write.partitionBy("year", "month").parquet(landing)
    part = spark.read.parquet(landing)
    got = Ld._lines_in_months(part, [(2024, 3)])
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan
    want = lines.where((path_year() == 2024) & (path_month() == 3))
    _same(got.select("line_id", "path", "text"), want)
