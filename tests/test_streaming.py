"""Streaming jobs: lines arriving in two halves, with a stop in between, end
with the same result as the batch jobs over the whole table."""

from pyspark.sql import functions as F

from runlens import jobs
from runlens.operators import insights as I
from runlens.operators import tables as T
from runlens.operators.normalize import normalize_events
from runlens.plans import loading as Ld
from runlens.session import scratch_path
from runlens.sources import tables as S
from runlens.streaming import runs_stream as St


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _two_halves(spark, data_dir):
    lines = S.run_lines(spark, data_dir)
    cut = lines.agg(F.percentile_approx("line_id", 0.5)).first()[0]
    src = scratch_path(spark, "src")
    return lines, cut, src


def test_streams_survive_restart(spark, sf0001):
    lines, cut, src = _two_halves(spark, sf0001)
    root = scratch_path(spark, "streams")
    lines.where(F.col("line_id") < cut).repartition(3).write.parquet(src)

    def run_all():
        stream = St.read_line_stream(spark, src, max_files_per_trigger=2)
        St.run_available(St.load_runs(stream, f"{root}/runs", f"{root}/ck/runs"))
        St.run_available(St.quarantine_lines(stream, f"{root}/bad", f"{root}/ck/bad"))
        St.run_available(St.win_rate_by_asc(stream, f"{root}/wr", f"{root}/ck/wr"))
        St.run_available(St.card_pick_rate(stream, f"{root}/cp", f"{root}/ck/cp", 5))
        St.run_available(St.daily_runs(stream, f"{root}/daily", f"{root}/ck/daily", 7))

    run_all()
    # The second half lands after the first run stopped; the restarted
    # queries continue from their checkpoints.
    lines.where(F.col("line_id") >= cut).repartition(3).write.mode("append").parquet(src)
    run_all()
    run_all()

    runs = T.runs(normalize_events(lines))
    got_runs = spark.read.schema(Ld.TABLE_SCHEMAS["runs"]).parquet(f"{root}/runs").select(*T.RUNS_COLUMNS)
    _same(got_runs, runs)
    bad = jobs.scan_run_logs(spark, sf0001).where(~F.col("is_run")).select("line_id", "path", "text")
    _same(spark.read.parquet(f"{root}/bad"), bad)
    _same(spark.read.parquet(f"{root}/wr"), I.win_rate_by_asc(runs))
    _same(spark.read.parquet(f"{root}/cp"), I.card_pick_rate(T.cards(normalize_events(lines)), 5))


def test_daily_runs_lateness_rule(spark):
    # Made-up lines for the test: a run on 2024-01-01 arriving 7 and 8 days
    # later, and one arriving before its own day.
    rows = [(1, "c/2024/01/08", '{"time":1704100000,"event":{"victory":true}}'),
            (2, "c/2024/01/09", '{"time":1704100000,"event":{"victory":true}}'),
            (3, "c/2023/12/31", '{"time":1704100000,"event":{"victory":false}}'),
            (4, "c/2024/01/02", '{"event":{"victory":true}}')]
    src = scratch_path(spark, "src")
    spark.createDataFrame(rows, S.RUN_LINES_SCHEMA).write.parquet(src)
    root = scratch_path(spark, "daily")
    St.run_available(St.daily_runs(St.read_line_stream(spark, src), f"{root}/out", f"{root}/ck", 7))
    got = [tuple(r) for r in spark.read.parquet(f"{root}/out").collect()]
    assert len(got) == 1 and got[0][1:] == (2, 1)


def test_stream_jobs_match_sql(spark, odd):
    from .compare import assert_same, duck
    con = duck(odd)
    assert_same(jobs.stream_daily_runs(spark, odd), con, St.DAILY_RUNS_SQL)
    assert_same(jobs.stream_quarantine_lines(spark, odd), con, St.QUARANTINE_LINES_SQL)
    assert_same(jobs.stream_win_rate_by_asc(spark, odd), con, I.WIN_RATE_BY_ASC_SQL)


def test_stream_jobs_read_a_table_of_several_files(spark, sf0001, tmp_path):
    from runlens import jobs
    from runlens.sources import tables as S
    S.read_table(spark, sf0001, "run_lines").repartition(3).write.parquet(str(tmp_path / "run_lines.parquet"))
    for folder in (sf0001, str(tmp_path)):
        assert jobs.stream_load_runs(spark, folder).count() == jobs.runs_table(spark, sf0001).count()
