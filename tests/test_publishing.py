"""Publishing writes every report in order; previews write nothing."""

import os

from pyspark.sql import functions as F

from runlens import jobs
from runlens.plans import publishing as P


def _reports(spark, data_dir):
    ev = jobs.events(spark, data_dir)
    from runlens.operators import tables as T
    return P.build_reports(T.runs(ev), T.packs_present(ev), T.pack_choices(ev), T.cards(ev),
                           jobs.card_mappings(spark, data_dir), 1, True)


def test_preview_of_empty_report(spark):
    empty = spark.createDataFrame([], "pack string, wins int")
    rows = P.preview({"report_pack_win": empty}).collect()
    assert [tuple(r) for r in rows] == [("Pack Win Rate", 0, None, None)]


def test_preview_works_out_a_report_once(spark, tmp_path):
    seen = tmp_path / "seen"

    def noted(n):
        with open(seen, "a") as out:
            out.write(f"{n}\n")
        return n

    # The first ten rows lie in several partitions.
    report = spark.range(0, 25, numPartitions=8).select(F.udf(noted, "long")("id").alias("total"))
    rows = P.preview({"report_pack_win": report}).collect()
    assert [tuple(r) for r in rows] == [("Pack Win Rate", 25, k, [str(k)]) for k in range(10)]
    assert len(seen.read_text().split()) == 25


def test_preview_job_writes_nothing(spark, sf0001):
    from runlens import jobs
    from runlens.session import checkpoint_root
    found = lambda: sum(len(f) for _, _, f in os.walk(checkpoint_root(spark).removeprefix("file:")))
    before = found()
    assert jobs.preview_reports(spark, sf0001).count() > 0
    assert found() == before
