"""Hot play ids: equal child rows are counted before they meet their runs."""

from pyspark.sql import functions as F

from runlens import jobs
from runlens.operators import insights as I
from runlens.operators import tables as T


def test_counted_pairing_equals_plain_join(spark, odd):
    ev = jobs.events(spark, odd)
    runs, packs = T.runs(ev), T.packs_present(ev).select("play_id", "pack")
    outcomes = I.outcomes_by_play(runs)
    assert outcomes.where(F.col("n_runs") >= 2).count() > 0
    total = lambda pairs: {tuple(r) for r in pairs.groupBy("play_id", "pack").agg(F.sum("n_runs"), F.sum("n_wins")).collect()}
    assert total(I.pair_with_outcomes(packs, outcomes)) == total(packs.join(outcomes, "play_id"))


def test_hot_id_is_one_row_per_pack(spark):
    packs = spark.createDataFrame([("", "a")] * 500 + [("", "b"), (None, "a")], "play_id string, pack string")
    outcomes = spark.createDataFrame([("", 10, 4)], "play_id string, n_runs long, n_wins long")
    got = {tuple(r) for r in I.pair_with_outcomes(packs, outcomes).select("pack", "n_runs", "n_wins").collect()}
    assert got == {("a", 5000, 2000), ("b", 10, 4)}
