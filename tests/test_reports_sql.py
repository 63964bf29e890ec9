"""Lookups and reports agree with their DuckDB SQL; labels and rounding."""

import pytest
from pyspark.sql import functions as F

from runlens import jobs
from runlens.functions.text import pack_label, pct


def test_report_order_follows_insight(spark, sf001):
    rows = jobs.report_win_by_asc(spark, sf001, min_runs=1).collect()
    assert rows[0]["ascension_level"] == "Overall"
    levels = [int(r["ascension_level"]) for r in rows[1:]]
    assert levels == sorted(levels)
    rates = [float(r["pick_rate"]) for r in jobs.report_card_pick(spark, sf001).collect()]
    assert rates == sorted(rates, reverse=True)


def test_labels_and_percentages(spark):
    df = spark.createDataFrame(
        [("anniv5:PackRatPack", 1 / 32), ("anniv5:PackRat", 1 / 4000), ("Plain", 2 / 3),
         ("anniv5:BackpackPack", 1.0), ("anniv5:Packrift", 0.0), ("xmod:GlassPack", 0.5),
         (None, None)], "p string, r double")
    got = df.select(pack_label("p").alias("l"), pct("r").alias("s")).collect()
    assert [tuple(r) for r in got] == [
        ("PackRat", "3.12"), ("", "0.03"), ("Plain", "66.67"), ("Backpack", "100.00"),
        ("", "0.00"), ("xmod:Glass", "50.00"), (None, None)]
