"""Approximate aggregates stay within their stated error of exact answers."""

import pytest
from pyspark.sql import functions as F

from runlens import jobs


@pytest.fixture(scope="module")
def runs(spark, sf001):
    return jobs.runs_table(spark, sf001).cache()


def _rank_ok(values, v, q, tol):
    n = len(values)
    below = sum(1 for x in values if x <= v)
    above = sum(1 for x in values if x >= v)
    return below >= (q - tol) * n and above >= (1 - q - tol) * n


def test_median_deck_size(spark, sf001, runs):
    got = {r.ascension_level: r for r in jobs.approx_median_deck_size_by_asc(spark, sf001).collect()}
    wins = runs.where("victory").select("ascension_level", "master_deck_size").collect()
    for level, row in got.items():
        vals = [r.master_deck_size for r in wins if r.ascension_level == level]
        assert row.winning_runs == len(vals)
        assert _rank_ok(vals, row.median_deck_size, 0.5, 0.01)


def test_playtime_quantiles(spark, sf001, runs):
    all_rows = runs.select("ascension_level", "victory", "playtime").collect()
    for row in jobs.approx_playtime_quantiles(spark, sf001).collect():
        vals = [r.playtime for r in all_rows
                if r.ascension_level == row.ascension_level and r.victory == row.victory]
        assert row.runs == len(vals)
        for q, v in [(0.25, row.p25), (0.5, row.p50), (0.75, row.p75), (0.99, row.p99)]:
            assert _rank_ok(vals, v, q, 0.01)


def test_distinct_hosts(spark, sf001, runs):
    exact = {(r.year, r.month): r for r in runs.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("runs"), F.count_distinct("host").alias("hosts")).collect()}
    got = jobs.approx_distinct_hosts_by_month(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        e = exact[(r.year, r.month)]
        assert r.runs == e.runs
        assert abs(r.hosts - e.hosts) <= 0.05 * e.hosts


def test_top_final_cards(spark, sf001):
    finals = jobs.cards_table(spark, sf001).where(F.col("context") == "final")
    n = finals.count()
    exact = {r.card_id: r["count"] for r in finals.groupBy("card_id").count().collect()}
    got = {r.card_id: r.copies for r in jobs.approx_top_final_cards(spark, sf001).collect()}
    for card, c in exact.items():
        if c >= 0.01 * n:
            assert card in got
        if c < 0.005 * n:
            assert card not in got
    for card, c in got.items():
        assert abs(c - exact[card]) <= 0.005 * n
