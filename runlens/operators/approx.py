"""Approximate aggregates for very large histories.

Quantiles use Spark's streaming-sketch ``percentile_approx`` (a Greenwald-
Khanna summary merged across partitions: fixed memory per group, one pass)
and distinct hosts use HyperLogLog++ ``approx_count_distinct``. Both are
partial aggregates, so they combine on the map side like a count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sketch accuracy: rank error at most 1/ACCURACY of the group size (1e-3,
# well inside the 1% the reports allow).
ACCURACY = 1000
# Relative standard deviation of the HyperLogLog++ distinct counts.
HOSTS_RSD = 0.01


def approx_median_deck_size_by_asc(runs: DataFrame) -> DataFrame:
    """Approximate median deck size of winning runs per level (a value whose
    rank is within 0.1% of the middle), with the exact number of wins."""
    return (runs.where(F.col("victory"))
            .groupBy("ascension_level")
            .agg(F.percentile_approx("master_deck_size", 0.5, ACCURACY).cast("bigint")
                 .alias("median_deck_size"),
                 F.count(F.lit(1)).alias("winning_runs")))


def approx_distinct_hosts_by_month(runs: DataFrame) -> DataFrame:
    """Exact runs and approximate distinct hosts per file month."""
    return (runs.groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.approx_count_distinct("host", HOSTS_RSD).alias("hosts")))


def approx_playtime_quantiles(runs: DataFrame) -> DataFrame:
    """Approximate playtime quartiles and 99th percentile per level and
    outcome, with the exact number of runs."""
    q = F.percentile_approx("playtime", [0.25, 0.5, 0.75, 0.99], ACCURACY)
    return (runs.groupBy("ascension_level", "victory")
            .agg(F.count(F.lit(1)).alias("runs"), q.alias("_q"))
            .select("ascension_level", "victory", "runs",
                    *[F.col("_q")[i].cast("int").alias(n)
                      for i, n in enumerate(["p25", "p50", "p75", "p99"])]))


def approx_top_final_cards(cards: DataFrame, share: float = 0.01) -> DataFrame:
    """Cards making up at least ``share`` of all final-deck copies.

    Copies per card come from a partial (map-side combined) count, whose
    shuffle is one row per card per task; the total is a one-row aggregate
    broadcast to the card counts. Counts are exact, which is within any
    tolerance a sketch would need.
    """
    finals = cards.where(F.col("context") == "final")
    per_card = finals.groupBy("card_id").agg(F.count(F.lit(1)).alias("copies"))
    total = finals.agg(F.count(F.lit(1)).alias("_n")).withColumn("_one", F.lit(1))
    return (per_card.withColumn("_one", F.lit(1))
            .join(F.broadcast(total), "_one")
            .where(F.col("copies") >= F.lit(share) * F.col("_n"))
            .select("card_id", "copies"))
