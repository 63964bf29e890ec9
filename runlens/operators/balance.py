"""Analyses for balancing cards: releases, positions in a run, and pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import base_card_id
from .normalize import RUN_EVENTS_SQL
from .tables import card_offers


def pick_order_position(events: DataFrame) -> DataFrame:
    """Offers and picks of each card by the place of the reward in its run."""
    return (card_offers(events).groupBy(F.col("card_id").alias("card"), "position")
            .agg(F.count(F.lit(1)).alias("seen"), F.count_if("picked").alias("picked"))
            .select("card", "position", "seen", "picked", (F.col("picked") / F.col("seen")).alias("pick_rate")))


def release_of(version: F.Column) -> F.Column:
    """The release that a version string names: groups of digits joined by
    single dots, after one optional ``v``. NULL for any other string."""
    return F.nullif(F.regexp_extract(version, r"\Av?([0-9]+(?:\.[0-9]+)*)\z", 1), F.lit(""))


def release_order(release: F.Column) -> F.Column:
    """A value that sorts releases by their numbers, however long these are:
    1.10.0 after 1.9.0, and 1.9 before 1.9.0."""
    digits = F.transform(F.split(release, r"\."), lambda x: F.ltrim(x, F.lit("0")))
    return F.struct(F.transform(digits, lambda x: F.struct(F.length(x).alias("n"), x.alias("x"))).alias("numbers"), release.alias("text"))


def card_release_shift(events: DataFrame) -> DataFrame:
    """Each card's pick rate in a release and in the one just before it, with
    the z statistic of the difference (two-proportion test, pooled)."""
    released = events.withColumn("release", release_of(F.col("pmversion"))).where("release is not null")
    counts = (card_offers(released, "release").where("card_id is not null").groupBy(F.col("card_id").alias("card"), "release")
              .agg(F.count(F.lit(1)).alias("seen"), F.count_if("picked").alias("picked")))
    # One row per release, so their order fits one task. It covers runs without offers too.
    releases = released.select("release").distinct()
    follows = releases.select("release", F.lag("release").over(Window.orderBy(release_order(F.col("release")))).alias("previous_release"))
    earlier = counts.select("card", F.col("release").alias("previous_release"), F.col("seen").alias("previous_seen"), F.col("picked").alias("previous_picked"))
    both = counts.join(follows, "release").join(earlier, ["card", "previous_release"])
    n, k, m, j = (F.col(c) for c in ("seen", "picked", "previous_seen", "previous_picked"))
    pooled, now, before = (k + j) / (n + m), k / n, j / m
    z = (now - before) / F.sqrt(pooled * (1 - pooled) * (1 / n + 1 / m))
    equal = k.cast("decimal(19,0)") * m == j.cast("decimal(19,0)") * n
    return both.select("card", "release", "previous_release", "seen", "picked", now.alias("pick_rate"), "previous_seen", "previous_picked",
                       before.alias("previous_pick_rate"), F.when((k + j > 0) & (k + j < n + m), F.when(equal, 0.0).otherwise(z)).alias("z"))


def final_decks(events: DataFrame) -> DataFrame:
    """The different cards of each run's final deck: line_id, victory, card."""
    cards = F.array_distinct(F.transform(F.filter("master_deck", lambda x: x.isNotNull()), base_card_id))
    return events.select("line_id", "victory", F.explode(cards).alias("card"))


def card_synergy_lift(decks: DataFrame, min_decks: int = 200) -> DataFrame:
    """Pairs of cards that at least ``min_decks`` final decks hold together,
    with the pair's win rate over the better of its cards' own rates.

    ``decks`` (see :func:`final_decks`) is read twice. A pair can't be more
    frequent than its rarer card, so cards in fewer decks are dropped before
    any pair is made. Pairs come one first card at a time and are counted
    before the shuffle, so a deck of hundreds of cards is no large row.
    """
    singles = (decks.groupBy("card").agg(F.count(F.lit(1)).alias("n"), F.count_if("victory").alias("w"))
               .where(F.col("n") >= min_decks).select("card", (F.col("w") / F.col("n")).alias("rate")))
    held = (decks.join(singles.select("card"), "card", "left_semi").groupBy("line_id")
            .agg(F.first("victory").alias("victory"), F.array_sort(F.collect_list("card")).alias("cards")))
    pairs = (held.select("victory", "cards", F.posexplode("cards").alias("i", "card_a"))
             .select("victory", "card_a", F.explode(F.slice("cards", F.col("i") + 2, F.size("cards"))).alias("card_b"))
             .groupBy("card_a", "card_b").agg(F.count(F.lit(1)).alias("total"), F.count_if("victory").alias("wins"))
             .where(F.col("total") >= min_decks))
    rate = F.col("wins") / F.col("total")
    return (pairs.join(singles.toDF("card_a", "rate_a"), "card_a").join(singles.toDF("card_b", "rate_b"), "card_b")
            .select("card_a", "card_b", "total", "wins", rate.alias("win_rate"), "rate_a", "rate_b",
                    (rate / F.nullif(F.greatest("rate_a", "rate_b"), F.lit(0.0))).alias("lift")))


# Reference SQL (DuckDB) for the same analyses.
_OFFERS = RUN_EVENTS_SQL + r""",
rewards AS (
  SELECT line_id, pmversion, unnest(card_choices) AS c, generate_subscripts(card_choices, 1) AS position FROM events),
offers AS (
  SELECT line_id, pmversion, position, regexp_replace(c.picked, '\+[0-9]+$', '') AS card, true AS picked FROM rewards
  WHERE c.picked IS NOT NULL AND upper(c.picked) <> 'SKIP' AND c.picked <> 'Singing Bowl'
  UNION ALL
  SELECT line_id, pmversion, position, regexp_replace(unnest(c.not_picked), '\+[0-9]+$', ''), false FROM rewards)"""

PICK_ORDER_POSITION_SQL = _OFFERS + """
SELECT card, CAST(position AS INTEGER) AS position, COUNT(*) AS seen, COUNT(*) FILTER (WHERE picked) AS picked,
       COUNT(*) FILTER (WHERE picked) / COUNT(*) AS pick_rate
FROM offers GROUP BY card, position"""

CARD_RELEASE_SHIFT_SQL = _OFFERS + r""",
releases AS (
  SELECT release, lag(release) OVER (ORDER BY list_transform(string_split(release, '.'), lambda x: CAST(x AS HUGEINT)), release) AS previous_release
  FROM (SELECT DISTINCT regexp_replace(pmversion, '^v', '') AS release FROM events
        WHERE regexp_full_match(pmversion, 'v?[0-9]+(\.[0-9]+)*'))),
counts AS (
  SELECT card, regexp_replace(pmversion, '^v', '') AS release, COUNT(*) AS n, COUNT(*) FILTER (WHERE picked) AS k
  FROM offers WHERE card IS NOT NULL AND regexp_full_match(pmversion, 'v?[0-9]+(\.[0-9]+)*') GROUP BY ALL)
SELECT a.card, a.release, r.previous_release, a.n AS seen, a.k AS picked, a.k / a.n AS pick_rate,
       b.n AS previous_seen, b.k AS previous_picked, b.k / b.n AS previous_pick_rate,
       CASE WHEN a.k + b.k IN (0, a.n + b.n) THEN NULL WHEN a.k * b.n = b.k * a.n THEN 0.0
            ELSE (a.k / a.n - b.k / b.n)
                 / sqrt((a.k + b.k) / (a.n + b.n) * (1 - (a.k + b.k) / (a.n + b.n)) * (1 / a.n + 1 / b.n)) END AS z
FROM counts a JOIN releases r USING (release) JOIN counts b ON b.card = a.card AND b.release = r.previous_release"""

CARD_SYNERGY_LIFT_SQL = RUN_EVENTS_SQL + r""",
decks AS (
  SELECT DISTINCT line_id, victory, regexp_replace(raw, '\+[0-9]+$', '') AS card
  FROM (SELECT line_id, victory, unnest(master_deck) AS raw FROM events) WHERE raw IS NOT NULL),
rates AS (SELECT card, COUNT(*) FILTER (WHERE victory) / COUNT(*) AS rate FROM decks GROUP BY card),
pairs AS (
  SELECT a.card AS card_a, b.card AS card_b, COUNT(*) AS total, COUNT(*) FILTER (WHERE a.victory) AS wins
  FROM decks a JOIN decks b ON a.line_id = b.line_id AND a.card < b.card GROUP BY ALL HAVING COUNT(*) >= 200)
SELECT card_a, card_b, total, wins, wins / total AS win_rate, a.rate AS rate_a, b.rate AS rate_b,
       wins / total / NULLIF(greatest(a.rate, b.rate), 0) AS lift
FROM pairs JOIN rates a ON a.card = card_a JOIN rates b ON b.card = card_b"""
