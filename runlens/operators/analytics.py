"""Further win-rate, pick-rate and balance analyses over the warehouse tables.

All are grouped aggregations with map-side partial aggregation. Pairings of
child rows with runs go through ``outcomes_by_play`` (one row per play_id),
so repeated or empty play ids never multiply rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import base_card_id, is_card_pick
from .insights import card_pick_rate, card_win_rate, outcomes_by_play, pair_with_outcomes, rate


def _won_total(df: DataFrame, keys, won_type: str = "bigint") -> DataFrame:
    return (df.groupBy(*keys)
            .agg(F.count_if("victory").cast(won_type).alias("won"),
                 F.count(F.lit(1)).alias("total"))
            .select(*keys, "won", "total", rate("won", "total").alias("win_rate")))


def win_rate_by_month(runs: DataFrame) -> DataFrame:
    """Runs and win rate per file month and ascension level."""
    return _won_total(runs, ["year", "month", "ascension_level"])


def win_rate_by_character(runs: DataFrame) -> DataFrame:
    """Runs and win rate per character (compared exactly) and level."""
    return _won_total(runs, ["character", "ascension_level"])


def expansion_win_rate(runs: DataFrame) -> DataFrame:
    """Win rate per level with and without expansion packs enabled."""
    return _won_total(runs, ["ascension_level", "expansion_enabled"])


def hat_win_rate(runs: DataFrame) -> DataFrame:
    """Runs and win rate per picked hat (compared exactly)."""
    return _won_total(runs, ["picked_hat"])


def win_rate_by_version(runs: DataFrame) -> DataFrame:
    """Runs, win rate and first/last event time per mod version."""
    return (runs.groupBy("pmversion")
            .agg(F.count_if("victory").alias("won"), F.count(F.lit(1)).alias("total"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
            .select("pmversion", "won", "total", rate("won", "total").alias("win_rate"),
                    "first_ts", "last_ts"))


def killer_counts(runs: DataFrame) -> DataFrame:
    """Losses per killer and level with the killer's share of the level's
    losses (level totals joined back, no window over a whole level)."""
    losses = runs.where(~F.col("victory"))
    per_killer = losses.groupBy("killed_by", "ascension_level").agg(
        F.count(F.lit(1)).alias("losses"))
    per_level = per_killer.groupBy("ascension_level").agg(F.sum("losses").alias("_level"))
    return (per_killer.join(per_level, "ascension_level")
            .select("killed_by", "ascension_level", "losses",
                    (F.col("losses") / F.col("_level")).alias("share")))


def floor_distribution(runs: DataFrame) -> DataFrame:
    """Histogram of floor reached per level and outcome."""
    return (runs.groupBy("ascension_level", "victory", "floor_reached")
            .agg(F.count(F.lit(1)).alias("runs")))


def card_upgrade_levels(master_deck: DataFrame) -> DataFrame:
    """Final-deck copies per card and upgrade level, with the share of the
    card's copies."""
    per_level = master_deck.groupBy("card_id", "upgrade_level").agg(
        F.count(F.lit(1)).alias("copies"))
    per_card = (per_level.groupBy(F.col("card_id").alias("_id"))
                .agg(F.sum("copies").alias("_card")))
    return (per_level.join(per_card, F.col("card_id").eqNullSafe(F.col("_id")))
            .select("card_id", "upgrade_level", "copies",
                    (F.col("copies") / F.col("_card")).alias("share")))


def deck_size_by_outcome(runs: DataFrame) -> DataFrame:
    """Final deck size statistics (count, mean, min, max, exact median) per
    level and outcome, over runs with a non-empty deck."""
    return (runs.where(F.col("master_deck_size") > 0)
            .groupBy("ascension_level", "victory")
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.avg("master_deck_size").alias("mean_size"),
                 F.min("master_deck_size").alias("min_size"),
                 F.max("master_deck_size").alias("max_size"),
                 F.median("master_deck_size").cast("double").alias("median_size")))


def card_pick_rate_by_asc(cards: DataFrame, runs: DataFrame, min_seen: int = 1) -> DataFrame:
    """Card pick rate per ascension level: every reward offer paired with
    every run row of its play_id."""
    offers = cards.where(F.col("context") == "choice").select("play_id", "card_id", "picked")
    pairs = pair_with_outcomes(offers, outcomes_by_play(runs, by_level=True))
    return (pairs.groupBy("card_id", "ascension_level")
            .agg(F.sum(F.when(F.col("picked"), F.col("n_runs")).otherwise(0)).alias("picked"),
                 F.sum("n_runs").alias("seen"))
            .where(F.col("seen") >= F.lit(min_seen))
            .select("card_id", "ascension_level", "picked", "seen",
                    rate("picked", "seen").alias("pick_rate")))


def card_pick_vs_win(cards: DataFrame, runs: DataFrame) -> DataFrame:
    """Pick rate in rewards next to final-deck win rate per card (NULL on
    the side where the card never occurs)."""
    picks = card_pick_rate(cards, 1).alias("p")
    wins = card_win_rate(cards, runs, 1).alias("w")
    return (picks.join(wins, F.col("p.card").eqNullSafe(F.col("w.card")), "full")
            .select(F.coalesce("p.card", "w.card").alias("card"), "p.seen", "p.picked",
                    "p.pick_rate", "w.total", "w.wins", "w.win_rate"))


def pack_head_to_head(events: DataFrame) -> DataFrame:
    """Times each pack was picked over each pack declined in the same choice."""
    choice = (events.select(F.explode("pack_choices").alias("c"))
              .where(F.col("c.picked").isNotNull()))
    return (choice.select(F.col("c.picked").alias("picked_pack"),
                          F.explode("c.not_picked").alias("declined_pack"))
            .groupBy("picked_pack", "declined_pack").agg(F.count(F.lit(1)).alias("times")))


def card_head_to_head(events: DataFrame) -> DataFrame:
    """Times each card was picked over each card declined in the same reward
    (upgrade suffixes removed; skips and non-card picks excluded)."""
    choice = (events.select(F.explode("card_choices").alias("c"))
              .where(is_card_pick(F.col("c.picked"))))
    return (choice.select(base_card_id("c.picked").alias("picked_card"),
                          F.explode("c.not_picked").alias("_d"))
            .select("picked_card", base_card_id("_d").alias("declined_card"))
            .groupBy("picked_card", "declined_card").agg(F.count(F.lit(1)).alias("times")))


def pack_pair_win_rate(packs_present: DataFrame, runs: DataFrame, min_runs: int = 100) -> DataFrame:
    """Win rate of runs holding both packs of a pair (pack_a < pack_b).

    Each play_id's distinct packs (bounded by the pack vocabulary) are paired
    once and weighted by that play_id's run and win counts, so repeated ids
    never multiply rows.
    """
    pack_sets = (packs_present.where(F.col("play_id").isNotNull())
                 .groupBy("play_id").agg(F.array_sort(F.collect_set("pack")).alias("packs")))
    pairs = F.flatten(F.transform(
        "packs", lambda a, i: F.transform(
            F.slice("packs", i + 2, F.greatest(F.size("packs") - i - 1, F.lit(0))),
            lambda b: F.struct(a.alias("pack_a"), b.alias("pack_b")))))
    return (pack_sets.join(outcomes_by_play(runs), "play_id")
            .select(F.explode(pairs).alias("p"), "n_runs", "n_wins")
            .groupBy(F.col("p.pack_a").alias("pack_a"), F.col("p.pack_b").alias("pack_b"))
            .agg(F.sum("n_wins").alias("wins"), F.sum("n_runs").alias("total"))
            .where(F.col("total") >= F.lit(min_runs))
            .select("pack_a", "pack_b", "wins", "total", rate("wins", "total").alias("win_rate")))


# Reference SQL (DuckDB) for the analyses, over ``tables.with_tables_sql``.
def _sql(select: str) -> str:
    from .tables import with_tables_sql
    return with_tables_sql(select)


def _won_total_sql(keys: str) -> str:
    return _sql(f"""
SELECT {keys}, COUNT(*) FILTER (WHERE victory) AS won, COUNT(*) AS total,
       (COUNT(*) FILTER (WHERE victory))::DOUBLE / COUNT(*) AS win_rate
FROM runs GROUP BY {keys}""")


WIN_RATE_BY_MONTH_SQL = _won_total_sql("year, month, ascension_level")
WIN_RATE_BY_CHARACTER_SQL = _won_total_sql("character, ascension_level")
EXPANSION_WIN_RATE_SQL = _won_total_sql("ascension_level, expansion_enabled")
HAT_WIN_RATE_SQL = _won_total_sql("picked_hat")

WIN_RATE_BY_VERSION_SQL = _sql("""
SELECT pmversion, COUNT(*) FILTER (WHERE victory) AS won, COUNT(*) AS total,
       (COUNT(*) FILTER (WHERE victory))::DOUBLE / COUNT(*) AS win_rate, MIN(ts) AS first_ts, MAX(ts) AS last_ts
FROM runs GROUP BY pmversion""")

KILLER_COUNTS_SQL = _sql("""
SELECT killed_by, ascension_level, COUNT(*) AS losses,
       COUNT(*)::DOUBLE / SUM(COUNT(*)) OVER (PARTITION BY ascension_level) AS share
FROM runs WHERE NOT victory GROUP BY killed_by, ascension_level""")

FLOOR_DISTRIBUTION_SQL = _sql("""
SELECT ascension_level, victory, floor_reached, COUNT(*) AS runs
FROM runs GROUP BY ascension_level, victory, floor_reached""")

CARD_UPGRADE_LEVELS_SQL = _sql("""
SELECT card_id, upgrade_level, COUNT(*) AS copies,
       COUNT(*)::DOUBLE / SUM(COUNT(*)) OVER (PARTITION BY card_id) AS share
FROM master_deck GROUP BY card_id, upgrade_level""")

DECK_SIZE_BY_OUTCOME_SQL = _sql("""
SELECT ascension_level, victory, COUNT(*) AS runs, AVG(master_deck_size) AS mean_size,
       MIN(master_deck_size) AS min_size, MAX(master_deck_size) AS max_size,
       median(master_deck_size)::DOUBLE AS median_size
FROM runs WHERE master_deck_size > 0 GROUP BY ascension_level, victory""")

CARD_PICK_RATE_BY_ASC_SQL = _sql("""
SELECT c.card_id, r.ascension_level, CAST(COUNT(*) FILTER (WHERE c.picked) AS BIGINT) AS picked,
       COUNT(*) AS seen, (COUNT(*) FILTER (WHERE c.picked))::DOUBLE / COUNT(*) AS pick_rate
FROM cards c JOIN runs r ON c.play_id = r.play_id
WHERE c.context = 'choice' GROUP BY c.card_id, r.ascension_level""")

CARD_PICK_VS_WIN_SQL = _sql("""
, p AS (SELECT card_id AS card, COUNT(*) AS seen, CAST(SUM(picked::INT) AS BIGINT) AS picked,
              SUM(picked::INT)::DOUBLE / COUNT(*) AS pick_rate
        FROM cards WHERE context = 'choice' GROUP BY card_id),
  w AS (SELECT c.card_id AS card, COUNT(*) AS total, CAST(SUM(r.victory::INT) AS INTEGER) AS wins,
              SUM(r.victory::INT)::DOUBLE / COUNT(*) AS win_rate
        FROM cards c JOIN runs r ON c.play_id = r.play_id WHERE c.context = 'final' GROUP BY c.card_id)
SELECT COALESCE(p.card, w.card) AS card, p.seen, p.picked, p.pick_rate, w.total, w.wins, w.win_rate
FROM p FULL OUTER JOIN w ON p.card IS NOT DISTINCT FROM w.card""")

PACK_HEAD_TO_HEAD_SQL = _sql("""
SELECT picked_pack, declined_pack, COUNT(*) AS times FROM (
  SELECT c.picked AS picked_pack, unnest(c.not_picked) AS declined_pack
  FROM (SELECT unnest(pack_choices) AS c FROM events) WHERE c.picked IS NOT NULL)
GROUP BY picked_pack, declined_pack""")

CARD_HEAD_TO_HEAD_SQL = _sql(r"""
SELECT picked_card, regexp_replace(d, '\+[0-9]+$', '') AS declined_card, COUNT(*) AS times FROM (
  SELECT regexp_replace(c.picked, '\+[0-9]+$', '') AS picked_card, unnest(c.not_picked) AS d
  FROM (SELECT unnest(card_choices) AS c FROM events)
  WHERE c.picked IS NOT NULL AND upper(c.picked) <> 'SKIP' AND c.picked <> 'Singing Bowl')
GROUP BY 1, 2""")


def pack_pair_win_rate_sql(min_runs: int = 100) -> str:
    return _sql(f"""
, sets AS (SELECT DISTINCT play_id, pack FROM packs_present WHERE play_id IS NOT NULL)
SELECT a.pack AS pack_a, b.pack AS pack_b, COUNT(*) FILTER (WHERE r.victory) AS wins, COUNT(*) AS total,
       (COUNT(*) FILTER (WHERE r.victory))::DOUBLE / COUNT(*) AS win_rate
FROM sets a JOIN sets b ON a.play_id = b.play_id AND a.pack < b.pack
JOIN runs r ON r.play_id = a.play_id
GROUP BY 1, 2 HAVING COUNT(*) >= {min_runs}""")


PACK_PAIR_WIN_RATE_SQL = pack_pair_win_rate_sql()
