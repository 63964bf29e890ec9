"""The eight headline insights over the warehouse tables.

Most are the same calculation: successes, total, rate = successes / total,
with an optional minimum support. Joins of child tables to ``runs`` count
every pair of rows sharing a non-NULL ``play_id``. To keep that exact and
skew-proof, ``runs`` is first reduced to one row per ``play_id`` (and level)
with its run and win counts; a child row then contributes those counts. A
play_id posted many times (or the empty id many clients send) becomes one
row instead of a many-to-many product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIVOT_LEVELS = list(range(20, -1, -1))


def _win() -> F.Column:
    return F.when(F.col("victory"), 1).otherwise(0)


def rate(successes: str, total: str) -> F.Column:
    """successes / total as a double; NULL when total is 0."""
    return F.try_divide(F.col(successes).cast("double"), F.col(total).cast("double"))


def outcomes_by_play(runs: DataFrame, by_level: bool = False) -> DataFrame:
    """Run and win counts per non-NULL play_id (and level): the runs side of
    every child-to-runs pairing, with one row per key."""
    keys = ["play_id", "ascension_level"] if by_level else ["play_id"]
    return (runs.where(F.col("play_id").isNotNull())
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n_runs"), F.sum(_win()).alias("n_wins")))


def win_rate_by_asc(runs: DataFrame) -> DataFrame:
    """Wins, runs and win rate per ascension level, ascending."""
    return (runs.groupBy("ascension_level")
            .agg(F.sum(_win()).cast("int").alias("won"), F.count(F.lit(1)).alias("total"))
            .select("ascension_level", "won", "total", rate("won", "total").alias("win_rate"))
            .orderBy("ascension_level"))


def median_deck_size_by_asc(runs: DataFrame) -> DataFrame:
    """Exact median deck size of winning runs per level, rounded half to
    even, with the number of winning runs."""
    return (runs.where(F.col("victory"))
            .groupBy("ascension_level")
            .agg(F.median("master_deck_size").alias("_m"), F.count(F.lit(1)).alias("winning_runs"))
            .select("ascension_level", F.bround("_m", 0).cast("int").alias("median_deck_size"),
                    "winning_runs")
            .orderBy("ascension_level"))


def pack_pick_rate(pack_choices: DataFrame) -> DataFrame:
    """Picks over offers per pack; a row belongs to its picked pack, else
    its declined pack (two NULLs form the NULL pack)."""
    return (pack_choices
            .groupBy(F.coalesce("picked_pack", "not_picked_pack").alias("pack"))
            .agg(F.count("picked_pack").alias("picked"), F.count(F.lit(1)).alias("seen"))
            .select("pack", "picked", "seen", rate("picked", "seen").alias("pick_rate"))
            .orderBy(F.desc("pick_rate"), F.asc_nulls_last("pack")))


def pair_with_outcomes(child: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Distinct child rows with the run and win counts of all their pairs with
    runs of the same play_id.

    Equal child rows are counted before the join. However often a play_id
    occurs (many clients send an empty one), it then holds no more rows than
    there are different packs or cards.
    """
    counted = child.where(F.col("play_id").isNotNull()).groupBy(*child.columns).agg(F.count(F.lit(1)).alias("_times"))
    return (counted.join(outcomes, "play_id")
            .withColumns({n: F.col(n) * F.col("_times") for n in ("n_runs", "n_wins")}).drop("_times"))


def pack_pairs(packs_present: DataFrame, runs: DataFrame, by_level: bool = False) -> DataFrame:
    """Each packs_present row with the run and win counts of its play_id."""
    return pair_with_outcomes(packs_present.select("play_id", "pack"),
                              outcomes_by_play(runs, by_level))


def pack_win_rate(packs_present: DataFrame, runs: DataFrame, min_runs: int = 100) -> DataFrame:
    """Win rate of the runs that had each pack, for packs with at least
    ``min_runs`` pairs, highest rate first."""
    return (pack_pairs(packs_present, runs)
            .groupBy("pack")
            .agg(F.sum("n_wins").cast("int").alias("wins"), F.sum("n_runs").alias("total"))
            .where(F.col("total") >= F.lit(min_runs))
            .select("pack", "wins", "total", rate("wins", "total").alias("win_rate"))
            .orderBy(F.desc("win_rate"), F.asc_nulls_last("pack")))


def card_pick_rate(cards: DataFrame, min_seen: int = 200) -> DataFrame:
    """Picks over offers per card in rewards, for cards offered at least
    ``min_seen`` times, highest rate first."""
    return (cards.where(F.col("context") == "choice")
            .groupBy(F.col("card_id").alias("card"))
            .agg(F.count_if(F.col("picked")).alias("picked"), F.count(F.lit(1)).alias("seen"))
            .where(F.col("seen") >= F.lit(min_seen))
            .select("card", "picked", "seen", rate("picked", "seen").alias("pick_rate"))
            .orderBy(F.desc("pick_rate"), F.asc_nulls_last("card")))


def card_win_rate(cards: DataFrame, runs: DataFrame, min_decks: int = 200) -> DataFrame:
    """Win rate per card over final-deck copies (copies, not decks), for
    cards with at least ``min_decks`` pairs, highest rate first."""
    finals = cards.where(F.col("context") == "final").select("play_id", "card_id")
    return (pair_with_outcomes(finals, outcomes_by_play(runs))
            .groupBy(F.col("card_id").alias("card"))
            .agg(F.sum("n_wins").cast("int").alias("wins"), F.sum("n_runs").alias("total"))
            .where(F.col("total") >= F.lit(min_decks))
            .select("card", "wins", "total", rate("wins", "total").alias("win_rate"))
            .orderBy(F.desc("win_rate"), F.asc_nulls_last("card")))


def pack_asc_win_rate(packs_present: DataFrame, runs: DataFrame, min_runs: int = 1) -> DataFrame:
    """Pack win rate overall and per ascension level 20..0 (NULL where the
    pack has no pair at that level), for packs with at least ``min_runs``
    pairs; one aggregation with conditional sums instead of a pivot join."""
    pairs = pack_pairs(packs_present, runs, by_level=True)
    aggs = [F.sum("n_wins").alias("wins"), F.sum("n_runs").alias("total")]
    for lvl in PIVOT_LEVELS:
        at = F.col("ascension_level") == F.lit(lvl)
        aggs.append(F.sum(F.when(at, F.col("n_wins"))).alias(f"w{lvl}"))
        aggs.append(F.sum(F.when(at, F.col("n_runs"))).alias(f"n{lvl}"))
    grouped = pairs.groupBy("pack").agg(*aggs).where(F.col("total") >= F.lit(min_runs))
    return (grouped
            .select("pack", rate("wins", "total").alias("overall_win_rate"),
                    *[rate(f"w{lvl}", f"n{lvl}").alias(f"a{lvl}") for lvl in PIVOT_LEVELS])
            .orderBy(F.desc("overall_win_rate"), F.asc_nulls_last("pack")))


def expansion_rate(runs: DataFrame) -> DataFrame:
    """Share of all runs with expansion packs enabled; always one row."""
    return (runs.agg(F.count(F.lit(1)).alias("total_runs"),
                     F.count_if(F.col("expansion_enabled")).cast("int").alias("with_expansion"))
            .select("total_runs", "with_expansion",
                    rate("with_expansion", "total_runs").alias("rate")))


# Reference SQL (DuckDB) for the insights, over the table CTEs of
# ``tables.with_tables_sql``. Sums are cast to the job's integer types.
def _sql(select: str) -> str:
    from .tables import with_tables_sql
    return with_tables_sql(select)


WIN_RATE_BY_ASC_SQL = _sql("""
SELECT ascension_level, CAST(SUM(victory::INT) AS INTEGER) AS won, COUNT(*) AS total,
       SUM(victory::INT)::DOUBLE / COUNT(*) AS win_rate
FROM runs GROUP BY ascension_level ORDER BY ascension_level""")

MEDIAN_DECK_SIZE_BY_ASC_SQL = _sql("""
SELECT ascension_level, CAST(round_even(median(master_deck_size), 0) AS INTEGER) AS median_deck_size,
       COUNT(*) AS winning_runs
FROM runs WHERE victory GROUP BY ascension_level ORDER BY ascension_level""")

PACK_PICK_RATE_SQL = _sql("""
SELECT COALESCE(picked_pack, not_picked_pack) AS pack, COUNT(picked_pack) AS picked,
       COUNT(*) AS seen, COUNT(picked_pack)::DOUBLE / COUNT(*) AS pick_rate
FROM pack_choices GROUP BY 1 ORDER BY pick_rate DESC, pack NULLS LAST""")


def pack_win_rate_sql(min_runs: int = 100) -> str:
    return _sql(f"""
SELECT p.pack, CAST(SUM(r.victory::INT) AS INTEGER) AS wins, COUNT(*) AS total,
       SUM(r.victory::INT)::DOUBLE / COUNT(*) AS win_rate
FROM packs_present p JOIN runs r ON p.play_id = r.play_id
GROUP BY p.pack HAVING COUNT(*) >= {min_runs} ORDER BY win_rate DESC, p.pack""")


def card_pick_rate_sql(min_seen: int = 200) -> str:
    return _sql(f"""
SELECT card_id AS card, CAST(SUM(picked::INT) AS BIGINT) AS picked, COUNT(*) AS seen,
       SUM(picked::INT)::DOUBLE / COUNT(*) AS pick_rate
FROM cards WHERE context = 'choice'
GROUP BY card_id HAVING COUNT(*) >= {min_seen} ORDER BY pick_rate DESC, card""")


def card_win_rate_sql(min_decks: int = 200) -> str:
    return _sql(f"""
SELECT c.card_id AS card, CAST(SUM(r.victory::INT) AS INTEGER) AS wins, COUNT(*) AS total,
       SUM(r.victory::INT)::DOUBLE / COUNT(*) AS win_rate
FROM cards c JOIN runs r ON c.play_id = r.play_id
WHERE c.context = 'final'
GROUP BY c.card_id HAVING COUNT(*) >= {min_decks} ORDER BY win_rate DESC, card""")


def pack_asc_win_rate_sql(min_runs: int = 1) -> str:
    cells = ",\n       ".join(
        f"SUM(CASE WHEN r.ascension_level = {lvl} THEN r.victory::INT END)::DOUBLE / "
        f"NULLIF(COUNT(CASE WHEN r.ascension_level = {lvl} THEN 1 END), 0) AS a{lvl}"
        for lvl in PIVOT_LEVELS)
    return _sql(f"""
SELECT p.pack, SUM(r.victory::INT)::DOUBLE / COUNT(*) AS overall_win_rate,
       {cells}
FROM packs_present p JOIN runs r ON p.play_id = r.play_id
GROUP BY p.pack HAVING COUNT(*) >= {min_runs} ORDER BY overall_win_rate DESC, p.pack""")


EXPANSION_RATE_SQL = _sql("""
SELECT COUNT(*) AS total_runs, CAST(COUNT(*) FILTER (WHERE expansion_enabled) AS INTEGER) AS with_expansion,
       CASE WHEN COUNT(*) > 0 THEN (COUNT(*) FILTER (WHERE expansion_enabled))::DOUBLE / COUNT(*) END AS rate
FROM runs""")

PACK_WIN_RATE_SQL = pack_win_rate_sql()
CARD_PICK_RATE_SQL = card_pick_rate_sql()
CARD_WIN_RATE_SQL = card_win_rate_sql()
PACK_ASC_WIN_RATE_SQL = pack_asc_win_rate_sql()
