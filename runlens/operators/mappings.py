"""Card lookups: pack of each card and its rarity.

The pack lookup lists cards per pack in file order; a card listed under
several packs belongs to the *last* one (largest ``pos``). Lookups are small
dimension tables; they are broadcast to the card reports only after their
size is checked (see ``broadcast_if_small``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup broadcast to executors; larger lookups use a shuffle join.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def card_packs(pack_cards: DataFrame) -> DataFrame:
    """(card_id, pack, pos) for every distinct card of every pack list."""
    return (pack_cards
            .select("pack", "pos", F.explode(F.array_distinct("cards")).alias("card_id"))
            .select("card_id", "pack", "pos"))


def card_mappings(pack_cards: DataFrame, card_rarity: DataFrame) -> DataFrame:
    """One row per card in any pack list or in the rarity lookup: the last
    pack (by ``pos``) that lists it, or NULL, and its rarity, default
    ``Unknown``."""
    last_pack = (card_packs(pack_cards)
                 .groupBy("card_id")
                 .agg(F.max_by("pack", "pos").alias("pack")))
    rarity = card_rarity.groupBy("card_id").agg(F.first("rarity").alias("rarity"))
    return (last_pack.join(rarity, "card_id", "full")
            .select("card_id", "pack", F.coalesce("rarity", F.lit("Unknown")).alias("rarity")))


def card_pack_conflicts(pack_cards: DataFrame) -> DataFrame:
    """Cards listed under two or more packs, with the pack kept for them and
    all their packs in lookup order."""
    return (card_packs(pack_cards)
            .groupBy("card_id")
            .agg(F.count(F.lit(1)).alias("packs"),
                 F.max_by("pack", "pos").alias("kept_pack"),
                 F.array_sort(F.collect_list(F.struct("pos", "pack"))).alias("_ps"))
            .where(F.col("packs") >= 2)
            .select("card_id", "packs", "kept_pack",
                    F.transform("_ps", lambda s: s["pack"]).alias("all_packs")))


def unmapped_cards(cards: DataFrame, mappings: DataFrame) -> DataFrame:
    """Card ids of runs that no lookup places in a non-empty pack, with how
    often they were offered and kept in final decks."""
    placed = mappings.where(F.col("pack").isNotNull() & (F.col("pack") != "")).select("card_id")
    return (cards.join(broadcast_if_small(placed), "card_id", "left_anti")
            .groupBy("card_id")
            .agg(F.count_if(F.col("context") == "choice").alias("offers"),
                 F.count_if(F.col("context") == "final").alias("finals")))


CARD_MAPPINGS_SQL = """
WITH cp AS (
  SELECT DISTINCT p.pack, p.pos, unnest(p.cards) AS card_id FROM pack_cards p
), last_pack AS (
  SELECT card_id, arg_max(pack, pos) AS pack FROM cp GROUP BY card_id
)
SELECT COALESCE(l.card_id, r.card_id) AS card_id, l.pack, COALESCE(r.rarity, 'Unknown') AS rarity
FROM last_pack l FULL OUTER JOIN card_rarity r ON l.card_id = r.card_id"""

CARD_PACK_CONFLICTS_SQL = """
WITH cp AS (SELECT DISTINCT p.pack, p.pos, unnest(p.cards) AS card_id FROM pack_cards p)
SELECT card_id, COUNT(*) AS packs, arg_max(pack, pos) AS kept_pack,
       list(pack ORDER BY pos) AS all_packs
FROM cp GROUP BY card_id HAVING COUNT(*) >= 2"""


def _unmapped_sql() -> str:
    from .tables import with_tables_sql
    return with_tables_sql(f"""
, m AS ({CARD_MAPPINGS_SQL.replace('WITH cp AS', 'WITH cp2 AS').replace('FROM cp ', 'FROM cp2 ')})
SELECT card_id, COUNT(*) FILTER (WHERE context = 'choice') AS offers,
       COUNT(*) FILTER (WHERE context = 'final') AS finals
FROM cards WHERE card_id IS NULL OR card_id NOT IN (
  SELECT card_id FROM m WHERE pack IS NOT NULL AND pack <> '')
GROUP BY card_id""")


UNMAPPED_CARDS_SQL = _unmapped_sql()
