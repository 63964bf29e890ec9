"""The five warehouse tables, each a projection or unnest of run events.

All take normalised events (``normalize_events``) and keep ``year`` and
``month`` for partitioning. NULL or empty lists give no child rows (``explode``,
never ``explode_outer``); duplicates are kept throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import base_card_id, is_card_pick, trim_spaces, upgrade_level

RUNS_COLUMNS = ["play_id", "ts", "year", "month", "host", "victory", "ascension_level",
                "character", "pmversion", "expansion_enabled", "picked_hat", "floor_reached",
                "playtime", "killed_by", "master_deck_size"]

TABLE_NAMES = ["runs", "master_deck", "packs_present", "pack_choices", "cards"]


def runs(events: DataFrame) -> DataFrame:
    """One row per run with its scalar fields and final deck size (0 when
    the deck is missing)."""
    size = F.coalesce(F.size(F.col("master_deck")).cast("bigint"), F.lit(0).cast("bigint"))
    size = F.when(F.col("master_deck").isNull(), F.lit(0).cast("bigint")).otherwise(size)
    return events.select(*[c for c in RUNS_COLUMNS if c != "master_deck_size"],
                         size.alias("master_deck_size"))


def master_deck(events: DataFrame) -> DataFrame:
    """One row per card copy of the final deck, with the raw name, the id
    without its ``+N`` suffix and the upgrade level (0 without suffix)."""
    return (events
            .select("play_id", "year", "month", F.explode("master_deck").alias("raw_card"))
            .select("play_id", "year", "month", "raw_card",
                    base_card_id("raw_card").alias("card_id"),
                    upgrade_level("raw_card").alias("upgrade_level")))


def packs_present(events: DataFrame) -> DataFrame:
    """One row per pack of the comma-separated pack list, trimmed of Unicode
    space separators; empty items dropped, repeats kept."""
    return (events
            .where(F.col("current_packs_csv").isNotNull())
            .select("play_id", "year", "month",
                    F.explode(F.split("current_packs_csv", ",", -1)).alias("_p"))
            .select("play_id", "year", "month", trim_spaces("_p").alias("pack"))
            .where(F.col("pack") != ""))


def _list(col) -> F.Column:
    """An array column with NULL read as empty (concat and flatten would
    otherwise turn the whole result NULL)."""
    return F.coalesce(col, F.array())


def pack_choices(events: DataFrame) -> DataFrame:
    """Per pack choice one row (picked, NULL) plus one row (NULL, x) per
    declined pack. Values are kept exactly; a choice without a pick gives
    (NULL, NULL). Built by a single explode per run, so the events are read
    once."""
    row = "struct<picked_pack:string,not_picked_pack:string>"
    choices = _list(F.col("pack_choices"))
    picked = F.transform(choices, lambda c: F.struct(
        c["picked"].alias("picked_pack"), F.lit(None).cast("string").alias("not_picked_pack")))
    declined = F.flatten(F.transform(choices, lambda c: F.transform(
        _list(c["not_picked"]), lambda x: F.struct(
            F.lit(None).cast("string").alias("picked_pack"), x.alias("not_picked_pack")))))
    rows = F.concat(picked.cast(f"array<{row}>"), declined.cast(f"array<{row}>"))
    return (events.select("play_id", "year", "month", F.explode(rows).alias("r"))
            .select("play_id", "year", "month", "r.picked_pack", "r.not_picked_pack"))


def cards(events: DataFrame) -> DataFrame:
    """Card offers and final-deck copies, all without upgrade suffix.

    ``choice``/true: picks that name a card; ``choice``/false: every declined
    card, skipped rewards included; ``final``/NULL: every final-deck copy.
    The final deck is read as one more reward of the run, of which nothing was
    picked, so the events are read once.
    """
    deck = F.struct(F.lit(None).cast("string").alias("picked"), F.col("master_deck").alias("not_picked"))
    rewards = (events.withColumn("_n", F.size(_list(F.col("card_choices"))))
               .select("play_id", "year", "month", "_n",
                       F.posexplode(F.concat(_list(F.col("card_choices")), F.array(deck))).alias("_i", "_c")))
    names = F.concat(F.array("_c.picked"), _list(F.col("_c.not_picked")))
    rows = rewards.select("play_id", "year", "month", (F.col("_i") == F.col("_n")).alias("_final"),
                          F.posexplode(names).alias("_j", "_card"))
    return (rows.where((F.col("_j") > 0) | (~F.col("_final") & is_card_pick("_card")))
            .select("play_id", "year", "month",
                    F.when(F.col("_final"), F.lit("final")).otherwise(F.lit("choice")).alias("context"),
                    base_card_id("_card").alias("card_id"),
                    F.when(~F.col("_final"), F.col("_j") == 0).alias("picked")))


def card_offers(events: DataFrame, *keep: str) -> DataFrame:
    """The ``choice`` rows of :func:`cards` alone, with the columns ``keep`` of
    the run and the place of the reward in the run's list, from 1: position,
    card_id, picked."""
    row = "array<struct<position:int,card_id:string,picked:boolean>>"
    offer = lambda i, card, picked: F.struct((i + 1).alias("position"), card.alias("card_id"), F.lit(picked).alias("picked"))
    rows = F.flatten(F.transform(_list(F.col("card_choices")), lambda c, i: F.concat(
        F.when(is_card_pick(c["picked"]), F.array(offer(i, c["picked"], True))).otherwise(F.array()).cast(row),
        F.transform(_list(c["not_picked"]), lambda x: offer(i, x, False)).cast(row))))
    return (events.select(*keep, F.explode(rows).alias("r"))
            .select(*keep, "r.position", base_card_id("r.card_id").alias("card_id"), "r.picked"))


BUILDERS = {
    "runs": runs,
    "master_deck": master_deck,
    "packs_present": packs_present,
    "pack_choices": pack_choices,
    "cards": cards,
}


# Reference SQL (DuckDB) for the five tables, appended to the events CTEs.
RUNS_SQL = """
SELECT play_id, ts, year, month, host, victory, ascension_level, character, pmversion,
       expansion_enabled, picked_hat, floor_reached, playtime, killed_by,
       CAST(COALESCE(len(master_deck), 0) AS BIGINT) AS master_deck_size
FROM events"""

MASTER_DECK_SQL = r"""
SELECT play_id, year, month, raw_card,
       regexp_replace(raw_card, '\+[0-9]+$', '') AS card_id,
       COALESCE(TRY_CAST(regexp_extract(raw_card, '\+([0-9]+)$', 1) AS INTEGER), 0) AS upgrade_level
FROM (SELECT play_id, year, month, unnest(master_deck) AS raw_card FROM events)"""

PACKS_PRESENT_SQL = r"""
SELECT play_id, year, month, pack FROM (
  SELECT play_id, year, month,
         regexp_replace(unnest(string_split(current_packs_csv, ',')), '^\p{Zs}+|\p{Zs}+$', '', 'g') AS pack
  FROM events WHERE current_packs_csv IS NOT NULL)
WHERE pack <> ''"""

PACK_CHOICES_SQL = """
SELECT play_id, year, month, c.picked AS picked_pack, CAST(NULL AS VARCHAR) AS not_picked_pack
FROM (SELECT play_id, year, month, unnest(pack_choices) AS c FROM events)
UNION ALL
SELECT play_id, year, month, CAST(NULL AS VARCHAR), unnest(c.not_picked)
FROM (SELECT play_id, year, month, unnest(pack_choices) AS c FROM events)"""

CARDS_SQL = r"""
WITH cc AS (SELECT play_id, year, month, unnest(card_choices) AS c FROM events)
SELECT play_id, year, month, 'choice' AS context,
       regexp_replace(c.picked, '\+[0-9]+$', '') AS card_id, true AS picked
FROM cc
WHERE c.picked IS NOT NULL AND upper(c.picked) <> 'SKIP' AND c.picked <> 'Singing Bowl'
UNION ALL
SELECT play_id, year, month, 'choice', regexp_replace(x, '\+[0-9]+$', ''), false
FROM (SELECT play_id, year, month, unnest(c.not_picked) AS x FROM cc)
UNION ALL
SELECT play_id, year, month, 'final', regexp_replace(x, '\+[0-9]+$', ''), CAST(NULL AS BOOLEAN)
FROM (SELECT play_id, year, month, unnest(master_deck) AS x FROM events)"""


def with_tables_sql(select: str) -> str:
    """Events CTEs plus one CTE per warehouse table, then ``select``."""
    from .normalize import RUN_EVENTS_SQL
    return (RUN_EVENTS_SQL
            + f",\nruns AS ({RUNS_SQL})"
            + f",\nmaster_deck AS ({MASTER_DECK_SQL})"
            + f",\npacks_present AS ({PACKS_PRESENT_SQL})"
            + f",\npack_choices AS ({PACK_CHOICES_SQL})"
            + f",\ncards AS ({CARDS_SQL})\n" + select)


RUNS_TABLE_SQL = with_tables_sql("SELECT * FROM runs")
MASTER_DECK_TABLE_SQL = with_tables_sql("SELECT * FROM master_deck")
PACKS_PRESENT_TABLE_SQL = with_tables_sql("SELECT * FROM packs_present")
PACK_CHOICES_TABLE_SQL = with_tables_sql("SELECT * FROM pack_choices")
CARDS_TABLE_SQL = with_tables_sql("SELECT * FROM cards")
