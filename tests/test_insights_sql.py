"""Events, warehouse tables and insights agree with their DuckDB SQL."""

import pytest

from runlens import jobs
from runlens.operators import insights as I
from runlens.operators import normalize as N
from runlens.operators import tables as T

from .compare import assert_same, duck

CASES = [
    ("runs_table", T.RUNS_TABLE_SQL),
    ("master_deck_table", T.MASTER_DECK_TABLE_SQL),
    ("packs_present_table", T.PACKS_PRESENT_TABLE_SQL),
    ("pack_choices_table", T.PACK_CHOICES_TABLE_SQL),
    ("cards_table", T.CARDS_TABLE_SQL),
    ("win_rate_by_asc", I.WIN_RATE_BY_ASC_SQL),
    ("median_deck_size_by_asc", I.MEDIAN_DECK_SIZE_BY_ASC_SQL),
    ("pack_pick_rate", I.PACK_PICK_RATE_SQL),
    ("pack_win_rate", I.PACK_WIN_RATE_SQL),
    ("card_pick_rate", I.CARD_PICK_RATE_SQL),
    ("card_win_rate", I.CARD_WIN_RATE_SQL),
    ("pack_asc_win_rate", I.PACK_ASC_WIN_RATE_SQL),
    ("expansion_rate", I.EXPANSION_RATE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_sf001(spark, sf001, name, sql):
    assert_same(getattr(jobs, name)(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_odd(spark, odd, name, sql):
    assert_same(getattr(jobs, name)(spark, odd), duck(odd), sql)


def test_low_thresholds_match_sql(spark, sf001):
    con = duck(sf001)
    assert_same(jobs.pack_win_rate(spark, sf001, 1), con, I.pack_win_rate_sql(1))
    assert_same(jobs.card_pick_rate(spark, sf001, 1), con, I.card_pick_rate_sql(1))
    assert_same(jobs.card_win_rate(spark, sf001, 1), con, I.card_win_rate_sql(1))


def test_event_scalars_match_sql(spark, odd):
    cols = ["line_id", "play_id", "ts", "year", "month", "host", "victory", "ascension_level",
            "character", "current_packs_csv", "pmversion", "picked_hat", "expansion_enabled",
            "playtime", "floor_reached", "killed_by"]
    sql = N.RUN_EVENTS_SQL + "\nSELECT " + ", ".join(cols) + " FROM events"
    assert_same(jobs.normalize_events(spark, odd).select(*cols), duck(odd), sql)
