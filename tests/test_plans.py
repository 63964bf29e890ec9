"""Physical plans: no Python UDFs, broadcast lookups, pushed-down filters,
pruned columns and one parse per line."""

import pytest

from runlens import jobs
from runlens.operators import insights as I
from runlens.operators import tables as T
from runlens.plans import loading as Ld
from runlens.session import scratch_path
from runlens.sources import tables as S


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["win_rate_by_asc", "card_win_rate", "pack_asc_win_rate",
                                  "report_card_pick", "unmapped_cards", "field_type_violations",
                                  "monthly_volume", "pack_pair_win_rate"])
def test_no_python_udfs(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_lookups_are_broadcast(spark, sf0001):
    plan = _plan(jobs.report_card_win(spark, sf0001))
    assert "BroadcastHashJoin" in plan


def test_one_parse_per_line(spark, sf0001):
    # Two variant parses (the strict check) per line, once for all three
    # kinds of card rows.
    plan = _plan(jobs.cards_table(spark, sf0001))
    assert plan.count("concat([,") == 1


def test_card_rows_are_made_in_compiled_code(spark):
    events = spark.createDataFrame(
        [("a", 2024, 1, [("x+1", ["y", None]), ("skip", None), (None, ["z"])], ["x+2", None]),
         ("b", 2024, 1, None, ["w"]), ("c", 2024, 1, [("v", [])], None), ("d", 2024, 1, None, None)],
        "play_id string, year int, month int, card_choices array<struct<picked:string,not_picked:array<string>>>, master_deck array<string>")
    cards = T.cards(events)
    # Spark interprets functions that it calls for each element of a list.
    assert "lambda" not in _plan(cards)
    rows = [tuple(r) for r in cards.select("play_id", "context", "card_id", "picked").collect()]
    assert sorted(rows, key=str) == sorted([
        ("a", "choice", "x", True), ("a", "choice", "y", False), ("a", "choice", None, False), ("a", "choice", "z", False),
        ("a", "final", "x", None), ("a", "final", None, None), ("b", "final", "w", None), ("c", "choice", "v", True)], key=str)


def test_warehouse_reads_push_filters_and_prune(spark, sf0001):
    wh = Ld.Warehouse(scratch_path(spark, "wh"))
    Ld.full_load(S.run_lines(spark, sf0001), S.log_files(spark, sf0001), wh)
    cards = Ld.read_table(spark, wh, "cards")
    plan = _plan(I.card_pick_rate(cards, 1))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "PushedFilters: [IsNotNull(context), EqualTo(context,choice)]" in scan
    assert "ReadSchema: struct<context:string,card_id:string,picked:boolean>" in scan
