"""Appends after a stop, unique runs, audits and the regular update on small
logs. All run lines here are made up for the tests."""

import json
import shutil

import pytest

from runlens.operators import tables as T
from runlens.operators.normalize import normalize_events
from runlens.plans import compacting, updating
from runlens.plans import loading as Ld
from runlens.sources import ledger as L
from runlens.sources import tables as S


def run(play_id, **event):
    return json.dumps({"event": {"play_id": play_id, "currentPacks": "p,q", "master_deck": ["a", None, "a+1"],
                                 "packChoices": [{"picked": "p", "not_picked": ["q"]}], "card_choices": [{"picked": "a", "not_picked": ["b"]}], **event}})


def given(spark, days):
    """Lines and listing of files, each given as path: (mtime, texts)."""
    lines = [(k, path, text) for k, (path, text) in enumerate((p, t) for p, (_, texts) in days.items() for t in texts)]
    files = [(path, sum(len(t) + 1 for t in texts), mtime) for path, (mtime, texts) in days.items()]
    return spark.createDataFrame(lines, S.RUN_LINES_SCHEMA), spark.createDataFrame(files, S.FILE_SCHEMA)


def rows_of(df):
    return sorted(map(str, df.collect()))


def contents(spark, wh):
    return {name: rows_of(Ld.read_table(spark, wh, name)) for name in Ld.OUTPUTS}


BEFORE = {"c/2024/01/01": (1, [run("r1")]), "c/2024/02/01": (1, [run("r2"), "oops"])}
NOW = {"c/2024/01/01": (2, [run("r1"), run("r3", victory=True), '{"a": NaN']), "c/2024/02/01": (1, [run("r2"), "oops"]), "c/2024/03/01": (1, [run("r4")])}


@pytest.mark.parametrize("stop_after", ["runs", "pack_choices", "quarantine"])
def test_append_after_a_stop_adds_every_row_once(spark, tmp_path, stop_after):
    results = []
    for stops in (False, True):
        wh = Ld.Warehouse(str(tmp_path / f"wh{stops}"))
        Ld.full_load(*given(spark, BEFORE), wh)
        before = contents(spark, wh)
        if stops:
            # The stopped attempt saw a file that is gone by the second one.
            with pytest.raises(Ld.LoadStopped):
                Ld.incremental_load(*given(spark, NOW | {"c/2024/05/01": (1, [run("r9")])}), wh, mode="append", stop_after=stop_after)
        assert Ld.incremental_load(*given(spark, NOW), wh, mode="append") == 2
        results.append(contents(spark, wh))
        assert Ld.incremental_load(*given(spark, NOW), wh, mode="append") == 0
    assert results[0] == results[1]
    assert len(results[1]["runs"]) == len(before["runs"]) + 3


def test_unique_runs_keep_the_latest_post(spark, tmp_path):
    days = {"z/2024/01/09": (1, [run("g", playtime=9), run("g", playtime=8), run(""), run("")]),
            "a/2024/01/10": (1, [run("g", playtime=1), run("g", playtime=2), run(None), "oops"]), "b/2023/12/31": (1, [run("g"), run("h")])}
    wh = Ld.Warehouse(str(tmp_path / "wh"))
    loaded = Ld.load_unique_runs(*given(spark, days), wh)
    assert sorted((r.line_id, r.play_id, r.posts) for r in loaded.collect()) == [(2, "", 1), (3, "", 1), (5, "g", 5), (6, None, 1), (9, "h", 1)]
    standing = normalize_events(given(spark, days)[0].where("line_id in (2, 3, 5, 6, 9)"))
    for name in T.TABLE_NAMES:
        assert rows_of(Ld.read_table(spark, wh, name)) == rows_of(T.BUILDERS[name](standing).select(*Ld.columns_of(name)))
    assert Ld.read_table(spark, wh, "quarantine").count() == 1


def test_update_equals_a_full_load_and_can_be_repeated(spark, tmp_path):
    copy, wh, whole = str(tmp_path / "copy"), Ld.Warehouse(str(tmp_path / "wh")), Ld.Warehouse(str(tmp_path / "whole"))
    for days in (BEFORE, NOW, NOW):
        days = days | {"c/2024/04/01": (1, [])}
        lines, files = given(spark, days)
        months = {r.month: tuple(r)[2:] for r in updating.update(lines, files, copy, f"{copy}/ledger", wh).collect()}
        Ld.full_load(lines, files, whole)
        for name in T.TABLE_NAMES:
            assert rows_of(Ld.read_table(spark, wh, name)) == rows_of(Ld.read_table(spark, whole, name))
        for ledger in (f"{copy}/ledger", wh.ledger_dir):
            assert rows_of(L.read_ledger(spark, ledger)) == rows_of(files)
        runs = {int(path.split("/")[2]): sum(t.startswith("{") and t.endswith("}") for t in texts) for path, (_, texts) in days.items()}
        assert {m: row[:2] for m, row in months.items()} == {m: (n, n) for m, n in runs.items()}


def appended(spark, wh):
    """A warehouse after a first load and two appends."""
    for mtime in (1, 2, 3):
        days = {"c/2024/01/01": (mtime, [run("r1"), run("r1")]), "c/2024/02/01": (min(mtime, 2), [run("r2"), "oops"]), "c/2024/03/01": (1, [run("r3")]),
                "x": (mtime, [run("nowhere")])}
        Ld.incremental_load(*given(spark, days), wh, mode="append")
    return given(spark, days)


def test_compaction_keeps_every_row_and_is_done_once(spark, tmp_path):
    wh = Ld.Warehouse(str(tmp_path / "wh"))
    lines, files = appended(spark, wh)
    before = contents(spark, wh)
    found = {(r.table, r.month): tuple(r)[3:] for r in Ld.compact_warehouse(spark, wh).collect()}
    assert len(found) == 20 and contents(spark, wh) == before
    assert found["runs", 1][:3] == (6, 3, 1) and found["runs", 2][:3] == (2, 2, 1) and found["runs", 3][:3] == (1, 1, 1) and found["runs", None][:3] == (3, 3, 1)
    held = compacting.month_files(spark, wh.table("cards"))
    written = sorted(str(p) for p in (tmp_path / "wh" / "cards").rglob("*.parquet"))
    assert all(r.files_before == r.files_after == 1 for r in Ld.compact_warehouse(spark, wh).collect())
    assert written == sorted(str(p) for p in (tmp_path / "wh" / "cards").rglob("*.parquet")) and set(map(len, held.values())) == {1}
    # Later loads add to merged months, and replace them.
    Ld.incremental_load(*given(spark, {"c/2024/01/01": (4, [run("r9")])}), wh, mode="append")
    assert len(contents(spark, wh)["runs"]) == len(before["runs"]) + 1
    Ld.incremental_load(*given(spark, {"c/2024/01/01": (5, [run("r9")])}), wh)
    assert Ld.read_table(spark, wh, "runs").where("month = 1").count() == 1


@pytest.mark.parametrize("load_first", [False, True])
def test_stopped_compaction_is_finished(spark, tmp_path, monkeypatch, load_first):
    wh = Ld.Warehouse(str(tmp_path / "wh"))
    appended(spark, wh)
    before, write, calls = contents(spark, wh), compacting._write_month, []

    def stops(session, copy, month, table, size):
        calls.append(month)
        if len(calls) == 2:
            # As when a write dies after the old files went and before the new ones came.
            shutil.rmtree(f"{table}/{month}")
            raise KeyboardInterrupt
        write(session, copy, month, table, size)

    monkeypatch.setattr(compacting, "_write_month", stops)
    with pytest.raises(KeyboardInterrupt):
        Ld.compact_warehouse(spark, wh)
    monkeypatch.undo()
    if load_first:
        Ld.incremental_load(*given(spark, {"c/2024/05/01": (1, [run("r5")])}), wh, mode="append")
    Ld.compact_warehouse(spark, wh)
    after = contents(spark, wh)
    assert len(after["runs"]) == len(before["runs"]) + load_first
    assert load_first or after == before


def test_compaction_leaves_a_stopped_append_to_its_next_attempt(spark, tmp_path):
    wh = Ld.Warehouse(str(tmp_path / "wh"))
    Ld.full_load(*given(spark, BEFORE), wh)
    with pytest.raises(Ld.LoadStopped):
        Ld.incremental_load(*given(spark, NOW), wh, mode="append", stop_after="cards")
    Ld.compact_warehouse(spark, wh)
    Ld.incremental_load(*given(spark, NOW), wh, mode="append")
    assert Ld.read_table(spark, wh, "runs").count() == 5
