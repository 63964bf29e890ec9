"""Listing a real log tree and loading it end to end."""

import os

from runlens.operators.mappings import card_mappings
from runlens.plans import loading as Ld
from runlens.sources import ledger as L


def test_folder_loads_completely(spark, tmp_path):
    # Made-up run lines for the test. Collectors' names begin with anything.
    run = '{"event":{"play_id":"%s"}}'
    files = {"_a/2024/01/15": (run % "1") + "\r\n" + (run % "2") + "\r\n\n", ".b c+d%/2024/01/15": run % "3" + "\x0b", "c/2024/02/01": "",
             "c/2024/02/02": "no run\n", "c/2024/02/03.cleaning": run % "4", "c/notes/02/03": run % "5", "c/2024/02/x": run % "6"}
    for rel, text in files.items():
        path = tmp_path / "logs" / rel
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
        os.utime(path, (1_700_000_000.9, 1_700_000_000.9))
    wh = Ld.Warehouse(str(tmp_path / "wh"))
    loaded = {r.path: tuple(r)[1:] for r in Ld.load_folder(spark, str(tmp_path / "logs"), wh).collect()}
    assert loaded == {"_a/2024/01/15": (55, 2024, 1, 3, 2), ".b c+d%/2024/01/15": (26, 2024, 1, 1, 1),
                      "c/2024/02/01": (0, 2024, 2, 0, 0), "c/2024/02/02": (7, 2024, 2, 1, 0)}
    assert sorted(r.play_id for r in Ld.read_table(spark, wh, "runs").collect()) == ["1", "2", "3"]
    assert [(r.path, r.text) for r in Ld.read_table(spark, wh, "quarantine").collect()] == [("c/2024/02/02", "no run")]
    recorded = L.read_ledger(spark, wh.ledger_dir).collect()
    assert {r.path for r in recorded} == set(loaded) and {r.mtime for r in recorded} == {1_700_000_000}
    (tmp_path / "none").mkdir()
    assert Ld.load_folder(spark, str(tmp_path / "none"), wh).count() == 0
