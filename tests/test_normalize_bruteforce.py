"""normalize_events against a plain-Python reading of the same rules,
nested lists included."""

import json
import os
import re
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest

from runlens import jobs
from runlens.sources import tables as S

from .test_cleaning import WHITE_SPACE, brute_verdict

NUMERIC = re.compile(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _is_num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    return None  # other spellings are not compared


def _flag(v):
    if v is True:
        return True
    if isinstance(v, str):
        return v.lower() == "true"
    return _is_num(v) and float(v) == 1.0


def _int(v):
    if _is_num(v):
        x = float(v)
    elif isinstance(v, str) and NUMERIC.match(v):
        x = float(v.strip())
    else:
        return 0
    if x != x or abs(x) >= 2 ** 31:
        return 0
    r = round(x)
    return r if -2 ** 31 <= r < 2 ** 31 else 0


def _ts(raw_time):
    if raw_time is None or isinstance(raw_time, bool):
        return None
    text = raw_time if isinstance(raw_time, str) else json.dumps(raw_time)
    if isinstance(raw_time, str) and not NUMERIC.match(raw_time):
        return None
    secs = Decimal(text.strip()).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    if not Decimal(-62135596800) <= secs <= Decimal(253402300799):
        return None
    return (EPOCH + timedelta(microseconds=int(secs * 1000000))).replace(tzinfo=None)


def _strings(v):
    return [None if x is None else _text(x) for x in v] if isinstance(v, list) else None


def _choices(v):
    if not isinstance(v, list):
        return None
    out = []
    for c in v:
        if isinstance(c, dict):
            out.append((_text(c.get("picked")), _strings(c.get("not_picked"))))
        else:
            out.append(None)
    return out


def brute_events(lines):
    rows = {}
    for line_id, path, text in lines:
        if not brute_verdict(text):
            continue
        stripped = text.strip(WHITE_SPACE)
        if not stripped.startswith("{"):
            continue
        top = json.loads(stripped)
        ev = top.get("event") if isinstance(top.get("event"), dict) else {}
        parts = path.split("/")
        rows[line_id] = dict(
            play_id=_text(ev.get("play_id")), year=int(parts[1]), month=int(parts[2]),
            host=_text(top.get("host")), victory=_flag(ev.get("victory")),
            ascension_level=_int(ev.get("ascension_level")),
            character=_text(ev.get("character_chosen")),
            current_packs_csv=_text(ev.get("currentPacks")), pmversion=_text(ev.get("pmversion")),
            picked_hat=_text(ev.get("pickedHat")),
            expansion_enabled=_flag(ev.get("enabledExpansionPacks")),
            playtime=_int(ev.get("playtime")), floor_reached=_int(ev.get("floor_reached")),
            killed_by=_text(ev.get("killed_by")), ts=_ts(top.get("time")),
            pack_choices=_choices(ev.get("packChoices")),
            card_choices=_choices(ev.get("card_choices")),
            master_deck=_strings(ev.get("master_deck")))
    return rows


def _spark_choices(v):
    if v is None:
        return None
    return [None if c is None else (c.picked, None if c.not_picked is None else list(c.not_picked))
            for c in v]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_normalize_matches_brute_force(spark, folder):
    from .conftest import data_root
    d = os.path.join(data_root(), folder)
    lines = [(r.line_id, r.path, r.text) for r in S.read_table(spark, d, "run_lines").collect()]
    want = brute_events(lines)
    got = {r.line_id: r for r in jobs.normalize_events(spark, d).collect()}
    assert set(got) == set(want)
    for line_id, w in want.items():
        g = got[line_id]
        for col, value in w.items():
            if col in ("pack_choices", "card_choices"):
                assert _spark_choices(g[col]) == value, (line_id, col)
            elif col == "master_deck":
                assert (None if g[col] is None else list(g[col])) == value, (line_id, col)
            elif value is not None or col not in ("play_id", "host", "character", "current_packs_csv",
                                                  "pmversion", "picked_hat", "killed_by"):
                assert g[col] == value, (line_id, col, g[col], value)
