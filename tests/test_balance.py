"""Card analyses against plain Python. All runs here are made up for the tests."""

import itertools
import json
import math
import random
from collections import Counter

from runlens.operators import balance as B
from runlens.operators import quality as Q
from runlens.operators.normalize import normalize_events
from runlens.sources import tables as S


def events(spark, runs):
    rows = [(k, "c/2024/01/01", json.dumps({"event": e})) for k, e in enumerate(runs)]
    return normalize_events(spark.createDataFrame(rows, S.RUN_LINES_SCHEMA))


def offers(version, taken, offered):
    """A run in which card x is taken in the first ``taken`` of ``offered`` rewards."""
    return {"pmversion": version, "card_choices": [{"picked": "x" if k < taken else "SKIP", "not_picked": [] if k < taken else ["x"]} for k in range(offered)]}


def test_releases_follow_their_numbers(spark):
    runs = [offers("v1.9.0", 3, 4), offers("1.10.0", 1, 4), offers("1.9", 2, 2), offers("1.9.0.0", 0, 5), offers("2", 0, 3), {"pmversion": "3"},
            offers("4", 1, 2), offers("1..2", 1, 1), offers("vv1", 1, 1), offers("beta", 1, 1), offers("1.9.0\n", 1, 1), offers("5", 2, 4),
            offers("123456789012345678901234567890", 4, 4)]
    found = {r.release: r for r in B.card_release_shift(events(spark, runs)).collect()}
    assert {k: r.previous_release for k, r in found.items()} == {
        "1.9.0": "1.9", "1.9.0.0": "1.9.0", "1.10.0": "1.9.0.0", "2": "1.10.0", "5": "4", "123456789012345678901234567890": "5"}
    assert found["5"].z == 0 and found["2"].previous_picked == 1
    pooled = 5 / 6
    assert math.isclose(found["1.9.0"].z, (3 / 4 - 1) / math.sqrt(pooled * (1 - pooled) * (1 / 4 + 1 / 2)))
    never = {r.release: r.z for r in B.card_release_shift(events(spark, [offers("1", 0, 4), offers("2", 0, 3), offers("3", 0, 3)])).collect()}
    assert never == {"2": None, "3": None}


def test_pair_lift_loses_no_pair(spark):
    rng = random.Random(2)
    names = [f"c{k}" for k in range(12)] + ["ä", "Z"]
    runs = [{"victory": rng.random() < 0.5, "master_deck": [f"{c}+1" if rng.random() < 0.3 else c for c in rng.choices(names, k=rng.randint(0, 9))]} for _ in range(300)]
    runs += [{"victory": True, "master_deck": [f"long{k}" for k in range(600)] + ["ä", None]}] * 2 + [{"master_deck": None}]
    decks = [({c.removesuffix("+1") for c in r["master_deck"] or [] if c}, r.get("victory", False)) for r in runs]
    single, won, pair, both = Counter(), Counter(), Counter(), Counter()
    for cards, victory in decks:
        single.update(cards)
        won.update(cards if victory else [])
        if len(cards) < 600:
            pairs = list(itertools.combinations(sorted(cards), 2))
            pair.update(pairs)
            both.update(pairs if victory else [])
    found = {(r.card_a, r.card_b): r for r in B.card_synergy_lift(B.final_decks(events(spark, runs)), 20).collect()}
    assert set(found) == {p for p, n in pair.items() if n >= 20} and found
    for (a, b), r in found.items():
        best = max(won[a] / single[a], won[b] / single[b])
        assert (r.total, r.wins) == (pair[a, b], both[a, b]) and math.isclose(r.lift, r.wins / r.total / best)
    assert B.card_synergy_lift(B.final_decks(events(spark, runs)), 2).count() >= 600 * 599 // 2


def test_fields_and_their_types(spark):
    texts = ['{"a":1,"event":{"x":NaN,"\\u0079.z":[1],"x":"s"},"a":null}', '{"event":3}', "{}", '{"event":{}}', "[1]", '{"a":{"b":1},"event":{"x":-Infinity}}']
    lines = spark.createDataFrame([(k, "c/2024/01/01", t) for k, t in enumerate(texts)], S.RUN_LINES_SCHEMA)
    found = {tuple(r)[2:6]: r.share for r in Q.event_schema_by_month(lines).collect()}
    assert found == {("line", "a", "null", 1): 0.2, ("line", "a", "object", 1): 0.2, ("line", "event", "object", 3): 0.6, ("line", "event", "number", 1): 0.2,
                     ("event", "x", "string", 1): 0.2, ("event", "x", "number", 1): 0.2, ("event", "y.z", "array", 1): 0.2}
