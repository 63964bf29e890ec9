"""Bradley-Terry fits agree with a brute-force MM solution."""

import numpy as np

from runlens import jobs


def _brute(rows):
    items = sorted({r[0] for r in rows} | {r[1] for r in rows})
    ix = {x: i for i, x in enumerate(items)}
    n = len(items)
    pair, wins = np.zeros((n, n)), np.zeros(n)
    for w, l, t in rows:
        pair[ix[w], ix[l]] += t
        pair[ix[l], ix[w]] += t
        wins[ix[w]] += t
    s = np.ones(n)
    for _ in range(200000):
        nxt = (wins + 1) / ((pair / (s[:, None] + s[None, :])).sum(1) + 2 / (s + 1))
        done = np.max(np.abs(nxt / s - 1)) < 1e-13
        s = nxt
        if done:
            break
    return dict(zip(items, s))


def _check(h2h, fitted, w, l):
    rows = [(r[w], r[l], r["times"]) for r in h2h.collect()
            if r[w] is not None and r[l] is not None and r[w] != r[l]]
    exact = _brute(rows)
    got = {r[0]: r for r in fitted.collect()}
    assert set(got) == set(exact)
    for item, s in exact.items():
        assert abs(got[item].strength / s - 1) < 1e-4
        assert got[item].wins == sum(t for a, _, t in rows if a == item)
        assert got[item].losses == sum(t for _, b, t in rows if b == item)


def test_pack_and_card_strengths(spark, sf0001):
    packs = jobs.pack_head_to_head(spark, sf0001)
    _check(packs, jobs.pack_strength_ratings(spark, sf0001), "picked_pack", "declined_pack")
    cards = jobs.card_head_to_head(spark, sf0001)
    _check(cards, jobs.card_strength_ratings(spark, sf0001), "picked_card", "declined_card")
