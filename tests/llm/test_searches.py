"""Searches and infilling against brute force on small tables with odd rows.

All texts and vectors here are made up for the tests.
"""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from runlens.llm import infilling, inner_products, lexical_search, tables

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {k: k + 32 for k in range(0x41, 0x5B)}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    vocabulary = [f"Wört{k}" if k % 5 == 0 else f"w{k}" for k in range(300)]
    pick = lambda n: " ".join(vocabulary[min(299, int(rng.expovariate(0.02)))] for _ in range(n))
    out = [pick(rng.choice([1, 4, 30, 300])) + rng.choice(["", "\n", "\nx\n\n"]) for _ in range(700)]
    return [*out, out[5], out[5], None, "", " \n", "ÄÖ äö İ", "a<M>b\nc", "<\nP>", pick(40_000), "\n" * 5]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Further columns carry names that the operators use themselves.
    rows = [(k, t, "x", k) for k, t in enumerate(texts)] + [(None, "w1 w2", "x", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, form string, rank long").repartition(5)


def ranked(texts, items, k):
    terms = lambda t: TERM.findall((t or "").translate(LOWER))
    counts = [Counter(terms(t)) for t in texts]
    sizes, df = [sum(c.values()) for c in counts], Counter(t for c in counts for t in c)
    total, length = sum(n > 0 for n in sizes), sum(sizes)
    out = []
    for item, text in items:
        scores = Counter()
        for t in terms(text):
            weight = math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) if df[t] else 0
            for doc, c in enumerate(counts):
                if c[t]:
                    scores[doc] += weight * (10**9 * c[t] // (1000 * c[t] + 12 * (75 + 25 * sizes[doc] * total // length)))
        best = sorted((-s, doc) for doc, s in scores.items() if s > 0)[:k]
        out += [(item, place + 1, doc, -s) for place, (s, doc) in enumerate(best)]
    return sorted(out)


@pytest.mark.parametrize("shard_bytes", [3_000, 1 << 20])
def test_lexical_search_equals_brute_force(spark, docs, texts, shard_bytes):
    items = [(1, texts[3]), (2, "w1 w1 W2, nowhere"), (3, "nowhere"), (4, None), (5, ""), (6, texts[708]), (7, "w250 w3 w299 w299 w40")]
    table = spark.createDataFrame([*items, items[1]], "item_id long, text string")
    found = lexical_search.search(docs, table, 7, shard_bytes)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == ranked(texts, items, 7)


def test_pair_lists_bound_more_tightly_than_single_terms():
    """Two terms that are never strong in the same document."""
    one = {"docs": np.arange(2), "terms": np.array([0, 0, 1, 1]), "slots": np.array([0, 1, 0, 1]), "gains": np.array([9, 1, 1, 9]),
           "pairs": np.array([0]), "stretches": np.array([0]), "joint": np.array([10])}
    shard = lexical_search.Shard(one, 2, 1)
    terms, repeats = np.array([0, 1]), np.array([1, 2])
    assert shard.bounds(terms, repeats, [])[1].sum() == 27
    groups, bounds = shard.bounds(terms, repeats, [(0, 1, 0)])
    assert groups == [[0, 1]] and bounds.tolist() == [[19]]
    assert [x.tolist() for x in shard.search(terms, repeats, [(0, 1, 0)], 19)] == [[1], [19]]
    assert len(shard.search(terms, repeats, [(0, 1, 0)], 20)[0]) == 0


def test_searches_without_rows(spark, docs):
    items = spark.createDataFrame([(1, "w1")], "item_id long, text string")
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    vectors = inner_products.quantised(none)
    assert inner_products.largest_products(vectors, vectors).count() == 0
    assert infilling.fill_in_middle(docs.limit(0)).count() == 0


def products(rows, queries, k):
    out = []
    for own, vector in queries:
        best = sorted((-sum(a * b for a, b in zip(vector, other)), i) for i, other in rows if i != own)[:k]
        out += [(own, place + 1, i, -s) for place, (s, i) in enumerate(best)]
    return sorted(out)


@pytest.mark.parametrize("part", [7, 40, 1000])
def test_inner_products_equal_brute_force(spark, part):
    rng = np.random.RandomState(3)
    centres = rng.normal(size=(6, 8)) * 5
    rows = [(k, (centres[k % 6] + rng.normal(size=8) * 0.3).tolist()) for k in range(300)]
    rows += [(300 + k, rows[0][1]) for k in range(120)] + [(420, [0.0] * 8), (421, [1e4] * 8), (7, rows[7][1]), (7, rows[9][1])]
    odd = [(500, None), (501, [None] * 8), (502, [float("nan")] + [0.0] * 7), (503, [1.0]), (None, [1.0] * 8), (504, [])]
    table = spark.createDataFrame([(i, v, "x", 0.0) for i, v in rows + odd], "vec_id long, embedding array<double>, cell string, far double")
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v in rows]
    vectors = inner_products.quantised(table.repartition(4))
    queries = {i: v for i, v in sorted(whole, reverse=True) if i % 20 == 0 or i == 421 or i == 7}
    found = inner_products.largest_products(vectors, vectors.filter("vec_id % 20 = 0 or vec_id in (7, 421)"), 5, part)
    assert sorted(map(tuple, found.collect())) == products(whole, queries.items(), 5)


def test_distant_cells_are_left_out():
    rng = np.random.RandomState(3)
    centres = np.eye(4) * 1000
    vectors = np.concatenate([c + rng.randint(-5, 5, (50, 4)) for c in centres])
    cells = inner_products.Cells(vectors, 4, np.sqrt((vectors**2).sum(axis=1).max()))
    far = inner_products._distances(cells.candidates(vectors), cells.pivots)
    summary = object.__new__(inner_products.Summaries)
    summary.cells, summary.k, home = cells, 3, far.argmin(axis=1)
    summary.radius = np.array([far[home == c, c].max(initial=-np.inf) for c in range(4)])
    near = np.concatenate([np.flatnonzero(home == c)[np.argsort(far[home == c, c])[:4]] for c in range(4)])
    summary.near = home[near], near, far.min(axis=1)[near]
    needed, least = summary.routes(np.arange(200), vectors.astype(float))
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -1)
    third = np.sort(scores, axis=1)[:, -3]
    assert needed.sum() < needed.size and (least <= third).all()
    assert all(needed[q, home[c]] for q, c in zip(*np.nonzero(scores >= third[:, None])))


def cut(doc_id, text):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, _, order = (int(digest[k:k + 8], 16) for k in range(0, 32, 8))
    low, high = sorted((one % (len(units) + 1), two % (len(units) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:low], units[low:high], units[high:]))
    if not text or re.search("<[PSM]>", text):
        return len(units), "plain", None, None, text
    if order % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infilling_equals_brute_force_and_round_trip(docs):
    made = infilling.fill_in_middle(docs)
    back = made.withColumn("back", infilling.original(made.output, made.form)).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert {r.doc_id: tuple(r)[1:6] for r in back} == {k: cut(k, t) for k, t in texts.items()}
    assert all(r.back == (texts[r.doc_id] or "") for r in back) and {r.form for r in back} == {"plain", "psm", "spm"}
    assert {r.form for r in infilling.fill_in_middle(docs, share=0).collect()} == {"plain"}


def test_digests_of_the_infilling_job(spark, docs, tmp_path):
    docs.filter("doc_id is not null").selectExpr("doc_id", "text", "form lang", "form source", "rank n_chars").write.parquet(f"{tmp_path}/documents.parquet")
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    want = {r.doc_id: (*cut(r.doc_id, r.text)[:4], sha(cut(r.doc_id, r.text)[4]), sha(r.text or "")) for r in tables.read(spark, str(tmp_path), "documents").collect()}
    assert {r.doc_id: tuple(r)[1:] for r in infilling.document_infilling(spark, str(tmp_path)).collect()} == want
