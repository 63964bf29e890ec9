"""Ranked lexical search with bounds on pairs of terms.

Terms are runs of letters, digits and characters beyond ASCII, with A-Z lowered.
A document's score for an item sums, over the item's terms, the weight of the
term times how much its occurrences count in a document of that length.

The index holds shards of documents, each with the postings of the terms that a
set of items uses and, for pairs of terms that stand together in an item, an
intersection list: for each stretch of ``STRETCH`` documents the most that both
terms add to one of them. Two terms rarely reach their own maxima in the same
document, so these lists bound a stretch more tightly than the maxima of single
terms do. A search combines, for each item, the disjoint pairs that save most,
passes over stretches whose bound stays below the scores found so far, and takes
candidates only from terms that can't be left out. Some shards are searched
first; their results set the bar for the others. What is left out can't be among
the results, so they are exact.

Defined results: a null text has no terms. Documents with a null ``doc_id`` take
no part; repeated documents each count and are ranked each. Equal items (same
``item_id`` and text) are searched once, others each for itself. An item without terms that
occur gives no rows, nor do documents with a score of 0. Equal scores go by
ascending ``doc_id``. Different terms are told apart by 64-bit hashes. Other
columns of the input are not returned.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runlens.llm import tables
from runlens.llm.contamination import item_blocks
from runlens.llm.tokens import NORMAL, Words, pieces

SHARD_BYTES = 8 << 20  # text of the documents in a shard
STRETCH = 64  # documents that share a bound
PARTNERS = 2  # following terms, by weight, that each term of an item is paired with
FIRST = 16  # one shard in so many is searched first

POSTINGS = {"docs": np.int64, "sizes": np.int64, "terms": np.int32, "slots": np.int32, "counts": np.int32}
LISTS = {"docs": np.int64, "terms": np.int32, "slots": np.int32, "gains": np.int64, "pairs": np.int32, "stretches": np.int32, "joint": np.int64}


def _schema(columns: dict) -> str:
    return ", ".join(f"{name} binary" for name in columns)


def _pack(columns: dict, values: dict, **plain) -> pa.RecordBatch:
    """One row that holds whole arrays."""
    packed = {name: pa.array([np.ascontiguousarray(values[name], kind).tobytes()], pa.binary()) for name, kind in columns.items()}
    return pa.RecordBatch.from_pydict(packed | {name: pa.array([value], pa.int64()) for name, value in plain.items()})


def _unpack(columns: dict, batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    for batch in batches:
        for row in range(batch.num_rows):
            yield {name: np.frombuffer(batch[name][row].as_buffer(), kind) for name, kind in columns.items()}


class Items:
    """The terms of a block of items, numbered in order of their hashes."""

    def __init__(self, table: pa.Table) -> None:
        table = table.group_by(["item_id", "text"]).aggregate([])
        self.ids = table["item_id"].to_pylist()
        words = Words(pa.concat_arrays(table["text"].chunks) if len(table) else pa.array([], pa.string()), NORMAL, lower=True)
        self.keys, numbers = np.unique(words.hashes(), return_inverse=True)
        self.terms = [np.unique(numbers[a:b], return_counts=True) for a, b in zip(words.first, words.first[1:])]

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each term, -1 for those that no item uses."""
        if not len(self.keys):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return np.where(self.keys[at] == hashes, at, -1)


@dataclass
class Weights:
    """What the whole corpus says: documents with terms, all their terms, and the weight of each term."""

    documents: int
    length: int
    terms: np.ndarray

    def gains(self, shard: dict[str, np.ndarray]) -> np.ndarray:
        """What one occurrence of the term in an item adds for each posting."""
        long = 75 + 25 * shard["sizes"] * self.documents // max(1, self.length)
        counts = shard["counts"].astype(np.int64)
        return self.terms[shard["terms"]] * (1_000_000_000 * counts // (1000 * counts + 12 * long[shard["slots"]]))


def _indexer(shared, shard_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def shard(parts: list[dict]) -> pa.RecordBatch:
        values = {name: np.concatenate([x[name] for x in parts]) for name in POSTINGS}
        order = np.argsort(values["terms"], kind="stable")
        values |= {name: values[name][order] for name in ("terms", "slots", "counts")}
        return _pack(POSTINGS, values, documents=int((values["sizes"] > 0).sum()), length=int(values["sizes"].sum()))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, parts, held, docs = shared.value, [], 0, 0
        for batch in pieces(batches, "text"):
            words = Words(batch["text"], NORMAL, lower=True)
            term = items.find(words.hashes())
            used = term >= 0
            keys, counts = np.unique(term[used] * batch.num_rows + words.text_of()[used], return_counts=True)
            parts.append({"docs": batch["doc_id"].to_numpy(), "sizes": words.counts, "terms": keys // batch.num_rows,
                          "slots": keys % batch.num_rows + docs, "counts": counts})
            held, docs = held + len(words.data), docs + batch.num_rows
            if held >= shard_bytes:
                yield shard(parts)
                parts, held, docs = [], 0, 0
        if parts:
            yield shard(parts)

    return index


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for shard in _unpack({"terms": np.int32}, batches):
        now = np.bincount(shard["terms"], minlength=len(total))
        now[:len(total)] += total
        total = now
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"term": pa.array(used, pa.int64()), "documents": pa.array(total[used], pa.int64())})


def weigh(postings: DataFrame, terms: int) -> Weights:
    """Counts over all documents, and the weights of ``terms`` terms."""
    totals = postings.agg(F.sum("documents").alias("documents"), F.sum("length").alias("length")).first()
    documents, weights = totals["documents"] or 0, np.zeros(terms, np.int64)
    for row in postings.select("terms").mapInArrow(_frequencies, "term long, documents long").groupBy("term").agg(F.sum("documents").alias("df")).collect():
        weights[row["term"]] = math.floor(1000 * math.log((2 * documents + 2) / (2 * row["df"] + 1)))
    return Weights(documents, totals["length"] or 0, weights)


def choose_pairs(items: Items, weights: Weights) -> np.ndarray:
    """Pairs of terms to keep lists for: each term of an item with those that
    follow it by weight. Sorted, the smaller number first."""
    found = []
    for terms, _ in items.terms:
        heavy = terms[np.argsort(-weights.terms[terms], kind="stable")]
        heavy = heavy[weights.terms[heavy] > 0]
        found += [np.sort(np.stack([heavy[:-step], heavy[step:]], axis=1), axis=1) for step in range(1, PARTNERS + 1)]
    return np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 2), np.int64)


def _peaks(groups: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each run of equal ``groups`` and the largest of its ``values``."""
    begins = np.flatnonzero(np.diff(groups, prepend=-1))
    return groups[begins], np.maximum.reduceat(values, begins) if len(begins) else values[:0]


def _pairer(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def intersect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, pairs = shared.value
        for shard in _unpack(POSTINGS, batches):
            gains, slots = weights.gains(shard), shard["slots"]
            begin = np.searchsorted(shard["terms"], np.arange(len(weights.terms) + 1))
            lists, mark, marked = [], np.zeros(len(shard["docs"]), np.int64), -1
            for pair, (a, b) in enumerate(pairs.tolist()):
                if begin[a] == begin[a + 1] or begin[b] == begin[b + 1]:
                    continue
                if a != marked:
                    mark[:] = 0
                    mark[slots[begin[a]:begin[a + 1]]] = gains[begin[a]:begin[a + 1]]
                    marked = a
                other = slots[begin[b]:begin[b + 1]]
                both = np.flatnonzero(mark[other])
                stretches, joint = _peaks(other[both] // STRETCH, mark[other[both]] + gains[begin[b]:begin[b + 1]][both])
                lists.append((np.full(len(joint), pair), stretches, joint))
            joined = [np.concatenate(x) for x in zip(*lists)] if lists else [np.zeros(0, np.int64)] * 3
            yield _pack(LISTS, {**shard, "gains": gains, **dict(zip(("pairs", "stretches", "joint"), joined))})

    return intersect


class Shard:
    """A shard ready to be searched."""

    def __init__(self, values: dict[str, np.ndarray], terms: int, pairs: int) -> None:
        self.docs, self.slots, self.gains = values["docs"], values["slots"], values["gains"]
        self.stretches = -(-len(self.docs) // STRETCH)
        self.begin = np.searchsorted(values["terms"], np.arange(terms + 1))
        place, self.peak = _peaks(values["terms"].astype(np.int64) * self.stretches + self.slots // STRETCH, self.gains)
        self.peak_begin = np.searchsorted(place, np.arange(terms + 1) * self.stretches)
        self.peak_at = place % max(1, self.stretches)
        self.joint, self.joint_at = values["joint"], values["stretches"]
        self.joint_begin = np.searchsorted(values["pairs"], np.arange(pairs + 1))

    def tops(self, term: int) -> np.ndarray:
        """The most that a term adds in each stretch."""
        out, rows = np.zeros(self.stretches, np.int64), slice(self.peak_begin[term], self.peak_begin[term + 1])
        out[self.peak_at[rows]] = self.peak[rows]
        return out

    def bounds(self, terms: np.ndarray, repeats: np.ndarray, pairs: list[tuple[int, int, int]]) -> tuple[list[list[int]], np.ndarray]:
        """Disjoint groups of one or two of an item's terms, and the most that
        each group adds in each stretch. ``pairs`` lists places of two terms and the number of their list."""
        tops = np.stack([self.tops(t) for t in terms.tolist()])
        alone, options = tops * repeats[:, None], []
        for a, b, pair in pairs:
            both, rows = np.maximum(tops[a], tops[b]), slice(self.joint_begin[pair], self.joint_begin[pair + 1])
            at = self.joint_at[rows]
            both[at] = np.maximum(both[at], self.joint[rows])
            shared = min(repeats[a], repeats[b])
            bound = both * shared + tops[a] * (repeats[a] - shared) + tops[b] * (repeats[b] - shared)
            options.append((int((alone[a] + alone[b] - bound).sum()), a, b, bound))
        groups, rows, free = [], [], set(range(len(terms)))
        for saved, a, b, bound in sorted(options, key=lambda x: -x[0]):
            if saved > 0 and a in free and b in free:
                free -= {a, b}
                groups.append([a, b])
                rows.append(bound)
        return groups + [[a] for a in sorted(free)], np.stack(rows + [alone[a] for a in sorted(free)])

    def add(self, scores: np.ndarray, terms: np.ndarray, repeats: np.ndarray, wanted: np.ndarray) -> None:
        """Add what ``terms`` give to the ``scores`` of the ``wanted`` documents."""
        for term, times in zip(terms.tolist(), repeats.tolist()):
            rows = slice(self.begin[term], self.begin[term + 1])
            slots = self.slots[rows]
            scores[slots] += self.gains[rows] * times * wanted[slots]

    def search(self, terms: np.ndarray, repeats: np.ndarray, pairs: list[tuple[int, int, int]], bar: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that score at least ``bar``, and their scores."""
        none = np.zeros(0, np.int64), np.zeros(0, np.int64)
        groups, bounds = self.bounds(terms, repeats, pairs)
        alive = bounds.sum(axis=0) >= bar
        if not alive.any():
            return none
        order = np.argsort(bounds[:, alive].max(axis=1), kind="stable")
        upto = np.cumsum(bounds[order], axis=0)
        spare = int((upto[:, alive].max(axis=1) < bar).sum())  # groups that can't lift a document to the bar by themselves
        rest = upto[spare - 1] if spare else np.zeros(self.stretches, np.int64)
        pick = lambda chosen: np.array([x for g in chosen for x in groups[g]], np.int64)
        stretch = np.arange(len(self.docs)) // STRETCH
        scores, needed, left = np.zeros(len(self.docs), np.int64), pick(order[spare:]), pick(order[:spare])
        self.add(scores, terms[needed], repeats[needed], alive[stretch])
        wanted = (scores > 0) & (scores + rest[stretch] >= bar)
        self.add(scores, terms[left], repeats[left], wanted)
        found = np.flatnonzero(wanted & (scores >= bar))
        return self.docs[found], scores[found]


def _searcher(shared, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights, pairs, bars = shared.value
        numbers, asked = {tuple(p): n for n, p in enumerate(pairs.tolist())}, []
        for terms, repeats in items.terms:
            used = weights.terms[terms] > 0
            terms, repeats = terms[used], repeats[used]
            order = np.argsort(-weights.terms[terms], kind="stable")
            near = [(a, b, (int(terms[a]), int(terms[b]))) for i, a in enumerate(order) for b in order[i + 1:i + 1 + PARTNERS]]
            asked.append((terms, repeats, [(a, b, numbers[min(p), max(p)]) for a, b, p in near]))
        best, bars = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in asked], bars.copy()
        for values in _unpack(LISTS, batches):
            shard = Shard(values, len(weights.terms), len(pairs))
            for number, (terms, repeats, near) in enumerate(asked):
                if len(terms):
                    found = shard.search(terms, repeats, near, int(bars[number]))
                    docs, scores = (np.concatenate(x) for x in zip(best[number], found))
                    order = np.lexsort((docs, -scores))[:k]
                    best[number] = docs[order], scores[order]
                    if len(order) == k:
                        bars[number] = max(bars[number], scores[order[-1]])
        sizes = [len(docs) for docs, _ in best]
        if sum(sizes):
            yield pa.RecordBatch.from_pydict({
                "item": pa.array(np.repeat(np.arange(len(best)), sizes)), "doc_id": pa.array(np.concatenate([docs for docs, _ in best])),
                "score": pa.array(np.concatenate([scores for _, scores in best]))})

    return search


def _search_block(docs: DataFrame, items: Items, k: int, shard_bytes: int) -> DataFrame:
    spark = docs.sparkSession
    share = spark.sparkContext.broadcast
    postings = tables.stored(docs.mapInArrow(_indexer(share(items), shard_bytes), f"{_schema(POSTINGS)}, documents long, length long"), "postings")
    weights = weigh(postings, len(items.keys))
    pairs = choose_pairs(items, weights)
    index = tables.stored(postings.select(*POSTINGS).mapInArrow(_pairer(share((weights, pairs))), _schema(LISTS)), "pair-lists")
    found, first = "item long, doc_id long, score long", F.pmod(F.xxhash64("docs"), F.lit(FIRST)) == 0
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    top = lambda rows: rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    bars = np.ones(len(items.ids), np.int64)
    early = tables.stored(top(index.filter(first).mapInArrow(_searcher(share((items, weights, pairs, bars)), k), found)), "first-results").drop("rank")
    for row in early.groupBy("item").agg(F.count("*").alias("n"), F.min("score").alias("score")).filter(F.col("n") == k).collect():
        bars[row["item"]] = row["score"]
    late = index.filter(~first).mapInArrow(_searcher(share((items, weights, pairs, bars)), k), found)
    names = spark.createDataFrame(list(enumerate(items.ids)), "item long, item_id long")
    return top(early.unionByName(late)).join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = 20, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """The ``k`` documents (doc_id, text) that match each of ``items``
    (item_id, text) best: item_id, rank from 1, doc_id and score."""
    docs = docs.filter("doc_id is not null").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    out = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for table in item_blocks(items):
        block = Items(table)
        if len(block.keys):
            out = out.unionByName(_search_block(docs, block, k, shard_bytes))
    return out


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return search(tables.read(spark, data_dir, "documents"), tables.read(spark, data_dir, "benchmark"))
