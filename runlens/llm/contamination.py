"""Benchmark decontamination: passages of test items found in training texts.

Texts are lower-cased (A-Z) and cut into words of letters, digits and
characters beyond ASCII. A window is 13 consecutive words of a test item; an
item with fewer words is one window. The hashes of all windows are broadcast in
blocks of bounded size and every document is scanned against them in one pass
over its text; a hash that matches is confirmed by comparing the words.

Defined results: a null or empty text has no words and no hits. Items without
words match nothing; a null ``item_id`` marks its words as hits but is not
listed. Repeated items and documents each count as they stand. Other columns
pass through.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runlens.llm import tables
from runlens.llm.tokens import NORMAL, Words, pieces, whole_windows, windows

WINDOW = 13
BLOCK_BYTES = 4 << 20  # text of the test items that one broadcast holds
SHARE = 20  # contaminated from one hit word in so many


class ItemWindows:
    """Hashed windows of a block of test items, sorted by hash."""

    def __init__(self, items: pa.Table, window: int) -> None:
        self.ids = items["item_id"].to_pylist()
        text = items["text"].combine_chunks()
        words = Words(text if isinstance(text, pa.Array) else pa.array([], pa.string()), NORMAL, lower=True)
        hashes, counts = words.hashes(), words.counts
        found = []
        for size in sorted({min(window, int(n)) for n in counts} - {0}):
            inside = whole_windows(words.first, size)
            owner = words.text_of()[:len(inside)]
            at = np.flatnonzero(inside & (np.minimum(counts[owner], window) == size))
            found += [(size, h, int(owner[i]), i) for h, i in zip(windows(hashes, size)[at].tolist(), at.tolist())]
        found.sort()
        self.sizes = sorted({x[0] for x in found})
        self.keys = {s: np.array([x[1] for x in found if x[0] == s], np.uint64) for s in self.sizes}
        self.item = {s: np.array([x[2] for x in found if x[0] == s], np.int64) for s in self.sizes}
        self.at = {s: np.array([x[3] for x in found if x[0] == s], np.int64) for s in self.sizes}
        raw = words.data.tobytes()
        self.words = [raw[a:b] for a, b in zip(words.start.tolist(), words.end.tolist())]


def _scanner(block) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items: ItemWindows = block.value
        flags = {}
        for size in items.sizes:  # a small table of hash prefixes settles most words without a search
            flags[size] = np.zeros(1 << 20, bool)
            flags[size][items.keys[size] >> np.uint64(44)] = True
        for batch in pieces(batches, "text"):
            words = Words(batch["text"], NORMAL, lower=True)
            hashes, first = words.hashes(), words.first
            hit = np.zeros(len(hashes), bool)
            pairs = set()
            for size in items.sizes:
                found = windows(hashes, size)
                at = np.flatnonzero(flags[size][found >> np.uint64(44)] & whole_windows(first, size))
                keys = items.keys[size]
                for key in np.intersect1d(found[at], keys).tolist():
                    places = at[found[at] == np.uint64(key)]
                    here = [words.data[words.start[i]:words.end[i]].tobytes() for i in range(places[0], places[0] + size)]
                    a, b = np.searchsorted(keys, np.uint64(key), "left"), np.searchsorted(keys, np.uint64(key), "right")
                    same = [int(items.item[size][k]) for k in range(a, b)
                            if items.words[items.at[size][k]:items.at[size][k] + size] == here]
                    if same:
                        for step in range(size):
                            hit[places + step] = True
                        texts = np.unique(np.searchsorted(first, places, side="right") - 1).tolist()
                        pairs.update((text, items.ids[k]) for text in texts for k in same if items.ids[k] is not None)
            listed: list[list[int]] = [[] for _ in range(batch.num_rows)]
            for text, item in sorted(pairs):
                listed[text].append(item)
            at = np.flatnonzero(hit)
            text = np.searchsorted(first, at, side="right") - 1
            cuts = np.searchsorted(text, np.arange(batch.num_rows + 1))
            places = at - first[text]
            known_words, known_items = batch["hit_words"].to_pylist(), batch["items"].to_pylist()
            out = {name: batch[name] for name in batch.schema.names}
            out["n_words"] = pa.array(words.counts, pa.int64())
            out["hit_words"] = pa.array([sorted({*old, *places[a:b].tolist()}) for old, a, b in zip(known_words, cuts[:-1], cuts[1:])], pa.list_(pa.int32()))
            out["items"] = pa.array([sorted({*old, *new}) for old, new in zip(known_items, listed)], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_pydict(out)

    return scan


def item_blocks(items: DataFrame) -> Iterator[pa.Table]:
    """The test items in blocks of about ``BLOCK_BYTES``, dealt by hash."""
    items = items.select("item_id", "text").filter("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    for k in range(blocks):
        yield items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).toArrow()


def find_hits(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_words`` (positions of words inside any
    occurrence of an item's window) and ``items`` (ids of the items that occur)."""
    spark = docs.sparkSession
    docs = docs.drop("n_words", "hit_words", "items")
    out = docs.select("*", F.lit(0).cast("bigint").alias("n_words"), F.array().cast("array<int>").alias("hit_words"),
                      F.array().cast("array<bigint>").alias("items"))
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in out.schema])
    for block in item_blocks(items):
        out = out.mapInArrow(_scanner(spark.sparkContext.broadcast(ItemWindows(block, window))), schema)
    return out


def is_contaminated(share: int = SHARE) -> F.Column:
    hits = F.size("hit_words")
    return (hits > 0) & (share * hits >= F.col("n_words"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        words = Words(batch["text"], NORMAL, lower=True)
        texts = batch["text"].to_pylist()
        for row, hits in enumerate(batch["hit_words"].to_pylist()):
            if hits:
                raw, base = texts[row].encode(), words.offsets[row]
                kept, at, hits = [], 0, np.array(hits) + words.first[row]
                for run in np.split(hits, np.flatnonzero(np.diff(hits) > 1) + 1):
                    kept.append(raw[at:words.start[run[0]] - base])
                    at = words.end[run[-1]] - base
                texts[row] = b"".join([*kept, raw[at:]]).decode()
        yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))


def decontaminate(docs: DataFrame, items: DataFrame, remove: str = "documents",
                  window: int = WINDOW, share: int = SHARE) -> DataFrame:
    """``docs`` without what they share with the test ``items``.

    ``remove="documents"`` drops documents of which at least one word in
    ``share`` is hit and leaves the others as they are; ``remove="spans"`` keeps
    every document and cuts the hit words out of its text.
    """
    found = find_hits(docs, items, window)
    if remove == "documents":
        kept = found.filter(~is_contaminated(share))
    elif remove == "spans":
        kept = found.mapInArrow(_cut, found.schema)
    else:
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    return kept.select(docs.columns)


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its count of words and of words shared with
    benchmark items, those items, and whether it counts as contaminated."""
    docs = tables.read(spark, data_dir, "documents").select("doc_id", "text")
    found = find_hits(docs, tables.read(spark, data_dir, "benchmark"))
    items = F.array_sort(F.transform("items", lambda x: x.cast("string")))
    return found.select(
        "doc_id", "n_words", F.size("hit_words").cast("bigint").alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"))
