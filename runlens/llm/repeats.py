"""Removal of passages that an earlier document already holds.

A passage counts as repeated from 13 words on. Documents are joined on seeds:
of each 13 consecutive words the run of four with the lowest hash is an anchor,
so any two texts that share such a passage share its anchor (winnowing). Around
anchors that occur more than once the match is extended to both sides, window by
window; adjoining windows make up the longest repeat. Words inside a window that
also starts in a document with a smaller id are removed.

Words are separated by white space and left unchanged. Defined results: null
and empty texts have no words. Rows of equal ``doc_id`` don't remove each
other's words; rows without an id are kept whole and remove nothing. Other
columns pass through.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runlens.llm import exchange, tables
from runlens.llm.exchange import ANSWERS, BLOCK, QUESTIONS, Shares
from runlens.llm.tokens import Words, covered, whole_windows, windows

WINDOW = 13
SEED = 4  # words of an anchor


class Passages:
    """The windows and anchors of one block of documents, in order of their ids."""

    def __init__(self, rows: pa.Table, shares: Shares, window: int) -> None:
        self.rows, self.window = rows.sort_by("doc_id"), window
        self.words = Words(self.rows["text"].cast(pa.large_string()).combine_chunks())
        hashes, seed = self.words.hashes(), min(SEED, window)
        self.inside = np.flatnonzero(whole_windows(self.words.first, window))
        self.text = np.searchsorted(self.words.first, self.inside, side="right") - 1
        self.keys = shares.round(windows(hashes, window)[self.inside])
        runs = shares.round(windows(hashes, seed))
        self.lowest = runs[self.inside]
        for k in range(1, window - seed + 1):
            np.minimum(self.lowest, runs[self.inside + k], out=self.lowest)

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct anchors, and which occur at more than one place of the block."""
        new = np.ones(len(self.lowest), bool)
        new[1:] = (self.lowest[1:] != self.lowest[:-1]) | (self.text[1:] != self.text[:-1])
        found, count = np.unique(self.lowest[new], return_counts=True)
        return found, count > 1

    def near_seeds(self, elsewhere: np.ndarray) -> np.ndarray:
        """Windows around anchors that also occur at another place."""
        found, again = self.anchors()
        if not len(found):
            return np.zeros(0, np.int64)
        return np.flatnonzero((elsewhere.astype(bool) | again)[np.searchsorted(found, self.lowest)])

    def repeated(self, near: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        """Marks the words in windows of a document with a smaller id."""
        ids = self.rows["doc_id"].to_numpy()[self.text[near]]
        _, first, which = np.unique(self.keys[near], return_index=True, return_inverse=True)
        again = earlier.astype(bool)[which] | (ids > ids[first][which]) if len(near) else np.zeros(0, bool)
        return covered(self.inside[near][again], self.window, len(self.words.start))


def _occurs(earlier: bool):
    """Which keys another block, or an ``earlier`` block, asked about as well."""
    def answer(questions: pa.Table) -> pa.Table:
        rows, sizes, order, begins = exchange.gathered(questions)
        again = ~begins
        if not earlier:
            again[:-1] |= ~begins[1:]
        found = np.zeros(len(order), np.uint8)
        found[order] = again
        return exchange.answered(rows, sizes, found, found)

    return answer


def remove_repeats(docs: DataFrame, window: int = WINDOW, block_bytes: int = exchange.BLOCK_BYTES,
                   share_bytes: int = exchange.SHARE_BYTES) -> DataFrame:
    """``docs`` (doc_id, text, ...) with the words left over, joined by one
    space, as ``text``, and the counts ``n_words`` and ``n_removed``."""
    docs = docs.drop("n_words", "n_removed")
    schema = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    dealt, shares = exchange.in_blocks(docs.filter("doc_id is not null"), block_bytes, share_bytes)

    def output(rows: pa.Table, words: Words, gone: np.ndarray) -> pa.Table:
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
        made = {"text": pa.array([x.decode() for x in words.joined(~gone)], pa.string()), "n_words": pa.array(words.counts, pa.int64()),
                "n_removed": pa.array(removed, pa.int64())}
        return pa.table({f.name: made.get(f.name, rows[f.name] if f.name in rows.schema.names else None) for f in schema})

    def seeds(rows: pa.Table) -> pa.Table:
        return shares.pack(rows[BLOCK][0].as_py(), Passages(rows, shares, window).anchors()[0])

    def extensions(rows: pa.Table, answers: pa.Table) -> pa.Table:
        found = Passages(rows, shares, window)
        near = found.near_seeds(exchange.answers_of(answers, 0, np.uint8))
        return shares.pack(rows[BLOCK][0].as_py(), np.unique(found.keys[near]), step=1)

    def without(rows: pa.Table, answers: pa.Table) -> pa.Table:
        found = Passages(rows, shares, window)
        near = found.near_seeds(exchange.answers_of(answers, 0, np.uint8))
        return output(found.rows, found.words, found.repeated(near, exchange.answers_of(answers, 1, np.uint8)))

    def whole(batches):
        for batch in batches:
            words = Words(batch["text"])
            yield from output(pa.Table.from_batches([batch]), words, np.zeros(len(words.start), bool)).to_batches()

    blocks = dealt.groupBy(BLOCK)
    seeded = blocks.applyInArrow(seeds, QUESTIONS).groupBy("share").applyInArrow(_occurs(earlier=False), ANSWERS)
    extended = (blocks.cogroup(seeded.groupBy(BLOCK)).applyInArrow(extensions, QUESTIONS)
                .groupBy("share").applyInArrow(_occurs(earlier=True), ANSWERS))
    kept = blocks.cogroup(seeded.unionByName(extended).groupBy(BLOCK)).applyInArrow(without, schema)
    return kept.unionByName(docs.filter("doc_id is null").mapInArrow(whole, schema))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words, those that repeat an earlier document, and a
    digest of what is left."""
    found = remove_repeats(tables.read(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
