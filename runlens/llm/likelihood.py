"""Texts scored by a word model with deleted interpolation.

The probability of a word after another mixes three estimates: the share of
that pair among all pairs with the same first word, the share of the word among
all words, and a smoothed share that is never zero. How much each counts
depends on how often the first word was seen (in powers of two), and is learned
by expectation-maximisation on held-out counts: every training word is judged by
the counts less its own occurrence.

Counts cover every training row, however many, and are gathered by
:mod:`runlens.llm.exchange`. Words are lower-cased (A-Z) and separated by white
space; each text ends with an end mark that counts as a word and also precedes
the first one. Defined results: a null or empty text is an end mark alone.
Repeated rows count as they stand. Without training rows all counts are zero.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm import exchange, tables
from runlens.llm.exchange import ANSWERS, BLOCK, QUESTIONS, Shares
from runlens.llm.tokens import Words, pieces, windows

END = np.uint64(0x5851F42D4C957F2D)
BLOCK_BYTES = 16 << 20  # text of a block; a larger one asks about fewer words and pairs in all
LEVELS = 64  # powers of two that counts of a context fall into
CELLS = 48  # bins for each of two probabilities, in powers of two from 1 down in halves
SLICE = 1 << 18  # words estimated at a time; a longer text makes a slice of its own
ROUNDS = 60  # of expectation-maximisation over the binned counts
TOTAL = np.dtype("<i8")  # a common word of a large corpus has more than 2**32 occurrences
COUNTED = "doc_id long, trained boolean, words array<long>, pairs array<long>, fresh long"


class Tokens:
    """Hashes of all words and word pairs of a block, text after text."""

    def __init__(self, rows: pa.Table, shares: Shares) -> None:
        ends, parts = [np.zeros(1, np.int64)], [np.array([END])]  # an end mark before all
        for batch in pieces(iter(rows.select(["text"]).to_batches()), "text"):
            found = Words(batch["text"], lower=True)
            places = found.first + np.arange(len(found.first))  # with an end mark after each text
            part = np.full(places[-1], END)
            part[np.arange(len(found.start)) + found.text_of()] = found.hashes()
            parts.append(part)
            ends.append(places[1:] + ends[-1][-1])
        self.first, self.shares, self._words = np.concatenate(ends), shares, np.concatenate(parts)
        self.trained = np.repeat(rows["trained"].to_numpy(), np.diff(self.first))

    def steps(self) -> Iterator[np.ndarray]:
        """First the words, then the pairs, each made when it is its turn."""
        yield self.shares.round(self._words[1:])
        yield self.shares.round(windows(self._words, 2))


def _totals(questions: pa.Table) -> pa.Table:
    """Counts over all blocks. ``fresh``: training words of which a block is the first to ask."""
    parts = []
    for step in sorted(set(questions["step"].to_pylist())):
        rows, sizes, order, begins = exchange.gathered(questions.filter(pc.equal(questions["step"], step)))
        own = np.frombuffer(b"".join(rows["data"].to_pylist()), "<u4")[order]
        run = np.cumsum(begins) - 1
        total = np.bincount(run, own)
        values, fresh = np.zeros(len(order), TOTAL), np.zeros(len(order), np.uint8)
        values[order] = total[run]
        fresh[order] = begins & (total[run] > 0)
        parts.append(exchange.answered(rows, sizes, values, fresh))
    return pa.concat_tables(parts)


def placed(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each key its value, given one for each distinct key in ascending
    order. Holds fewer arrays at once than the inverse of ``np.unique``."""
    order = np.argsort(keys)
    ranked = keys[order]
    begins = np.ones(len(keys), bool)
    begins[1:] = ranked[1:] != ranked[:-1]
    del ranked
    out = np.empty(len(keys), values.dtype)
    out[order] = np.repeat(values, np.diff(np.flatnonzero(begins), append=len(keys)))
    return out


def count_words(docs: DataFrame, trained: Column, block_bytes: int = BLOCK_BYTES,
                share_bytes: int = exchange.SHARE_BYTES) -> DataFrame:
    """For every text the counts, among the rows where ``trained`` holds, of
    each of its words and of each word with the one before it."""
    rows = docs.select("doc_id", "text", F.coalesce(trained, F.lit(False)).alias("trained"))
    dealt, shares = exchange.in_blocks(rows, block_bytes, share_bytes)
    dealt = dealt.fillna({BLOCK: -1})

    def ask(rows: pa.Table) -> pa.Table:
        tokens, parts = Tokens(rows, shares), []
        for step, keys in enumerate(tokens.steps()):
            found = np.unique(keys)
            seen, count = np.unique(keys[tokens.trained], return_counts=True)
            own = np.zeros(len(found), np.int64)
            own[np.searchsorted(found, seen)] = count
            parts.append(shares.pack(rows[BLOCK][0].as_py(), found, own, step))
        return pa.concat_tables(parts)

    def look_up(rows: pa.Table, answers: pa.Table) -> pa.Table:
        tokens, columns = Tokens(rows, shares), []
        for keys in tokens.steps():
            counts = placed(keys, exchange.answers_of(answers, len(columns), TOTAL))
            columns.append(pa.ListArray.from_arrays(pa.array(tokens.first, pa.int32()), counts))
            del keys, counts  # before the next step makes its own
        fresh = sum(f for f, s in zip(answers["fresh"].to_pylist(), answers["step"].to_pylist()) if s == 0)
        return pa.table({"doc_id": rows["doc_id"], "trained": rows["trained"], "words": columns[0], "pairs": columns[1],
                         "fresh": pa.array([fresh] + [0] * (len(rows) - 1), pa.int64())})

    blocks = dealt.groupBy(BLOCK)
    totals = blocks.applyInArrow(ask, QUESTIONS).groupBy("share").applyInArrow(_totals, ANSWERS)
    return blocks.cogroup(totals.groupBy(BLOCK)).applyInArrow(look_up, COUNTED)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts batches into runs of rows with about ``SLICE`` words, to bound memory."""
    for batch in batches:
        done = np.cumsum(batch["words"].value_lengths().to_numpy())
        at = 0
        while at < batch.num_rows:
            upto = max(at + 1, int(np.searchsorted(done, (done[at - 1] if at else 0) + SLICE, side="right")))
            yield batch.slice(at, upto - at)
            at = upto


class Interpolation:
    """Mixture weights by how often the word before was seen."""

    def __init__(self, total: int, distinct: int, ends: int) -> None:
        self.total, self.distinct, self.ends = total, distinct, ends
        self.weights = np.tile([0.4, 0.3, 0.3], (LEVELS, 1))

    def estimates(self, batch: pa.RecordBatch, held_out: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Level, the three estimates side by side, and text of each word; with
        ``held_out`` by the counts less the word's own occurrence."""
        sizes = batch["words"].value_lengths().to_numpy()
        words, pairs = (batch[n].flatten().to_numpy().astype(np.int64) for n in ("words", "pairs"))
        before = np.concatenate([[self.ends], words[:-1]])
        before[np.cumsum(sizes)[:-1]] = self.ends
        less = int(held_out)
        smooth = (words - less + 0.5) / (self.total - less + 0.5 * (self.distinct + 1))
        context = np.maximum(before - less, 0)
        level = np.frexp(context.astype(float))[1]
        both = np.stack([np.maximum(pairs - less, 0) / np.maximum(context, 1), np.maximum(words - less, 0) / max(self.total - less, 1), smooth])
        return level, both, np.repeat(np.arange(len(sizes)), sizes), words

    def binned(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Held-out words by level and by the size of their first two estimates."""
        sums = np.zeros((4, LEVELS * CELLS * CELLS))
        for batch in _slices(batches):
            level, p, _, _ = self.estimates(batch, held_out=True)
            bins = [np.where(x > 0, np.minimum(1 - 2 * np.log2(np.maximum(x, 1e-30)), CELLS - 1), 0).astype(np.int64) for x in p[:2]]
            cell = (level * CELLS + bins[0]) * CELLS + bins[1]
            for k, w in enumerate((None, *p)):
                sums[k] += np.bincount(cell, w, sums.shape[1])
        cells = np.flatnonzero(sums[0])
        yield pa.RecordBatch.from_pydict({"cell": pa.array(cells), **{f"s{k}": pa.array(sums[k][cells]) for k in range(4)}})

    def learn(self, counted: DataFrame) -> Interpolation:
        cells = (counted.filter("trained").select("words", "pairs").mapInArrow(self.binned, "cell long, s0 double, s1 double, s2 double, s3 double")
                 .groupBy("cell").agg(*[F.sum(f"s{k}").alias(f"s{k}") for k in range(4)]).toArrow())  # LEVELS * CELLS**2 rows at most
        number = cells["s0"].to_numpy()
        p = np.stack([cells[f"s{k}"].to_numpy() / number for k in (1, 2, 3)], axis=1)
        level = cells["cell"].to_numpy() // CELLS**2
        for _ in range(ROUNDS):
            part = self.weights[level] * p
            part *= (number / part.sum(axis=1))[:, None]
            sums = np.stack([np.bincount(level, part[:, k], LEVELS) for k in range(3)], axis=1) + [0, 0, 1e-3]
            self.weights = np.where(sums.sum(axis=1, keepdims=True) > 0.5, sums / sums.sum(axis=1, keepdims=True), self.weights)
        return self

    def score(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            level, p, text, words = self.estimates(batch)
            weights = self.weights[level]
            weights[level == 0, 1:] += weights[level == 0, :1] / 2  # no pair begins with an unseen word
            weights[level == 0, 0] = 0
            rows = batch.num_rows
            mixed = np.log10((weights * p.T).sum(axis=1))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "trained": batch["trained"], "n_tokens": pa.array(np.bincount(text, minlength=rows), pa.int64()),
                "n_known": pa.array(np.bincount(text, words > 0, rows).astype(np.int64)), "base_score": pa.array(np.bincount(text, np.log10(p[2]), rows)),
                "score": pa.array(np.bincount(text, mixed, rows))})


def score_texts(docs: DataFrame, trained: Column, **sizes: int) -> DataFrame:
    """Log10 probability of every text (doc_id, text), learned from the rows
    where ``trained`` holds, beside that of a smoothed word count alone."""
    counted = tables.stored(count_words(docs, trained, **sizes), "word-counts")
    total, ends, distinct = counted.agg(
        F.sum(F.when(F.col("trained"), F.size("words"))), F.count_if("trained"), F.sum("fresh")).first()
    model = Interpolation(total or 0, distinct or 0, ends).learn(counted)
    found = counted.mapInArrow(model.score, "doc_id long, trained boolean, n_tokens long, n_known long, base_score double, score double")
    return found.withColumn("train_tokens", F.lit(total or 0).cast("bigint"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score of every document, learned from four fifths of them."""
    docs = tables.read(spark, data_dir, "documents").select("doc_id", "text")
    found = score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 5 != 1)
    return found.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
