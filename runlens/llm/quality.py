"""Text quality scored by a factorisation machine.

A document is described by its words, hashed into ``BUCKETS`` slots, and by
statistics of its form: shares of capitals, digits, punctuation and line ends,
words repeated at once, and lengths. The model adds a weight per feature and a
low-rank interaction of every pair of features. The pairs cost one pass over
the features, since the sum over all pairs equals half of the square of the sum
less the sum of the squares.

It is fitted on at most ``SAMPLE`` labelled rows, chosen by a hash of the row's
id; scoring reads every text to its end. Defined results: null and empty texts
are described by their statistics alone. Without labelled rows every score is
0.5; rows with a null label are not learned from. Other columns pass through.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runlens.llm import tables
from runlens.llm.tokens import Words, pieces

BUCKETS = 1 << 14
SAMPLE = 6000  # labelled rows that the model is fitted on
RANK = 8
EPOCHS, BATCH, RATE = 4, 64, 0.05

_BYTES = np.arange(256)
_KINDS = [  # bytes whose share of the text is a feature
    (_BYTES >= 0x41) & (_BYTES <= 0x5A),
    (_BYTES >= 0x30) & (_BYTES <= 0x39),
    (_BYTES > 0x20) & (_BYTES < 0x7F) & ~((_BYTES >= 0x30) & (_BYTES <= 0x39)) & ~((_BYTES | 0x20) >= 0x61) | np.isin(_BYTES, [0x7B, 0x7C, 0x7D, 0x7E]),
    _BYTES == 0x0A,
]


def describe(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slots of all words in a row, where each text's words begin, and the statistics of each text."""
    words = Words(texts)
    hashes, size, n = words.hashes(), np.diff(words.offsets), words.counts
    total = lambda flags, at: np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int32)])[at])
    shares = [total(kind[words.data], words.offsets) / np.maximum(size, 1) for kind in _KINDS]
    again = np.zeros(len(hashes), bool)
    again[1:] = hashes[1:] == hashes[:-1]
    form = [*shares, total(again, words.first) / np.maximum(n, 1), np.log1p(n), size / np.maximum(n, 1) / 10]
    return (hashes >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64), words.first, np.stack(form, axis=1)


class FactorisationMachine:
    def __init__(self) -> None:
        rng, forms = np.random.RandomState(3), len(_KINDS) + 3
        self.bias = 0.0
        self.centre, self.spread = np.zeros(forms), np.ones(forms)
        self.weight = np.zeros(BUCKETS + forms)
        self.factors = rng.normal(0, 0.05, (BUCKETS + forms, RANK))

    def features(self, slots: np.ndarray, first: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Feature, value and text of every entry: each word counts as one part
        of its text, each statistic by its distance from the usual."""
        n, rows = np.diff(first), np.arange(len(form))
        value = np.clip((form - self.centre) / self.spread, -4, 4)
        return (np.concatenate([slots, np.tile(BUCKETS + np.arange(form.shape[1]), len(form))]),
                np.concatenate([np.repeat(1 / np.maximum(n, 1), n), value.ravel()]),
                np.concatenate([np.repeat(rows, n), np.repeat(rows, form.shape[1])]))

    def raw(self, feature: np.ndarray, value: np.ndarray, row: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of each text, and its sums of factors."""
        linear = np.bincount(row, self.weight[feature] * value, rows)
        sums, pairs = np.zeros((rows, RANK)), np.zeros(rows)
        for k in range(RANK):
            part = self.factors[feature, k] * value
            sums[:, k] = np.bincount(row, part, rows)
            pairs += (sums[:, k] ** 2 - np.bincount(row, part * part, rows)) / 2
        return self.bias + linear + pairs, sums

    def score(self, texts: pa.Array) -> np.ndarray:
        slots, first, form = describe(texts)
        odds, _ = self.raw(*self.features(slots, first, form), len(form))
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))

    def fit(self, texts: pa.Array, labels: np.ndarray) -> FactorisationMachine:
        """Logistic loss, small batches, one step size per parameter that
        shrinks as its gradients add up."""
        if not len(labels):
            return self
        slots, first, form = describe(texts)
        self.centre, self.spread = form.mean(axis=0), form.std(axis=0) + 1e-6
        rng = np.random.RandomState(5)
        seen = [np.full_like(self.weight, 1e-6), np.full_like(self.factors, 1e-6), 1e-6]
        for _ in range(EPOCHS):
            for at in np.array_split(rng.permutation(len(labels)), len(labels) // BATCH + 1):
                if not len(at):
                    continue
                n = first[at + 1] - first[at]
                own = np.repeat(first[at] - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
                feature, value, row = self.features(slots[own], np.concatenate([[0], np.cumsum(n)]), form[at])
                odds, sums = self.raw(feature, value, row, len(at))
                error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels[at]) / len(at)
                pull = error[row] * value
                touched, which = np.unique(feature, return_inverse=True)
                step = np.bincount(which, pull)
                seen[0][touched] += step**2
                self.weight[touched] -= RATE * step / np.sqrt(seen[0][touched])
                for k in range(RANK):
                    step = np.bincount(which, pull * (sums[row, k] - self.factors[feature, k] * value))
                    seen[1][touched, k] += step**2
                    self.factors[touched, k] -= RATE * step / np.sqrt(seen[1][touched, k])
                seen[2] += error.sum() ** 2
                self.bias -= RATE * error.sum() / np.sqrt(seen[2])
        return self


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> FactorisationMachine:
    """A model of ``labels`` (doc_id, quality 0 or 1) for the texts of ``docs`` (doc_id, text)."""
    chosen = (labels.filter("doc_id is not null and quality in (0, 1)").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "quality").toArrow().sort_by("doc_id")
    text = rows["text"].cast(pa.large_string()).combine_chunks()
    return FactorisationMachine().fit(text if len(rows) else pa.array([], pa.string()), rows["quality"].to_numpy())


def _scorer(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            yield batch.append_column("score", pa.array(shared.value.score(batch["text"]), pa.float64()))

    return score


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """``docs`` with ``score``, the chance that a text is of good quality."""
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.mapInArrow(_scorer(shared), T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())]))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from the labels of two thirds of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = tables.read(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs, tables.read(spark, data_dir, "labels").filter(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))
