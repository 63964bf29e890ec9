"""Language identification with one character model per language.

For every language seen among the training rows an interpolated Kneser-Ney
model of character 4-grams is fitted. The n-grams are kept as sorted arrays of
hashes with one column of log-probabilities per language, so a text is looked
up once for all languages. The language with the lowest cross-entropy per
character wins; a text that fits even that language much worse than the middle
one of the texts held back for calibration is rejected.

Texts are lower-cased and each run of other characters than letters counts as
one space. The models are fitted on at most ``SAMPLE`` texts per language,
chosen by a hash of the row's id; scoring reads every text to its end.

Defined results: a null text, or one without a letter, is ``und`` with score 0,
and rejected. Without training rows everything is. Ties go to the language that
sorts first. Rows without a language are never trained on. Repeated rows count
as they stand, other columns pass through.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runlens.llm import tables
from runlens.llm.tokens import pieces

ORDER = 4
SAMPLE = 300  # training texts per language
CALIBRATION = 5  # one sampled text in so many calibrates the rejection
LETTERS = 140_000  # about as many letters as Unicode has: an unseen one gets an equal share
DEVIATIONS, LEAST_GAP = 8, 0.5  # from the middle text to the limit: so many median deviations, and nats at least
SHARPNESS = 8.0  # from differences in nats per character to a score
PAD, MARK = 1, ""
UNKNOWN = "und"


class Letters:
    """Flags for all code points that are letters, made on first use."""

    flags: np.ndarray | None = None

    @classmethod
    def get(cls) -> np.ndarray:
        if cls.flags is None:
            cls.flags = np.array([chr(c).isalpha() for c in range(0x110000)])
        return cls.flags


def symbols(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of all texts in a row, each after ``ORDER - 1`` pads; the text of
    each symbol; and which texts have a letter."""
    lowered = [MARK * (ORDER - 1) + " " + (t or "").lower() + " " for t in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in lowered])
    letter, pad = Letters.get()[codes], codes == ord(MARK)
    keep = letter | pad
    keep[1:] |= letter[:-1] | pad[:-1]  # of other characters only the first in a row
    out = np.where(letter, codes, np.where(pad, PAD, 0)).astype(np.uint64)[keep]
    return out, owner[keep], np.bincount(owner[letter], minlength=len(texts)) > 0


def runs_to(codes: np.ndarray, last: np.ndarray, n: int) -> np.ndarray:
    """A hash of the ``n`` symbols that end at each position of ``last``."""
    out = np.zeros(len(last), np.uint64)
    for back in range(n - 1, -1, -1):
        out += codes[last - back]
        out *= np.uint64(0x9E3779B97F4A7C15)
    return out


class HashArray:
    """A sorted array of hashes. A table from their highest bits to positions
    finds most of them at once; a binary search finds the others."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys = keys
        self.slots = np.zeros(1 << 18, np.int32)
        self.slots[keys >> np.uint64(46)] = np.arange(len(keys))

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """Positions of ``wanted``, -1 where absent."""
        if not len(self.keys):
            return np.full(len(wanted), -1, np.int32)
        at = self.slots[wanted >> np.uint64(46)]
        rest = np.flatnonzero(self.keys[at] != wanted)
        near = np.minimum(np.searchsorted(self.keys, wanted[rest]), len(self.keys) - 1)
        at[rest] = np.where(self.keys[near] == wanted[rest], near, -1)
        return at


def kneser_ney(codes: np.ndarray) -> dict[int, dict[str, np.ndarray]]:
    """One language's model: per order the n-grams with context, suffix and
    log-probability, and the contexts with their log back-off weight."""
    levels, last = {}, np.flatnonzero(codes != PAD)
    last = last[last >= ORDER - 1]
    for n in range(ORDER, 0, -1):  # below the highest order a count is the number of different characters before
        keys, first, count = np.unique(runs_to(codes, last, n), return_index=True, return_counts=True)
        last = last[first]
        levels[n] = {"keys": keys, "count": count, "context": runs_to(codes, last - 1, n - 1), "suffix": runs_to(codes, last, n - 1)}
    below = None
    for n in range(1, ORDER + 1):
        x = levels[n]
        once, twice = (x["count"] == 1).sum(), (x["count"] == 2).sum()
        discount = once / (once + 2 * twice) if once and twice else 0.5
        contexts, which, kinds = np.unique(x["context"], return_inverse=True, return_counts=True)
        total = np.bincount(which, x["count"])
        weight = discount * kinds / total
        lower = np.full(len(x["keys"]), 1 / LETTERS) if n == 1 else below[np.searchsorted(levels[n - 1]["keys"], x["suffix"])]
        below = np.maximum(x["count"] - discount, 0) / total[which] + weight[which] * lower
        x |= {"log_p": np.log(below), "contexts": contexts, "log_weight": np.log(weight)}
    return levels


def room(counts: np.ndarray) -> np.ndarray:
    """Nats per symbol that texts of ``counts`` symbols may be worse: short ones vary more."""
    return 10 / np.sqrt(counts)


class LanguageModels:
    """The models of all languages over shared sorted hash arrays."""

    def __init__(self, samples: dict[str, list[str]]) -> None:
        self.languages = sorted(samples)
        models = [kneser_ney(symbols(samples[name])[0]) for name in self.languages]
        self.keys, self.log_p, self.contexts, self.log_weight = {}, {}, {}, {}
        for n in range(1, ORDER + 1) if models else ():
            keys, first = np.unique(np.concatenate([m[n]["keys"] for m in models]), return_index=True)
            context, suffix = (np.concatenate([m[n][k] for m in models])[first] for k in ("context", "suffix"))
            self.keys[n], self.contexts[n] = HashArray(keys), HashArray(np.unique(np.concatenate([m[n]["contexts"] for m in models])))
            self.log_weight[n] = np.zeros((len(self.contexts[n].keys) + 1, len(models)))  # the last row: no such context
            for k, m in enumerate(models):
                self.log_weight[n][self.contexts[n].find(m[n]["contexts"]), k] = m[n]["log_weight"]
            lower = np.full((len(first), len(models)), -np.log(LETTERS)) if n == 1 else self.log_p[n - 1][self.keys[n - 1].find(suffix)]
            self.log_p[n] = self.log_weight[n][self.contexts[n].find(context)] + lower
            for k, m in enumerate(models):
                self.log_p[n][self.keys[n].find(m[n]["keys"]), k] = m[n]["log_p"]
        self.limit = np.full(len(models), np.inf)

    def of_symbols(self, codes: np.ndarray, last: np.ndarray, n: int = ORDER) -> np.ndarray:
        """Log-probability under each language of the symbols at ``last``, given those before."""
        if n == 0:
            return np.full((len(last), len(self.languages)), -np.log(LETTERS))
        at = self.keys[n].find(runs_to(codes, last, n))
        out = self.log_p[n][at]
        if len(rest := np.flatnonzero(at < 0)):
            context = self.contexts[n].find(runs_to(codes, last[rest] - 1, n - 1))
            out[rest] = self.log_weight[n][context] + self.of_symbols(codes, last[rest], n - 1)
        return out

    def cross_entropy(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Nats per symbol of each text under each language; symbols; whether it has a letter."""
        codes, owner, lettered = symbols(texts)
        last = np.flatnonzero(codes != PAD)
        counts = np.bincount(owner[last], minlength=len(texts))
        upto = np.concatenate([[0], np.cumsum(counts)])[:-1]
        total = np.add.reduceat(self.of_symbols(codes, last), upto, axis=0)  # every text has a space at least
        return -total / counts[:, None], counts, lettered

    def calibrate(self, held_back: dict[str, list[str]]) -> None:
        """Per language, the cross-entropy beyond which texts are rejected. Its
        distance from the middle text held back depends on how far texts usually
        are from that one, so a few odd or mislabelled texts don't move it."""
        for k, name in enumerate(self.languages):
            if texts := held_back.get(name):
                entropy, counts, _ = self.cross_entropy(texts)
                found = entropy[:, k] - room(counts)
                middle = np.median(found)
                self.limit[k] = middle + max(LEAST_GAP, DEVIATIONS * np.median(abs(found - middle)))

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score and rejection of each text."""
        if not self.languages or not texts:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
        entropy, counts, lettered = self.cross_entropy(texts)
        best = entropy.argmin(axis=1)
        lowest = entropy[np.arange(len(texts)), best]
        score = np.where(lettered, 1 / np.exp(-SHARPNESS * (entropy - lowest[:, None])).sum(axis=1), 0.0)
        rejected = ~lettered | (lowest > self.limit[best] + room(counts))
        return [self.languages[k] if ok else UNKNOWN for k, ok in zip(best.tolist(), lettered.tolist())], score, rejected


def fit(rows: DataFrame, sample: int = SAMPLE) -> LanguageModels:
    """Models for all languages of ``rows`` (doc_id, text, lang)."""
    rows = rows.filter("lang is not null and text is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (rows.select("doc_id", "lang").withColumn("nth", F.row_number().over(order)).filter(F.col("nth") <= sample)
              .select("doc_id", (F.col("nth") % CALIBRATION == 0).alias("held_back")))  # ``sample`` ids per language
    found = rows.join(F.broadcast(chosen), "doc_id").select("lang", "text", "held_back").collect()
    parts: tuple[dict, dict] = ({}, {})
    for lang, text, held_back in sorted(found):
        parts[held_back].setdefault(lang, []).append(text)
    models = LanguageModels({**parts[1], **parts[0]})
    models.calibrate(parts[1])
    return models


def _identify(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            lang, score, rejected = shared.value.predict(batch["text"].to_pylist())
            yield pa.RecordBatch.from_pydict({name: batch[name] for name in batch.schema.names} | {
                "lang_pred": pa.array(lang, pa.string()), "score": pa.array(score, pa.float64()), "rejected": pa.array(rejected)})

    return identify


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``rejected``."""
    docs = docs.drop("lang_pred", "score", "rejected")
    schema = T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType()), T.StructField("rejected", T.BooleanType())])
    return docs.mapInArrow(_identify(docs.sparkSession.sparkContext.broadcast(models)), schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = tables.read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    found = identify_languages(docs.select("doc_id", "text", "held_out"), fit(docs.filter("not held_out")))
    return found.select("doc_id", "held_out", "lang_pred", "score", "rejected")
