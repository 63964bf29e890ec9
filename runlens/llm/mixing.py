"""Mixing documents to target weights of domains they belong to in part.

A classifier fitted on a labelled table gives each document a probability for
every domain. Each document then gets a rate, how often it should be read in
training, so that the expected tokens of each domain meet its share of the
whole. The rates are the non-negative ones for which

    sum over domains of (share - target)^2 + PENALTY * mean over tokens of (rate - 1)^2

is least. Without the penalty the shares could come closer still, by reading a
few very pure documents hundreds of times. The solution is found by projected
gradient steps scaled by the curvature: one aggregation over all documents per
step, and only a few numbers per pair of domains on the driver.

The classifier is fitted on at most ``SAMPLE`` labelled rows, chosen by a hash
of the row's id: one half finds words that tell domains apart, the other weighs
them against the form of the text. Defined results: null and empty texts have no
tokens, so they don't count towards a domain, but get a rate like others. Without
labelled rows every domain is equally likely. A domain that no document belongs
to stays empty. Repeated rows count as they stand, other columns pass through.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runlens.llm import tables
from runlens.llm.quality import describe
from runlens.llm.tokens import NORMAL, Words, mix as mixed, pieces, whole_windows, windows

SLOTS = 1 << 18  # that words are hashed into
BEGINNING = 4  # bytes of a word's beginning, which inflected forms share
SAMPLE = 8_000  # labelled rows that the classifier is fitted on
TELLING = 5.0  # standard deviations by which a word's share in a domain must stand out
SEEN = 8  # texts that a word must be in to tell domains apart
PENALTY = 1e-4  # weight of rates away from one
EXACT = 1e-9  # error of the optimality condition, in shares, at which the rates are final
STEPS = 200  # that are never needed; a fit that isn't final by then fails

#: Target share of all tokens by domain.
TARGETS = {"good": 0.95, "low": 0.05, "toxic": 0.0}


def present_words(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Slots of each text's distinct words and word beginnings, and the text of
    each; only those marked in ``wanted``, if given."""
    words = Words(texts, NORMAL, lower=True)
    data = np.concatenate([words.data, np.zeros(BEGINNING, np.uint8)]).astype(np.uint64)
    begins = np.full(len(words.start), BEGINNING, np.uint64)
    for k in range(BEGINNING):
        begins = (begins << np.uint64(8)) | np.where(words.start + k < words.end, data[words.start + k], 0).astype(np.uint64)
    found = []
    for hashes in (words.hashes(), mixed(begins)):
        slots = (hashes >> np.uint64(46)).astype(np.int64)
        at = np.arange(len(slots)) if wanted is None else np.flatnonzero(wanted[slots])
        found.append((np.searchsorted(words.first, at, side="right") - 1) * SLOTS + slots[at])
    both = np.unique(np.concatenate(found))
    return both % SLOTS, both // SLOTS


def lowest_runs(texts: pa.Array) -> np.ndarray:
    """The lowest hash of three words in a row of each text."""
    words = Words(texts, NORMAL, lower=True)
    most = np.iinfo(np.uint64).max
    runs = np.where(whole_windows(words.first, 3), windows(words.hashes(), 3), most)
    return np.array([runs[a:b].min(initial=most) for a, b in zip(words.first, words.first[1:])], np.uint64)


def first_of_copies(lowest: np.ndarray) -> np.ndarray:
    """Marks texts to learn from: of near copies, which tend to have the same
    lowest hash, about one."""
    kept = np.zeros(len(lowest), bool)
    kept[np.unique(lowest, return_index=True)[1]] = True
    return kept


def in_slices(of: Callable[[pa.Array], np.ndarray], texts: pa.Array, rows: int = 250) -> np.ndarray:
    """``of`` applied to some texts at a time, to bound the driver's memory."""
    return np.concatenate([of(texts.slice(k, rows)) for k in range(0, max(len(texts), 1), rows)])


class DomainClassifier:
    def __init__(self, domains: list[str]) -> None:
        self.domains = domains
        self.evidence = np.zeros((SLOTS, len(domains)))
        self.centre, self.spread, self.weights = 0.0, 1.0, None

    def features(self, texts: pa.Array) -> np.ndarray:
        slots, text = present_words(texts, self.evidence.any(axis=1))
        told = np.stack([np.bincount(text, self.evidence[slots, k], len(texts)) for k in range(len(self.domains))], axis=1)
        return np.concatenate([np.clip(told, -20, 20), describe(texts)[2]], axis=1)

    def posteriors(self, texts: pa.Array) -> np.ndarray:
        if self.weights is None:
            return np.full((len(texts), len(self.domains)), 1 / len(self.domains))
        x = np.clip((self.features(texts) - self.centre) / self.spread, -8, 8)
        return self._chances(np.concatenate([x, np.ones((len(x), 1))], axis=1))

    def _chances(self, x: np.ndarray) -> np.ndarray:
        odds = x @ self.weights
        raised = np.exp(odds - odds.max(axis=1, keepdims=True))
        return raised / raised.sum(axis=1, keepdims=True)

    def fit(self, texts: pa.Array, domain: np.ndarray) -> DomainClassifier:
        """``domain``: index of each text's domain."""
        once = first_of_copies(in_slices(lowest_runs, texts))
        texts, domain = texts.filter(pa.array(once)), domain[once]
        if len(texts) < 2:
            return self
        half = np.arange(len(texts)) % 2 == 0
        found = [np.zeros(0, np.int64)]
        for row in np.flatnonzero(half).tolist():
            found.append(present_words(texts.slice(row, 1))[0])
        slots, text = np.concatenate(found), np.repeat(np.arange(len(found) - 1), [len(x) for x in found[1:]])
        with_word = np.bincount(slots, minlength=SLOTS)
        for k in range(len(self.domains)):
            own = domain[half] == k
            share = np.clip(own.mean(), 1e-3, 1 - 1e-3)
            seen, usual = np.bincount(slots, own[text], SLOTS), with_word * share
            telling = (with_word >= SEEN) & (np.abs(seen - usual) > TELLING * np.sqrt(usual * (1 - share) + 0.25))
            odds = np.log((seen + share) / (with_word - seen + 1 - share)) - np.log(share / (1 - share))
            self.evidence[:, k] = np.where(telling, odds, 0)
        x = in_slices(self.features, texts.filter(pa.array(~half)))
        self.centre, self.spread = x.mean(axis=0), x.std(axis=0) + 1e-3
        x = np.clip((x - self.centre) / self.spread, -8, 8)
        x = np.concatenate([x, np.ones((len(x), 1))], axis=1)
        truth = np.eye(len(self.domains))[domain[~half]]
        self.weights = np.zeros((x.shape[1], len(self.domains)))
        seen = np.full_like(self.weights, 1e-6)
        for _ in range(800):
            slope = x.T @ (self._chances(x) - truth) / len(x) + 1e-4 * self.weights
            seen += slope**2
            self.weights -= 0.3 * slope / np.sqrt(seen)
        return self


def fit_domains(docs: DataFrame, labelled: DataFrame, domains: list[str], sample: int = SAMPLE) -> DomainClassifier:
    """A classifier of ``labelled`` (doc_id, domain) for the texts of ``docs``."""
    chosen = (labelled.filter(F.col("doc_id").isNotNull() & F.col("domain").isin(domains)).select("doc_id", "domain")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "domain").limit(sample))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "domain").toArrow()
    rows = rows.take(pa.array(np.argsort([hash_of(x) for x in rows["doc_id"].to_pylist()], kind="stable"), pa.int64()))
    text = rows["text"].cast(pa.large_string()).combine_chunks() if len(rows) else pa.array([], pa.large_string())
    return DomainClassifier(domains).fit(text, np.array([domains.index(x) for x in rows["domain"].to_pylist()], np.int64))


def hash_of(doc_id: int) -> int:
    """A number that orders ids in no way related to their size."""
    return doc_id * 0x9E3779B97F4A7C15 % 2**64


def _belongs(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def belongs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            chances = pa.array(list(shared.value.posteriors(batch["text"])), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_pydict({n: batch[n] for n in batch.schema.names} | {
                "n_tokens": pa.array(Words(batch["text"]).counts, pa.int64()), "domains": chances})

    return belongs


def with_domains(docs: DataFrame, classifier: DomainClassifier) -> DataFrame:
    """``docs`` with ``n_tokens`` and ``domains``, the probability of each domain."""
    docs = docs.drop("n_tokens", "domains")
    schema = T.StructType([*docs.schema.fields, T.StructField("n_tokens", T.LongType()), T.StructField("domains", T.ArrayType(T.DoubleType()))])
    return docs.mapInArrow(_belongs(docs.sparkSession.sparkContext.broadcast(classifier)), schema)


def rate_at(prices: list[float]) -> Column:
    """A document's rate, given what each domain's tokens cost: one less the
    cost of its tokens, and never below zero."""
    return F.greatest(F.lit(0.0), F.lit(1.0) - sum(F.col("domains")[k] * float(price) for k, price in enumerate(prices)))


def fit_rates(docs: DataFrame, targets: list[float], penalty: float = PENALTY) -> list[float]:
    """Prices for :func:`rate_at` that bring the domains of ``docs`` (n_tokens,
    domains) to ``targets``, shares of all tokens.

    At the least sum of squares, no rate above zero can gain by a change. This
    makes each rate one less its posteriors times the domains' errors divided by
    ``penalty``, cut off at zero. So a step on the rates of all documents is a
    step on one price per domain. Steps that overshoot are halved."""
    size, wanted = len(targets), np.array(targets, float)
    whole = docs.agg(F.sum("n_tokens")).first()[0]
    if not whole:
        return [0.0] * size
    pairs = [(j, k) for j in range(size) for k in range(j, size)]
    belongs = [F.col("domains")[k] for k in range(size)]

    def at(prices: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """What the steps bring down, its slope, and its curvature."""
        read = F.col("n_tokens") * F.col("rate")
        used = F.when(F.col("rate") > 0, F.col("n_tokens")).otherwise(0)
        sums = docs.withColumn("rate", rate_at(prices.tolist())).agg(
            F.sum(read * F.col("rate")), *[F.sum(read * x) for x in belongs], *[F.sum(used * belongs[j] * belongs[k]) for j, k in pairs]).first()
        squares, shares, shared = sums[0] / whole, np.array(sums[1:size + 1]) / whole, np.array(sums[size + 1:]) / whole
        curvature = penalty * np.eye(size)
        for (j, k), value in zip(pairs, shared):
            curvature[j, k] += value
            curvature[k, j] += value if j != k else 0
        return penalty / 2 * prices @ prices + squares / 2 + wanted @ prices, penalty * prices - shares + wanted, curvature

    prices = np.zeros(size)
    height, slope, curvature = at(prices)
    step, length = -np.linalg.solve(curvature, slope), 1.0
    for _ in range(STEPS):
        if np.abs(slope).max() <= EXACT:
            return prices.tolist()
        tried = at(prices + length * step)
        if tried[0] > height + 1e-4 * length * (slope @ step) + 1e-13 * abs(height):
            length /= 2
            continue
        prices, (height, slope, curvature) = prices + length * step, tried
        step, length = -np.linalg.solve(curvature, slope), 1.0
    raise ArithmeticError(f"the rates are still off by {np.abs(slope).max():.1e} after {STEPS} steps")


def mix(docs: DataFrame, labelled: DataFrame, targets: dict[str, float]) -> DataFrame:
    """``docs`` with ``n_tokens``, ``domains`` (probabilities in the order of
    ``targets``) and ``rate``, for tokens in the proportions of ``targets``."""
    rated = tables.stored(with_domains(docs.drop("rate"), fit_domains(docs, labelled, list(targets))), "domains")
    return rated.withColumn("rate", rate_at(fit_rates(rated, list(targets.values()))))


def domains_of(labels: DataFrame) -> DataFrame:
    """Domains from labels: toxic texts, those of low quality, and good ones."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "low")
                         .when(F.col("quality") == 1, "good").alias("domain")).filter("domain is not null")


def document_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The domains of every document, and how often to read it so that all
    tokens come in the proportions of ``TARGETS``."""
    docs = tables.read(spark, data_dir, "documents").select("doc_id", "text")
    classifier = fit_domains(docs, domains_of(tables.read(spark, data_dir, "labels")), list(TARGETS))
    found = tables.stored(with_domains(docs, classifier).drop("text"), "domains")
    return found.select("doc_id", "n_tokens", *[F.col("domains")[k].alias(f"p_{name}") for k, name in enumerate(TARGETS)],
                        rate_at(fit_rates(found, list(TARGETS.values()))).alias("rate"))
