"""Near duplicates by HyperMinHash.

A document is the set of its distinct word shingles. Each set is summarised in
``REGISTERS`` buckets: of the smallest shingle hash in a bucket only the number
of leading zeros and the ten bits after them are kept, two bytes in all. Runs of
registers (bands) that agree make two documents candidates; from all registers
their Jaccard similarity is estimated, corrected for chance agreement, and
clearly different pairs are dropped. The others are confirmed on the full sets.

Documents with equal sets are one from the start, so copies cost nothing. Within
a band's group every member is compared with one leader, picked by a hash.
Members that aren't close to it choose another leader among themselves, round
after round, until each has met a close one or is alone: common passages can fill
a band with documents that have little else in common. Members of a family of
similar documents that these links leave apart are then compared with all of the
family, set by set, in chunks of bounded size. So no link depends on the choice
of leaders, and what is connected isn't compared again.

Defined results: a document with fewer words than a shingle is one shingle of
all its words. Null, empty and wordless texts have no shingles and are linked
with nothing; neither are rows without an id. Ids should be unique: of a
repeated id each row takes the component of its own text. Other columns pass
through.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm import tables
from runlens.llm.components import connected_components
from runlens.llm.tokens import Words, mix, pieces, whole_windows, windows

BANDS, ROWS = 36, 5
REGISTERS = BANDS * ROWS
MANTISSA = 10
MARGIN = 0.14  # five standard deviations of the estimate
FAMILY = 0.5  # estimated similarity that puts documents in one family
CHUNK = 1000  # documents of a family or band that a task compares with as many others
_U = np.uint64


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes, text after text, and the text of each."""
    words = Words(texts, lower=True)
    hashes, n = words.hashes(), words.counts
    inside = np.flatnonzero(whole_windows(words.first, size))
    found = [windows(hashes, size)[inside]]
    owner = [np.searchsorted(words.first, inside, side="right") - 1]
    for few in range(1, size):  # a short text is one shingle
        short = np.flatnonzero(n == few)
        if len(short):
            found.append(mix(windows(hashes, few)[words.first[short]] + _U(few)))
            owner.append(short)
    shingles, owner = np.concatenate(found), np.concatenate(owner)
    bits = _U(len(n).bit_length())
    _, first = np.unique((owner.astype(_U) << (_U(64) - bits)) | (shingles >> bits), return_index=True)
    return shingles[first], owner[first]


def registers(shingles: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """Leading zeros and mantissa of the lowest hash per text and bucket. An
    empty bucket copies the first filled one of a fixed random sequence."""
    low = np.full(texts * REGISTERS, np.iinfo(np.uint64).max)
    bucket = ((shingles >> _U(40)) % _U(REGISTERS)).astype(np.int64)
    np.minimum.at(low, owner * REGISTERS + bucket, mix(shingles) >> _U(1))
    low = low.reshape(texts, REGISTERS)
    filled = low != np.iinfo(np.uint64).max
    # as a floating-point number a hash is its leading zeros (exponent) and the bits after them
    out = ((low.astype(np.float64).view(_U) >> _U(52 - MANTISSA)) & _U(0xFFFF)).astype(np.uint16)
    row, column = np.nonzero(~filled & filled.any(axis=1)[:, None])
    source, attempt = out.copy(), 0
    while len(row):
        attempt += 1
        pick = (mix((column + REGISTERS * attempt).astype(_U)) % _U(REGISTERS)).astype(np.int64)
        good = filled[row, pick]
        out[row[good], column[good]] = source[row[good], pick[good]]
        row, column = row[~good], column[~good]
    return out


def _summaries(size: int):
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            shingles, owner = shingle_sets(batch["text"], size)
            n = np.bincount(owner, minlength=batch.num_rows)
            upto = np.concatenate([[0], np.cumsum(n)])
            ids = [np.diff(np.concatenate([[_U(0)], np.cumsum(mix(shingles + _U(k)), dtype=_U)])[upto]).view(np.int64) for k in (1, 2)]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "n_shingles": pa.array(n, pa.int64()), "set_a": pa.array(ids[0]), "set_b": pa.array(ids[1]),
                "registers": pa.array([x.tobytes() for x in registers(shingles, owner, batch.num_rows)], pa.binary())})

    return summarise


PAIRS = "a long, b long, similarity double"
SUMMARY = "doc_id long, n_shingles long, set_a long, set_b long, registers binary"


def summarise(docs: DataFrame, size: int) -> DataFrame:
    return docs.select("doc_id", "text").mapInArrow(_summaries(size), SUMMARY)


def similarity(a: np.ndarray, b: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of sets of ``n`` and ``m`` shingles from their
    registers, row by row, less the agreement expected by chance."""
    chance = 0.72 * n * m / (n + m) ** 2 / 2**MANTISSA
    return ((a == b).mean(axis=1) - chance) / (1 - chance)


def _registers(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, REGISTERS)


def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = similarity(*(_registers(batch[f"registers_{x}"]) for x in "ab"), *(batch[f"n_{x}"].to_numpy().astype(float) for x in "ab"))
        yield pa.RecordBatch.from_pydict({"a": batch["a"], "b": batch["b"], "similarity": pa.array(found)})


def banded(sets: DataFrame) -> DataFrame:
    """A row per document and band, with the hash of the band's registers."""
    width = 2 * ROWS
    keys = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda k: F.xxhash64(F.substring("registers", k * width + 1, F.lit(width)), k))
    return sets.select("doc_id", F.explode(keys).alias("band"), F.lit(None).cast("long").alias("family"))


def with_leaders(bands: DataFrame) -> DataFrame:
    """Members of bands that several documents share, each with the band's leader
    and size. Leaders come from a hash of the document alone, so documents that
    share many bands mostly meet one leader in all of them. ``family`` names a document whose family the member is in, if that is
    known: a band of one family needs no leader, as families are compared as a whole."""
    leaders = bands.groupBy("band").agg(
        F.min(F.struct(F.xxhash64("doc_id"), "doc_id"))["doc_id"].alias("leader"), F.count("*").alias("n"),
        ((F.count("family") == F.count("*")) & (F.min("family") == F.max("family"))).alias("together"))
    return bands.join(leaders.filter("n > 1 and not together").drop("together"), "band")


def _rounds(close: float, least: float):
    def compare(rows: pa.Table) -> pa.Table:
        """Pairs of at least the similarity ``least``, but for those known to be of one
        family, from rounds in which the members left of each cell meet a new leader."""
        rows = rows.sort_by([("cell", "ascending"), ("doc_id", "ascending")])
        cell, ids, n = (rows[x].to_numpy() for x in ("cell", "doc_id", "n_shingles"))
        found, left, n = [], np.arange(len(rows)), n.astype(float)
        values, known = _registers(rows["registers"]), rows["family"].is_valid().to_numpy()
        family = np.where(known, rows["family"].fill_null(0).to_numpy(), ids)
        while len(left):
            begins = np.ones(len(left), bool)
            begins[1:] = cell[left[1:]] != cell[left[:-1]]
            leader = left[begins][np.cumsum(begins) - 1]
            left, leader = left[~begins], leader[~begins]
            near = similarity(values[left], values[leader], n[left], n[leader])
            kept = (near >= least) & ~(known[left] & (family[left] == family[leader]))
            joins = left[(near >= FAMILY) & ~known[left]]
            family[joins] = family[leader[(near >= FAMILY) & ~known[left]]]
            known[joins] = True
            found.append((ids[leader[kept]], ids[left[kept]], near[kept]))
            left = left[near < close]
        a, b, near = (np.concatenate(x) for x in zip(*found))
        return pa.table({"a": pa.array(a), "b": pa.array(b), "similarity": pa.array(near)})

    return compare


def _confirm(size: int, percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for whole in pieces(batches, "text_a") for b in pieces(iter([whole]), "text_b")):
            a, b = (np.split(x, np.searchsorted(owner, np.arange(1, batch.num_rows))) for x, owner in
                    (shingle_sets(batch[n], size) for n in ("text_a", "text_b")))
            linked = []
            for x, y in zip(a, b):
                common = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked))

    return confirm


def _missing_links(size: int, percent: int):
    def compare(apart: pa.Table, family: pa.Table) -> pa.Table:
        """One link, if there is any, between each document of ``apart`` and each other component."""
        a, b = [], []
        if len(apart) and len(family):
            shingles, owner = shingle_sets(family["text"].cast(pa.large_string()).combine_chunks(), size)
            order = np.argsort(shingles)
            shingles, owner, sizes = shingles[order], owner[order], np.bincount(owner, minlength=len(family))
            ids, own = family["doc_id"].to_numpy(), family["own"].to_numpy()
            sets, of = shingle_sets(apart["text"].cast(pa.large_string()).combine_chunks(), size)
            sets = np.split(sets, np.searchsorted(of, np.arange(1, len(apart))))
            for one, doc_id, component in zip(sets, apart["doc_id"].to_pylist(), apart["own"].to_pylist()):
                begin, end = np.searchsorted(shingles, one, "left"), np.searchsorted(shingles, one, "right")
                n = end - begin
                places = np.repeat(begin - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
                common = np.bincount(owner[places], minlength=len(family))
                linked = np.flatnonzero((100 * common >= percent * (len(one) + sizes - common)) & (own != component))
                linked = linked[np.unique(own[linked], return_index=True)[1]]
                a += [doc_id] * len(linked)
                b += ids[linked].tolist()
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return compare


class Candidates:
    """Documents that share a band with others, and how to confirm their links."""

    def __init__(self, docs: DataFrame, sets: DataFrame, size: int, percent: int) -> None:
        self.size, self.percent = size, percent
        # of two documents to be linked, if one is so close to a leader, the other is in the leader's family
        self.close = FAMILY + 1 - percent / 100 + MARGIN
        members = tables.stored(with_leaders(banded(sets)), "bands")
        self.texts = tables.stored(docs.select("doc_id", "text").join(members.select("doc_id").distinct(), "doc_id", "left_semi"), "candidates")
        pairs, before = [self._with_leaders(sets, members)], float("inf")
        while True:
            members = tables.stored(with_leaders(self._not_close(members, pairs[-1])), "bands")
            rows, large = members.agg(F.count("*"), F.count_if(F.col("n") > CHUNK)).first()
            if not large or large > before / 2:  # the groups are small, or of documents that aren't close to each other
                break
            pairs.append(self._with_leaders(sets, members))
            before = large
        if rows:
            pairs.append(tables.stored(self._among_themselves(sets, members, rows), "pairs"))
        self.pairs = reduce(DataFrame.unionByName, pairs).distinct() if len(pairs) > 1 else pairs[0]

    def _with_leaders(self, sets: DataFrame, members: DataFrame) -> DataFrame:
        """Every member with the leader of its band, and their estimated similarity."""
        pairs = members.filter("doc_id != leader").select(F.least("doc_id", "leader").alias("a"), F.greatest("doc_id", "leader").alias("b")).distinct()
        side = lambda x: sets.select(F.col("doc_id").alias(x), F.col("registers").alias(f"registers_{x}"), F.col("n_shingles").alias(f"n_{x}"))
        return tables.stored(pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(estimate, PAIRS), "pairs")

    def _not_close(self, members: DataFrame, pairs: DataFrame) -> DataFrame:
        """Members that still need another leader."""
        met = (members.filter("doc_id != leader").groupBy("doc_id", "leader").agg(F.collect_list(F.struct("band", "family")).alias("bands"))
               .withColumns({"a": F.least("doc_id", "leader"), "b": F.greatest("doc_id", "leader")}))
        found = (met.join(pairs, ["a", "b"]).filter(F.col("similarity") < self.close)
                 .select("doc_id", "leader", "similarity", F.inline("bands")))
        return found.select("doc_id", "band", F.coalesce("family", F.when(F.col("similarity") >= FAMILY, F.col("leader"))).alias("family"))

    def _among_themselves(self, sets: DataFrame, members: DataFrame, rows: int) -> DataFrame:
        """All further rounds at once. A large group is cut into chunks, and each
        two of them make a cell; a task takes many small cells."""
        chunks = F.ceil(F.col("n") / CHUNK).cast("int")
        members = members.select("doc_id", "band", "family", chunks.alias("chunks"), F.pmod(F.xxhash64("doc_id"), chunks).cast("int").alias("chunk"))
        others = F.when(F.col("chunks") == 1, F.array(F.lit(0))).otherwise(F.array_remove(F.sequence(F.lit(0), F.col("chunks") - 1), F.col("chunk")))
        cells = (members.withColumn("other", F.explode(others))
                 .select("doc_id", "family", F.xxhash64("band", F.least("chunk", "other"), F.greatest("chunk", "other")).alias("cell")))
        return (cells.join(sets, "doc_id").groupBy(F.pmod("cell", F.lit(rows // CHUNK + 1)).alias("task"))
                .applyInArrow(_rounds(self.close, min(FAMILY, self.percent / 100 - MARGIN)), PAIRS)
                .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "similarity").distinct())

    def to_leaders(self) -> DataFrame:
        """Links between documents and leaders of their bands, confirmed on the full sets."""
        text = lambda x: self.texts.select(F.col("doc_id").alias(x), F.col("text").alias(f"text_{x}"))
        near = self.pairs.filter(F.col("similarity") >= self.percent / 100 - MARGIN).select("a", "b")
        return near.join(text("a"), "a").join(text("b"), "b").mapInArrow(_confirm(self.size, self.percent), "a long, b long")

    def left_apart(self, components: DataFrame) -> DataFrame:
        """Links within families that run outside the family's main component."""
        families = connected_components(self.pairs.filter(F.col("similarity") >= FAMILY)).withColumnRenamed("component_id", "family")
        families = families.unionByName(families.select(F.col("family").alias("doc_id"), "family").distinct())
        placed = families.join(components, "doc_id", "left").select("doc_id", "family", F.coalesce("component_id", "doc_id").alias("own"))
        main = (placed.groupBy("family", "own").count().groupBy("family")
                .agg(F.max_by("own", F.struct("count", "own")).alias("main"), F.ceil(F.sum("count") / CHUNK).cast("int").alias("chunks"), F.count("*").alias("parts"))
                .filter("parts > 1"))
        placed = (placed.join(main, "family").join(self.texts.dropDuplicates(["doc_id"]), "doc_id")
                  .select("family", "doc_id", "own", "main", "text", F.pmod(F.xxhash64("doc_id"), "chunks").cast("int").alias("chunk"),
                          F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other")))
        apart = placed.filter("own != main").toDF("family", "doc_id", "own", "main", "text", "other", "chunk")
        keys = ["family", "chunk", "other"]
        return apart.groupBy(keys).cogroup(placed.groupBy(keys)).applyInArrow(_missing_links(self.size, self.percent), "a long, b long")


def find_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the lowest id that links
    lead to, for every row of ``docs``. Two documents are linked from a Jaccard
    similarity of ``percent`` per cent on shingles of ``size`` words."""
    every = tables.stored(summarise(docs, size), "summaries")
    copies = every.filter("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first_id"))
    least = -(-percent // (100 - percent))  # with fewer shingles only equal sets are similar enough
    sets = (every.filter(F.col("n_shingles") >= least).join(copies, ["set_a", "set_b"]).filter("doc_id = first_id")
            .select("doc_id", "n_shingles", "registers").dropDuplicates(["doc_id"]))
    found = Candidates(docs, tables.stored(sets, "sets"), size, percent)
    links = tables.stored(found.to_leaders(), "links")
    components = connected_components(links)
    more = tables.stored(found.left_apart(components.unionByName(components.select(F.col("component_id").alias("doc_id"), "component_id").distinct())), "links")
    components = connected_components(links.unionByName(more)).withColumnRenamed("doc_id", "first_id")
    component = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.coalesce("component_id", "first_id")).otherwise(F.col("doc_id"))
    return (every.select("doc_id", "n_shingles", "set_a", "set_b").join(copies, ["set_a", "set_b"], "left").join(components, "first_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id")))


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document, that of the lowest id, of each group of near duplicates."""
    gone = find_groups(docs, size, percent).filter("doc_id != component_id").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near duplicates and whether it is the one kept."""
    found = find_groups(tables.read(spark, data_dir, "documents"), size=3, percent=85)
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
