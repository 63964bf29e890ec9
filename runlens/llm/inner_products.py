"""Exact search for the largest inner products, as a join of Voronoi cells.

One more component gives all candidates the same length, so that the largest
inner product is also the smallest distance. Candidates and queries belong to the
cell of their nearest pivot. Each cell is summed up by its radius and by the few
candidates next to its pivot. From these summaries alone a query knows a distance
within which it must find ``k`` candidates, and which cells lie beyond it. It is
sent only to the others; candidates stay in their cells. A cell with many
candidates is split into parts of about ``PART`` vectors, and each part is solved
on its own, so a vector that fills a third of the table needs no large task.

Pivots come from a sample of about ``SAMPLE`` vectors. They decide how much work
can be left out, never what is found. Where vectors have no clusters little can
be left out, and the work grows with candidates times queries.

Defined results: vectors that are null, hold null or non-finite components, or
have another length than most take no part, neither do null ids. Rows with a
query's own id are never its results. Any other repeated row counts again, and
of queries with equal ids the smallest vector counts. Ties go to the smaller
id. Fewer candidates than ``k`` are all returned. Scores are 64-bit integers and
wrap beyond. Other columns of the input are not returned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runlens.llm import tables

PART = 16384  # candidates that are compared at a time
PIVOTS = 1024  # most cells
SAMPLE = 16384  # vectors that pivots are fitted on
TILE = 256  # queries compared at a time
SLACK = 1e-6  # share of the longest vector allowed for rounding in bounds

VECTORS = "vec_id long, vector array<long>"


def quantised(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Usable ``vectors`` (vec_id, embedding) with each component x as
    floor(``scale`` * x): vec_id, vector."""
    good = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).filter(
        F.col("vec_id").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    usual = good.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.filter(F.size("embedding") == (usual["n"] if usual else 0)).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x * scale)).alias("vector"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T, 0))


class Cells:
    """Pivots in the space where all candidates are ``length`` long."""

    def __init__(self, sample: np.ndarray, count: int, length: float) -> None:
        self.length = length
        space = self.candidates(sample)
        first = np.unique(space, axis=0)
        self.pivots = first[np.random.RandomState(5).permutation(len(first))[:count]]
        for _ in range(5):
            cell = _distances(space, self.pivots).argmin(axis=1)
            size = np.bincount(cell, minlength=len(self.pivots))
            total = np.zeros_like(self.pivots)
            np.add.at(total, cell, space)
            self.pivots = np.where(size[:, None] > 0, total / np.maximum(size, 1)[:, None], self.pivots)

    def candidates(self, vectors: np.ndarray) -> np.ndarray:
        vectors = vectors.astype(float)
        return np.hstack([vectors, np.sqrt(np.maximum(self.length**2 - (vectors**2).sum(axis=1), 0))[:, None]])

    def place(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Candidates with their cell and their distance from its pivot."""
        for batch in batches:
            if batch.num_rows:
                far = _distances(self.candidates(_matrix(batch["vector"])), self.pivots)
                yield pa.RecordBatch.from_pydict({
                    "vec_id": batch["vec_id"], "vector": batch["vector"], "cell": pa.array(far.argmin(axis=1), pa.int32()), "far": pa.array(far.min(axis=1))})


class Summaries:
    """What queries know of all cells: ``radius``, the number of the first
    ``part`` of each (one entry more), and the ids and distances of the
    candidates ``near`` each pivot."""

    def __init__(self, cells: Cells, placed: DataFrame, k: int, part: int) -> None:
        self.cells = cells
        self.radius, counts = np.full(len(cells.pivots), -np.inf), np.zeros(len(cells.pivots), np.int64)
        for row in placed.groupBy("cell").agg(F.max("far").alias("far"), F.count("*").alias("n")).collect():
            self.radius[row["cell"]], counts[row["cell"]] = row["far"], row["n"]
        self.part = np.concatenate([[0], np.cumsum(-(-counts // part))])
        order = Window.partitionBy("cell").orderBy("far", "vec_id")
        near = placed.select("cell", "far", "vec_id", F.row_number().over(order).alias("place")).filter(F.col("place") <= k + 1).collect()
        self.near = tuple(np.array([row[name] for row in near], kind) for name, kind in (("cell", np.int64), ("vec_id", np.int64), ("far", float)))
        self.k = k

    def routes(self, ids: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which queries (rows) may find a result in which cells, and the
        score that each query's results reach at least."""
        pivots, slack = self.cells.pivots, SLACK * self.cells.length
        space = np.hstack([queries, np.zeros((len(queries), 1))])
        away = _distances(space, pivots)
        cell, known, far = self.near
        upper = np.where(known == ids[:, None], np.inf, away[:, cell] + far)
        within = np.partition(upper, self.k - 1, axis=1)[:, self.k - 1] if len(known) >= self.k else np.full(len(ids), np.inf)
        home = away.argmin(axis=1)
        between = np.maximum(_distances(pivots, pivots), slack)[home]
        edge = (away**2 - away.min(axis=1)[:, None]**2) / (2 * between)  # distance from the border to the home cell
        edge[np.arange(len(ids)), home] = 0
        needed = (np.maximum(away - self.radius, edge) <= within[:, None] + slack) & (self.radius >= 0)
        least = ((queries**2).sum(axis=1) + self.cells.length**2 - (within + slack)**2) / 2
        return needed, least

    def send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query once for every part of the cells it needs."""
        parts, tile = np.diff(self.part), max(1, min(TILE, (1 << 16) // max(1, int(self.part[-1]))))
        for batch in (b.slice(at, tile) for b in batches for at in range(0, b.num_rows, tile)):
            needed, least = self.routes(batch["vec_id"].to_numpy(), _matrix(batch["vector"]).astype(float))
            row, part = np.nonzero(np.repeat(needed, parts, axis=1))
            yield pa.RecordBatch.from_pydict({
                "part": pa.array(part, pa.int64()), "asks": pa.array(np.ones(len(row), bool)), "vec_id": batch["vec_id"].take(pa.array(row)),
                "vector": batch["vector"].take(pa.array(row)), "least": pa.array(least[row])})


class Part:
    """The candidates of one part, sorted by id. Equal vectors score alike, so
    of each only the ``k`` + 1 smallest ids can be among a query's results."""

    def __init__(self, batches: list[pa.RecordBatch], k: int) -> None:
        ids = np.concatenate([b["vec_id"].to_numpy() for b in batches])
        vectors = np.concatenate([_matrix(b["vector"]) for b in batches])
        order = np.lexsort((ids, same := np.unique(vectors, axis=0, return_inverse=True)[1].ravel()))
        new_vector = np.diff(same[order], prepend=-1) != 0
        distinct = np.cumsum(new_vector | (np.diff(ids[order], prepend=0) != 0))
        place = distinct - np.maximum.accumulate(np.where(new_vector, distinct, 0))
        kept = np.sort(order[place <= k])
        kept = kept[np.argsort(ids[kept], kind="stable")]
        self.ids, self.vectors, self.k = ids[kept], vectors[kept], k
        self.longest = np.sqrt((self.vectors.astype(float)**2).sum(axis=1).max())

    def best(self, ids: np.ndarray, queries: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows of queries, ids and scores of their ``k`` best here, if they reach ``least``."""
        most = self.longest * np.sqrt((queries.astype(float)**2).sum(axis=1).max())
        kind = np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64  # exact for whole numbers
        lowest = np.iinfo(kind).min if kind is np.int64 else -np.inf
        scores = queries.astype(kind) @ self.vectors.astype(kind).T
        own = np.searchsorted(self.ids, ids)
        while (rows := np.flatnonzero((own < len(self.ids)) & (self.ids[np.minimum(own, len(self.ids) - 1)] == ids))).size:
            scores[rows, own[rows]] = lowest
            own[rows] += 1
        if len(self.ids) > 64 * self.k:  # the k-th best of the maxima of many stretches is a bound for the k-th best of all
            tops = np.maximum.reduceat(scores, np.linspace(0, len(self.ids), 16 * self.k, endpoint=False).astype(int), axis=1)
            bound = np.partition(tops, -self.k, axis=1)[:, -self.k]
            row, at = np.nonzero((scores >= bound[:, None]) & (scores > lowest))
        else:
            row, at = np.nonzero(scores > lowest)
        found = scores[row, at]
        fit = found >= least[row] if kind is not np.int64 else np.ones(len(row), bool)
        row, at, found = row[fit], at[fit], found[fit]
        order = np.lexsort((at, -found if kind is not np.int64 else ~found, row))
        row, at, found = row[order], at[order], found[order]
        top = np.arange(len(row)) - np.searchsorted(row, row) < self.k
        return row[top], self.ids[at[top]], found[top].astype(np.int64)


def _solver(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, members, part = None, [], None
        for batch in batches:  # sorted by part, its candidates before its queries
            kind = batch["part"].to_numpy() * 2 + batch["asks"].to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(np.diff(kind)) + 1).tolist(), len(kind)]
            for rows in (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a):
                if rows["part"][0].as_py() != number:
                    number, members, part = rows["part"][0].as_py(), [], None
                if not rows["asks"][0].as_py():
                    members.append(rows)
                    continue
                part = part or Part(members, k)
                for tile in (rows.slice(at, TILE) for at in range(0, rows.num_rows, TILE)):
                    ids = tile["vec_id"].to_numpy()
                    row, found, scores = part.best(ids, _matrix(tile["vector"]), tile["least"].to_numpy())
                    yield pa.RecordBatch.from_pydict({"query_id": pa.array(ids[row]), "vec_id": pa.array(found), "score": pa.array(scores)})

    return solve


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 5, part: int = PART) -> DataFrame:
    """For each of ``queries`` (vec_id, vector) the ``k`` rows of ``vectors``
    with the largest inner products: query_id, rank from 1, vec_id and score."""
    found = "query_id long, vec_id long, score long"
    total = vectors.agg(F.count("*").alias("n"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)).alias("square")).first()
    if not total["n"]:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    every = max(1, total["n"] // SAMPLE)
    sample = vectors.filter(F.pmod(F.xxhash64("vec_id", "vector"), F.lit(every)) == 0).limit(2 * SAMPLE).toArrow()
    if not len(sample):
        sample = vectors.limit(1).toArrow()
    cells = Cells(_matrix(sample["vector"].combine_chunks()), min(PIVOTS, -(-total["n"] // part)), total["square"]**0.5)
    placed = tables.stored(vectors.select("vec_id", "vector").mapInArrow(cells.place, f"{VECTORS}, cell int, far double"), "cells")
    summaries = Summaries(cells, placed, k, part)
    ranges = vectors.sparkSession.createDataFrame(
        [(c, int(a), int(b - a)) for c, (a, b) in enumerate(zip(summaries.part, summaries.part[1:]))], "cell int, first long, parts long")
    candidates = placed.join(F.broadcast(ranges), "cell").select(
        (F.col("first") + F.pmod(F.xxhash64("vec_id", "vector"), F.col("parts"))).alias("part"), F.lit(False).alias("asks"), "vec_id", "vector",
        F.lit(0.0).alias("least"))
    asked = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    sent = asked.mapInArrow(summaries.send, f"part long, asks boolean, {VECTORS}, least double")
    met = candidates.unionByName(sent).repartition(int(summaries.part[-1]), "part").sortWithinPartitions("part", "asks")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (met.mapInArrow(_solver(k), found).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the largest inner products for every fiftieth embedding."""
    vectors = quantised(tables.read(spark, data_dir, "embeddings"))
    return largest_products(vectors, vectors.filter("vec_id % 50 = 0"))
