"""Nearest neighbours over one-bit codes of randomly rotated vectors.

Each vector's direction from the common centre is turned by a random rotation
and kept as one sign bit per dimension, with its distance from the centre and
the share of the direction that the bits retain. From these an inner product
with any query is estimated within a known error. A search computes distances
on the original vectors only where the estimate, at its best, could still beat
the nearest found so far.

Every vector is indexed. Queries are broadcast in blocks of ``QUERIES`` and
each block is compared with all codes; every task returns its nearest few per
query and the nearest of those remain. Defined results: vectors that are null,
all zero, hold null or non-finite components, or have another length than most
take no part, neither do null ids. A query's own id is never its neighbour, nor
are repeats of it. Ties go to the smaller id. Fewer candidates than ``k`` are
all returned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runlens.llm import tables

QUERIES = 4096
BATCH = 4096  # codes compared at a time
ERROR = 2.5  # standard deviations of the estimate that the search allows for


def usable(vectors: DataFrame) -> DataFrame:
    """Ids and vectors that can be compared."""
    good = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).filter(
        F.col("vec_id").isNotNull() & F.exists("embedding", lambda x: x != 0)
        & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    usual = good.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.filter(F.size("embedding") == (usual["n"] if usual else 0))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


class Rotation:
    """Directions from ``centre``, turned by a random rotation."""

    def __init__(self, centre: np.ndarray) -> None:
        self.centre = centre
        self.turn = np.linalg.qr(np.random.RandomState(11).normal(size=(len(centre), len(centre))))[0]

    def of(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Unit directions after the rotation, and distances from the centre."""
        moved = (vectors - self.centre) @ self.turn
        far = np.linalg.norm(moved, axis=1)
        return moved / np.maximum(far, 1e-300)[:, None], far

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = len(self.centre)
        for batch in batches:
            direction, far = self.of(matrix(batch["embedding"], width))
            bits = np.packbits(direction > 0, axis=1)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch["vec_id"], "embedding": batch["embedding"], "code": pa.array([x.tobytes() for x in bits], pa.binary()),
                "far": pa.array(far), "retained": pa.array(np.abs(direction).sum(axis=1) / np.sqrt(width))})


def build_index(vectors: DataFrame) -> tuple[DataFrame, Rotation | None]:
    """A stored table of codes beside their vectors, and the rotation used."""
    good = usable(vectors)
    means = good.select(F.posexplode("embedding")).groupBy("pos").agg(F.avg("col")).orderBy("pos").collect()
    if not means:
        return good, None
    rotation = Rotation(np.array([x[1] for x in means]))
    return tables.stored(good.mapInArrow(rotation.encode, "vec_id long, embedding array<double>, code binary, far double, retained double"), "codes"), rotation


def _search(shared, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rotation, ids, queries = shared.value
        width = len(rotation.centre)
        direction, query_far = rotation.of(queries)
        found = [(np.zeros(0), np.zeros(0, np.int64)) for _ in ids]
        for batch in (b.slice(at, BATCH) for b in batches for at in range(0, b.num_rows, BATCH)):
            vec_ids, vectors = batch["vec_id"].to_numpy(), matrix(batch["embedding"], width)
            far, retained = batch["far"].to_numpy(), np.maximum(batch["retained"].to_numpy(), 1e-9)
            bits = np.frombuffer(b"".join(batch["code"].to_pylist()), np.uint8).reshape(len(vec_ids), -1)
            signs = np.unpackbits(bits, axis=1, count=width).astype(np.float32) * 2 - 1
            cosine = (direction.astype(np.float32) @ signs.T) / (np.sqrt(width) * retained)
            error = ERROR * np.sqrt(np.maximum(1 - retained**2, 0) / max(width - 1, 1)) / retained
            for q, own in enumerate(ids):
                squares, cross = far**2 + query_far[q] ** 2, 2 * far * query_far[q]
                lowest = squares - cross * np.minimum(cosine[q] + error, 1)
                distances, known = found[q]
                pick = np.flatnonzero(vec_ids != own)
                if len(known) < k and len(pick) > k:  # a first bound: exact distances of those that seem nearest
                    near = pick[np.argpartition(squares[pick] - cross[pick] * cosine[q][pick], k)[:k]]
                    bound = np.linalg.norm(vectors[near] - queries[q], axis=1).max()
                else:
                    bound = distances[-1] if len(known) >= k else np.inf
                pick = pick[lowest[pick] <= bound**2 * (1 + 1e-5) + 1e-9]
                distances = np.concatenate([distances, np.sqrt(((vectors[pick] - queries[q]) ** 2).sum(axis=1))])
                known = np.concatenate([known, vec_ids[pick]])
                order = np.lexsort((known, distances))[:k]
                found[q] = distances[order], known[order]
        sizes = [len(x[1]) for x in found]
        yield pa.RecordBatch.from_pydict({
            "query_id": pa.array(np.repeat(ids, sizes), pa.int64()), "vec_id": pa.array(np.concatenate([x[1] for x in found]), pa.int64()),
            "score": pa.array(np.concatenate([x[0] for x in found]), pa.float64())})

    return search


def nearest(index: DataFrame, rotation: Rotation | None, queries: DataFrame, k: int = 10) -> DataFrame:
    """For each of ``queries`` (vec_id, embedding) its ``k`` nearest indexed
    vectors: query_id, rank from 1, vec_id and Euclidean distance as score."""
    spark = index.sparkSession
    queries = queries.select("vec_id", "embedding")
    out = spark.createDataFrame([], "query_id long, vec_id long, score double")
    blocks = (queries.count() // QUERIES + 1) if rotation else 0
    for block in range(blocks):
        rows = queries.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        if len(rows):
            ids, vectors = rows["vec_id"].to_numpy(), matrix(rows["embedding"].combine_chunks(), len(rotation.centre))
            shared = spark.sparkContext.broadcast((rotation, ids, vectors))
            out = out.unionByName(index.mapInArrow(_search(shared, k), out.schema))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return out.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding, among all."""
    index, rotation = build_index(tables.read(spark, data_dir, "embeddings"))
    return nearest(index, rotation, index.filter("vec_id % 100 = 0"))
