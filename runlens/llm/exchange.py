"""Questions about hashes that occur all over a corpus, asked in bulk.

Counting or matching every word or passage of a corpus by a join would shuffle
a row for each occurrence. Instead documents are dealt into blocks, consecutive
ranges of ids with a few megabytes of text. Each block sends the sorted, distinct
hashes it asks about as packed arrays, one to each share of the hash space; each
share answers with an array in the same order. A hash that fills a third of the
corpus is one entry per block. Numbers of blocks and shares grow with the text,
so the memory of a task doesn't.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 12 << 20  # text of a block
SHARE_BYTES = 12 << 20  # text for which there is one share of the hash space
BLOCK = "_block"


@dataclass(frozen=True)
class Shares:
    """The hash space in 2**bits shares. Within a share 48 bits tell hashes apart."""

    bits: int

    def round(self, hashes: np.ndarray) -> np.ndarray:
        drop = np.uint64(max(0, 16 - self.bits))
        return hashes >> drop << drop

    def pack(self, block: int, keys: np.ndarray, values: np.ndarray | None = None, step: int = 0) -> pa.Table:
        """Sorted distinct ``keys`` of a block, with a count each if given, as a row per share."""
        top = np.arange(1, 1 << self.bits, dtype=np.uint64) << np.uint64(64 - self.bits) if self.bits else np.zeros(0, np.uint64)
        cuts = [0, *np.searchsorted(keys, top).tolist(), len(keys)]
        low = (keys << np.uint64(self.bits)) >> np.uint64(16)
        raw = low.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]
        rows = [(share, a, b) for share, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
        return pa.table({
            BLOCK: pa.array([block] * len(rows), pa.int64()), "step": pa.array([step] * len(rows), pa.int32()),
            "share": pa.array([x[0] for x in rows], pa.int64()), "keys": pa.array([raw[a:b].tobytes() for _, a, b in rows], pa.binary()),
            "data": pa.array([b"" if values is None else values[a:b].astype("<u4").tobytes() for _, a, b in rows], pa.binary())})


QUESTIONS = f"{BLOCK} long, step int, share long, keys binary, data binary"
ANSWERS = f"{BLOCK} long, step int, share long, data binary, fresh long"


def gathered(questions: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """All questions to a share in order of their blocks: the rows, the size of
    each, the positions that sort all their keys, and which sorted keys begin a run of equal ones."""
    questions = questions.sort_by(BLOCK)
    raw = questions["keys"].to_pylist()
    keys = np.zeros((sum(map(len, raw)) // 6, 8), np.uint8)
    keys[:, :6] = np.frombuffer(b"".join(raw), np.uint8).reshape(-1, 6)
    keys = keys.view("<u8").ravel()
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    begins = np.ones(len(keys), bool)
    begins[1:] = keys[1:] != keys[:-1]
    return questions, np.array([len(x) // 6 for x in raw]), order, begins


def answered(questions: pa.Table, sizes: np.ndarray, values: np.ndarray, fresh: np.ndarray) -> pa.Table:
    """``values`` of all keys as one array for each question."""
    parts = np.split(values, np.cumsum(sizes)[:-1])
    return pa.table({**{n: questions[n] for n in (BLOCK, "step", "share")}, "data": pa.array([x.tobytes() for x in parts], pa.binary()),
                     "fresh": pa.array([int(x.sum()) for x in np.split(fresh, np.cumsum(sizes)[:-1])], pa.int64())})


def answers_of(answers: pa.Table, step: int, kind: type) -> np.ndarray:
    """What all shares answered to one step of a block, in order of its keys."""
    rows = answers.filter(pc.equal(answers["step"], step)).select(["share", "data"]).sort_by("share")
    return np.frombuffer(b"".join(rows["data"].to_pylist()), kind)


def in_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES, share_bytes: int = SHARE_BYTES) -> tuple[DataFrame, Shares]:
    """``docs`` with their block, and the shares for a corpus of this size.
    Blocks ascend with ``doc_id``; rows of equal id share one."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, bits = size // block_bytes + 1, (size // share_bytes).bit_length()
    cuts = docs.approxQuantile("doc_id", [k / blocks for k in range(1, blocks)], 0.1 / blocks) if blocks > 1 else []
    if not cuts:
        return docs.withColumn(BLOCK, F.lit(0).cast("bigint")), Shares(bits)
    edges = [-float("inf"), *sorted(set(cuts)), float("inf")]
    dealt = Bucketizer(splits=edges, inputCol="_id", outputCol=BLOCK).transform(docs.withColumn("_id", F.col("doc_id").cast("double")))
    return dealt.drop("_id").withColumn(BLOCK, F.col(BLOCK).cast("bigint")), Shares(bits)
