"""Fill-in-the-middle training texts.

A text is cut into units, by default its lines with their line feeds. A prefix,
a middle and a suffix of whole units are put in another order behind marks, so
that a model learns to write the middle from both sides. Where to cut and which
order to use follow from a hash of ``seed`` and ``doc_id``, so a task that runs
again gives the same text. Texts are handled as Arrow batches: cut into lists,
flattened beside the row and place of each unit, filtered by role and joined again.

Defined results: a null text counts as empty. An empty text, one that holds a
mark already, and one that ``share`` leaves out stay as they are, with the form
``plain`` and null piece lengths. A null ``doc_id`` is cut like an id without
digits. Repeated rows give repeated results. Other columns of the input are not
returned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm import tables
from runlens.llm.tokens import pieces

FORMS = "doc_id long, n_units long, form string, prefix_chars long, middle_chars long, output string"


@dataclass(frozen=True)
class Marks:
    """What stands before each piece."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def pattern(self) -> str:
        """A regular expression, for Java and for RE2, that finds any mark."""
        return "|".join(r"\Q" + x + r"\E" for x in (self.prefix, self.suffix, self.middle))


def _string(x: str) -> pa.Scalar:
    return pa.scalar(x, pa.large_string())


def put_together(*parts: pa.Array | str) -> pa.Array:
    """The strings of several columns joined row by row."""
    return pc.binary_join_element_wise(*(_string(x) if isinstance(x, str) else x for x in (*parts, "")))


def units_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All lines of ``texts``, line feeds included, with the row each belongs to
    and its place there."""
    lists = pc.split_pattern(texts, "\n")
    lines, row = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy()
    last = np.cumsum(pc.list_value_length(lists).to_numpy()) - 1
    open_end = np.zeros(len(lines), bool)
    open_end[last] = True  # no line feed follows the last piece of a text
    there = ~open_end | (pc.binary_length(lines).to_numpy() > 0)
    units = put_together(lines, pc.if_else(pa.array(open_end), *map(_string, ("", "\n"))))
    row = row[there]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return units.filter(pa.array(there)), row, place


def joined(units: pa.Array, row: np.ndarray, chosen: np.ndarray, rows: int) -> pa.Array:
    """For each of ``rows`` texts its ``chosen`` units as one string."""
    ends = np.concatenate([[0], np.cumsum(np.bincount(row[chosen], minlength=rows))])
    return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), units.filter(pa.array(chosen))), _string(""))


def _cutter(marks: Marks, share: int, spm: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            texts, rows = batch["text"].cast(pa.large_string()), batch.num_rows
            units, row, place = units_of(texts)
            n = np.bincount(row, minlength=rows)
            one, two, chance, order = (batch[f"draw{k}"].to_numpy() for k in range(4))
            low, high = np.minimum(one % (n + 1), two % (n + 1)), np.maximum(one % (n + 1), two % (n + 1))
            before, after = place < low[row], place >= high[row]
            prefix, middle, suffix = (joined(units, row, x, rows) for x in (before, ~before & ~after, after))
            marked = pc.match_substring_regex(texts, marks.pattern()).to_numpy(zero_copy_only=False)
            plain = marked | (n == 0) | (chance % 100 >= share)
            form = np.where(plain, "plain", np.where(order % 100 < spm, "spm", "psm"))
            output = pc.if_else(
                pa.array(plain), texts, pc.if_else(
                    pa.array(form == "spm"), put_together(marks.suffix, suffix, marks.prefix, prefix, marks.middle, middle),
                    put_together(marks.prefix, prefix, marks.suffix, suffix, marks.middle, middle)))
            length = lambda x: pc.if_else(pa.array(plain), pa.scalar(None, pa.int64()), pc.utf8_length(x).cast(pa.int64()))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "n_units": pa.array(n, pa.int64()), "form": pa.array(form.tolist(), pa.string()),
                "prefix_chars": length(prefix), "middle_chars": length(middle), "output": output.cast(pa.string())})

    return cut


def fill_in_middle(docs: DataFrame, seed: int = 7, share: int = 100, spm: int = 50, marks: Marks = Marks()) -> DataFrame:
    """Each of ``docs`` (doc_id, text) as a fill-in-the-middle text: doc_id,
    n_units, form, prefix_chars, middle_chars and output.

    ``share`` percent of the texts are cut; of these ``spm`` percent begin with
    the suffix (form ``spm``), the others with the prefix (``psm``).
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("bigint").alias(f"draw{k}") for k in range(4)]
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), *draws)
    return rows.mapInArrow(_cutter(marks, share, spm), FORMS)


def original(output: Column, form: Column, marks: Marks = Marks()) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` from."""
    parts = F.split(output, marks.pattern(), -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def document_infilling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle text: how it was cut, and digests
    of the result and of the text rebuilt from it."""
    made = fill_in_middle(tables.read(spark, data_dir, "documents"))
    return made.select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
