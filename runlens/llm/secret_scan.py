"""Secret scans that read each text once: an incremental ledger of blobs.

Every version of every document is addressed by the SHA-256 of its text. A
ledger table records which blob was scanned by which version of which rule,
with the secrets found. A scan reads only blobs that lack a current rule, one
text for each, appends what it finds, and joins the findings back to all rows
that hold the blob. Only DataFrame functions are used.

Defined results: a null text counts as an empty one. Repeated rows, and rows of
equal text, share their findings. Spans are positions in code points, the end
exclusive; spans of different rules may overlap. Other columns pass through.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm import tables
from runlens.session import scratch_path
from runlens.sources import fs


@dataclass(frozen=True)
class Rule:
    """``kind`` in ``version``: matches of ``pattern`` whose ``group`` has ``least`` characters."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", 1, r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", 1, r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", 1, r"[0-9a-f]{24,}"),
    Rule("private", 1, r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]*PRIVATE KEY-----)?"),
)
SPANS = "array<struct<start:int,rank:int,end:int,kind:string,rule:string>>"
LEDGER = f"blob string, rules array<string>, spans {SPANS}"


def blob_of(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _matches(text: Column, rule: Rule, rank: int) -> Column:
    """Spans of one rule. Text between matches and the matches themselves,
    measured in turn, give the positions."""
    pattern, none = F.lit(rule.pattern), F.array().cast(SPANS)
    turns = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("whole"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("part"))

    def step(done: Column, turn: Column) -> Column:
        start = done["at"] + F.char_length(turn["gap"])
        end = start + F.coalesce(F.char_length(turn["whole"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"), F.lit(rule.key).alias("rule"))
        more = F.when(F.char_length(turn["part"]) >= rule.least, F.array(span).cast(SPANS)).otherwise(none)
        return F.struct(end.alias("at"), F.concat(done["spans"], more).alias("spans"))

    folded = F.aggregate(turns, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda done: done["spans"])
    return F.when(text.rlike(rule.pattern), folded).otherwise(none)


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    if not fs.exists(spark, ledger):
        return spark.createDataFrame([], LEDGER)
    return spark.read.schema(LEDGER).parquet(ledger)


def scan_unseen(texts: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> None:
    """Scan each blob among ``texts`` by the rules it was not yet scanned by,
    and append the findings to the table ``ledger``."""
    spark = texts.sparkSession
    current = F.array(*[F.lit(r.key) for r in rules])
    blobs = texts.select(blob_of(F.col("text")).alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
    if fs.exists(spark, ledger):
        seen = read_ledger(spark, ledger).groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("seen"))
        blobs = blobs.join(seen, "blob", "left").withColumn("rules", F.array_except(current, F.coalesce("seen", F.array().cast("array<string>"))))
        blobs = blobs.filter(F.size("rules") > 0)
    else:
        blobs = blobs.withColumn("rules", current)
    one = blobs.groupBy("blob").agg(F.first("text").alias("text"), F.first("rules").alias("rules"))
    found = [F.when(F.array_contains("rules", r.key), _matches(F.col("text"), r, rank)).otherwise(F.array().cast(SPANS)) for rank, r in enumerate(rules)]
    one.select("blob", "rules", F.array_sort(F.concat(*found)).alias("spans")).write.mode("append").parquet(ledger)


def with_secrets(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with ``secrets``, the spans that current rules found in the row's text."""
    docs = docs.drop("secrets")
    scan_unseen(docs, ledger, rules)
    keys = [r.key for r in rules]
    found = (read_ledger(docs.sparkSession, ledger).filter(F.size("spans") > 0).groupBy(F.col("blob").alias("_blob"))
             .agg(F.array_sort(F.array_distinct(F.filter(F.flatten(F.collect_list("spans")), lambda s: s["rule"].isin(keys)))).alias("secrets")))
    joined = docs.withColumn("_blob", blob_of(F.col("text"))).join(found, "_blob", "left").drop("_blob")
    return joined.withColumn("secrets", F.coalesce("secrets", F.array().cast(SPANS)))


def redact(text: Column, secrets: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with ``mark`` in place of each secret; overlapping ones share a mark."""
    def step(done: Column, span: Column) -> Column:
        before = F.substring(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        more = F.when(span["start"] >= done["at"], F.concat(before, F.lit(mark))).otherwise("")
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.concat(done["out"], more).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    whole = F.aggregate(secrets, start, step, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.char_length(text))))
    return F.when(F.size(secrets) > 0, whole).otherwise(text)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind and where they stand."""
    docs = tables.read(spark, data_dir, "documents").select("doc_id", "text")
    found = with_secrets(docs, scratch_path(spark, "secret-ledger"))
    base = F.filter("secrets", lambda s: s["rank"] < 3)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))
