"""From raw documents to a training corpus, stage by stage.

Each stage takes all documents that the one before kept, and its result is
written before the next one reads it. All but the last return the columns of
``documents``; the last adds how often to read each document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm import contamination, language, mixing, near_duplicates, secret_scan, tables
from runlens.session import scratch_path


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fit no language seen in the corpus, or have no letters."""
    tables.workers_find_package(spark)
    return language.identify_languages(docs, language.fit(docs)).filter("not rejected").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    tables.workers_find_package(spark)
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold benchmark items to a notable part."""
    return contamination.decontaminate(docs, tables.read(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets in the texts by a mark."""
    found = secret_scan.with_secrets(docs, scratch_path(spark, "secret-ledger"))
    clean = found.withColumn("text", secret_scan.redact(F.col("text"), F.col("secrets")))
    return clean.withColumn("n_chars", F.when(F.size("secrets") > 0, F.char_length("text").cast("bigint")).otherwise(F.col("n_chars"))).select(docs.columns)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rates documents so that their domains reach their target weights, and
    drops those that most likely belong to a domain that isn't wanted."""
    labelled = mixing.domains_of(tables.read(spark, sf_dir, "labels"))
    mixed = mixing.mix(docs, labelled, mixing.TARGETS)
    unwanted = [F.col("domains")[k] for k, share in enumerate(mixing.TARGETS.values()) if not share]
    return mixed.filter(sum(unwanted, F.lit(0.0)) < 0.5)


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", decontaminate),
    ("secret redaction", redact_secrets),
    ("domain mixing", mix_domains),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``sf_dir``."""
    docs = tables.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = tables.stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
