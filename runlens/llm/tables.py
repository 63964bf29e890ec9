"""Input tables of the corpus jobs, and tables written for later steps."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from runlens.session import scratch_path
from runlens.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table, ``<data_dir>/<name>.parquet``, with its declared schema."""
    workers_find_package(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def workers_find_package(spark: SparkSession) -> None:
    """Let Python workers import this package where only the driver's
    ``sys.path`` names it, as in a notebook or script started elsewhere."""
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    spark.sparkContext.environment.setdefault("PYTHONPATH", root)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it
    back. Later steps start from the files, so a lost executor costs no
    recomputation of what came before."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
