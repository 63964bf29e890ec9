"""Readers for the input tables.

Inputs are Parquet datasets named ``<name>.parquet`` below one folder:

* ``run_lines(line_id, path, text)``: raw log lines with the root-relative
  file (``<collector>/<YYYY>/<MM>/<DD>``) they sit in.
* ``log_files(path, size, mtime)``: the current listing of log files.
* ``load_ledger`` / ``clean_ledger(path, size, mtime)``: files recorded by the
  previous load / cleaning pass.
* ``pack_cards(pack, pos, cards)``: pack to card lookup in file order.
* ``card_rarity(card_id, rarity)``: card to rarity lookup.

Explicit schemas keep reads stable (and allow empty inputs).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RUN_LINES_SCHEMA = "line_id bigint, path string, text string"
FILE_SCHEMA = "path string, size bigint, mtime bigint"
PACK_CARDS_SCHEMA = "pack string, pos int, cards array<string>"
CARD_RARITY_SCHEMA = "card_id string, rarity string"

SCHEMAS = {
    "run_lines": RUN_LINES_SCHEMA,
    "log_files": FILE_SCHEMA,
    "load_ledger": FILE_SCHEMA,
    "clean_ledger": FILE_SCHEMA,
    "pack_cards": PACK_CARDS_SCHEMA,
    "card_rarity": CARD_RARITY_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that would leave more than half of the task slots idle (a
    few large row groups) over all slots before per-line parsing. Inputs with
    more splits gain less than moving their text costs."""
    try:
        slots = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) plan splits remotely.
        return df
    return df.repartition(slots) if 2 * splits < slots else df


def run_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw log lines, spread over the available task slots."""
    return spread(read_table(spark, data_dir, "run_lines"))


def log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_files")


def load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "load_ledger")


def clean_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "clean_ledger")


def pack_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pack_cards")


def card_rarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_rarity")
