"""Build all eight reports from the warehouse and publish or preview them.

A published report is a folder named after its title holding ``rows``
(Parquet, with a ``row_order`` column that keeps the report's order) and
``meta`` (title, description and header names, one JSON line). Publishing a
title again replaces its folder. A preview writes nothing and returns each
report's row count and first ten rows as strings.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from ..operators import insights as I
from ..operators import reports as R
from ..operators.mappings import card_mappings
from .loading import Warehouse, read_table

PREVIEW_ROWS = 10


def build_reports(runs: DataFrame, packs_present: DataFrame, pack_choices: DataFrame,
                  cards: DataFrame, mappings: DataFrame, min_support: int = 1,
                  include_overall: bool = True) -> dict[str, DataFrame]:
    """The eight reports, keyed by report name, with one shared threshold."""
    return {
        "report_win_by_asc": R.report_win_by_asc(I.win_rate_by_asc(runs), min_support,
                                                 include_overall),
        "report_median_deck": R.report_median_deck(I.median_deck_size_by_asc(runs), min_support),
        "report_pack_pick": R.report_pack_pick(I.pack_pick_rate(pack_choices)),
        "report_pack_win": R.report_pack_win(I.pack_win_rate(packs_present, runs, min_support)),
        "report_card_pick": R.report_card_pick(I.card_pick_rate(cards, min_support), mappings),
        "report_card_win": R.report_card_win(I.card_win_rate(cards, runs, min_support), mappings),
        "report_pack_asc": R.report_pack_asc(I.pack_asc_win_rate(packs_present, runs, min_support)),
        "report_expansion": R.report_expansion(I.expansion_rate(runs)),
    }


def report_folder(out_dir: str, title: str) -> str:
    return f"{out_dir}/{re.sub(r'[^A-Za-z0-9]+', '_', title).strip('_').lower()}"


def write_report(spark: SparkSession, report: DataFrame, name: str, out_dir: str) -> str:
    """Write one report (replacing an earlier one of the same title)."""
    folder = report_folder(out_dir, R.TITLES[name])
    # The report is already sorted; ids increase with partition and row, so
    # they keep its order without gathering rows in one task.
    (report.withColumn("row_order", F.monotonically_increasing_id())
     .write.mode("overwrite").parquet(f"{folder}/rows"))
    meta = spark.createDataFrame(
        [(R.TITLES[name], R.DESCRIPTIONS[name], R.HEADERS[name])],
        "title string, description string, headers array<string>")
    meta.coalesce(1).write.mode("overwrite").json(f"{folder}/meta")
    return folder


def read_report(spark: SparkSession, folder: str) -> DataFrame:
    """A published report's rows in their order."""
    return spark.read.parquet(f"{folder}/rows").orderBy("row_order").drop("row_order")


def publish(spark: SparkSession, reports: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write every report; returns (title, rows) read back from the output."""
    counts = []
    for name, report in reports.items():
        folder = write_report(spark, report, name, out_dir)
        counts.append(spark.read.parquet(f"{folder}/rows")
                      .agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(R.TITLES[name]).alias("title"), "rows"))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def _cells(report: DataFrame) -> F.Column:
    return F.array(*[F.col(c).cast("string") for c in report.columns])


def preview(reports: dict[str, DataFrame]) -> DataFrame:
    """Row count and first ten rows (as strings, header order) per report;
    an empty report gives one row with NULL index and cells.

    Each report is worked out once and by itself, so that only one plan is in
    memory at a time; no more than its first rows come to the driver."""
    found = []
    for name, report in reports.items():
        # Ids count the rows of each partition from 0 in their lower 33 bits.
        rows = report.select(F.monotonically_increasing_id().alias("at"), _cells(report).alias("cells"))
        early = F.when(F.col("at").bitwiseAND((1 << 33) - 1) < PREVIEW_ROWS, F.struct("at", "cells"))
        total, head = rows.agg(F.count(F.lit(1)), F.slice(F.sort_array(F.collect_list(early)), 1, PREVIEW_ROWS)).first()
        found += [(R.TITLES[name], total, k, row["cells"]) for k, row in enumerate(head)] or [(R.TITLES[name], total, None, None)]
    return report.sparkSession.createDataFrame(found, "title string, total_rows bigint, row_index int, cells array<string>")


def publish_from_warehouse(spark: SparkSession, wh: Warehouse, pack_cards: DataFrame, card_rarity: DataFrame, out_dir: str,
                           min_support: int = 1, include_overall: bool = True) -> DataFrame:
    """Build all reports from the tables of a warehouse and the two card
    lookups, publish them, and return every published row: title, row_index
    from 1, and cells (strings in header order, NULL for a NULL value)."""
    runs, packs_present, pack_choices, cards = (read_table(spark, wh, name) for name in ("runs", "packs_present", "pack_choices", "cards"))
    reports = build_reports(runs, packs_present, pack_choices, cards, card_mappings(pack_cards, card_rarity), min_support, include_overall)
    publish(spark, reports, out_dir)
    result = None
    for name in reports:
        rows = spark.read.parquet(f"{report_folder(out_dir, R.TITLES[name])}/rows")
        part = rows.select(F.lit(R.TITLES[name]).alias("title"), "row_order", _cells(rows.drop("row_order")).alias("cells"))
        result = part if result is None else result.unionByName(part)
    place = F.row_number().over(Window.partitionBy("title").orderBy("row_order"))
    return result.select("title", place.alias("row_index"), "cells")
