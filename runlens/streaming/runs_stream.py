"""Structured Streaming jobs over arriving run lines.

The source is a folder of Parquet files of run lines ``(line_id, path,
text)``; new files are picked up as they land. Every job keeps its progress
and state in a checkpoint folder and writes through a sink that is exactly
once on restart:

* row outputs use the Parquet file sink, whose commit log lists only the
  files of completed batches (readers of the folder see each row once);
* running aggregates are written by ``foreachBatch`` as a full overwrite of
  the result table, so replaying a batch after a restart rewrites the same
  content.

``run_available`` drives a query over everything present now and stops
(``trigger(availableNow=True)``); calling it again later continues from the
checkpoint with only the new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.insights import rate
from ..operators.normalize import (classify_lines, normalize_events, normalize_values,
                                   path_date, run_values, utc_date)
from ..operators.tables import cards as cards_rows
from ..operators.tables import runs as runs_rows
from ..sources.tables import RUN_LINES_SCHEMA


def read_line_stream(spark: SparkSession, source_dir: str, file_glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Run lines arriving as Parquet files in ``source_dir``."""
    reader = spark.readStream.schema(RUN_LINES_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def run_available(writer) -> None:
    """Process everything available now, then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def load_runs(lines: DataFrame, sink_dir: str, checkpoint_dir: str):
    """Stream of runs rows, written partitioned by year and month."""
    return (runs_rows(normalize_events(lines))
            .writeStream.format("parquet").outputMode("append")
            .partitionBy("year", "month")
            .option("path", sink_dir).option("checkpointLocation", checkpoint_dir))


def quarantine_lines(lines: DataFrame, sink_dir: str, checkpoint_dir: str):
    """Stream of non-blank lines that are not runs (malformed, or valid JSON
    that is not an object), with line id, file and text unchanged."""
    bad = (classify_lines(lines)
           .where(~F.col("blank") & ~F.col("is_run"))
           .select("line_id", "path", "text"))
    return (bad.writeStream.format("parquet").outputMode("append")
            .option("path", sink_dir).option("checkpointLocation", checkpoint_dir))


def _overwrite_each_batch(result_dir: str, finish=None):
    def write(batch: DataFrame, _epoch: int) -> None:
        out = finish(batch) if finish else batch
        out.write.mode("overwrite").parquet(result_dir)
    return write


def win_rate_by_asc(lines: DataFrame, result_dir: str, checkpoint_dir: str):
    """Running wins and runs per ascension level (state in the checkpoint)."""
    agg = (runs_rows(normalize_events(lines))
           .groupBy("ascension_level")
           .agg(F.count_if("victory").cast("int").alias("won"), F.count(F.lit(1)).alias("total")))

    def finish(b: DataFrame) -> DataFrame:
        return b.select("ascension_level", "won", "total", rate("won", "total").alias("win_rate"))
    return (agg.writeStream.outputMode("complete")
            .foreachBatch(_overwrite_each_batch(result_dir, finish))
            .option("checkpointLocation", checkpoint_dir))


def card_pick_rate(lines: DataFrame, result_dir: str, checkpoint_dir: str, min_seen: int = 200):
    """Running picks and offers per card; the threshold applies to the
    current totals, so a card that falls below it disappears."""
    agg = (cards_rows(normalize_events(lines))
           .where(F.col("context") == "choice")
           .groupBy(F.col("card_id").alias("card"))
           .agg(F.count_if("picked").alias("picked"), F.count(F.lit(1)).alias("seen")))

    def finish(b: DataFrame) -> DataFrame:
        return (b.where(F.col("seen") >= F.lit(min_seen))
                .select("card", "picked", "seen", rate("picked", "seen").alias("pick_rate")))
    return (agg.writeStream.outputMode("complete")
            .foreachBatch(_overwrite_each_batch(result_dir, finish))
            .option("checkpointLocation", checkpoint_dir))


def daily_runs(lines: DataFrame, result_dir: str, checkpoint_dir: str, allowed_days: int = 7):
    """Runs and wins per UTC day of event time. A run counts when it reached
    a file at most ``allowed_days`` after its day (the file's date is its
    arrival date; early arrivals count), so the result does not depend on
    the order files are read in. State is one row per day."""
    ev = normalize_values(run_values(lines), extra=("path",))
    counted = (ev.where(F.col("ts").isNotNull())
               .select(utc_date("ts").alias("day"), path_date("path").alias("arrival"), "victory")
               .where(F.datediff("arrival", "day") <= F.lit(allowed_days)))
    agg = counted.groupBy("day").agg(F.count(F.lit(1)).alias("runs"),
                                     F.count_if("victory").alias("wins"))
    return (agg.writeStream.outputMode("complete")
            .foreachBatch(_overwrite_each_batch(result_dir))
            .option("checkpointLocation", checkpoint_dir))



def _daily_runs_sql(allowed_days: int = 7) -> str:
    from ..operators.normalize import RUN_EVENTS_SQL
    return RUN_EVENTS_SQL + f"""
, d AS (SELECT CAST(ts AS DATE) AS day, victory,
               make_date(TRY_CAST(split_part(src_path, '/', 2) AS INTEGER),
                         TRY_CAST(split_part(src_path, '/', 3) AS INTEGER),
                         TRY_CAST(split_part(src_path, '/', 4) AS INTEGER)) AS arrival
        FROM events WHERE ts IS NOT NULL)
SELECT day, COUNT(*) AS runs, COUNT(*) FILTER (WHERE victory) AS wins
FROM d WHERE date_diff('day', day, arrival) <= {allowed_days} GROUP BY day"""


# Reference SQL (DuckDB): the final result of the daily-runs stream.
DAILY_RUNS_SQL = _daily_runs_sql()


def _quarantine_sql() -> str:
    from ..operators.normalize import RUN_EVENTS_SQL
    return RUN_EVENTS_SQL + """
SELECT line_id, path, text FROM checked_lines WHERE NOT blank AND NOT (valid AND left(s, 1) = '{')"""


# Reference SQL (DuckDB): the final content of the quarantine stream.
QUARANTINE_LINES_SQL = _quarantine_sql()
