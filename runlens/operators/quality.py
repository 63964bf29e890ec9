"""Load monitoring and data-quality reports over run lines and events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import coerce as C
from .normalize import classify_lines, path_date, path_month, path_year, run_values, utc_date
from .tables import RUNS_COLUMNS


def with_grand_total(df: DataFrame, total: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.
    The aggregate has exactly one row, so it is broadcast with a known size."""
    keyed = total.withColumn("_one", F.lit(1))
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(keyed), "_one", "left").drop("_one")


def monthly_volume(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per (year, month) of the listed paths: files and bytes (empty files
    included), and the lines of those files split into blank, rejected and
    runs. Lines are reduced to one row per file before the join."""
    per_file = (classify_lines(lines)
                .groupBy("path")
                .agg(F.count(F.lit(1)).alias("lines"),
                     F.count_if("blank").alias("blank"),
                     F.count_if(~F.col("blank") & ~F.col("is_run")).alias("rejected"),
                     F.count_if("is_run").alias("runs")))
    return (files.join(per_file, "path", "left")
            .groupBy(path_year(), path_month())
            .agg(F.count(F.lit(1)).alias("files"), F.sum("size").cast("bigint").alias("bytes"),
                 *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
                   for c in ["lines", "blank", "rejected", "runs"]]))


def duplicate_play_ids(events: DataFrame) -> DataFrame:
    """Play ids (empty string included) of more than one run: copies,
    distinct versions of the run row, and distinct files."""
    runs_row = F.struct(*[F.col(c) for c in RUNS_COLUMNS if c != "master_deck_size"],
                        F.coalesce(F.size("master_deck"), F.lit(0)).alias("master_deck_size"))
    return (events.where(F.col("play_id").isNotNull())
            .groupBy("play_id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct(runs_row).alias("variants"),
                 F.count_distinct("path").alias("files"))
            .where(F.col("copies") > 1))


def late_runs(events: DataFrame) -> DataFrame:
    """Runs whose UTC day is before the day of the file holding them, with
    the lag in whole days and whether the month differs."""
    file_day = path_date("path")
    run_day = utc_date("ts")
    return (events.where(F.col("ts").isNotNull())
            .select("line_id", "path", "ts", file_day.alias("_fd"), run_day.alias("_rd"))
            .where(F.col("_rd") < F.col("_fd"))
            .select("line_id", "path", "ts",
                    F.datediff("_fd", "_rd").alias("lag_days"),
                    ((F.year("_fd") != F.year("_rd")) | (F.month("_fd") != F.month("_rd")))
                    .alias("month_shift")))


def host_activity(runs: DataFrame) -> DataFrame:
    """Runs, wins, first and last event time and share of all runs per host."""
    per_host = (runs.groupBy("host")
                .agg(F.count(F.lit(1)).alias("runs"), F.count_if("victory").alias("wins"),
                     F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))
    total = runs.agg(F.count(F.lit(1)).alias("_all"))
    return (with_grand_total(per_host, total)
            .select("host", "runs", "wins", "first_ts", "last_ts",
                    (F.col("runs") / F.col("_all")).alias("share")))


def host_duplicate_rate(posts: DataFrame) -> DataFrame:
    """Posts per host (``posts``: host, text of each run) and how many repeat
    an earlier one character for character. Texts are counted by their digest
    first, so a busy host spreads over all tasks."""
    texts = posts.groupBy("host", F.sha2("text", 256).alias("digest")).agg(F.count(F.lit(1)).alias("n"))
    resends = F.sum(F.col("n") - 1)
    return texts.groupBy("host").agg(F.sum("n").alias("posts"), resends.alias("resends"), (resends / F.sum("n")).alias("resend_rate"))


def event_schema_by_month(lines: DataFrame) -> DataFrame:
    """Every key of the runs' objects and of their events, known to the loader
    or not, with its JSON types: runs and share of the month's runs."""
    at = lambda path: F.try_variant_get("v", path, "variant")
    objects = F.array(F.struct(F.lit("line").alias("level"), at("$.v").alias("o")), F.struct(F.lit("event").alias("level"), at("$.v.event").alias("o")))
    levels = run_values(lines).select(path_year(), path_month(), F.explode(objects).alias("x")).select("year", "month", "x.*")
    # An object without keys leaves one row without a key, so that its run is counted.
    keys = (levels.where((F.col("level") == "line") | F.schema_of_variant("o").startswith("OBJECT"))
            .lateralJoin(lines.sparkSession.tvf.variant_explode_outer(F.col("o").outer())))
    first = (F.col("level") == "line") & (F.coalesce("pos", F.lit(0)) == 0)
    counts = (keys.groupBy("year", "month", "level", F.col("key").alias("field"), _json_type(F.col("value")).alias("type"))
              .agg(F.count(F.lit(1)).alias("runs"), F.count_if(first).alias("first")))
    everything = F.sum("first").over(Window.partitionBy("year", "month"))
    return (counts.withColumn("share", F.col("runs") / everything).where("field is not null")
            .select("year", "month", "level", "field", "type", "runs", "share"))


def _json_type(value: F.Column) -> F.Column:
    kind = C.kind(value)
    return F.when(kind.isin("integer", "decimal"), "number").otherwise(kind)


FIELD_PATHS = {
    "time": ".time",
    "victory": ".event.victory",
    "ascension_level": ".event.ascension_level",
    "enabledExpansionPacks": ".event.enabledExpansionPacks",
    "playtime": ".event.playtime",
    "floor_reached": ".event.floor_reached",
}
_FLAGS = {"victory", "enabledExpansionPacks"}


def _status(x: F.Column, k: F.Column, name: str) -> F.Column:
    missing = k.isin("missing", "null")
    if name == "time":
        usable = C.as_epoch_ts(x, k).isNotNull()
        plain = k.isin("integer", "decimal")
    elif name in _FLAGS:
        usable = C.flag_usable(x, k)
        plain = k == "boolean"
    else:
        usable = C.int_value(x, k).isNotNull()
        plain = k == "integer"
    return (F.when(missing, "missing").when(usable & plain, "ok")
            .when(usable, "coerced").otherwise("unusable"))


def field_type_violations(lines: DataFrame) -> DataFrame:
    """Per typed event field: runs where it was ok, missing (absent or
    null), coerced (usable but not in plain form: a string, a flag written
    1 or 0, an integer written with a decimal point or exponent) or
    unusable (present but replaced by the default)."""
    values = run_values(lines)
    fields = values.select(*[C.field(F.col("v"), p).alias(n) for n, p in FIELD_PATHS.items()])
    kinds = fields.select("*", *[C.kind(F.col(n)).alias(f"k_{n}") for n in FIELD_PATHS])
    statuses = kinds.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("field"), _status(F.col(n), F.col(f"k_{n}"), n).alias("status"))
        for n in FIELD_PATHS])).alias("s"))
    return (statuses.groupBy(F.col("s.field").alias("field"))
            .agg(*[F.count_if(F.col("s.status") == st).alias(st)
                   for st in ["ok", "missing", "coerced", "unusable"]]))


# Reference SQL (DuckDB) for the quality reports.
def _sql(select: str) -> str:
    from .tables import with_tables_sql
    return with_tables_sql(select)


MONTHLY_VOLUME_SQL = _sql("""
, per_file AS (
  SELECT path, COUNT(*) AS lines, COUNT(*) FILTER (WHERE blank) AS blank,
         COUNT(*) FILTER (WHERE NOT blank AND NOT (valid AND left(s, 1) = '{')) AS rejected,
         COUNT(*) FILTER (WHERE valid AND left(s, 1) = '{') AS runs
  FROM checked_lines GROUP BY path)
SELECT TRY_CAST(split_part(f.path, '/', 2) AS INTEGER) AS year,
       TRY_CAST(split_part(f.path, '/', 3) AS INTEGER) AS month,
       COUNT(*) AS files, CAST(SUM(f.size) AS BIGINT) AS bytes,
       CAST(COALESCE(SUM(p.lines), 0) AS BIGINT) AS lines, CAST(COALESCE(SUM(p.blank), 0) AS BIGINT) AS blank,
       CAST(COALESCE(SUM(p.rejected), 0) AS BIGINT) AS rejected, CAST(COALESCE(SUM(p.runs), 0) AS BIGINT) AS runs
FROM log_files f LEFT JOIN per_file p ON f.path = p.path GROUP BY 1, 2""")

DUPLICATE_PLAY_IDS_SQL = _sql("""
SELECT play_id, COUNT(*) AS copies,
       COUNT(DISTINCT (play_id, ts, year, month, host, victory, ascension_level, character, pmversion,
                       expansion_enabled, picked_hat, floor_reached, playtime, killed_by,
                       COALESCE(len(master_deck), 0))) AS variants,
       COUNT(DISTINCT src_path) AS files
FROM events WHERE play_id IS NOT NULL GROUP BY play_id HAVING COUNT(*) > 1""")

LATE_RUNS_SQL = _sql("""
, d AS (SELECT line_id, src_path AS path, ts, CAST(ts AS DATE) AS run_day,
               make_date(TRY_CAST(split_part(src_path, '/', 2) AS INTEGER),
                         TRY_CAST(split_part(src_path, '/', 3) AS INTEGER),
                         TRY_CAST(split_part(src_path, '/', 4) AS INTEGER)) AS file_day
        FROM events WHERE ts IS NOT NULL)
SELECT line_id, path, ts, CAST(date_diff('day', run_day, file_day) AS INTEGER) AS lag_days,
       (year(file_day) <> year(run_day) OR month(file_day) <> month(run_day)) AS month_shift
FROM d WHERE run_day < file_day""")

HOST_ACTIVITY_SQL = _sql("""
SELECT host, COUNT(*) AS runs, COUNT(*) FILTER (WHERE victory) AS wins, MIN(ts) AS first_ts,
       MAX(ts) AS last_ts, COUNT(*)::DOUBLE / SUM(COUNT(*)) OVER () AS share
FROM runs GROUP BY host""")


def _field_status_sql(name: str, path: str) -> str:
    from .normalize import _NUMERIC_KINDS, _sql_number, _sql_ts
    k = f"json_type(s, '$.{path}')"
    v = f"json_extract_string(s, '$.{path}')"
    if name == "time":
        usable, plain = f"({_sql_ts('$.' + path)}) IS NOT NULL", f"{k} IN {_NUMERIC_KINDS}"
    elif name in _FLAGS:
        usable = (f"({k} = 'BOOLEAN' OR ({k} = 'VARCHAR' AND lower({v}) IN ('true', 'false')) "
                  f"OR ({k} IN {_NUMERIC_KINDS} AND TRY_CAST({v} AS DOUBLE) IN (0, 1)))")
        plain = f"{k} = 'BOOLEAN'"
    else:
        n = _sql_number("$." + path)
        usable = (f"COALESCE(NOT isnan({n}) AND abs({n}) < 2147483648 "
                  f"AND TRY_CAST(round_even({n}, 0) AS INTEGER) IS NOT NULL, false)")
        plain = f"{k} IN ('UBIGINT', 'BIGINT', 'HUGEINT')"
    return (f"SELECT '{name}' AS field, CASE WHEN {k} IS NULL OR {k} = 'NULL' THEN 'missing' "
            f"WHEN {usable} AND {plain} THEN 'ok' WHEN {usable} THEN 'coerced' "
            f"ELSE 'unusable' END AS status FROM run_line_values")


def _field_type_violations_sql() -> str:
    from .normalize import RUN_EVENTS_SQL
    parts = "\nUNION ALL\n".join(_field_status_sql(n, p[1:]) for n, p in FIELD_PATHS.items())
    return RUN_EVENTS_SQL + f""",
statuses AS (
{parts})
SELECT field, COUNT(*) FILTER (WHERE status = 'ok') AS ok,
       COUNT(*) FILTER (WHERE status = 'missing') AS missing,
       COUNT(*) FILTER (WHERE status = 'coerced') AS coerced,
       COUNT(*) FILTER (WHERE status = 'unusable') AS unusable
FROM statuses GROUP BY field"""


# Reference SQL (DuckDB) for the per-field value kinds.
FIELD_TYPE_VIOLATIONS_SQL = _field_type_violations_sql()

HOST_DUPLICATE_RATE_SQL = _sql("""
, posts AS (SELECT e.host, l.text FROM events e JOIN run_lines l USING (line_id))
SELECT host, COUNT(*) AS posts, COUNT(*) - COUNT(DISTINCT text) AS resends,
       (COUNT(*) - COUNT(DISTINCT text)) / COUNT(*) AS resend_rate
FROM posts GROUP BY host""")

EVENT_SCHEMA_BY_MONTH_SQL = _sql("""
, objects AS (
  SELECT year, month, 'line' AS level, s AS o FROM run_line_values
  UNION ALL
  SELECT year, month, 'event', CAST(json_extract(s, '$.event') AS VARCHAR) FROM run_line_values
  WHERE json_type(s, '$.event') = 'OBJECT'),
months AS (SELECT year, month, COUNT(*) AS runs FROM run_line_values GROUP BY ALL)
SELECT o.year, o.month, o.level, k.key AS field,
       CASE k.type WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string'
                   WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS type,
       COUNT(*) AS runs, COUNT(*) / ANY_VALUE(m.runs) AS share
FROM objects o, json_each(o.o) k, months m
WHERE m.year = o.year AND m.month = o.month
GROUP BY o.year, o.month, o.level, k.key, 5""")
