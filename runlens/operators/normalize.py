"""Turn raw log lines into typed run events.

Each line is parsed once into a variant; all fields are read from it. Lines
that are not exactly one JSON object (blank, malformed, or a valid JSON value
that is not an object) are not runs. ``year`` and ``month`` come from the
file path (``<collector>/<YYYY>/<MM>/<DD>``), never from the event time, so a
run that arrives late lands in the month of the file that holds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import coerce as C
from ..functions.json import allow_repeated_keys, is_blank, is_object_text, strip_space, wrapped_value

CHOICES_TYPE = "array<struct<picked:string,not_picked:array<string>>>"

EVENT_COLUMNS = [
    "line_id", "play_id", "ts", "year", "month", "host", "victory", "ascension_level",
    "character", "current_packs_csv", "pmversion", "picked_hat", "expansion_enabled",
    "playtime", "floor_reached", "killed_by", "pack_choices", "card_choices", "master_deck",
]


def path_part(path, index: int):
    """Integer value of the 1-based ``index``-th segment of a log file path."""
    col = F.col(path) if isinstance(path, str) else path
    return F.try_element_at(F.split(col, "/"), F.lit(index)).try_cast("int")


def path_year(path="path"):
    return path_part(path, 2).alias("year")


def path_month(path="path"):
    return path_part(path, 3).alias("month")


def path_date(path="path"):
    """The ``YYYY/MM/DD`` day of a log file path as a date."""
    col = F.col(path) if isinstance(path, str) else path
    text = F.format_string("%04d-%02d-%02d", path_part(col, 2), path_part(col, 3), path_part(col, 4))
    return F.try_to_date(text, "yyyy-MM-dd")


def utc_date(ts):
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with its verdict: ``blank``; ``valid`` (exactly one
    JSON value); ``is_run`` (valid and an object). Columns: line_id, path,
    text, year, month, blank, valid, is_run."""
    stripped = strip_space(F.col("text"))
    return (allow_repeated_keys(lines)
            .select("line_id", "path", "text", stripped.alias("_s"))
            .select("line_id", "path", "text", path_year(), path_month(),
                    is_blank(F.col("text")).alias("blank"),
                    wrapped_value(F.col("_s")).isNotNull().alias("valid"),
                    is_object_text(F.col("_s")).alias("_obj"))
            .select("line_id", "path", "text", "year", "month", "blank", "valid",
                    (F.col("valid") & F.col("_obj")).alias("is_run")))


def run_values(lines: DataFrame, keep=("line_id", "path")) -> DataFrame:
    """Lines that are runs, each as stripped text in column ``line`` and parsed in ``v``.

    The parse sits in a generator so it is evaluated exactly once per line;
    a filter on the parsed value would be pushed below the projection and
    parse every line twice.
    """
    stripped = allow_repeated_keys(lines).select(*keep, strip_space(F.col("text")).alias("_s"))
    value = F.when(is_object_text(F.col("_s")), wrapped_value(F.col("_s")))
    one = F.filter(F.array(value), lambda e: e.isNotNull())
    return stripped.select(*keep, F.col("_s").alias("line"), F.explode(one).alias("v"))


def normalize_values(values: DataFrame, extra=()) -> DataFrame:
    """Typed run fields from parsed values (see ``normalize_events``)."""
    v = F.col("v")
    paths = {
        "time": ".time", "host": ".host", "play_id": ".event.play_id",
        "victory": ".event.victory", "ascension_level": ".event.ascension_level",
        "character": ".event.character_chosen", "current_packs_csv": ".event.currentPacks",
        "pmversion": ".event.pmversion", "picked_hat": ".event.pickedHat",
        "expansion_enabled": ".event.enabledExpansionPacks", "playtime": ".event.playtime",
        "floor_reached": ".event.floor_reached", "killed_by": ".event.killed_by",
    }
    # Field variants and their JSON kinds are computed once in their own
    # projections; typed values then reference them.
    fields = values.select(*extra, "line_id", "path", "line", "v",
                           *[C.field(v, p).alias(f"f_{n}") for n, p in paths.items()])
    typed = ["victory", "ascension_level", "expansion_enabled", "playtime", "floor_reached", "time"]
    schemas = fields.select("*", *[F.schema_of_variant(F.col(f"f_{n}")).alias(f"t_{n}")
                                   for n in typed])
    kinds = schemas.select(*fields.columns,
                           *[C.kind(F.col(f"f_{n}"), F.col(f"t_{n}")).alias(f"k_{n}") for n in typed])
    f = {n: F.col(f"f_{n}") for n in paths}
    k = {n: F.col(f"k_{n}") for n in typed}
    return kinds.select(
        *extra,
        F.col("line_id"),
        C.as_text(f["play_id"], F.col("line"), paths["play_id"].rpartition(".")[2]).alias("play_id"),
        C.as_epoch_ts(f["time"], k["time"]).alias("ts"),
        path_year(), path_month(),
        C.as_text(f["host"], F.col("line"), paths["host"].rpartition(".")[2]).alias("host"),
        C.as_flag(f["victory"], k["victory"]).alias("victory"),
        C.as_int(f["ascension_level"], k["ascension_level"]).alias("ascension_level"),
        C.as_text(f["character"], F.col("line"), paths["character"].rpartition(".")[2]).alias("character"),
        C.as_text(f["current_packs_csv"], F.col("line"), paths["current_packs_csv"].rpartition(".")[2]).alias("current_packs_csv"),
        C.as_text(f["pmversion"], F.col("line"), paths["pmversion"].rpartition(".")[2]).alias("pmversion"),
        C.as_text(f["picked_hat"], F.col("line"), paths["picked_hat"].rpartition(".")[2]).alias("picked_hat"),
        C.as_flag(f["expansion_enabled"], k["expansion_enabled"]).alias("expansion_enabled"),
        C.as_int(f["playtime"], k["playtime"]).alias("playtime"),
        C.as_int(f["floor_reached"], k["floor_reached"]).alias("floor_reached"),
        C.as_text(f["killed_by"], F.col("line"), paths["killed_by"].rpartition(".")[2]).alias("killed_by"),
        F.try_variant_get(v, "$.v.event.packChoices", CHOICES_TYPE).alias("pack_choices"),
        F.try_variant_get(v, "$.v.event.card_choices", CHOICES_TYPE).alias("card_choices"),
        F.try_variant_get(v, "$.v.event.master_deck", "array<string>").alias("master_deck"),
    )


def normalize_events(lines: DataFrame) -> DataFrame:
    """One typed row per run line; repeats kept, nothing deduplicated.

    Strings are kept exactly (absent or null gives NULL). ``victory`` and
    ``expansion_enabled`` are true for JSON true, the string true in any case
    or the number 1, else false. ``ascension_level``, ``playtime`` and
    ``floor_reached`` take a number or numeric string rounded half to even,
    else 0. ``ts`` is the epoch-seconds ``time`` with microsecond precision.
    The three lists are kept when they are lists, else NULL.
    """
    return normalize_values(run_values(lines))



# Reference SQL (DuckDB) for the same rules, used to test the jobs above.
# It defines the CTEs ``checked_lines`` (every line with blank / valid /
# is_run) and ``events`` (typed run events); queries append their SELECT.
# Strictness the DuckDB parser lacks (trailing commas, comments) is added by
# checks on the text with string literals blanked out. As DuckDB reads the
# first value of a repeated key, lines that repeat one at the top or in the
# event are rebuilt from the last values.
_WS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_NUM = r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"
_NUMERIC_KINDS = "('UBIGINT','BIGINT','DOUBLE','HUGEINT')"


def _sql_text(p):
    return (f"CASE WHEN json_type(s, '{p}') IS NULL OR json_type(s, '{p}') = 'NULL' THEN NULL "
            f"ELSE json_extract_string(s, '{p}') END")


def _sql_flag(p):
    k, v = f"json_type(s, '{p}')", f"json_extract_string(s, '{p}')"
    return (f"COALESCE(CASE WHEN {k} = 'BOOLEAN' THEN {v} = 'true' "
            f"WHEN {k} = 'VARCHAR' THEN lower({v}) = 'true' "
            f"WHEN {k} IN {_NUMERIC_KINDS} THEN TRY_CAST({v} AS DOUBLE) = 1 END, false)")


def _sql_number(p, target="DOUBLE"):
    k, v = f"json_type(s, '{p}')", f"json_extract_string(s, '{p}')"
    return (f"(CASE WHEN {k} IN {_NUMERIC_KINDS} THEN TRY_CAST({v} AS {target}) "
            f"WHEN {k} = 'VARCHAR' AND regexp_full_match({v}, '{_NUM}') "
            f"THEN TRY_CAST(trim({v}) AS {target}) END)")


def _sql_int(p):
    n = _sql_number(p)
    return (f"COALESCE(CASE WHEN NOT isnan({n}) AND abs({n}) < 2147483648 "
            f"THEN TRY_CAST(round_even({n}, 0) AS INTEGER) END, 0)")


def _sql_ts(p):
    n = _sql_number(p, "DECIMAL(38,6)")
    return (f"CASE WHEN {n} BETWEEN -62135596800 AND 253402300799 "
            f"THEN make_timestamp(CAST({n} * 1000000 AS BIGINT)) END")


_CHOICES_SHAPE = '[{"picked":"VARCHAR","not_picked":["VARCHAR"]}]'

RUN_EVENTS_SQL = f"""
WITH stripped_lines AS (
  SELECT line_id, path, text,
         regexp_replace(text, '^{_WS}+|{_WS}+$', '', 'g') AS s,
         regexp_full_match(text, '{_WS}*') AS blank
  FROM run_lines
), bare_lines AS (
  SELECT *, regexp_replace(s, '"(?:[^"\\\\]|\\\\.)*"', '""', 'g') AS bare
  FROM stripped_lines
), checked_lines AS (
  SELECT line_id, path, text, s,
         TRY_CAST(split_part(path, '/', 2) AS INTEGER) AS year,
         TRY_CAST(split_part(path, '/', 3) AS INTEGER) AS month,
         blank,
         CASE WHEN blank OR NOT json_valid(s) THEN false
              WHEN regexp_matches(bare, ',{_WS}*[\\]}}]|/[*/]') THEN false
              ELSE true
         END AS valid
  FROM bare_lines
), sent_objects AS (
  SELECT line_id, path, s, year, month FROM checked_lines WHERE valid AND left(s, 1) = '{{'
), top_values AS (
  SELECT l.line_id, k.key, last(k.value ORDER BY k.id) AS value, min(k.id) AS place
  FROM (SELECT line_id, s FROM sent_objects
        WHERE len(json_keys(s)) <> len(list_distinct(json_keys(s)))
           OR len(json_keys(s, '$.event')) <> len(list_distinct(json_keys(s, '$.event')))) l,
       json_each(l.s) k
  GROUP BY l.line_id, k.key
), event_values AS (
  SELECT t.line_id, k.key, last(k.value ORDER BY k.id) AS value, min(k.id) AS place
  FROM (SELECT line_id, value FROM top_values WHERE key = 'event' AND json_type(value) = 'OBJECT') t,
       json_each(t.value) k
  GROUP BY t.line_id, k.key
), merged_events AS (
  SELECT line_id, '{{' || string_agg(to_json(key) || ':' || value, ',' ORDER BY place) || '}}' AS event FROM event_values GROUP BY line_id
), merged_lines AS (
  SELECT t.line_id, '{{' || string_agg(
           to_json(t.key) || ':' || CASE WHEN t.key = 'event' THEN COALESCE(e.event, t.value) ELSE t.value END,
           ',' ORDER BY t.place) || '}}' AS s
  FROM top_values t LEFT JOIN merged_events e ON e.line_id = t.line_id
  GROUP BY t.line_id
), run_line_values AS (
  SELECT o.line_id, o.path, COALESCE(m.s, o.s) AS s, o.year, o.month
  FROM sent_objects o LEFT JOIN merged_lines m ON m.line_id = o.line_id
), events AS (
  SELECT line_id,
         {_sql_text('$.event.play_id')} AS play_id,
         {_sql_ts('$.time')} AS ts,
         year, month,
         {_sql_text('$.host')} AS host,
         {_sql_flag('$.event.victory')} AS victory,
         {_sql_int('$.event.ascension_level')} AS ascension_level,
         {_sql_text('$.event.character_chosen')} AS character,
         {_sql_text('$.event.currentPacks')} AS current_packs_csv,
         {_sql_text('$.event.pmversion')} AS pmversion,
         {_sql_text('$.event.pickedHat')} AS picked_hat,
         {_sql_flag('$.event.enabledExpansionPacks')} AS expansion_enabled,
         {_sql_int('$.event.playtime')} AS playtime,
         {_sql_int('$.event.floor_reached')} AS floor_reached,
         {_sql_text('$.event.killed_by')} AS killed_by,
         CASE WHEN json_type(s, '$.event.packChoices') = 'ARRAY' THEN
           json_transform(json_extract(s, '$.event.packChoices'), '{_CHOICES_SHAPE}') END AS pack_choices,
         CASE WHEN json_type(s, '$.event.card_choices') = 'ARRAY' THEN
           json_transform(json_extract(s, '$.event.card_choices'), '{_CHOICES_SHAPE}') END AS card_choices,
         CASE WHEN json_type(s, '$.event.master_deck') = 'ARRAY' THEN
           json_transform(json_extract(s, '$.event.master_deck'), '["VARCHAR"]') END AS master_deck,
         path AS src_path
  FROM run_line_values
)"""

NORMALIZE_EVENTS_SQL = RUN_EVENTS_SQL + "\nSELECT " + ", ".join(EVENT_COLUMNS) + " FROM events"
