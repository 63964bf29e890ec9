"""Analyses of players over time. A player is a reporting host."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .normalize import RUN_EVENTS_SQL, utc_date

#: Parts into which the runs of one player at one level are split while they
#: are compared with its first win, as many clients may send the same host.
SPLITS = 8


def standing_runs(runs: DataFrame) -> DataFrame:
    """Every game once. Of the ``runs`` (line_id, play_id, day of the file, and
    any other columns) with the same play_id only the latest post stands: the
    one of the latest day, there the one with the largest line_id. Runs without
    a play_id (NULL or empty) all stand. Returns line_id, play_id, posts (the
    number of runs of that game) and the other columns.

    Games are reduced to their latest post by an aggregation, which counts a
    hot play_id before it moves; runs without one stay put.
    """
    named = F.coalesce(F.col("play_id") != "", F.lit(False))
    others = [c for c in runs.columns if c not in ("line_id", "play_id", "day")]
    latest = (runs.where(named).groupBy("play_id")
              .agg(F.max(F.struct("day", "line_id", *others)).alias("post"), F.count(F.lit(1)).alias("posts"))
              .select("post.line_id", "play_id", "posts", *[f"post.{c}" for c in others]))
    return latest.unionByName(runs.where(~named).select("line_id", "play_id", F.lit(1).cast("bigint").alias("posts"), *others))


def level_attempts(runs: DataFrame) -> DataFrame:
    """Per ascension level: players; winners, who won there; first_try, who won
    their first run there; median_attempts up to and including a winner's first
    win; stopped, who never won there and played nothing after it.

    ``runs`` (line_id, host, ts, ascension_level, victory) is read twice. Runs
    without host or time are left out. Equal times go by line_id.
    """
    runs = runs.where(F.col("host").isNotNull() & F.col("ts").isNotNull()).withColumn("at", F.struct("ts", "line_id"))
    player = ["host", "ascension_level"]
    careers = (runs.groupBy(*player)
               .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.min(F.when(F.col("victory"), F.col("at"))).alias("won")))
    # A player has one row per level here, however many runs it has.
    careers = careers.withColumn("stopped", F.col("won").isNull() & (F.col("last") == F.max("last").over(Window.partitionBy("host"))))
    late = (careers.where(F.col("won") > F.col("first"))
            .select(*player, "won", F.explode(F.sequence(F.lit(0), F.lit(SPLITS - 1))).alias("split")))
    attempts = (runs.withColumn("split", F.pmod(F.xxhash64("line_id"), F.lit(SPLITS)).cast("int")).join(late, [*player, "split"])
                .where(F.col("at") <= F.col("won")).groupBy(*player).agg(F.count(F.lit(1)).alias("attempts")))
    first_try = F.coalesce(F.col("won") == F.col("first"), F.lit(False))
    return (careers.join(attempts, player, "left")
            .withColumn("attempts", F.when(first_try, 1).otherwise(F.col("attempts")))
            .groupBy("ascension_level")
            .agg(F.count(F.lit(1)).alias("players"), F.count("won").alias("winners"), F.count_if(first_try).alias("first_try"),
                 F.median("attempts").alias("median_attempts"), F.count_if("stopped").alias("stopped")))


def player_retention(events: DataFrame) -> DataFrame:
    """Per month in which players started, and number of months later: how many
    started, and how many of them had a run in that later month.

    Months are those of the run's own time in UTC. Runs are reduced to one row
    per player and month before players are followed through time.
    """
    months = (events.where(F.col("host").isNotNull() & F.col("ts").isNotNull())
              .select("host", F.trunc(utc_date("ts"), "month").alias("month")).distinct())
    number = lambda month: F.year(month) * 12 + F.month(month)
    return (months.withColumn("start_month", F.min("month").over(Window.partitionBy("host")))
            .groupBy("start_month", (number("month") - number("start_month")).alias("months_later"))
            .agg(F.count(F.lit(1)).alias("active"))
            .withColumn("players", F.max(F.when(F.col("months_later") == 0, F.col("active"))).over(Window.partitionBy("start_month")))
            .select("start_month", "months_later", "players", "active", (F.col("active") / F.col("players")).alias("retention")))


# Reference SQL (DuckDB) for the same analyses.
LEVEL_ATTEMPTS_SQL = RUN_EVENTS_SQL + """,
dated AS (
  SELECT *, TRY_CAST(array_to_string(string_split(src_path, '/')[2:4], '-') AS DATE) AS day
  FROM events WHERE src_path IN (SELECT path FROM log_files)),
standing AS (
  SELECT * FROM dated
  QUALIFY COALESCE(play_id, '') = '' OR row_number() OVER (PARTITION BY play_id ORDER BY day DESC NULLS LAST, line_id DESC) = 1),
numbered AS (
  SELECT host, ascension_level, victory,
         row_number() OVER (PARTITION BY host, ascension_level ORDER BY ts, line_id) AS attempt,
         first_value(ascension_level) OVER (PARTITION BY host ORDER BY ts DESC, line_id DESC) AS last_level
  FROM standing WHERE host IS NOT NULL AND ts IS NOT NULL),
careers AS (
  SELECT host, ascension_level, MIN(attempt) FILTER (WHERE victory) AS won, ANY_VALUE(last_level) AS last_level
  FROM numbered GROUP BY host, ascension_level)
SELECT ascension_level, COUNT(*) AS players, COUNT(won) AS winners, COUNT(*) FILTER (WHERE won = 1) AS first_try,
       median(won) AS median_attempts, COUNT(*) FILTER (WHERE won IS NULL AND last_level = ascension_level) AS stopped
FROM careers GROUP BY ascension_level"""

PLAYER_RETENTION_SQL = RUN_EVENTS_SQL + """,
months AS (SELECT DISTINCT host, CAST(date_trunc('month', ts) AS DATE) AS month FROM events WHERE host IS NOT NULL AND ts IS NOT NULL),
starts AS (SELECT host, MIN(month) AS start_month FROM months GROUP BY host),
sizes AS (SELECT start_month, COUNT(*) AS players FROM starts GROUP BY start_month)
SELECT start_month, CAST(date_diff('month', start_month, month) AS INTEGER) AS months_later, ANY_VALUE(players) AS players,
       COUNT(*) AS active, COUNT(*) / ANY_VALUE(players) AS retention
FROM months JOIN starts USING (host) JOIN sizes USING (start_month) GROUP BY ALL"""
