"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables, and returns a lazy DataFrame (or performs a load and returns its
summary). These are the entry points a scheduler or notebook calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import analytics as A
from .operators import approx as Ax
from .operators import balance as B
from .operators import insights as I
from .operators import mappings as M
from .operators import model as Mo
from .operators import reports as R
from .operators import quality as Q
from .operators import players as Pl
from .operators import ratings as Rt
from .operators import tables as T
from .operators.normalize import normalize_events as _normalize_events
from .operators.normalize import normalize_values, path_date, run_values
from .plans import cleaning as Cl
from .plans import loading as Ld
from .plans import publishing as P
from .session import checkpoint_root, scratch_path
from .sources import ledger as L
from .sources import manifest as Mf
from .sources import tables as S
from .streaming import runs_stream as St


# ---------------------------------------------------------------- events ---

def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed run events parsed from the raw lines (one per run line)."""
    return _normalize_events(S.run_lines(spark, data_dir))


def shared_events(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Events narrowed to the run outcome columns plus ``columns``, written
    once below the checkpoint folder. Jobs that read events several times read
    the columns they need from there instead of parsing every line again."""
    keep = ["play_id", "year", "month", "victory", "ascension_level", *columns]
    narrow, path = events(spark, data_dir).select(*keep), scratch_path(spark, "events")
    narrow.write.parquet(path)
    return spark.read.schema(narrow.schema).parquet(path)


def normalize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed run events, one per run line."""
    return events(spark, data_dir)


def runs_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.runs(events(spark, data_dir))


def master_deck_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.master_deck(events(spark, data_dir))


def packs_present_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.packs_present(events(spark, data_dir))


def pack_choices_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.pack_choices(events(spark, data_dir))


def cards_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.cards(events(spark, data_dir))


# -------------------------------------------------------------- insights ---

def win_rate_by_asc(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.win_rate_by_asc(runs_table(spark, data_dir))


def median_deck_size_by_asc(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.median_deck_size_by_asc(runs_table(spark, data_dir))


def pack_pick_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.pack_pick_rate(pack_choices_table(spark, data_dir))


def pack_win_rate(spark: SparkSession, data_dir: str, min_runs: int = 100) -> DataFrame:
    ev = shared_events(spark, data_dir, "current_packs_csv")
    return I.pack_win_rate(T.packs_present(ev), ev, min_runs)


def card_pick_rate(spark: SparkSession, data_dir: str, min_seen: int = 200) -> DataFrame:
    offers = T.card_offers(events(spark, data_dir)).withColumn("context", F.lit("choice"))
    return I.card_pick_rate(offers, min_seen)


def card_win_rate(spark: SparkSession, data_dir: str, min_decks: int = 200) -> DataFrame:
    ev = shared_events(spark, data_dir, "card_choices", "master_deck")
    return I.card_win_rate(T.cards(ev), ev, min_decks)


def pack_asc_win_rate(spark: SparkSession, data_dir: str, min_runs: int = 1) -> DataFrame:
    ev = shared_events(spark, data_dir, "current_packs_csv")
    return I.pack_asc_win_rate(T.packs_present(ev), ev, min_runs)


def expansion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.expansion_rate(runs_table(spark, data_dir))


# -------------------------------------------------------------- lookups ---


def card_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.card_mappings(S.pack_cards(spark, data_dir), S.card_rarity(spark, data_dir))


def card_pack_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.card_pack_conflicts(S.pack_cards(spark, data_dir))


def unmapped_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.unmapped_cards(cards_table(spark, data_dir), card_mappings(spark, data_dir))


# -------------------------------------------------------------- reports ---

def report_win_by_asc(spark: SparkSession, data_dir: str, min_runs: int = 100,
                      include_overall: bool = True) -> DataFrame:
    return R.report_win_by_asc(win_rate_by_asc(spark, data_dir), min_runs, include_overall)


def report_median_deck(spark: SparkSession, data_dir: str, min_runs: int = 100) -> DataFrame:
    return R.report_median_deck(median_deck_size_by_asc(spark, data_dir), min_runs)


def report_pack_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.report_pack_pick(pack_pick_rate(spark, data_dir))


def report_pack_win(spark: SparkSession, data_dir: str, min_runs: int = 1) -> DataFrame:
    return R.report_pack_win(pack_win_rate(spark, data_dir, min_runs))


def report_card_pick(spark: SparkSession, data_dir: str, min_seen: int = 1) -> DataFrame:
    return R.report_card_pick(card_pick_rate(spark, data_dir, min_seen),
                              card_mappings(spark, data_dir))


def report_card_win(spark: SparkSession, data_dir: str, min_decks: int = 1) -> DataFrame:
    return R.report_card_win(card_win_rate(spark, data_dir, min_decks),
                             card_mappings(spark, data_dir))


def report_pack_asc(spark: SparkSession, data_dir: str, min_runs: int = 1) -> DataFrame:
    return R.report_pack_asc(pack_asc_win_rate(spark, data_dir, min_runs))


def report_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.report_expansion(expansion_rate(spark, data_dir))


def pack_asc_vs_overall(spark: SparkSession, data_dir: str, min_runs: int = 1) -> DataFrame:
    return R.pack_asc_vs_overall(report_pack_asc(spark, data_dir, min_runs))


def hide_foreign_packs(spark: SparkSession, data_dir: str, min_runs: int = 1) -> DataFrame:
    return R.hide_foreign_packs(report_pack_win(spark, data_dir, min_runs))


# ------------------------------------------------- files, ledgers, scans ---

def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return Mf.file_manifest(S.log_files(spark, data_dir))


def scan_run_logs(spark: SparkSession, data_dir: str, paths=None) -> DataFrame:
    return Mf.scan_run_logs(S.run_lines(spark, data_dir), paths)


def changed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.changed_files(S.log_files(spark, data_dir), S.load_ledger(spark, data_dir))


def ledger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load ledger after recording the changed files, written as a new
    snapshot below the checkpoint folder and read back."""
    ledger = S.load_ledger(spark, data_dir)
    changed = L.changed_files(S.log_files(spark, data_dir), ledger)
    ledger_dir = scratch_path(spark, "ledger")
    L.write_ledger(ledger, ledger_dir)
    L.write_ledger(L.upsert(L.read_ledger(spark, ledger_dir), changed), ledger_dir)
    return L.read_ledger(spark, ledger_dir)


def stale_ledger_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.stale_entries(S.log_files(spark, data_dir), S.load_ledger(spark, data_dir))


# ------------------------------------------------------------- cleaning ---

def clean_run_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a cleaning pass (outputs and ledger below the checkpoint folder)
    and return the verdict per line, read back from what was written."""
    root = scratch_path(spark, "clean")
    ledger_dir = f"{root}/_ledger"
    L.write_ledger(S.clean_ledger(spark, data_dir), ledger_dir)
    Cl.run_cleaning(S.run_lines(spark, data_dir), S.log_files(spark, data_dir), ledger_dir, root)
    return Cl.cleaned_lines(spark, root).select("line_id", "path", "kept", "clean_text")


def clean_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return Cl.clean_stats(S.run_lines(spark, data_dir), S.log_files(spark, data_dir),
                          S.clean_ledger(spark, data_dir))


# ---------------------------------------------------------------- loads ---

def _files_loaded(spark: SparkSession, n: int) -> DataFrame:
    return spark.createDataFrame([(int(n),)], "files_loaded bigint")


def full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Ld.Warehouse(scratch_path(spark, "warehouse"))
    n = Ld.full_load(S.run_lines(spark, data_dir), S.log_files(spark, data_dir), wh)
    return _files_loaded(spark, n)


def load_unique_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every game once, by its latest post; returns the runs loaded."""
    wh = Ld.Warehouse(scratch_path(spark, "warehouse"))
    return Ld.load_unique_runs(S.run_lines(spark, data_dir), S.log_files(spark, data_dir), wh)


def _seeded(spark: SparkSession, data_dir: str) -> Ld.Warehouse:
    wh = Ld.Warehouse(scratch_path(spark, "warehouse"))
    Ld.seed(S.run_lines(spark, data_dir), S.log_files(spark, data_dir),
            S.load_ledger(spark, data_dir), wh)
    return wh


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """From the warehouse the previous load left (files matching the load
    ledger), load the new or changed files month by month."""
    wh = _seeded(spark, data_dir)
    n = Ld.incremental_load(S.run_lines(spark, data_dir), S.log_files(spark, data_dir), wh)
    return _files_loaded(spark, n)


def append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _seeded(spark, data_dir)
    n = Ld.incremental_load(S.run_lines(spark, data_dir), S.log_files(spark, data_dir), wh,
                            mode="append")
    return _files_loaded(spark, n)


def load_restart(spark: SparkSession, data_dir: str, stop_after: str = "packs_present") -> DataFrame:
    """Stop an incremental load after some tables are written (before the
    ledger), run it again, and report every table's row count."""
    wh = _seeded(spark, data_dir)
    lines, files = S.run_lines(spark, data_dir), S.log_files(spark, data_dir)
    try:
        Ld.incremental_load(lines, files, wh, stop_after=stop_after)
    except Ld.LoadStopped:
        pass
    Ld.incremental_load(lines, files, wh)
    return Ld.table_counts(spark, wh)


def rebuild_months(spark: SparkSession, data_dir: str, months=None) -> DataFrame:
    """Rebuild the listed months (default: every month of the file listing)
    of a warehouse seeded from the load ledger."""
    wh = _seeded(spark, data_dir)
    files = S.log_files(spark, data_dir)
    if months is None:
        months = Ld.affected_months(Mf.file_manifest(files))
    return Ld.rebuild_months(S.run_lines(spark, data_dir), files, wh, months)


# ------------------------------------------------------------- analyses ---

def _events_with_path(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_values(run_values(S.run_lines(spark, data_dir)), extra=("path",))


def host_duplicate_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each host's posts that are exact resends."""
    posts = normalize_values(run_values(S.run_lines(spark, data_dir), ("line_id", "path", "text")), extra=("text",))
    return Q.host_duplicate_rate(posts.select("host", "text"))


def event_schema_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field that clients send, with its JSON types, per month."""
    return Q.event_schema_by_month(S.run_lines(spark, data_dir))


def pick_order_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pick rate of each card by the place of the reward in the run."""
    return B.pick_order_position(events(spark, data_dir))


def card_release_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each card's pick rate in a release beside that of the release before."""
    return B.card_release_shift(shared_events(spark, data_dir, "pmversion", "card_choices"))


def card_synergy_lift(spark: SparkSession, data_dir: str, min_decks: int = 200) -> DataFrame:
    """Card pairs of final decks whose win rate differs from their cards' own."""
    return B.card_synergy_lift(B.final_decks(shared_events(spark, data_dir, "line_id", "master_deck")), min_decks)


def level_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs that players need for their first win at each level, every game counted once."""
    listed = Ld.lines_of(S.run_lines(spark, data_dir), S.log_files(spark, data_dir))
    runs = normalize_values(run_values(listed), extra=("path",)).select(
        "line_id", "play_id", path_date().alias("day"), "host", "ts", "ascension_level", "victory")
    standing, path = Pl.standing_runs(runs), scratch_path(spark, "standing-runs")
    standing.write.parquet(path)
    return Pl.level_attempts(spark.read.schema(standing.schema).parquet(path))


def player_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players who come back in the months after their first run."""
    return Pl.player_retention(events(spark, data_dir))


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.monthly_volume(S.run_lines(spark, data_dir), S.log_files(spark, data_dir))


def duplicate_play_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duplicate_play_ids(_events_with_path(spark, data_dir))


def late_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.late_runs(_events_with_path(spark, data_dir))


def host_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.host_activity(runs_table(spark, data_dir))


def field_type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.field_type_violations(S.run_lines(spark, data_dir))


def win_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.win_rate_by_month(runs_table(spark, data_dir))


def win_rate_by_character(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.win_rate_by_character(runs_table(spark, data_dir))


def win_rate_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.win_rate_by_version(runs_table(spark, data_dir))


def hat_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.hat_win_rate(runs_table(spark, data_dir))


def expansion_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.expansion_win_rate(runs_table(spark, data_dir))


def killer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.killer_counts(runs_table(spark, data_dir))


def floor_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.floor_distribution(runs_table(spark, data_dir))


def card_upgrade_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.card_upgrade_levels(master_deck_table(spark, data_dir))


def deck_size_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.deck_size_by_outcome(runs_table(spark, data_dir))


def card_pick_rate_by_asc(spark: SparkSession, data_dir: str, min_seen: int = 1) -> DataFrame:
    ev = shared_events(spark, data_dir, "card_choices", "master_deck")
    return A.card_pick_rate_by_asc(T.cards(ev), ev, min_seen)


def card_pick_vs_win(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = shared_events(spark, data_dir, "card_choices", "master_deck")
    return A.card_pick_vs_win(T.cards(ev), ev)


def pack_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.pack_head_to_head(events(spark, data_dir))


def card_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.card_head_to_head(events(spark, data_dir))


def pack_pair_win_rate(spark: SparkSession, data_dir: str, min_runs: int = 100) -> DataFrame:
    ev = shared_events(spark, data_dir, "current_packs_csv")
    return A.pack_pair_win_rate(T.packs_present(ev), ev, min_runs)


# ------------------------------------------------------------- streaming ---

def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    root = scratch_path(spark, name)
    return f"{root}/out", f"{root}/_checkpoint"


def _line_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    # As a pattern the path may name one file as well as a folder of several.
    return St.read_line_stream(spark, f"{data_dir.rstrip('/')}/run_lines[.]parquet")


def stream_load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream run lines into a year/month-partitioned runs sink, with the
    non-run lines routed to a quarantine sink; returns the runs sink."""
    out, ckpt = _stream_dirs(spark, "stream-runs")
    lines = _line_stream(spark, data_dir)
    St.run_available(St.load_runs(lines, f"{out}/runs", f"{ckpt}/runs"))
    St.run_available(St.quarantine_lines(lines, f"{out}/quarantine", f"{ckpt}/quarantine"))
    return spark.read.schema(Ld.TABLE_SCHEMAS["runs"]).parquet(f"{out}/runs").select(*T.RUNS_COLUMNS)


def stream_quarantine_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "stream-quarantine")
    St.run_available(St.quarantine_lines(_line_stream(spark, data_dir), out, ckpt))
    return spark.read.schema("line_id bigint, path string, text string").parquet(out)


def stream_win_rate_by_asc(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "stream-win-rate")
    St.run_available(St.win_rate_by_asc(_line_stream(spark, data_dir), out, ckpt))
    return spark.read.parquet(out)


def stream_card_pick_rate(spark: SparkSession, data_dir: str, min_seen: int = 200) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "stream-card-pick")
    St.run_available(St.card_pick_rate(_line_stream(spark, data_dir), out, ckpt, min_seen))
    return spark.read.parquet(out)


def stream_daily_runs(spark: SparkSession, data_dir: str, allowed_days: int = 7) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "stream-daily")
    St.run_available(St.daily_runs(_line_stream(spark, data_dir), out, ckpt, allowed_days))
    return spark.read.parquet(out)


# ------------------------------------------------------------- publishing ---

def _warehouse_reports(spark: SparkSession, data_dir: str, min_support: int,
                       include_overall: bool) -> dict[str, DataFrame]:
    """Load the logs into a warehouse below the checkpoint folder (one parse
    of the lines) and build the eight reports from its tables."""
    wh = Ld.Warehouse(scratch_path(spark, "warehouse"))
    lines = S.run_lines(spark, data_dir)
    # Reports cover every line, also of files that the listing lacks.
    files = lines.select("path", F.lit(0).cast("bigint").alias("size"), F.lit(0).cast("bigint").alias("mtime")).distinct()
    Ld.full_load(lines, files, wh)
    t = {name: Ld.read_table(spark, wh, name) for name in T.TABLE_NAMES}
    return P.build_reports(t["runs"], t["packs_present"], t["pack_choices"], t["cards"],
                           card_mappings(spark, data_dir), min_support, include_overall)


def publish_reports(spark: SparkSession, data_dir: str, min_support: int = 1,
                    include_overall: bool = True) -> DataFrame:
    """Publish all eight reports below the checkpoint folder; returns the
    number of rows written per title."""
    reports = _warehouse_reports(spark, data_dir, min_support, include_overall)
    return P.publish(spark, reports, scratch_path(spark, "reports"))


def preview_reports(spark: SparkSession, data_dir: str, min_support: int = 1,
                    include_overall: bool = True) -> DataFrame:
    """Dry run of publish_reports: row counts and first ten rows. Reads the
    lines directly and writes nothing, not even a warehouse: the parsed lines
    are cached while the reports are worked out."""
    ev = events(spark, data_dir).persist()
    try:
        return P.preview(P.build_reports(T.runs(ev), T.packs_present(ev), T.pack_choices(ev), T.cards(ev),
                                         card_mappings(spark, data_dir), min_support, include_overall))
    finally:
        ev.unpersist()


# ---------------------------------------------------------- approximations ---

def approx_median_deck_size_by_asc(spark: SparkSession, data_dir: str) -> DataFrame:
    return Ax.approx_median_deck_size_by_asc(runs_table(spark, data_dir))


def approx_distinct_hosts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return Ax.approx_distinct_hosts_by_month(runs_table(spark, data_dir))


def approx_playtime_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return Ax.approx_playtime_quantiles(runs_table(spark, data_dir))


def approx_top_final_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return Ax.approx_top_final_cards(cards_table(spark, data_dir))


# ---------------------------------------------------------------- models ---

def card_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Rt.card_strength_ratings(card_head_to_head(spark, data_dir))


def pack_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Rt.pack_strength_ratings(pack_head_to_head(spark, data_dir))


def win_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win probability of every run from the scoring month on, from a model
    trained on the earlier runs."""
    return Mo.win_probability_model(events(spark, data_dir))
