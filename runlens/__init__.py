"""runlens: Spark jobs for card-game run telemetry.

Raw run-log lines are validated, normalised into typed runs, loaded into a
month-partitioned Parquet warehouse (runs, master_deck, packs_present,
pack_choices, cards) and summarised into win-rate and pick-rate insights and
labelled reports. Every step is a DataFrame transformation, so the same code
runs on a laptop session and on a large cluster.
"""

__all__ = ["session"]
