"""Scans and sinks: input tables, file listings, ledgers and report output."""
