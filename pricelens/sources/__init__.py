"""Scans and sinks: raw extracts, reference tables, ledgers and summaries."""
