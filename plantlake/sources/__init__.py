"""Data sources and sinks: raw tables, incremental loads, checkpoints and published tables."""
