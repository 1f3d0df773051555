"""Data sources and sinks: tables, delimited archives and persisted results."""
