"""Data sources and sinks: tables, CSV files, text logs, topics and persisted state."""
