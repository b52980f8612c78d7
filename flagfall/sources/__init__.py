"""Data sources and sinks: tables, the landing directory, files and scratch space."""
