"""Readers and writers at the edge of the engine: raw table, API files, CSV exports."""
