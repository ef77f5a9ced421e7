"""Data sources and sinks: input tables, output tables and the shared scratch folder."""
