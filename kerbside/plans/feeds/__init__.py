"""Ingestion and export: extracts, text exports, merges, incremental pulls, history, repair and publishing."""
