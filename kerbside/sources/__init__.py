"""Data sources: Parquet folders, live databases and text exports."""
