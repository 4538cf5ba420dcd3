"""Data sinks: keyed tables, date-partitioned tables, JSON documents, a search index and heartbeats."""
