"""Text corpus preparation for language model training: filtering, deduplication, scoring, mixing and sharding.

Operators take and return DataFrames; `queries` applies them to the tables in a directory. Documents have an
integer `doc_id` and a `text` column. All operators follow these rules, and document any others in their docstrings:

- Null text is treated as empty, and text is never truncated.
- IDs may be null or duplicated. Reports have one row per input row, and empty input produces an empty result.
- Other columns are never read, regardless of their names. Filters pass them through; an operator that adds a column
  overwrites any existing column with the same name.
"""
