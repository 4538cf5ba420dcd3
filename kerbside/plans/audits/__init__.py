"""Data quality checks for source data issues that cause boards to silently drop rows or show incorrect ones."""
