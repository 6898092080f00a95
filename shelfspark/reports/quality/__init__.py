"""Data quality checks for issues that cause dropped rows or misleading results in other reports."""
