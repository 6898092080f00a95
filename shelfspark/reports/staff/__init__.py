"""Spreadsheet exports for branch staff."""
