"""Catalogue lookups and duplicate detection by ISBN and other product identifiers."""
