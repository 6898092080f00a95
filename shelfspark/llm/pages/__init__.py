"""Main-text extraction from web pages using per-host template inference."""
