"""Readers for the library's database, its extracts, spreadsheets and the log mailbox."""
