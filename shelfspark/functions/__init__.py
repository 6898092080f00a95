"""Column expressions shared by the reports, using only built-in Spark functions."""
