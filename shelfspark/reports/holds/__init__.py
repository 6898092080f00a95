"""Reports on hold demand versus supply: titles that need more copies, and waiting patrons."""
