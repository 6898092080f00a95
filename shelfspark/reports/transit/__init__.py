"""Reports on copies in transit between branches: stuck copies and trip durations."""
