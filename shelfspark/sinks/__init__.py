"""Writers that never overwrite in place, so an interrupted run leaves previous output readable."""
