"""Incremental jobs built on Structured Streaming.

Each job is a class bound to an output directory. ``run`` processes the Parquet files added to an
input directory since the last run and then returns; ``read`` returns the current result.
Progress is checkpointed under the output directory, so a run can be stopped at any point and
restarted without data loss or duplicates.
"""
