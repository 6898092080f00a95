"""Reports, organized by domain.

Each domain has modules of pure DataFrame transformations and a ``jobs`` module whose
functions take a SparkSession and an input directory, run a report and write its outputs.
Jobs that write output accept ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""
