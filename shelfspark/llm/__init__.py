"""Text corpus preprocessing for language model training.

The operators take DataFrames of documents (``doc_id``, ``text``, ``source``) or pages. Spark
partitions, groups and joins the data; NumPy and Arrow handle byte-level processing within tasks.
``queries`` applies each operator to a directory of tables. Nothing else in the library depends on
this package.
"""
