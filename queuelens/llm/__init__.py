"""Preparing text corpora for training language models, as Spark jobs.

Each module holds one operator over a table of documents, pages or vectors, and
a function of ``(spark, tables_dir)`` that applies it to the stored tables.
"""
