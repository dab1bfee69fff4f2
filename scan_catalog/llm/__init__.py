"""Preparation of documents, vectors and conversations for language-model training.

Each module holds one operation: a general operator over DataFrames, and a job
of ``(spark, tables_dir)`` that applies it to a whole table and returns its
result with checkable digests.
"""
