"""Batch jobs over the message log and its side tables.

Each job is a function of DataFrames (for composition) and, where it is a
complete report, a function of ``(spark, tables_dir)`` that reads the
tables folder itself.
"""
