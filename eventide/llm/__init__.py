"""Preparing text corpora for language-model training: filtering, near-duplicate
search, scoring, extraction, mixing and packing.

Each module holds one operator on DataFrames.  ``reports`` applies them to a
folder of tables.  Nothing outside this subpackage imports it.
"""
