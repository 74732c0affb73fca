"""Operators for preparing text corpora: scoring, counting, deduplicating, cleaning, mixing.

Each operator takes and returns DataFrames. ``jobs`` applies them to the stored tables.
"""
