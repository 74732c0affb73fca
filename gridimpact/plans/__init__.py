"""Jobs over stored tables: each takes (spark, base_dir) and returns a DataFrame.

``base_dir`` is the folder that holds the Parquet tables (``price_intervals.parquet`` and so
on). Jobs that must leave files behind write them below the shared checkpoint folder.
"""
