"""Event-impact analytics for power-grid interval data, built on Spark DataFrames.

The library answers one question at any scale: during an event, how far did electricity load
and nodal prices move from the same hours on other days?  Every job is a function from
DataFrames to DataFrames; the ``plans`` package wires them to stored tables.
"""

from gridimpact.study import Study

__all__ = ["Study"]
