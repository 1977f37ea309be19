"""starmart: turn a song catalog and an app activity log into a star schema, and analyse it.

The library is a set of functions from Spark DataFrames to DataFrames.  ``sources`` reads and
writes tables, ``functions`` holds column expressions, ``operators`` holds reusable relational
building blocks, ``plans`` builds the star-schema tables and the analytical reports,
``streaming`` runs the incremental versions over arriving files, and ``jobs`` wires each
report to a folder of input tables.
"""

__all__ = ["schemas"]
