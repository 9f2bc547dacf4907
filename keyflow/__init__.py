"""keyflow: keyed record logs and the tables derived from them, on Spark.

Record logs (a key, a value and an arrival order ``seq``) are read as DataFrames,
batch or streaming.  On top of them the package offers latest-value tables with
deletes, running aggregates, counts that fall when a row changes group, lookup
and point-in-time joins, restart-safe changelog output, and ready-made jobs for
word counts, favourite colours, account balances and purchase enrichment.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "session"]
