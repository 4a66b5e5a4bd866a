"""reelsmith: table-level cleaning, profiling and reconciliation operators on Spark.

Every operator is a function from DataFrames to a DataFrame, built from native
Spark expressions so that Catalyst can prune, push down and code-generate the
whole plan.  The film-catalog job in :mod:`reelsmith.plans` composes them.
"""

__version__ = "0.1.0"
