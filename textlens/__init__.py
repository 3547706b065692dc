"""textlens: keyword, co-occurrence, sentiment and segment reports over timestamped user text.

Every operator is a function from DataFrames to a DataFrame built from Spark's built-in
functions, so it composes with ``df.transform`` and runs wherever the session runs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
