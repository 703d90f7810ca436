"""graphlens: property-graph analytics on Spark DataFrames.

A graph is two DataFrames, vertices ``(id, ...)`` and edges ``(src, dst, ...)``.
Every operation is an ordinary Spark plan of joins, aggregations and windows,
so the same code runs on a laptop and on a cluster.
"""

from graphlens.graph import Graph

__all__ = ["Graph"]
