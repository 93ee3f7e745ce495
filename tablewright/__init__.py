"""tablewright: warehouse-style tables on ordinary files and the Spark catalog.

Load, conform, partition, overwrite, stream into and query tables with
DataFrames, Spark SQL and Structured Streaming. See README.md.
"""

__version__ = "0.1.0"
