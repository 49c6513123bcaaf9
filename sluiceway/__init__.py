"""sluiceway: batch and streaming analytics for a web shop's event data on Spark.

The package is a set of plain ``DataFrame -> DataFrame`` operators (``operators``,
``functions``), readers and writers (``sources``, ``sinks``), Structured Streaming
jobs (``streaming``) and named jobs over the shop's tables (``plans``).
"""

__version__ = "0.1.0"
