"""cabstream: taxi ride, fare and event-stream analytics on Spark.

Every job is a plain ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so the same logic serves batch tables and Structured Streaming.
Named jobs that read a folder of tables live in :mod:`cabstream.plans`.
"""

__version__ = "0.1.0"
