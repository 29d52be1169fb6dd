"""Structured Streaming versions of the reports and loads.

Every query checkpoints its progress under a folder of the shared root and
can be stopped and restarted; restarts neither lose nor repeat input rows.
The ``(spark, folder)`` functions run a query with ``availableNow`` (process
what has arrived, then stop) and return the resulting table.
"""
