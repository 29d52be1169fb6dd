"""linkledger: batch and streaming jobs over enterprise-relationship data, on Spark.

The package turns four kinds of raw input into ordinary Spark tables and reports:

* court filing lists  -> per-company activity reports over a trailing window
* wide-column cell exports (row key, family, qualifier, version, bytes)
                      -> current flat views, pair projections, concatenations
* officer and merge edges -> a date/hour partitioned edge table, with audits
* JSON document lines -> a keyed document collection, loaded by replacement
                         or by recursive partial upsert

Every job is a composition of DataFrame operations, so Catalyst plans it and
the work is partitioned and shuffled by Spark. Modules:

``functions``  column expressions (day parsing, UTF-8 repair, hashing, JSON checks)
``sources``    readers for catalog tables, text/JSON lines and document lines
``operators``  DataFrame -> DataFrame building blocks
``plans``      end-to-end jobs and reports, each runnable from a table folder
``streaming``  Structured Streaming versions of the loads and reports
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
