"""DataFrame -> DataFrame building blocks of the jobs.

``filings`` (day extraction, trailing window, counts), ``cells`` (wide-column
scans, decoding, pair projection, per-key concatenation), ``partitions``
(edge table columns, synthetic and event-time partitions, appends, audits),
``documents`` (line validation, replacement, recursive partial upsert) and
``graph`` (connected components).
"""
