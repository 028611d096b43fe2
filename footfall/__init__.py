"""footfall: usage analytics for a public imaging archive, written as Spark jobs.

The package turns raw request logs, storage access logs, landed API responses
and raw analytics hits into dashboard tables.  Every operator is a function from
DataFrames to a DataFrame built from Spark's own expressions, so Catalyst can
push filters into the scans, prune columns and pick join strategies.

Layout:

* ``sources``   -- declared schemas, table readers, payload decoders, sinks
* ``functions`` -- Column expressions (IPv4 parsing, URL rules, time helpers)
* ``operators`` -- reusable DataFrame operators (geolocation, event sequences,
  catalog joins, reshaping, ranking, sessionization, sketches)
* ``plans``     -- one job per output table, plus daily entry points
* ``streaming`` -- incremental and streaming forms of the log jobs
"""

__version__ = "0.1.0"
