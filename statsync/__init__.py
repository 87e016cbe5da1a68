"""statsync: keep published statistics datasets current and report on them, on Spark.

The package mirrors file collections incrementally by content hash, flattens
indicator API responses into timestamped snapshots, cleans padded delimited and
JSON inputs, and computes time-series reports.  Every job is a composition of
DataFrame operators, so Catalyst plans it and the work scales with the cluster.

Layout:
  functions/  column expressions (cleaning, HTML, JSON, time parsing)
  sources/    readers and writers (tables, delimited files, snapshots, object store, HTTP)
  operators/  DataFrame -> DataFrame transforms (observations, reports, population,
              indicator API, directory listings, mirror planning)
  plans/      runnable jobs over a folder of input tables, one function per query
  streaming/  Structured Streaming versions of the load, ingest and report jobs
"""

__version__ = "0.1.0"
