"""crmlake: incremental, multi-tenant CRM ingestion and analytics on Spark.

Landed API pages (``raw_pages``) are unnested, validated, filtered against
per-tenant watermarks, normalised into a fixed envelope and written to a
partitioned Parquet history.  Current state, the deal report and run
statistics are DataFrame plans over that history.

Layout:

* ``crmlake.functions``  column expressions (times, JSON fields, hashes)
* ``crmlake.operators``  DataFrame -> DataFrame building blocks
* ``crmlake.sources``    landing tables, the lake, the provider reader
* ``crmlake.plans``      whole jobs: ingest, incremental sync, views
* ``crmlake.streaming``  the same jobs as Structured Streaming queries
* ``crmlake.jobs``       one entry point per job, taking a landing folder
  (``python -m crmlake`` runs any of them from the command line)
"""

__version__ = "0.1.0"
