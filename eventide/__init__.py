"""eventide: batch and streaming analytics over event data on Apache Spark.

The package is a set of functions from DataFrames to DataFrames:

* ``functions``  column-level parsing and decoding (access lines, JSON topics,
  change-data messages, IPv4 numbers, tokenisers).
* ``operators``  reusable relational building blocks (bucketed running
  aggregates, event-time windows, watermarks and late rows, dimension and
  as-of joins, stream pairing, sequence patterns, routing, changelogs).
* ``sources``    table loading and a key-range partitioned reader.
* ``streaming``  Structured Streaming jobs: file ingest with quarantine, keyed
  upsert sinks, resumable counts, day-partitioned archives.
* ``plans``      the named jobs, each a function of ``(spark, data_dir)``.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
