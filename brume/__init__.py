"""brume: a Spark-native daily weather lake.

The library keeps one daily time series per location.  It fans out fetch
requests for a registry of locations, lands each JSON response as a raw
snapshot line, unnests the responses into typed daily rows, merges the
observation (archive) and forecast feeds with observations taking priority,
replaces the affected keys of a date-partitioned Parquet lake, and publishes
a serving table with reports.  Every step is a DataFrame or Spark SQL
operation so that Catalyst and AQE plan it for the cluster.

Layout:

* ``brume.functions`` - column expressions (slugs, date windows, JSON cells,
  great-circle distance).
* ``brume.sources`` - readers and writers: registry, landing zone, staging
  CSV, lake, serving table, HTTP fetch.
* ``brume.operators`` - DataFrame-to-DataFrame transforms: snapshots,
  unnesting, merging, reports, time-series analytics, forecast skill,
  approximate summaries, geography, models.
* ``brume.plans`` - multi-step jobs with writes: daily load, backfill,
  resume, serving refresh and merge, compaction, ingest.
* ``brume.streaming`` - Structured Streaming jobs over the landing zone.
* ``brume.jobs`` - entry points taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
