"""geotally: trip counting, geofencing and surge alerts on Apache Spark.

The library turns raw taxi trip feeds (mixed-layout CSV lines) and typed trip
archives into event-time window counts, polygon geofence tags and surge alerts.
Every operator is a ``DataFrame -> DataFrame`` transform built from Spark SQL
expressions, so the same code runs as a batch backfill or inside a Structured
Streaming query.

Layout:

* ``geotally.functions`` - column expressions: field splitting and parsing,
  point-in-polygon tests, time formatting.
* ``geotally.sources``   - table readers and the landing-directory stream.
* ``geotally.operators`` - layout alignment, validation, geofence tagging and
  joins, window counts, surge detection.
* ``geotally.plans``     - end-to-end batch queries over a folder of tables.
* ``geotally.streaming`` - streaming jobs, sinks, triggers and checkpoints.
"""

__version__ = "0.1.0"
