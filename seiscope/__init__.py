"""seiscope: search and analytics over timestamped, geolocated seismic events on Spark.

The package is a set of DataFrame-to-DataFrame and Column-to-Column functions:

* ``sources``    typed reads and writes of feed pages, topic records and the keyed event table
* ``functions``  scalar Column helpers (time parsing, severity, regions, rounding)
* ``operators``  reusable operators: metrics, buckets, series, text analysis, ranking, upserts
* ``plans``      the jobs a data team runs: ingest, searches, profiles, timelines, batch analyses
* ``streaming``  Structured Streaming versions of the ingest jobs
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
