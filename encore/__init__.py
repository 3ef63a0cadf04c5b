"""encore: listening-history analytics on Spark.

The package turns music-service "recently played" polls into a clean,
deduplicated table of plays and answers questions about them: when people
listen, what they repeat, how their taste moves and how much they play.

Layout:

* ``functions``  – column expressions (parsing, time buckets, JSON).
* ``sources``    – readers for landed responses, JSON Lines files and the catalog.
* ``sinks``      – writers for the raw zone, versioned tables and documents.
* ``operators``  – DataFrame -> DataFrame transformations (cleaning, analytics).
* ``plans``      – runnable jobs that read a folder of tables and apply operators.
* ``streaming``  – Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
