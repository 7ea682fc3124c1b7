"""Spark-native analytics for video-game sales exports and their document collection.

The package turns raw export lines into a typed sales table, profiles it
(rankings, trends, forecasts, distributions, correlations, cohort checks) and
maintains a document collection of the same games (find, insert, update,
delete, and replay of an ordered change log), in batch or as streams.

Layout:

* ``functions`` -- column expressions (number parsing, exact sums, JSON values)
* ``sources``   -- readers and writers for exports, collections and change logs
* ``operators`` -- reusable DataFrame transformations with column names as arguments
* ``plans``     -- the named jobs, each a function of ``(spark, data_dir)``
* ``streaming`` -- Structured Streaming versions of the cleaning and change replay
"""

__version__ = "0.1.0"
