"""Named jobs over a data folder holding ``game_rows``, ``game_docs`` and ``doc_changes``.

Every job is a function ``(spark, data_dir) -> DataFrame``.  Jobs that must
leave tables behind (the clean table, audits, quarantines, new collection
states) write them below ``spark.checkpoint.dir`` and return the table read
back, which also cuts the lineage for the steps that follow.

Modules whose jobs can be stated in SQL keep that SQL as module constants
(DuckDB dialect, over views named like the tables); tests run both and
compare.
"""
