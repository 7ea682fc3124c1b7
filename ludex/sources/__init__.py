"""Readers and writers: export tables and CSV files, the document collection, change logs."""
