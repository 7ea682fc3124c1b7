"""Structured Streaming jobs: continuous cleaning of export lines and continuous
application of collection change requests, both restartable without loss or
duplicates."""
