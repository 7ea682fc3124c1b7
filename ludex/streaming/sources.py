"""File stream sources over Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def stream_path(path: str) -> str:
    """A path a file stream source accepts: a folder as is, a single file as a glob."""
    if path.startswith(("hdfs:", "s3", "gs:", "abfs", "wasb")) or os.path.isdir(path):
        return path
    return path + "*"


def read_parquet_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream a Parquet table (folder or file), files in arrival order.

    The schema is taken from the table once, since file streams need it
    declared; ``files_per_batch`` bounds how many new files a micro-batch
    takes.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(path))
