"""Streaming jobs run to completion over the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ludex.session import job_dir
from ludex.sources.tables import read_game_docs, table_path
from ludex.streaming.change_stream import change_stream_once
from ludex.streaming.clean_stream import clean_stream_once


def stream_clean_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the export as a stream into the clean table (restartable), then read it."""
    out = job_dir(spark, "stream_clean_games")
    return clean_stream_once(spark, table_path(data_dir, "game_rows"), f"{out}/clean", f"{out}/_checkpoint")


def stream_doc_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change log as a stream to the collection, then read the published state."""
    out = job_dir(spark, "stream_doc_changes")
    return change_stream_once(spark, read_game_docs(spark, data_dir), table_path(data_dir, "doc_changes"),
                              f"{out}/state", f"{out}/_checkpoint")
