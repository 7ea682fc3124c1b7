"""Clean export lines continuously as export files arrive.

Each line is cleaned on its own (no state), so the stream is a plain
projection and filter appended to the clean table by Spark's file sink.  The
sink commits each micro-batch atomically in its metadata log and the query's
checkpoint records the source offsets, so a restart resumes where it stopped
and no line is lost or written twice.  Late lines (an old ``loaded_at``) are
kept: nothing is windowed on event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ludex.operators.clean import prepare_games
from ludex.streaming.sources import read_parquet_stream


def start_clean_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                       files_per_batch: int | None = None, available_now: bool = True,
                       processing_time: str | None = None) -> StreamingQuery:
    """Start the cleaning stream from ``source`` (export table folder) into ``target``.

    ``checkpoint`` must be a stable, shared folder: reusing it after a stop
    resumes the stream.  With ``available_now`` the query processes what is
    there and stops; otherwise it runs continuously.
    """
    lines = read_parquet_stream(spark, source, files_per_batch)
    writer = (prepare_games(lines).writeStream.format("parquet")
              .option("path", target).option("checkpointLocation", checkpoint).outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def clean_stream_once(spark: SparkSession, source: str, target: str, checkpoint: str,
                      files_per_batch: int | None = None) -> DataFrame:
    """Run the cleaning stream over everything available, then return the clean table."""
    start_clean_stream(spark, source, target, checkpoint, files_per_batch).awaitTermination()
    return spark.read.parquet(target)
