"""Apply collection change requests continuously as they arrive in the log.

Every micro-batch of requests is handled in ``foreachBatch``:

1. the batch's requests are saved to the received-log table (one folder per
   batch id, overwritten on retry);
2. the batch is replayed on the newest published state that no request in
   this batch (or any batch since) predates: when requests arrive in order
   that is the last state and only the batch is replayed; a late request
   rolls back only to the last state published before its ``change_id``, and
   the requests received since that state are replayed in ``change_id``
   order; with no such state the base collection and the whole received log
   are used;
3. the new state (collection, quarantine of invalid requests, per-request
   report) is written under ``versions/<batch id>``;
4. a progress record ``(batch_id, lo, last_change_id, state)`` is written
   last: it is the commit.  ``lo`` is the batch's smallest ``change_id``
   and ``last_change_id`` the largest received so far.

A batch whose progress record exists is skipped, so a batch re-run after a
crash is applied once; the stream checkpoint makes the source resume after the
last finished batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.operators import changes as log_ops
from ludex.sources.collection import document_view
from ludex.streaming.sources import read_parquet_stream

LOG_COLUMNS = ("change_id", "issued_at", "op", "filter", "changes", "docs")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


class ChangeApplier:
    """State of one change stream: base collection and its output folder."""

    def __init__(self, spark: SparkSession, base_docs: DataFrame, out: str):
        self.spark, self.base, self.out = spark, base_docs, out.rstrip("/")

    def progress(self) -> DataFrame | None:
        path = f"{self.out}/progress"
        return self.spark.read.parquet(path) if _exists(self.spark, path) else None

    def latest(self):
        prog = self.progress()
        if prog is None:
            return None
        return prog.orderBy(F.col("batch_id").desc()).first()

    def _base_for(self, lo: int, records: list) -> tuple[DataFrame, int | None, int | None]:
        """The newest state a batch starting at ``lo`` can build on.

        A state qualifies when every request it covers precedes ``lo`` and no
        batch published after it brought a request it should have covered.
        Returns (documents, batch id of the state, last change id it covers).
        """
        later_lo = None
        for rec in sorted(records, key=lambda r: r["batch_id"], reverse=True):
            covered = rec["last_change_id"]
            fits = covered is not None and covered < lo and (later_lo is None or later_lo > covered)
            if fits:
                return self.spark.read.parquet(f"{rec['state']}/collection"), rec["batch_id"], covered
            if rec["lo"] is not None:
                later_lo = rec["lo"] if later_lo is None else min(later_lo, rec["lo"])
        return self.base, None, None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        prog = self.progress()
        records = [] if prog is None else prog.collect()
        if any(r["batch_id"] == batch_id for r in records):
            return
        batch.select(*LOG_COLUMNS).write.mode("overwrite").parquet(f"{self.out}/log/batch_id={batch_id}")
        received = spark.read.parquet(f"{self.out}/log/batch_id={batch_id}")
        stats = received.agg(F.min("change_id").alias("lo"), F.max("change_id").alias("hi")).first()
        if stats["lo"] is None and records:
            return
        lo = stats["lo"] if stats["lo"] is not None else 2 ** 63 - 1
        docs, after_batch, covered = self._base_for(lo, records)
        if after_batch is None:
            requests = spark.read.parquet(f"{self.out}/log").drop("batch_id")
        else:
            log = spark.read.parquet(f"{self.out}/log")
            requests = log.where((F.col("batch_id") > after_batch) & (F.col("change_id") > covered)).drop("batch_id")
        state = f"{self.out}/versions/{batch_id}"
        result = log_ops.replay(spark, docs, requests)
        result.collection.write.mode("overwrite").parquet(f"{state}/collection")
        result.quarantine.write.mode("overwrite").parquet(f"{state}/quarantine")
        result.report.write.mode("overwrite").parquet(f"{state}/report")
        result.release()
        highs = [r["last_change_id"] for r in records if r["last_change_id"] is not None] + \
                ([stats["hi"]] if stats["hi"] is not None else [])
        record = spark.createDataFrame([(batch_id, stats["lo"], max(highs) if highs else None, state)],
                                       "batch_id long, lo long, last_change_id long, state string")
        record.write.mode("append").parquet(f"{self.out}/progress")

    def current_view(self) -> DataFrame:
        last = self.latest()
        docs = self.base if last is None else self.spark.read.parquet(f"{last['state']}/collection")
        return document_view(docs)


def start_change_stream(spark: SparkSession, base_docs: DataFrame, log_source: str, out: str,
                        checkpoint: str, files_per_batch: int | None = None, available_now: bool = True):
    """Start applying the change log at ``log_source`` to ``base_docs``; returns (query, applier)."""
    applier = ChangeApplier(spark, base_docs, out)
    requests = read_parquet_stream(spark, log_source, files_per_batch)
    writer = requests.writeStream.foreachBatch(applier).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(), applier


def change_stream_once(spark: SparkSession, base_docs: DataFrame, log_source: str, out: str, checkpoint: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """Apply everything available in the log, then return the published collection's view."""
    query, applier = start_change_stream(spark, base_docs, log_source, out, checkpoint, files_per_batch)
    query.awaitTermination()
    return applier.current_view()
