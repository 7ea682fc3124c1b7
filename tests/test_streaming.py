"""Streaming jobs: results equal the batch jobs, across micro-batches and restarts."""

import os
import tempfile

from pyspark.sql import functions as F
from ludex.plans.cleaning import clean_rows
from ludex.sources.tables import  read_game_rows
from ludex.streaming.clean_stream import clean_stream_once
from tests.conftest import rows_of_spark, sf_dir


def _split(df, key, folder, parts):
    """Write ``df`` as ``parts`` files of consecutive key ranges, oldest first."""
    bounds = df.agg(F.min(key), F.max(key)).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i}")
        df.where((F.col(key) >= lo + i * step) & (F.col(key) < lo + (i + 1) * step)).coalesce(1) \
          .write.parquet(path)
        paths.append(path)
    return paths


def test_clean_stream_survives_restart(spark):
    data = sf_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="stream-clean-")
    staged = os.path.join(work, "staged")
    parts = _split(read_game_rows(spark, data), "row_id", staged, 3)
    source = os.path.join(work, "source")
    os.makedirs(source)
    target, ckpt = os.path.join(work, "clean"), os.path.join(work, "ckpt")
    for p in parts[:2]:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(source, os.path.basename(p) + "-" + f))
    clean_stream_once(spark, source, target, ckpt, files_per_batch=1)
    # Restart on the same checkpoint after a new file arrives.
    for f in os.listdir(parts[2]):
        if f.endswith(".parquet"):
            os.link(os.path.join(parts[2], f), os.path.join(source, "part-2-" + f))
    clean_stream_once(spark, source, target, ckpt, files_per_batch=1)
    clean_stream_once(spark, source, target, ckpt, files_per_batch=1)
    got = rows_of_spark(spark.read.parquet(target))
    assert got == rows_of_spark(clean_rows(spark, data))
