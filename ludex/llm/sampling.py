"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAIN = 1_000_000


def sample_per_label(rows: DataFrame, label: str, by: str, most: int, labels: int = 256) -> DataFrame:
    """About ``most`` rows of each label, picked by the hash of column ``by``.

    Labels with fewer rows are kept whole.  Null labels are left out, and of
    more than ``labels`` different ones only the most frequent are kept.  The
    pick depends on the values alone, so a repeated task picks the same rows.
    """
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).count().orderBy(F.desc("count"), label).limit(labels).collect()
    share = F.lit(0)
    for r in counts:
        share = F.when(F.col(label) == F.lit(r[0]), F.lit(min(GRAIN, most * GRAIN // r["count"]))).otherwise(share)
    return rows.where(F.col(label).isNotNull()).where(F.pmod(F.xxhash64(F.lit("sample"), by), F.lit(GRAIN)) < share)
