"""Sums that neither depend on the order of rows nor lose large or tiny values."""

import pytest
from pyspark.sql import functions as F

from ludex.functions.numbers import exact_avg, exact_sum, row_sum


@pytest.mark.parametrize("by_name", [True, False])
def test_exact_sum_keeps_large_and_tiny_values(spark, by_name):
    rows = [("plain", 0.1)] * 10 + [("tiny", 2e-12), ("tiny", 1.0), ("large", 1e25), ("large", 0.5), ("none", None)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(5)
    v = "v" if by_name else F.col("v") * 1
    got = {r["k"]: (r["s"], r["m"]) for r in df.groupBy("k").agg(exact_sum(v).alias("s"), exact_avg(v).alias("m")).collect()}
    assert got == {"plain": (1.0, 0.1), "tiny": (1.0 + 2e-12, (1.0 + 2e-12) / 2), "large": (1e25, 5e24), "none": (None, None)}


def test_row_sum(spark):
    df = spark.createDataFrame([(0.1, 0.2), (3e-12, None), (1e25, 1.0)], "a double, b double")
    assert [r[0] for r in df.select(row_sum(["a", "b"])).collect()] == [0.3, 3e-12, 1e25]
