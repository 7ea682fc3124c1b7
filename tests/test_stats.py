"""Statistics on hand-worked values."""

from ludex.operators.stats import box_outliers, box_stats, corr_matrix


def test_constant_column_has_no_correlation(spark):
    df = spark.createDataFrame([(0.1, float(i)) for i in range(50)] + [(0.7, None)], "a double, b double").repartition(5)
    rows = corr_matrix(df, [("a", "b"), ("b", "b")]).collect()
    assert [(r.n, r.r) for r in rows] == [(50, None), (50, 1.0)]


def test_null_group_keeps_its_outliers(spark):
    df = spark.createDataFrame([(None, v) for v in (1.0, 2.0, 3.0, 4.0, 5.0, 50.0, -40.0)] + [("A", 1.0), ("A", 2.0)], "k string, v double")
    found = {r.k: (r.whisker_lo, r.whisker_hi, r.n_outliers) for r in box_stats(df, "k", "v").collect()}
    assert found == {None: (1.0, 5.0, 2), "A": (1.0, 2.0, 0)}
    assert sorted(r.v for r in box_outliers(df, "k", "v", ["v"]).collect()) == [-40.0, 50.0]
