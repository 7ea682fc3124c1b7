"""Cleaning rules on small hand-made export lines, odd values included."""

import pytest
from pyspark.sql import functions as F

from ludex.functions.numbers import parse_double, parse_int_truncated, row_sum
from ludex.operators import aggregate, clean, ranking, stats, timeseries
from ludex.sources.tables import EXPORT_COLUMNS

RAW_SCHEMA = "row_id bigint, " + ", ".join(f"{c} string" for c in EXPORT_COLUMNS)

# Hand-made export lines (invented titles), covering missing name, genre,
# rating and scores, the tbd placeholder and a missing regional sale.
LINES = [
    (1, "Alpha", "PS2", "2000.0", "Action", "1.00", "0.50", "0.25", "0.25", "80.0", "8.0", "E"),
    (2, "Beta, Part II", "PS2", "2010.0", "Sports", "2.00", "1.00", "0.00", "0.00", None, "tbd", None),
    (3, "Gamma", "PS4", "2015.0", "Action", "1.00", "1.00", "0.00", None, "70.0", "5.1", "M"),
    (4, "Gamma", "PS4", "2016.0", "Action", "3.00", "1.00", "0.00", "0.00", "90.0", "9.0", "M"),
    (5, "Delta", "XOne", "2016.0", "Sports", "1.00", "0.00", "0.00", "0.00", "60.0", "6.25", "T"),
    (6, "Epsilon", "PC", None, "Puzzle", "0.00", "0.00", "0.00", "0.00", None, "6.0", "RP"),
    (7, "Zeta", "2600", "1990.0", None, "0.50", "0.00", "0.00", "0.00", None, None, None),
    (8, None, "GEN", "1993.0", None, "1.00", "0.00", "0.00", "0.00", None, None, None),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(LINES, RAW_SCHEMA)


@pytest.fixture(scope="module")
def games(raw):
    return clean.prepare_games(raw)


def test_number_parsing(spark):
    values = [" 6.0 ", "+5", ".5", "5.", "-0.5", "1,20", "N/A", "tbd", "", None,
              "2006.9999999999999999", "99999999999", "76", "0.41"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r["v"]: (r["i"], r["d"]) for r in
           df.select("v", parse_int_truncated("v").alias("i"), parse_double("v").alias("d")).collect()}
    assert got[" 6.0 "] == (6, 6.0)
    assert got["+5"] == (5, 5.0)
    assert got[".5"] == (0, 0.5)
    assert got["5."] == (5, 5.0)
    assert got["-0.5"] == (0, -0.5)
    for bad in ("1,20", "N/A", "tbd", ""):
        assert got[bad] == (None, None)
    assert got["2006.9999999999999999"][0] == 2006
    assert got["99999999999"] == (None, 99999999999.0)
    assert got["0.41"] == (0, 0.41)


def test_clean_table(games):
    rows = {r["row_id"]: r for r in games.collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6]
    beta = rows[2]
    assert (beta["critic_score"], beta["user_score"], beta["rating"]) == (0, 0.0, "RP")
    assert rows[3]["sum_sales"] == 2.0 and rows[3]["other_sales"] is None
    assert rows[6]["year_of_release"] == 0
    assert rows[1]["sum_sales"] == 2.0
    assert games.columns == list(clean.CLEAN_COLUMNS)


def test_options(raw):
    only_name = clean.prepare_games(raw, required=("name",))
    assert only_name.count() == 7
    unfilled = {r["row_id"]: r for r in clean.prepare_games(raw, fill_scores=False).collect()}
    assert unfilled[2]["critic_score"] is None and unfilled[2]["user_score"] is None
    strict = {r["row_id"]: r for r in clean.prepare_games(raw, skip_missing_sales=False).collect()}
    assert strict[3]["sum_sales"] is None


def test_exact_sums(spark):
    df = spark.createDataFrame([(0.1, 0.2, None, 0.3)], "a double, b double, c double, d double")
    r = df.select(row_sum(["a", "b", "c", "d"]).alias("s"), row_sum(["a", "b", "c", "d"], False).alias("t")).first()
    assert r["s"] == 0.6 and r["t"] is None


def test_period_counts(games, raw):
    periods = ((1980, 1990), (1990, 2000), (2000, 2010), (2010, 2020))
    got = [r["n"] for r in aggregate.period_counts(games, "year_of_release", periods).orderBy("lo").collect()]
    assert got == [0, 1, 2, 4]
    wider = clean.prepare_games(raw, required=("name",))
    got = [r["n"] for r in aggregate.period_counts(wider, "year_of_release", periods).orderBy("lo").collect()]
    assert got == [1, 2, 2, 4]


def test_trend_labels(games):
    three = {r["platform"]: r["trend"] for r in
             timeseries.trend_label(games, "platform", "year_of_release", "sum_sales", 2015, 2016).collect()}
    assert three["PS4"] == "increasing" and three["PS2"] == "no_sales" and three["XOne"] == "no_sales"
    two = {r["platform"]: r["trend"] for r in
           timeseries.trend_label(games, "platform", "year_of_release", "sum_sales", 2015, 2016,
                                  three_state=False).collect()}
    assert two["PS4"] == "increasing" and two["PS2"] == "decreasing" and two["XOne"] == "increasing"


def test_forecast_variants(spark):
    totals = [10, 12, 14, 16, 18, 20, 4]
    df = spark.createDataFrame([(2010 + i, float(t)) for i, t in enumerate(totals)], "year int, sales double")
    six = timeseries.drift_forecast(df, "year", "sales", 2010, 2016).first()
    five = timeseries.drift_forecast(df, "year", "sales", 2010, 2016, fit_end=2015).first()
    assert six["forecast"] == pytest.approx(3.0) and five["forecast"] == pytest.approx(6.0)
    assert six["period"] == 2017 and six["last_total"] == 4.0
    gap = df.where(F.col("year") != 2013)
    assert timeseries.drift_forecast(gap, "year", "sales", 2010, 2016).first()["mean_delta"] == pytest.approx(-1.2)
    empty = df.where(F.col("year") != 2016)
    assert timeseries.drift_forecast(empty, "year", "sales", 2010, 2016).first()["forecast"] is None


def test_means_at_exact_tolerance(games):
    tests = [{"hypothesis": "h1", "column": "platform", "a": "XOne", "b": "PC", "kind": "equal"},
             {"hypothesis": "h2", "column": "platform", "a": "XOne", "b": "PC", "kind": "differ"},
             {"hypothesis": "h3", "column": "platform", "a": "XOne", "b": "NOPE", "kind": "equal"}]
    rows = {r["hypothesis"]: r for r in stats.compare_means(games, tests, "user_score", 0.25).collect()}
    assert rows["h1"]["abs_diff"] == pytest.approx(0.25)
    assert rows["h1"]["verdict"] is False and rows["h2"]["verdict"] is False
    assert rows["h1"]["margin"] == pytest.approx(0.0)
    assert rows["h3"]["mean_b"] is None and rows["h3"]["verdict"] is None and rows["h3"]["n_b"] == 0


def test_corr_handles_constant_and_small(spark):
    df = spark.createDataFrame([(1.0, 5.0, 1.0), (2.0, 5.0, 2.0), (3.0, 5.0, 2.5)], "x double, c double, y double")
    rows = {(r["col_a"], r["col_b"]): r for r in stats.corr_matrix(df, [("x", "c"), ("x", "y")]).collect()}
    assert rows[("x", "c")]["r"] is None and rows[("x", "c")]["n"] == 3
    assert rows[("x", "y")]["r"] == pytest.approx(0.98198050606)
    one = stats.corr_matrix(df.limit(1), [("x", "y")]).first()
    assert one["r"] is None and one["n"] == 1


def test_box_whiskers_never_inside_box(spark):
    vals = [0.0, 10.0, 10.1, 10.2, 10.3, 10.4, 40.0]
    df = spark.createDataFrame([("p", v) for v in vals], "k string, v double")
    r = stats.box_stats(df, "k", "v").first()
    assert r["whisker_lo"] <= r["q1"] and r["whisker_hi"] >= r["q3"]
    out = sorted(x["v"] for x in stats.box_outliers(df, "k", "v", ["v"]).collect())
    assert r["n_outliers"] == len(out) == 2 and out == [0.0, 40.0]


def test_ties_break_on_key(spark):
    df = spark.createDataFrame([("b", 1.0), ("a", 1.0), (None, 1.0), ("c", 2.0)], "k string, m double")
    got = [(r["rank"], r["k"]) for r in ranking.bar_series(df, "k", "m").orderBy("rank").collect()]
    assert got == [(1, "c"), (2, "a"), (3, "b"), (4, None)]
    bottom = [r["k"] for r in ranking.bottom_groups(df, "k", "m", 2).orderBy("rank").collect()]
    assert bottom == ["b", None]


def test_bucket_other_on_unfiltered_rows(games, spark):
    keep = spark.createDataFrame([("PS2",), ("PS4",)], "platform string")
    got = {r["row_id"]: r["g"] for r in clean.bucket_other(games, "platform", keep, "g").collect()}
    assert got[1] == "PS2" and got[5] == "Other"


def test_lowercase_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "Name int, NAME int")
    with pytest.raises(ValueError):
        clean.lowercase_columns(df)


def test_results_do_not_depend_on_partitioning(spark):
    from tests.conftest import sf_dir
    from ludex.plans.cleaning import clean_rows
    data = clean_rows(spark, sf_dir("sf0.001"))
    a = sorted(aggregate.group_sum(data, "platform", "sum_sales").collect())
    b = sorted(aggregate.group_sum(data.repartition(7), "platform", "sum_sales").collect())
    assert a == b


def test_repeats_are_merged_in_small_parts(spark, monkeypatch):
    # Made-up lines in one partition, each title four times.
    lines = spark.range(400).coalesce(1).select(F.col("id").alias("row_id"), *[(F.col("id") % 100).cast("string").alias(c) for c in EXPORT_COLUMNS])
    monkeypatch.setattr(clean, "LINES_AT_ONCE", 50)
    sizes = [r["count"] for r in clean.in_small_parts(lines).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 400 and max(sizes) <= 100
    merged = clean.merge_repeated_lines(lines).collect()
    assert sorted((r.row_id, r.n_lines) for r in merged) == [(i, 4) for i in range(100)]
