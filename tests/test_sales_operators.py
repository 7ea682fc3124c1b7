"""Sales operators on made-up rows with hand-worked results, very large values among them."""

import pytest
from pyspark.sql import functions as F

from ludex.operators import aggregate, clean, ranking, stats, timeseries

ROWS = [
    ("PS2", 2015, "Action", 1.5, 8.0), ("PS2", 2016, "Action", 0.25, 7.0), ("PS2", 2016, "Sports", 0.5, None), ("PC", 2015, "Action", 2.0, 6.0),
    ("PC", 2014, None, None, None), ("Wii", 2016, "Puzzle", 1e20, 9.0), ("Wii", 2014, "Puzzle", 2.0, 9.5), (None, 2016, "Sports", 0.1, 5.0),
]


@pytest.fixture(scope="module")
def games(spark):
    return spark.createDataFrame(ROWS, "platform string, year int, genre string, sales double, score double")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_totals_means_and_pivot(games):
    assert rows(aggregate.group_sum(games, "platform", "sales")) == rows_of([("PS2", 2.25), ("PC", 2.0), ("Wii", 1e20), (None, 0.1)])
    assert rows(aggregate.sum_where(games, "sales", F.col("platform") == "PS2")) == [(3, 2.25)]
    assert rows(aggregate.sum_where(games, "sales", F.col("platform") == "none")) == [(0, None)]
    assert rows(aggregate.mean_where(games, "score", F.col("platform") == "PS2")) == [(3, 7.5)]
    pivot = aggregate.pivot_sum(games, "platform", "year", "sales", [2015, 2016])
    assert rows(pivot) == rows_of([("PS2", 1.5, 0.75), ("PC", 2.0, 0.0), ("Wii", 0.0, 1e20), (None, 0.0, 0.1)])


def rows_of(values):
    return sorted(values, key=repr)


def test_yearly_series_keeps_large_totals(games):
    totals = aggregate.period_totals(games, "year", "sales", 2014, 2016)
    assert [tuple(r) for r in timeseries.period_delta(totals, "year", "total").orderBy("year").collect()] == [(2014, 2.0, None), (2015, 3.5, 1.5), (2016, 1e20, 1e20)]
    forecast = timeseries.drift_forecast(games, "year", "sales", 2014, 2016).first()
    assert (forecast.period, forecast.last_total, forecast.forecast) == (2017, 1e20, 1.5e20)


def test_stacked_bars_keep_large_totals(games):
    bars = {(r.bar, r.segment): (r.total, r.y0, r.y1) for r in stats.stacked_series(games.where("platform <> 'PC'"), "platform", "year", "sales").collect()}
    assert bars == {("PS2", 2015): (1.5, 0.0, 1.5), ("PS2", 2016): (0.75, 1.5, 2.25), ("Wii", 2014): (2.0, 0.0, 2.0), ("Wii", 2016): (1e20, 2.0, 1e20)}


def test_mean_comparisons(games):
    tests = [{"hypothesis": "h", "column": "platform", "a": "PS2", "b": "PC", "kind": "differ"},
             {"hypothesis": "g", "column": "genre", "a": "Action", "b": "none", "kind": "equal"}]
    found = {r.hypothesis: r for r in stats.compare_means(games, tests, "score").collect()}
    h, g = found["h"], found["g"]
    assert (h.n_a, h.n_b, h.mean_a, h.mean_b, h.abs_diff, h.verdict, h.margin) == (3, 2, 7.5, 6.0, 1.5, True, 1.25)
    assert (g.n_a, g.mean_a, g.mean_b, g.verdict) == (3, 7.0, None, None)
    assert stats.compare_means(games, tests[:1], "sales").first().abs_diff == 1.25


def test_rankings(games):
    assert [tuple(r) for r in ranking.top_groups(games, "platform", "sales", 2).collect()] == [(1, "Wii", 1e20), (2, "PS2", 2.25)]
    kept = ranking.keep_top_groups(games, ranking.top_groups(games, "platform", "sales", 2), "platform")
    assert {r.platform for r in kept.collect()} == {"Wii", "PS2"} and kept.count() == 5
    per = ranking.top_groups_per_measure(games, "genre", ["sales", "score"], 1).collect()
    assert {(r.measure, r.genre) for r in per} == {("sales", "Puzzle"), ("score", "Action")}
    assert ranking.row_at(games.where("score IS NOT NULL"), 1, "score").first().score == 6.0
    assert ranking.row_at(games, 99, "score").count() == 0
    assert [r.score for r in ranking.first_n(games.where("score IS NOT NULL"), "score", 2).collect()] == [5.0, 6.0]


def test_approximate_quartiles_keep_their_rank_error(spark):
    values = spark.range(1, 100_001).select(F.lit("a").alias("k"), F.pmod(F.col("id") * 7919, F.lit(100_003)).cast("double").alias("v"))
    exact = stats.quartiles(values, "k", "v").first()
    approx = stats.approx_quartiles(values, "k", "v", 1000).first()
    for name in ("q1", "median", "q3"):  # values are spread evenly, so ranks differ like values
        assert abs(exact[name] - approx[name]) <= 100_003 / 1000 + 1


def test_cleaning_steps(spark):
    raw = spark.createDataFrame([("tbd", "6.9", None), ("8.1", " 7 ", "E"), (None, "x", "M")], "u string, y string, r string")
    column = lambda df, c: [r[c] for r in df.collect()]
    assert column(clean.replace_sentinel(raw, "u", ["tbd"]), "u") == [None, "8.1", None]
    assert column(clean.coerce_int(raw, ["y"]), "y") == [6, 7, None]
    assert column(clean.coerce_double(raw, ["u"]), "u") == [None, 8.1, None]
    for convert, name in ((clean.coerce_int, "y"), (clean.coerce_double, "u")):
        with pytest.raises(Exception):
            convert(raw, [name], strict=True).collect()
    numbers = clean.coerce_int(raw, ["y"])
    assert column(clean.fill_numeric(numbers, ["y"]), "y") == [6, 7, 0]
    assert column(clean.fill_category(raw, "r", "RP"), "r") == ["RP", "E", "M"]
    assert column(clean.rescale(clean.coerce_double(raw, ["u"]), "u", 10, "scaled"), "scaled") == [None, 81.0, None]
    assert clean.select_columns(raw, ["r", "u"]).columns == ["r", "u"]
    assert column(clean.drop_missing(raw, ["u", "r"]), "u") == ["8.1"]


def test_with_rank_over_all_magnitudes(spark):
    values = [0.0, 0.01, 0.01, 0.02, 5.0, 5.0, 5.0, 1023.5, 1e20, 3e20, -2.5, -2.5, -700.0]
    df = spark.createDataFrame([(v,) for v in values], "total double")
    found = {(r.total, r["rank"]) for r in ranking.with_rank(df, "total").collect()}
    assert found == {(v, 1 + sum(other > v for other in values)) for v in values}
    assert ranking.with_rank(df.limit(0), "total").count() == 0
