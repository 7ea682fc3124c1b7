"""Report sections computed from the pre-aggregated sales table equal those computed from rows."""

import pytest

from ludex.operators import aggregate
from ludex.plans import reports
from ludex.plans.cleaning import clean_rows
from tests.conftest import assert_same_rows, rows_of_spark, sf_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rollup_sections_equal_row_sections(spark, folder):
    clean = clean_rows(spark, sf_dir(folder))
    rollup = aggregate.rollup_table(clean, reports.ROLLUP_KEYS, reports.ROLLUP_MEASURES).cache()
    for build in (reports.exploration_sections, reports.regional_sections):
        from_rows, from_rollup = build(clean), build(clean, rollup)
        assert from_rows.keys() == from_rollup.keys()
        for name in from_rows:
            assert_same_rows(rows_of_spark(from_rollup[name]), rows_of_spark(from_rows[name]))
    rollup.unpersist()


def test_full_analysis_has_every_section(spark):
    report = reports.full_analysis(spark, sf_dir("sf0.001"))
    sections = {r["section"] for r in report.select("section").distinct().collect()}
    assert sections == {"release_periods", "top_platforms", "platform_year", "forecast", "trends", "sales_box",
                        "ps2_correlations", "genres", "bottom_genres", "platform", "genre", "rating", "hypotheses"}
    trends = report.where("section = 'trends' AND metric = 'trend'").collect()
    assert len(trends) == 5 and all(r["text"] in ("increasing", "decreasing", "no_sales") for r in trends)
