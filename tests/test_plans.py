"""Plan shape: no Python evaluation, one scan where one pass suffices, filters at the scan."""

import pytest

from ludex.plans import analysis, cleaning, collection
from tests.conftest import sf_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

ONE_PASS = [cleaning.null_counts, analysis.release_period_counts, analysis.top_platform_trends,
            analysis.score_sales_correlation, analysis.hypothesis_report, cleaning.infer_raw_types]

ALL_JOBS = ONE_PASS + [analysis.top_platform_sales_box, analysis.platform_year_pivot,
                       analysis.top_platforms_per_region, collection.find_documents,
                       collection.update_one_document, cleaning.raw_row_issues]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", ALL_JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plan(spark, job):
    plan = _plan(job(spark, sf_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("job", ONE_PASS, ids=lambda j: j.__name__)
def test_single_scan(spark, job):
    plan = job(spark, sf_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1


def test_filters_reach_the_scan(spark):
    plan = _plan(analysis.games_on_platform(spark, sf_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(Platform), IsNotNull(Name), IsNotNull(Genre), EqualTo(Platform,PS2)]" in plan


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(analysis.top_platform_trends(spark, sf_dir("sf0.001")))
    schema = plan[plan.index("ReadSchema: "):].split("\n")[0]
    for unused in ("Critic_Score", "User_Score", "Rating", "row_id", "source_file", "loaded_at"):
        assert unused not in schema
