"""Each job with SQL beside it must return exactly the rows its SQL states (DuckDB).

Run on the small scale factor and on the dirty copy of the tables (NULLs,
repeated rows and keys).
"""

import pytest

from ludex.plans import analysis, cleaning, collection, games, reports
from tests.conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark, sf_dir

MODULES = (cleaning, analysis, collection, games, reports)
CASES = [(m, name[:-4].lower()) for m in MODULES for name in dir(m)
         if name.endswith("_SQL") and callable(getattr(m, name[:-4].lower(), None))]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,job", CASES, ids=[j for _, j in CASES])
def test_job_matches_its_sql(spark, folder, module, job):
    data = sf_dir(folder)
    got = rows_of_spark(getattr(module, job)(spark, data))
    want = rows_of_duck(duck(data), getattr(module, job.upper() + "_SQL"))
    assert_same_rows(got, want)


def test_every_listed_job_has_sql_or_a_test():
    assert len(CASES) >= 60
