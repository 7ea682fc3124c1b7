"""Jobs that must leave tables behind do so, and what they leave reads back whole."""

import os

from ludex.plans import cleaning, collection
from tests.conftest import rows_of_spark, sf_dir


def _job_folder(df) -> str:
    first = df.inputFiles()[0]
    path = first[len("file:"):] if first.startswith("file:") else first
    return os.path.dirname(os.path.dirname(path))


def test_clean_games_writes_table_and_audits(spark):
    data = sf_dir("sf0.001")
    clean = cleaning.clean_games(spark, data)
    folder = _job_folder(clean)
    for table in ("clean", "audit_raw_missing", "audit_clean_missing", "audit_distinct"):
        assert os.path.isdir(os.path.join(folder, table)), table
    raw_missing = spark.read.parquet(os.path.join(folder, "audit_raw_missing"))
    assert rows_of_spark(raw_missing) == rows_of_spark(cleaning.null_counts(spark, data))
    after = {r["column_name"]: r["n_missing"] for r in spark.read.parquet(os.path.join(folder, "audit_clean_missing")).collect()}
    assert all(after[c] == 0 for c in ("name", "genre", "year_of_release", "critic_score", "user_score", "rating", "sum_sales"))
    distinct = spark.read.parquet(os.path.join(folder, "audit_distinct"))
    assert rows_of_spark(distinct) == rows_of_spark(cleaning.distinct_values(spark, data))


def test_quarantines_are_written(spark):
    data = sf_dir("odd")
    issues = cleaning.raw_row_issues(spark, data)
    assert os.path.isdir(os.path.join(_job_folder(issues), "quarantine")) and issues.count() > 0
    invalid = collection.invalid_doc_changes(spark, data)
    assert {r["reason"] for r in invalid.collect()} <= {
        "unknown_op", "missing_filter", "bad_filter", "missing_changes", "bad_changes", "bad_docs"}


def test_replay_writes_collection_report_and_quarantine(spark):
    data = sf_dir("sf0.001")
    view = collection.apply_doc_changes(spark, data)
    folder = _job_folder(view)
    for table in ("collection", "report", "quarantine"):
        assert os.path.isdir(os.path.join(folder, table)), table
    report = spark.read.parquet(os.path.join(folder, "report"))
    assert report.where("n_changed > n_matched AND op NOT LIKE 'insert%'").count() == 0
