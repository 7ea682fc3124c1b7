"""CSV ingestion and filters on a small hand-made export file."""

import os
import tempfile

import pytest

from ludex.operators import filters
from ludex.plans.cleaning import clean_export_files
from ludex.sources.csv import read_csv_inferred, read_export_csv
from ludex.sources.tables import EXPORT_COLUMNS

# A made-up export with a quoted comma, blanks, tbd, and missing values.
EXPORT = """Name,Platform,Year_of_Release,Genre,NA_sales,EU_sales,JP_sales,Other_sales,Critic_Score,User_Score,Rating
Alpha,PS2,2000.0,Action,1.00,0.50,0.25,0.25,80.0,8.0,E
"Beta, Part II",PS2,2010.0,Sports,2.00,1.00,0.00,0.00,,tbd,
Gamma,PS4,2015.0,Action,1.00,1.00,0.00,,70.0,5.1,M
   ,GEN,1993.0,,1.00,0.00,0.00,0.00,,,
"""


@pytest.fixture(scope="module")
def export_file():
    folder = tempfile.mkdtemp(prefix="export-")
    path = os.path.join(folder, "games.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(EXPORT)
    return path


def test_read_export_as_text(spark, export_file):
    df = read_export_csv(spark, export_file).select(*EXPORT_COLUMNS)
    assert all(f.dataType.simpleString() == "string" for f in df.schema.fields)
    rows = df.collect()
    assert len(rows) == 4
    assert rows[1]["Name"] == "Beta, Part II" and rows[1]["User_Score"] == "tbd" and rows[1]["Rating"] is None
    assert rows[3]["Name"] is None and rows[3]["Genre"] is None


def test_header_must_hold_every_column(spark):
    folder = tempfile.mkdtemp(prefix="export-")
    path = os.path.join(folder, "bad.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("Name,Platform\nA,PS2\n")
    with pytest.raises(ValueError):
        read_export_csv(spark, path)


def test_export_folder_becomes_clean_table(spark):
    folder = tempfile.mkdtemp(prefix="export-")
    # Made-up second file with a line break and outer blanks inside a title.
    more = EXPORT.splitlines()[0] + '\n" Delta\nTwo ",PC,2001,Puzzle,0.1,,0.2,x,,7.5,\n'
    for name, text in (("a.csv", EXPORT), ("b.csv", more)):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    rows = {r["name"]: r for r in clean_export_files(spark, folder, tempfile.mkdtemp(prefix="clean-") + "/out").collect()}
    assert set(rows) == {"Alpha", "Beta, Part II", "Gamma", " Delta\nTwo "}
    assert len({r["row_id"] for r in rows.values()}) == 4
    delta = rows[" Delta\nTwo "]
    assert (delta["sum_sales"], delta["year_of_release"], delta["user_score"], delta["rating"]) == (0.3, 2001, 7.5, "RP")


def test_file_with_other_column_order_is_refused(spark):
    folder = tempfile.mkdtemp(prefix="export-")
    header = EXPORT.splitlines()[0].split(",")
    for name, columns in (("a.csv", header), ("b.csv", [header[1], header[0], *header[2:]])):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(",".join(columns) + "\n" + ",".join(["1"] * len(columns)) + "\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_export_csv(spark, folder).collect()


def test_inferred_types_keep_tbd_as_text(spark, export_file):
    types = {f.name: f.dataType.simpleString() for f in read_csv_inferred(spark, export_file).schema.fields}
    assert types["User_Score"] == "string" and types["NA_sales"] == "double"


def test_filters(spark):
    df = spark.createDataFrame([(1, "PS2", 2010, None), (2, "ps2", 2016, float("nan")), (3, None, 1999, 1.0)],
                               "id int, p string, y int, v double")
    assert [r.id for r in filters.filter_eq(df, "p", "PS2").collect()] == [1]
    assert sorted(r.id for r in filters.filter_range(df, "y", 2000).collect()) == [1, 2]
    assert [r.id for r in filters.filter_range(df, "y", hi=2000).collect()] == [3]
    assert sorted(r.id for r in filters.filter_in(df, "p", ["PS2", "ps2"]).collect()) == [1, 2]
    assert [r.id for r in filters.filter_all(df, {"p": "ps2", "y": 2016}).collect()] == [2]
    assert sorted(r.id for r in filters.filter_null(df, "v").collect()) == [1, 2]
    assert [r.id for r in filters.filter_null(df, "p").collect()] == [3]
