"""Collection view and document operations on small made-up documents."""

import json

import pytest
from pyspark.sql import functions as F

from ludex.functions import documents as J
from ludex.operators import documents as ops
from ludex.sources.collection import (DOC, DOC_FIELDS, ID, NewIds, append_lines, document_view, raw_line_document, save_collection,
                                      to_documents)

# Made-up documents: the year as number, as string, as null and absent;
# a repeated title; a title that is a number.
DOCS = [
    ("000000000000000000000001", {"Name": "A", "Platform": "PS2", "Year_of_Release": 2016.0, "NA_sales": 0.41,
                                  "Critic_Score": 76.0, "User_Score": "tbd", "Rating": None, "tags": ["x", 1], "it's": 1e3}),
    ("000000000000000000000002", {"Name": "A", "Platform": "PC", "Year_of_Release": "2016", "NA_sales": 1}),
    ("000000000000000000000003", {"Name": "B", "Platform": "PS4", "Year_of_Release": None}),
    ("000000000000000000000004", {"Name": None, "Platform": "PS4"}),
    ("000000000000000000000005", {"Name": 7, "Year_of_Release": " 2016"}),
    ("00000000000000000000000a", {"Name": "A", "Platform": "X360"}),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, json.dumps(d)) for i, d in DOCS], f"{ID} string, {DOC} string")


@pytest.fixture(scope="module")
def view(docs):
    return document_view(docs)


def test_view_keeps_json_types(view):
    rows = {r[ID]: r for r in view.collect()}
    assert rows["000000000000000000000001"]["year_number"] == 2016.0
    assert rows["000000000000000000000001"]["year_text"] is None
    assert rows["000000000000000000000002"]["year_text"] == "2016"
    assert rows["000000000000000000000002"]["na_sales"] == 1.0
    assert rows["000000000000000000000003"]["year_number"] is None
    assert rows["000000000000000000000005"]["name"] is None
    assert rows["000000000000000000000001"]["user_score"] == "tbd"


def ids_of(docs):
    return sorted(int(r[ID], 16) for r in docs.collect())


def contents(docs):
    return {int(r[ID], 16): json.loads(r[DOC]) for r in docs.collect()}


def test_type_strict_find(docs):
    found = lambda match: ids_of(ops.find(docs, match))
    assert found({"Year_of_Release": "2016"}) == [2] and found({"Year_of_Release": 2016}) == [1]
    assert found({"Name": None}) == [] and found({"Name": 7}) == [5] and found({"Name": "7"}) == []
    assert found({"tags": ["x", 1]}) == [1] and found({"name": "A"}) == [] and found({"NA_sales": 1.0, "Name": "A"}) == [2]
    assert found({}) == [1, 2, 3, 4, 5, 10]


def test_one_and_many(docs):
    title = ops.most_frequent(docs, "Name")
    assert (title.value, int(title.first, 16)) == ("A", 1)
    before = contents(docs)
    assert contents(ops.update_one(docs, {"Name": "A"}, {"Platform": "PS4"})) == before | {1: before[1] | {"Platform": "PS4"}}
    many = contents(ops.update_many(docs, {"Name": "A"}, {"Platform": None, "new": 5}))
    assert many == before | {i: before[i] | {"Platform": None, "new": 5} for i in (1, 2, 10)}
    assert ids_of(ops.delete_one(docs, {"Name": "A"})) == [2, 3, 4, 5, 10]
    assert ids_of(ops.delete_many(docs, {"Name": "A"})) == [3, 4, 5]
    for edit in (ops.delete_one, ops.delete_many):
        assert ids_of(edit(docs, {"Name": "nothing"})) == ids_of(docs)
    assert contents(ops.update_one(docs, {"Name": "nothing"}, {"Platform": "X"})) == before
    assert ops.most_frequent(docs.limit(0), "Name") is None


def test_insert_then_delete_restores(docs):
    new = {"Name": "t", "Platform": "PS4", "Year_of_Release": "2016", "unknown": {"ö": [1]}}
    ids = NewIds(docs)
    added = ops.insert(ops.insert(docs, [new] * 2, ids), [new], ids)
    assert ids_of(added) == [1, 2, 3, 4, 5, 10, 11, 12, 13]
    assert contents(added)[12] == new and contents(ops.delete_many(added, {"Name": "t"})) == contents(docs)


def test_new_ids_carry_over_and_end(spark):
    rows = lambda i: spark.createDataFrame([(i, "{}"), ("no hex id", "{}")], f"{ID} string, {DOC} string")
    ids = NewIds(rows("0000000000ffffffffffffff"))
    number = spark.range(2).select(ids.numbered(F.col("id") * ((1 << 48) + 1)).alias("i"))
    assert [r.i for r in number.collect()] == ["000000000100000000000000", "000000000101000000000001"]
    with pytest.raises(ValueError):
        NewIds(rows("f" * 24)).take(1)


def test_documents_round_trip(spark):
    df = spark.createDataFrame([(1, "x", None, 2.5)], "row_id bigint, name string, platform string, s double")
    doc = json.loads(to_documents(df, "row_id").first()[DOC])
    assert doc == {"name": "x", "platform": None, "s": 2.5}


def test_raw_line_document(spark):
    cols = ["Name", "Platform", "Year_of_Release", "Genre", "NA_sales", "EU_sales", "JP_sales", "Other_sales",
            "Critic_Score", "User_Score", "Rating"]
    df = spark.createDataFrame([("Q \"x\"", None, "N/A", "G", " .5", "1,20", "007", "+1", "76.0", "tbd", "E")],
                               ", ".join(f"{c} string" for c in cols))
    doc = json.loads(df.select(raw_line_document().alias("d")).first()["d"])
    assert doc["Name"] == 'Q "x"' and doc["Platform"] is None and doc["Year_of_Release"] == "N/A"
    assert doc["NA_sales"] == 0.5 and doc["EU_sales"] == "1,20" and doc["JP_sales"] == 7
    assert doc["Other_sales"] == 1 and doc["Critic_Score"] == 76.0 and doc["User_Score"] == "tbd"


# Made-up export lines with dirty values.
LINES = [
    (11, "Q", "PS2", "2006.0", "Action", "0.41", "1,20", None, " 2 ", "76", "tbd", None),
    (12, None, None, "N/A", None, None, None, None, None, None, None, "E"),
    (17, "A", "PC", "2006", "Action", "5", "0", "x", None, "76.5", "8.1", "M"),
    (15, "A", "PC", "2007", "Sports", "9", "9", "9", "9", "9", "9", "T"),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(LINES, "row_id bigint, " + ", ".join(f"{c} string" for c in DOC_FIELDS))


def test_loads_append_to_one_collection(docs, lines, tmp_path):
    path = f"{tmp_path}/collection"
    assert contents(save_collection(docs, path)) == contents(docs)
    append_lines(lines, path)
    whole = append_lines(lines, path)
    after = contents(whole)
    assert whole.count() == len(after) == len(DOCS) + 2 * len(LINES)  # all ids differ
    assert {i: after[i] for i in contents(docs)} == contents(docs)
    loaded = [after[i]["EU_sales"] for i in sorted(set(after) - set(contents(docs)))]
    assert sorted(map(str, loaded)) == sorted(["1,20", "None", "0", "9"] * 2)


def test_merge_refreshes_known_games_and_adds_others(docs, lines, tmp_path):
    merged, new = ops.merge_lines(docs, lines, ["row_id"], ["NA_sales", "EU_sales", "JP_sales", "Other_sales"])
    before = contents(docs)
    assert contents(merged) == before | {2: before[2] | {"NA_sales": 5, "EU_sales": 0}}  # the newest line's plain numbers
    assert [r.row_id for r in new.collect()] == [11]
    save_collection(merged, f"{tmp_path}/merged")
    whole = append_lines(new, f"{tmp_path}/merged")
    again, none = ops.merge_lines(whole, lines, ["row_id"], ["NA_sales", "EU_sales", "JP_sales", "Other_sales"])
    assert sorted(again.collect()) == sorted(whole.collect()) and none.count() == 0


def test_only_documents_that_hold_the_text_are_parsed(spark, monkeypatch):
    # Made-up documents; the second writes its title with an escape.
    docs = spark.createDataFrame([("1", '{"Name": "note"}'), ("2", '{"Name": "n\\u006fte"}'), ("3", '{"Name": "other"}'),
                                  ("4", '{"Tag": "note"}'), ("5", None)], f"{ID} string, {DOC} string")
    assert ids_of(ops.find(docs, {"Name": "note"})) == [1, 2]
    assert ids_of(ops.delete_many(docs, {"Name": "note"})) == [3, 4, 5]
    refuse = lambda text: F.when(text.contains("other"), F.raise_error(F.lit("parsed")).cast("string")).otherwise(text)
    monkeypatch.setattr(ops.J, "parse", lambda text: F.try_parse_json(refuse(text)))
    assert ids_of(ops.find(docs, {"Name": "note"})) == [1, 2]


def test_numbers_keep_their_text(spark):
    # Made-up values: valid numbers, numbers to be rewritten, and others.
    values = {"5": "5", "-0.50": "-0.50", "0": "0", " 5 ": "5", "5\n": "5", "007": "7", ".5": "0.5", "5.": "5", "+1": "1", "tbd": None, "1e3": None, "": None}
    rows = spark.createDataFrame([(v,) for v in values], "v string").select("v", J.plain_number("v").alias("a"), J.plain_number(F.col("v")).alias("b"))
    assert {r.v: r.a for r in rows.collect()} == values == {r.v: r.b for r in rows.collect()}
