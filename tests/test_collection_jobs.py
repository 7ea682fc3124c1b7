"""Collection jobs on a small made-up export and collection, against a plain model of each."""

import json
from datetime import datetime

import pytest
from ludex.plans import collection
from ludex.sources.collection import DOC_FIELDS
from ludex.sources.tables import EXPORT_COLUMNS

# Made-up documents and export lines: fields outside the view, a repeated game, a late line, missing names.
DOCS = [
    ("000000000000000000000001", {"Name": "A", "Platform": "PS4", "Year_of_Release": "2016", "NA_sales": 1.0, "note": ["kept"]}),
    ("000000000000000000000002", {"Name": "A", "Platform": "PS4", "NA_sales": "1"}),
    ("00000000000000000000000b", {"Name": "test-note-1", "Platform": "PC", "Year_of_Release": "2016"}),
    ("00000000000000000000000c", {"Platform": "PS5", "EU_sales": None}),
]
LINES = [
    (1, "A", "PS4", "2016", "Action", "3", "tbd", None, "0.5", "70", "8", "E", 2),
    (2, "A", "PS4", "2016", "Action", "4", "1", "1", "1", "70", "8", "E", 1),
    (3, "B", "PC", "N/A", None, "1,5", "0.1", "0", "0", None, None, None, 3),
    (4, None, "PC", "2016.0", None, "1", "1", "1", "1", None, None, None, 4),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, json.dumps(d)) for i, d in DOCS], "doc_id string, doc string").write.parquet(f"{path}/game_docs.parquet")
    rows = [(*r[:12], "file", datetime(2017, 1, r[12])) for r in LINES]
    schema = "row_id long, " + ", ".join(f"{c} string" for c in EXPORT_COLUMNS) + ", source_file string, loaded_at timestamp_ntz"
    spark.createDataFrame(rows, schema).write.parquet(f"{path}/game_rows.parquet")
    return path


def as_document(line):
    numbers = {"Year_of_Release", "NA_sales", "EU_sales", "JP_sales", "Other_sales", "Critic_Score"}

    def value(name, text):
        try:
            return float(text) if name in numbers else text
        except (TypeError, ValueError):
            return text
    return {f: value(f, text) for f, text in zip(DOC_FIELDS, line[1:12])}


def texts(docs):
    return sorted(json.dumps(d, sort_keys=True) for d in docs)


def read_back(rows):
    return texts(json.loads(r.doc, parse_int=float) for r in rows)


def test_session(spark, folder):
    rows = collection.collection_session(spark, folder).collect()
    held = [d for _, d in DOCS] + [as_document(r) for r in LINES] * 2
    note = lambda name, **changes: {"Name": name, **collection.NEW_GAME, **changes}
    year = [d for d in held if d.get("Year_of_Release") == "2016"]
    assert [d["Name"] for d in year] == ["A", "test-note-1"]
    notes = [note("test-note"), note("test-note-1"), note("test-note-1"), note("test-note-2")]
    want = {
        3: [note("test-note")],
        4: year + notes,
        5: [d for d in held if d.get("Platform") == "PS4"] + notes,
        6: [d for d in held if d.get("Platform") == "PS5"] + [{**year[1], "Platform": "PS5"}] + [note("test-note-1", Platform="PS5")] * 2,
        7: [year[0], {**year[1], "Platform": "PS5"}] + [note("test-note-1", Platform="PS5")] * 2 + [note("test-note-2")],
        8: [year[0], note("test-note-2")],
        9: [year[0]],
    }
    for step, docs in want.items():
        assert read_back(r for r in rows if r.step == step) == texts(docs), step
    assert next(r for r in rows if r.step == 9).year_text == "2016"


def test_merge(spark, folder):
    rows = collection.merge_export_into_collection(spark, folder).collect()
    newest = {"NA_sales": 3.0, "Other_sales": 0.5}
    want = [DOCS[0][1] | newest, DOCS[1][1] | newest, DOCS[2][1], DOCS[3][1], as_document(LINES[2])]
    assert read_back(rows) == texts(want) and len({r.doc_id for r in rows}) == len(rows)
    assert {i for i, _ in DOCS} <= {r.doc_id for r in rows}


def test_seed(spark, folder):
    rows = collection.seed_collection(spark, folder).collect()
    assert len(rows) == len({r.doc_id for r in rows}) == len(DOCS) + len(LINES)
    assert [r.year_text for r in rows if r.name == "B"] == ["N/A"]
