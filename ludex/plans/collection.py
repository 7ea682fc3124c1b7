"""Jobs over the game document collection (``game_docs``) and its change log (``doc_changes``).

Every job returns documents in the typed document view of
``ludex.sources.collection.document_view``.  Mutating jobs return the whole
next state of the collection.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.operators import changes as log_ops
from ludex.operators import documents as ops
from ludex.operators import ranking
from ludex.operators.search import search_documents
from ludex.plans.cleaning import clean_rows
from ludex.session import job_dir
from ludex.sources.collection import (DOC, ID, SALES_FIELDS, VIEW_COLUMNS, NewIds, append_lines, document_view, save_collection,
                                      to_documents)
from ludex.sources.tables import read_doc_changes, read_game_docs, read_game_rows

# The document the collection jobs insert (as a client would send it).
NEW_GAME = {"Platform": "PS4", "Year_of_Release": "2016", "Genre": "Sports", "NA_sales": 0.0,
            "EU_sales": 0.0, "JP_sales": 0.0, "Other_sales": 0.0, "Critic_Score": 100.0,
            "User_Score": "5.1", "Rating": "E"}
NOTE = [{"Name": "test-note", **NEW_GAME}]
NOTES = [{"Name": n, **NEW_GAME} for n in ("test-note-1", "test-note-2", "test-note-1")]
FIRST_N = 5
POSITION = 4


def scan_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole collection as typed columns, the year split by JSON type."""
    return document_view(read_game_docs(spark, data_dir))


def _docs_and_title(spark: SparkSession, data_dir: str):
    """The collection, a match for its most frequent title, and the first document that has it."""
    docs = read_game_docs(spark, data_dir)
    title = ops.most_frequent(docs, "Name")
    return docs, {"Name": title and title.value}, title and title.first


def find_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document titled like the collection's most frequent title."""
    docs, title, _ = _docs_and_title(spark, data_dir)
    return document_view(ops.find(docs, title))


def find_year_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose release year is the JSON string ``"2016"`` (numbers do not match)."""
    return document_view(ops.find(read_game_docs(spark, data_dir), {"Year_of_Release": "2016"}))


def insert_one_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collection after adding one new document with a fresh id."""
    docs = read_game_docs(spark, data_dir)
    return document_view(ops.insert(docs, NOTE, NewIds(docs)))


def insert_many_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collection after adding a batch of three documents, duplicates kept."""
    docs = read_game_docs(spark, data_dir)
    return document_view(ops.insert(docs, NOTES, NewIds(docs)))


def update_one_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collection after moving the first document of the most frequent title to PS4."""
    docs, title, first = _docs_and_title(spark, data_dir)
    return document_view(ops.update_one(docs, title, {"Platform": "PS4"}, first))


def update_many_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collection after moving every document of the most frequent title to PS5."""
    docs, title, _ = _docs_and_title(spark, data_dir)
    return document_view(ops.update_many(docs, title, {"Platform": "PS5"}))


def delete_one_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collection without the first document of the most frequent title."""
    docs, title, first = _docs_and_title(spark, data_dir)
    return document_view(ops.delete_one(docs, title, first))


def delete_many_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collection without any document of the most frequent title."""
    docs, title, _ = _docs_and_title(spark, data_dir)
    return document_view(ops.delete_many(docs, title))


def collection_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """A session of loads and edits on whole documents: what each step reads back, as ``step``, the view and ``doc``.

    The export is loaded twice into a copy of the collection, new documents are
    inserted, changed and removed, and the final state is saved beside it.
    """
    folder = job_dir(spark, "collection_session")
    save_collection(read_game_docs(spark, data_dir), f"{folder}/collection")
    for _ in range(2):
        docs = append_lines(read_game_rows(spark, data_dir), f"{folder}/collection")
    ids = NewIds(docs)
    edits = [
        (lambda d: ops.insert(d, NOTE, ids), {"Name": "test-note"}),
        (lambda d: ops.insert(d, NOTES, ids), {"Year_of_Release": "2016"}),
        (lambda d: ops.update_one(d, {"Name": "test-note-2"}, {"Platform": "PS4"}), {"Platform": "PS4"}),
        (lambda d: ops.update_many(d, {"Name": "test-note-1"}, {"Platform": "PS5"}), {"Platform": "PS5"}),
        (lambda d: ops.delete_one(d, {"Name": "test-note"}), {"Year_of_Release": "2016"}),
        (lambda d: ops.delete_many(d, {"Name": "test-note-1"}), {"Year_of_Release": "2016"}),
        (lambda d: ops.delete_many(d, {"Name": "test-note-2"}), {"Year_of_Release": "2016"}),
    ]
    found = []
    for step, (edit, match) in enumerate(edits, start=3):
        docs = edit(docs)
        found.append(document_view(ops.find(docs, match), keep=(DOC,)).select(F.lit(step).alias("step"), "*"))
    save_collection(docs, f"{folder}/final")
    return reduce(DataFrame.unionByName, found)


def merge_export_into_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collection brought up to date from the export, as view and ``doc``.

    Known games get the sales of their newest line, games without a document
    get one.  The merged collection is saved, and merging the same export again
    changes nothing.
    """
    folder = job_dir(spark, "merge_export")
    merged, new = ops.merge_lines(read_game_docs(spark, data_dir), read_game_rows(spark, data_dir), ("loaded_at", "row_id"), SALES_FIELDS)
    save_collection(merged, f"{folder}/collection")
    return document_view(append_lines(new, f"{folder}/collection"), keep=(DOC,))


def first_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five documents with the smallest ids."""
    return ranking.first_n(scan_collection(spark, data_dir), ID, FIRST_N)


def document_at_position(spark: SparkSession, data_dir: str, position: int = POSITION) -> DataFrame:
    """The document at a zero-based position in id order; empty past the end."""
    return ranking.row_at(scan_collection(spark, data_dir), position, ID)


def rows_to_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean row as a JSON document of its columns, NULLs kept as explicit nulls."""
    return to_documents(clean_rows(spark, data_dir), "row_id")


def seed_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collection after loading every export line into it as a new document.

    The job works on a copy of the given collection in its own folder; the load
    appends to that and rewrites nothing.
    """
    folder = job_dir(spark, "seed_collection")
    save_collection(read_game_docs(spark, data_dir), f"{folder}/collection")
    return document_view(append_lines(read_game_rows(spark, data_dir), f"{folder}/collection"))


def invalid_doc_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change requests that cannot be applied, with the reason, written to a quarantine table."""
    out = job_dir(spark, "invalid_doc_changes")
    log_ops.invalid_requests(read_doc_changes(spark, data_dir)).write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def run_change_replay(spark: SparkSession, docs: DataFrame, log: DataFrame, out: str) -> log_ops.ReplayResult:
    """Replay ``log`` on ``docs`` and write the final collection, the quarantine and the
    per-request report under ``out``; the returned frames read those tables."""
    result = log_ops.replay(spark, docs, log)
    result.quarantine.write.parquet(f"{out}/quarantine")
    result.report.write.parquet(f"{out}/report")
    result.collection.write.parquet(f"{out}/collection")
    result.release()
    collection = spark.read.parquet(f"{out}/collection")
    return log_ops.ReplayResult(collection=collection, view=document_view(collection),
                                report=spark.read.parquet(f"{out}/report"),
                                quarantine=spark.read.parquet(f"{out}/quarantine"), rounds=result.rounds)


def doc_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid change request: documents its filter matched and documents it changed.

    -> ``change_id, op, n_matched, n_changed`` from a full replay of the log;
    an insert counts the documents it added (an id already present is not
    added again).  Invalid requests are left out (see ``invalid_doc_changes``).
    """
    out = job_dir(spark, "doc_change_report")
    return run_change_replay(spark, read_game_docs(spark, data_dir), read_doc_changes(spark, data_dir), out).report


def apply_doc_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collection after replaying the whole change log in change order."""
    out = job_dir(spark, "apply_doc_changes")
    result = run_change_replay(spark, read_game_docs(spark, data_dir), read_doc_changes(spark, data_dir), out)
    return result.view


def document_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state each document had while the change log was applied, for audit and undo.

    ``from_change`` and ``to_change`` are the requests that made and ended a
    state, NULL if it stood from the beginning or still holds.
    """
    out = job_dir(spark, "document_versions")
    result = log_ops.replay(spark, read_game_docs(spark, data_dir), read_doc_changes(spark, data_dir), history=True)
    result.versions.write.parquet(f"{out}/versions")
    result.release()
    return spark.read.parquet(f"{out}/versions")


def search_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each different filter of the change log finds in the collection as it stands, as view and ``doc``."""
    found = search_documents(read_game_docs(spark, data_dir), read_doc_changes(spark, data_dir))
    return document_view(found, keep=("filter", DOC)).select("filter", *VIEW_COLUMNS, DOC)


# ---------------------------------------------------------------- SQL (DuckDB) over game_docs

def _doc_view_sql() -> str:
    def s(f):
        return f"CASE WHEN json_type(doc, '$.\"{f}\"') = 'VARCHAR' THEN json_extract_string(doc, '$.\"{f}\"') END"

    def n(f):
        return (f"CASE WHEN json_type(doc, '$.\"{f}\"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') "
                f"THEN CAST(json_extract(doc, '$.\"{f}\"') AS DOUBLE) END")
    return f"""SELECT doc_id, {s('Name')} AS name, {s('Platform')} AS platform,
  {n('Year_of_Release')} AS year_number, {s('Year_of_Release')} AS year_text, {s('Genre')} AS genre,
  {n('NA_sales')} AS na_sales, {n('EU_sales')} AS eu_sales, {n('JP_sales')} AS jp_sales,
  {n('Other_sales')} AS other_sales, {n('Critic_Score')} AS critic_score,
  {s('User_Score')} AS user_score, {s('Rating')} AS rating
FROM game_docs"""


DOC_VIEW_CTE = f"""WITH v AS ({_doc_view_sql()}),
title AS (SELECT name FROM v WHERE name IS NOT NULL GROUP BY name ORDER BY count(*) DESC, name ASC LIMIT 1),
first AS (SELECT min(doc_id) AS doc_id FROM v WHERE name = (SELECT name FROM title))"""
VIEW_COLS = ", ".join(VIEW_COLUMNS)

SCAN_COLLECTION_SQL = _doc_view_sql()
FIND_DOCUMENTS_SQL = f"{DOC_VIEW_CTE}\nSELECT {VIEW_COLS} FROM v WHERE name = (SELECT name FROM title)"
FIND_YEAR_TYPED_SQL = f"{DOC_VIEW_CTE}\nSELECT {VIEW_COLS} FROM v WHERE year_text = '2016'"
UPDATE_ONE_DOCUMENT_SQL = f"""{DOC_VIEW_CTE}
SELECT {VIEW_COLS.replace('platform', "CASE WHEN doc_id = (SELECT doc_id FROM first) THEN 'PS4' ELSE platform END AS platform")} FROM v"""
UPDATE_MANY_DOCUMENTS_SQL = f"""{DOC_VIEW_CTE}
SELECT {VIEW_COLS.replace('platform', "CASE WHEN name = (SELECT name FROM title) THEN 'PS5' ELSE platform END AS platform")} FROM v"""
DELETE_ONE_DOCUMENT_SQL = f"{DOC_VIEW_CTE}\nSELECT {VIEW_COLS} FROM v WHERE doc_id <> (SELECT doc_id FROM first) OR (SELECT doc_id FROM first) IS NULL"
DELETE_MANY_DOCUMENTS_SQL = (f"{DOC_VIEW_CTE}\nSELECT {VIEW_COLS} FROM v "
                             "WHERE name IS NULL OR name <> (SELECT name FROM title) OR (SELECT name FROM title) IS NULL")
FIRST_DOCUMENTS_SQL = f"{DOC_VIEW_CTE}\nSELECT {VIEW_COLS} FROM v ORDER BY doc_id LIMIT {FIRST_N}"
DOCUMENT_AT_POSITION_SQL = f"{DOC_VIEW_CTE}\nSELECT {VIEW_COLS} FROM v ORDER BY doc_id LIMIT 1 OFFSET {POSITION}"
