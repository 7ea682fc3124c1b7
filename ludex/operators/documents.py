"""Find, insert, update and delete whole documents of a collection.

A collection is a table of ``(doc_id, doc)``.  Each operation returns its next
state, which can be changed again or saved; fields it does not name stay as
they are.  A match maps any fields to values and is type-strict: ``"2016"`` is
not ``2016.0``.  NULL or absent values never match, and an empty match fits
every document.  "First" means the smallest ``doc_id``.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ludex.functions import documents as J
from ludex.sources.collection import DOC, ID, NewIds


def matches(doc: Column, match: Mapping[str, object]) -> Column:
    """Whether a parsed document has every listed value, in its JSON type."""
    parts = [J.equals(J.field(doc, name), value) for name, value in match.items()]
    return F.coalesce(reduce(Column.__and__, parts, F.lit(True)), F.lit(False))


def text_matches(text: Column, match: Mapping[str, object]) -> Column:
    """``matches`` on a document's text, which is parsed only if it holds the listed texts.

    A text value stands in a document as it is, unless a backslash escapes
    something there; documents with a backslash are always parsed.
    """
    plain = [f'"{value}"' for value in match.values() if isinstance(value, str) and json.dumps(value, ensure_ascii=False) == f'"{value}"']
    possible = reduce(Column.__and__, [text.contains(value) for value in plain], F.lit(True)) | text.contains("\\")
    return F.when(possible, matches(J.parse(text), match)).otherwise(False)


def find(docs: DataFrame, match: Mapping[str, object]) -> DataFrame:
    """Every matching document, repeats under other ids included."""
    return docs.where(text_matches(F.col(DOC), match))


def first_match(docs: DataFrame, match: Mapping[str, object]) -> str | None:
    """Id of the first matching document."""
    return find(docs, match).agg(F.min(ID)).first()[0]


def most_frequent(docs: DataFrame, field: str) -> Row | None:
    """The most frequent text of a field (ties: the smallest) as ``value``, and the ``first`` document that has it."""
    counts = (docs.select(ID, J.as_string(J.field(J.parse(DOC), field)).alias("value")).where("value IS NOT NULL")
              .groupBy("value").agg(F.count("*").alias("n"), F.min(ID).alias("first")))
    return counts.orderBy(F.desc("n"), "value").select("value", "first").first()


def _changed(docs: DataFrame, hit: Column, changes: Mapping[str, object]) -> DataFrame:
    new = {name: F.lit(json.dumps(value, ensure_ascii=False)) for name, value in changes.items()}
    return docs.withColumn(DOC, F.when(hit, J.with_members(J.parse(DOC), new)).otherwise(F.col(DOC)))


def update_many(docs: DataFrame, match: Mapping[str, object], changes: Mapping[str, object]) -> DataFrame:
    """Set fields on every matching document; no match changes nothing."""
    return _changed(docs, text_matches(F.col(DOC), match), changes)


def update_one(docs: DataFrame, match: Mapping[str, object], changes: Mapping[str, object], first: str | None = None) -> DataFrame:
    """Set fields on the first matching document only; ``first`` is its id where that is known."""
    first = first or first_match(docs, match)
    return docs if first is None else _changed(docs, F.col(ID) == first, changes)


def delete_many(docs: DataFrame, match: Mapping[str, object]) -> DataFrame:
    """Remove every matching document."""
    return docs.where(~text_matches(F.col(DOC), match))


def delete_one(docs: DataFrame, match: Mapping[str, object], first: str | None = None) -> DataFrame:
    """Remove the first matching document only; ``first`` is its id where that is known."""
    first = first or first_match(docs, match)
    return docs if first is None else docs.where(F.col(ID) != first)


def insert(docs: DataFrame, new: Sequence[Mapping[str, object]], ids: NewIds) -> DataFrame:
    """Add documents under new ids, duplicates included."""
    rows = list(zip(ids.take(len(new)), (json.dumps(d, ensure_ascii=False) for d in new)))
    return docs.select(ID, DOC).unionByName(docs.sparkSession.createDataFrame(rows, f"{ID} string, {DOC} string"))


def merge_lines(docs: DataFrame, lines: DataFrame, order: Sequence[str], set_fields: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Bring documents up to date from export lines: the documents' next state, and the lines of games without one.

    A game is a ``Name`` and ``Platform``.  Of its lines the largest by
    ``order`` counts.  Each of the game's documents gets the line's
    ``set_fields`` that are plain numbers; documents that hold these numbers
    already keep their text.
    """
    newest = (lines.where("Name IS NOT NULL AND Platform IS NOT NULL").groupBy("Name", "Platform")
              .agg(F.max_by(F.struct(*[c for c in lines.columns if c not in ("Name", "Platform")]), F.struct(*order)).alias("line"))
              .select("Name", "Platform", "line.*"))
    parsed = docs.select(ID, DOC, J.parse(DOC).alias("__v"))
    text = lambda name: J.as_string(J.field(F.col("__v"), name))
    keyed = parsed.select("*", text("Name").alias("Name"), text("Platform").alias("Platform"))
    numbers = newest.select("Name", "Platform", *[J.plain_number(f).alias(f) for f in set_fields])
    stale = reduce(Column.__or__, [F.col(f).isNotNull() & ~J.as_number(J.field(F.col("__v"), f)).eqNullSafe(F.col(f).cast("double")) for f in set_fields])
    new = {f: F.col(f) for f in set_fields}
    merged = keyed.join(numbers, ["Name", "Platform"], "left").select(
        ID, F.when(stale, J.with_members(F.col("__v"), new)).otherwise(F.col(DOC)).alias(DOC))
    return merged, newest.join(keyed.select("Name", "Platform"), ["Name", "Platform"], "left_anti")
