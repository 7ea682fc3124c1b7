"""The game document collection: typed view, document building, bulk loading.

A collection is a table of ``(doc_id, doc)`` with ``doc`` a JSON object.
Loads append to its folder.  Edits never rewrite it in place: a new state is
saved to a new folder, as Parquet cannot be updated and overwriting a path that
the same plan reads would destroy the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.functions import documents as J

ID = "doc_id"
DOC = "doc"
HALF = (1 << 48) - 1  # the low half of an id

# Fields of a game document, in document order.
DOC_FIELDS = ("Name", "Platform", "Year_of_Release", "Genre", "NA_sales", "EU_sales", "JP_sales",
              "Other_sales", "Critic_Score", "User_Score", "Rating")
SALES_FIELDS = ("NA_sales", "EU_sales", "JP_sales", "Other_sales")
NUMBER_FIELDS = ("Year_of_Release", *SALES_FIELDS, "Critic_Score")

# Typed view columns: (column, document field, JSON type kept).
VIEW_SPEC = (
    ("name", "Name", "string"), ("platform", "Platform", "string"),
    ("year_number", "Year_of_Release", "number"), ("year_text", "Year_of_Release", "string"),
    ("genre", "Genre", "string"),
    ("na_sales", "NA_sales", "number"), ("eu_sales", "EU_sales", "number"),
    ("jp_sales", "JP_sales", "number"), ("other_sales", "Other_sales", "number"),
    ("critic_score", "Critic_Score", "number"), ("user_score", "User_Score", "string"),
    ("rating", "Rating", "string"),
)
VIEW_COLUMNS = (ID, *[c for c, _, _ in VIEW_SPEC])


def document_view(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed columns of each document, keeping the year's JSON type visible, then the columns ``keep``.

    String fields hold the value only when it is a JSON string, number fields
    only when it is a JSON number; ``year_number`` and ``year_text`` split the
    release year by type.  Each document is parsed once.
    """
    parsed = docs.select(ID, *keep, J.parse(DOC).alias("__v"))
    cols = []
    for col, fld, kind in VIEW_SPEC:
        x = J.field(F.col("__v"), fld)
        cols.append((J.as_string(x) if kind == "string" else J.as_number(x)).alias(col))
    return parsed.select(ID, *cols, *keep)


def view_from_canonical(df: DataFrame, fields_col: str, keep: tuple[str, ...] = (ID,)) -> DataFrame:
    """The columns ``keep``, then typed view columns from a ``map<field, canonical JSON value>`` column."""
    m = F.col(fields_col)
    cols = []
    for col, fld, kind in VIEW_SPEC:
        c = F.try_element_at(m, F.lit(fld))
        cols.append((J.canonical_to_string(c) if kind == "string" else J.canonical_to_number(c)).alias(col))
    return df.select(*keep, *cols)


def scan_collection(spark: SparkSession, path: str) -> DataFrame:
    """Read a whole collection table (Parquet folder or file)."""
    return spark.read.parquet(path)


def save_collection(docs: DataFrame, path: str) -> DataFrame:
    """Write a collection to a new folder and read it from there."""
    docs.select(ID, DOC).write.parquet(path)
    return scan_collection(docs.sparkSession, path)


def to_documents(df: DataFrame, id_col: str, cols=None) -> DataFrame:
    """Each row as a field-named JSON document -> ``id_col, doc``; NULLs stay explicit nulls."""
    cols = [c for c in (cols or df.columns) if c != id_col]
    return df.select(id_col, F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias(DOC))


def raw_line_document(fields=DOC_FIELDS, numbers=NUMBER_FIELDS) -> Column:
    """Document text of a raw export line, keyed by the raw names.

    NULL becomes ``null``; number fields holding a plain decimal become JSON
    numbers, every other value stays a JSON string.
    """
    members = []
    for f in fields:
        c = F.col(f)
        if f in numbers:
            members.append((f, F.coalesce(J.plain_number(c), J.json_text(c))))
        else:
            members.append((f, J.json_text(c)))
    return J.json_object(members)


class NewIds:
    """Ids above every one that a collection uses, each given out once.

    An id is 24 hexadecimal digits, 96 bits.  Other ids of the collection take
    no part.  Its largest id is read once, so take new ids from a new object
    after a load.
    """

    def __init__(self, docs: DataFrame):
        largest = docs.agg(F.max(F.when(F.col(ID).rlike(J.HEX_ID), F.col(ID)))).first()[0]
        self.next = int(largest, 16) + 1 if largest else 1

    def take(self, n: int) -> list[str]:
        """The next ``n`` ids."""
        if self.next + n > 1 << 96:
            raise ValueError("the collection has no ids left above its largest one")
        self.next += n
        return [f"{i:024x}" for i in range(self.next - n, self.next)]

    def numbered(self, number: Column) -> Column:
        """The id at a distance from the next one; ``number`` is a long from 0."""
        if self.next + (1 << 63) > 1 << 96:
            raise ValueError("the collection has no room for a load above its largest id")
        low = F.lit(self.next & HALF) + number.bitwiseAND(F.lit(HALF))
        high = F.lit(self.next >> 48) + F.shiftright(number, 48) + F.shiftright(low, 48)
        half = lambda x: F.lpad(F.lower(F.hex(x)), 12, "0")
        return F.concat(half(high), half(low.bitwiseAND(F.lit(HALF))))


def append_lines(lines: DataFrame, path: str) -> DataFrame:
    """Add every export line to the collection at ``path`` as a new document; returns the whole collection.

    Documents already there are not rewritten.  Loading the same lines again
    adds them again under other ids, as a plain bulk insert does.
    """
    spark = lines.sparkSession
    ids = NewIds(scan_collection(spark, path))
    lines.select(ids.numbered(F.monotonically_increasing_id()).alias(ID), raw_line_document().alias(DOC)).write.mode("append").parquet(path)
    return scan_collection(spark, path)
