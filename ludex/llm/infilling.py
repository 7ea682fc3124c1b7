"""Rearranging texts so that a model learns to fill in their middle, and back.

A text is cut twice, into prefix, middle and suffix, and its parts are written
behind marks in another order: prefix, suffix, middle or suffix, prefix, middle.

The texts of a batch lie in one row of bytes.  A scan over it finds the cuts.
Between cuts all bytes move by the same distance, so the changes of distance at
the cuts, added up from left to right, say for every byte how far it moves, and
one scatter writes the whole batch.  Restoring finds the marks and gathers the
bytes back the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludex.llm.wordhash import text_blocks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Order of the parts in the output; parts are numbered prefix 0, middle 1, suffix 2.
ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
MARKS = {0: PREFIX, 1: MIDDLE, 2: SUFFIX}
MARK = 3
BYTES_AT_ONCE = 1 << 20


def byte_places(data: np.ndarray, characters: np.ndarray) -> np.ndarray:
    """Where the given characters of UTF-8 ``data`` begin, counted from 0 in rising order; past the end: its length."""
    places, before = np.full(len(characters), len(data)), 0
    for at in range(0, len(data), BYTES_AT_ONCE):
        heads = np.flatnonzero((data[at:at + BYTES_AT_ONCE] & 0xC0) != 0x80)
        here = slice(*np.searchsorted(characters, (before, before + len(heads))))
        places[here] = at + heads[characters[here] - before]
        before += len(heads)
    return places


def moves(places: np.ndarray, distances: np.ndarray, n: int):
    """For each stretch of ``n`` bytes, its slice and where its bytes move.

    From each of the rising ``places`` on, bytes move by that entry of ``distances``.
    """
    changes = np.diff(distances, prepend=0)
    moved = 0
    for at in range(0, n, BYTES_AT_ONCE):
        end = min(n, at + BYTES_AT_ONCE)
        here = slice(*np.searchsorted(places, (at, end)))
        steps = np.zeros(end - at, np.int64)
        np.add.at(steps, places[here] - at, changes[here])
        steps[0] += moved
        to = np.cumsum(steps)
        moved = to[-1]
        yield slice(at, end), to + np.arange(at, end)


def layout(form: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each part of each text begins in the output, and where each output begins.

    ``sizes`` has one row for each text: bytes of prefix, middle and suffix.
    """
    marked = form != "plain"
    ends = np.concatenate(([0], np.cumsum(sizes.sum(axis=1) + 3 * MARK * marked)))
    starts = ends[:-1, None] + np.cumsum(sizes, axis=1) - sizes
    for name, order in ORDERS.items():
        rows = np.flatnonzero(form == name)
        at = ends[rows]
        for part in order:
            starts[rows, part] = at + MARK
            at = at + MARK + sizes[rows, part]
    return starts, ends


def scatter(data: np.ndarray, offsets: np.ndarray, form: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Output bytes and offsets of texts cut at the byte places ``cuts``, two for each text."""
    edges = np.column_stack((offsets[:-1], cuts, offsets[1:]))
    starts, ends = layout(form, np.diff(edges, axis=1))
    out = np.empty(ends[-1], np.uint8)
    for part, to in moves(edges[:, :3].ravel(), (starts - edges[:, :3]).ravel(), len(data)):
        out[to] = data[part]
    for part, mark in MARKS.items():
        out[starts[form != "plain", part][:, None] - MARK + np.arange(MARK)] = np.frombuffer(mark.encode(), np.uint8)
    return out, ends


def gather(data: np.ndarray, offsets: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of the texts from which ``scatter`` made ``data``."""
    marked = np.flatnonzero(form != "plain")
    starts, ends = np.repeat(offsets[:-1, None], 3, axis=1), np.repeat(offsets[1:, None], 3, axis=1)
    starts[:, 1:] = ends[:, :2] = offsets[1:, None]  # a plain text is all prefix
    for part, mark in MARKS.items():
        found = np.flatnonzero((data[:-2] == ord(mark[0])) & (data[1:-1] == ord(mark[1])) & (data[2:] == ord(mark[2])))
        text = np.searchsorted(offsets, found, "right") - 1
        starts[marked, part] = found[(form[text] != "plain") & (found + MARK <= offsets[text + 1])] + MARK
    for name, order in ORDERS.items():
        rows = np.flatnonzero(form == name)
        for part, after in zip(order, order[1:]):
            ends[rows, part] = starts[rows, after] - MARK
        ends[rows, order[-1]] = offsets[rows + 1]
    sizes = ends - starts
    edges = np.concatenate(([0], np.cumsum(sizes)))
    out = np.empty(edges[-1], np.uint8)
    for part, source in moves(edges[:-1], starts.ravel() - edges[:-1], len(out)):
        out[part] = data[source]
    return out, edges[::3]


def rewrite_texts(table: DataFrame, text_col: str, needs: Sequence[str], out_col: str,
                  rewrite: Callable[..., tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """The table with one more text column, made by ``rewrite`` from the bytes of many texts and the columns ``needs``.

    A column that has the new one's name gives way to it.
    """
    table = table.drop(out_col)
    at = table.columns.index(text_col)
    schema = T.StructType([*table.schema.fields, T.StructField(out_col, T.StringType())])

    def run(batches):
        for batch in batches:
            for rows, data, offsets in text_blocks([batch], at):
                out, ends = rewrite(data, offsets, *(rows.column(c).to_numpy(zero_copy_only=False) for c in needs))
                made = pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(out))
                yield pa.RecordBatch.from_arrays([*rows.columns, made.cast(pa.string())], schema.names)

    return table.mapInArrow(run, schema)


def draw(key: Column, group: int) -> Column:
    """The number in the given group of eight hexadecimal digits of a key's SHA-256."""
    return F.conv(F.substring(F.sha2(key.cast("binary"), 256), 8 * group + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, seed: int = 1, changed: int = 90, suffix_first: int = 20, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Each text rearranged: doc_id, n, form, prefix_chars, middle_chars, output.

    ``changed`` of a hundred texts are cut at two places, drawn from the seed and
    the id; ``suffix_first`` of a hundred of those get the form ``spm``, the
    others ``psm``.  The rest stays ``plain``, as do empty texts and those that
    hold a mark already; their part lengths are null.  ``n`` and the lengths
    count code points.  Null texts count as empty, rows without an id are drawn
    alike, and repeated rows come out alike.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text")).withColumn("n", F.length("text").cast("long"))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    one, two = (F.pmod(draw(key, i), F.col("n") + 1) for i in (0, 1))
    plain = (F.col("n") == 0) | F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    rows = rows.select("doc_id", "text", "n", F.least(one, two).alias("first"), F.greatest(one, two).alias("second"),
                       F.when(plain | (draw(key, 2) % 100 >= changed), "plain").when(draw(key, 3) % 100 < suffix_first, "spm").otherwise("psm").alias("form"))

    def rewrite(data, offsets, form, n, first, second):
        before = np.cumsum(n) - n
        cuts = byte_places(data, np.column_stack((before + first, before + second)).ravel()).reshape(-1, 2)
        return scatter(data, offsets, form, cuts)

    made = rewrite_texts(rows, "text", ["form", "n", "first", "second"], "output", rewrite)
    cut = F.col("form") != "plain"
    return made.select(F.col("doc_id").alias(id_col), "n", "form", F.when(cut, F.col("first")).alias("prefix_chars"),
                       F.when(cut, F.col("second") - F.col("first")).alias("middle_chars"), "output")


def restore_texts(filled: DataFrame, output_col: str = "output", form_col: str = "form", restored_col: str = "restored") -> DataFrame:
    """The table with the texts that ``fill_in_middle`` began from, read off its outputs and their forms."""
    return rewrite_texts(filled, output_col, [form_col], restored_col, gather)


INFILLING_SQL = """WITH t AS (SELECT doc_id, coalesce(text, '') AS text, sha256('1:' || doc_id) AS h FROM documents),
d AS (SELECT doc_id, text, length(text) AS n, CAST('0x' || h[1:8] AS BIGINT) % (length(text) + 1) AS a,
  CAST('0x' || h[9:16] AS BIGINT) % (length(text) + 1) AS b,
  CASE WHEN text = '' OR contains(text, '<P>') OR contains(text, '<S>') OR contains(text, '<M>') OR CAST('0x' || h[17:24] AS BIGINT) % 100 >= 90
    THEN 'plain' WHEN CAST('0x' || h[25:32] AS BIGINT) % 100 < 20 THEN 'spm' ELSE 'psm' END AS form FROM t),
p AS (SELECT *, substring(text, 1, least(a, b)) AS prefix, substring(text, least(a, b) + 1, greatest(a, b) - least(a, b)) AS middle,
  substring(text, greatest(a, b) + 1) AS suffix FROM d)
SELECT doc_id, n, form, CASE WHEN form <> 'plain' THEN least(a, b) END AS prefix_chars,
  CASE WHEN form <> 'plain' THEN greatest(a, b) - least(a, b) END AS middle_chars,
  sha256(CASE form WHEN 'plain' THEN text WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
    ELSE '<S>' || suffix || '<P>' || prefix || '<M>' || middle END) AS output_sha256, sha256(text) AS restored_sha256
FROM p"""
