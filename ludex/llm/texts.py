"""Running per-text Python work in Arrow batches next to Spark's own columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

# Texts handled at once; bounds a worker's memory whatever the batch size is.
TEXTS_AT_ONCE = 256

class WordCache:
    """Values of the words seen lately.

    Two generations of at most ``most / 2`` words each: when the recent one is
    full it becomes the older one, and words still in use move over.
    """

    def __init__(self, most: int):
        self.most = most
        self.recent: dict = {}
        self.older: dict = {}

    def values_of(self, split: list[list], make: Callable[[list], Iterable]) -> Callable:
        """A lookup that holds every word of ``split``; ``make`` gives the values of new words."""
        words = set().union(*split)
        new = words.difference(self.recent)
        if len(self.recent) + len(new) > self.most // 2:
            self.older, self.recent, new = self.recent, {}, words
        self.recent.update((w, self.older[w]) for w in new if w in self.older)
        new = [w for w in new if w not in self.recent]
        self.recent.update(zip(new, make(new)))
        return self.recent.__getitem__


Compute = Callable[[list], tuple[np.ndarray | None, list]]


def text_slices(batches: Iterable[pa.RecordBatch], rows: int = TEXTS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The batches cut into slices of at most ``rows`` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def map_texts(docs: DataFrame, keep: Sequence[str], fields: Sequence[T.StructField],
              make: Callable[[], Compute], text_col: str = "text") -> DataFrame:
    """Columns ``keep`` of every row, plus ``fields`` computed from its text.

    ``make`` runs once in each task and returns a function of a list of texts
    (``None`` for null).  That function returns one value list per field and,
    in front of them, the index of the text each value belongs to, or ``None``
    when there is exactly one value for each text.  A column of ``keep`` with
    the name of a new field gives way to the new field.  ``text_col`` may name
    a field of a kept struct, as in ``row.text``.
    """
    names = {f.name for f in fields}
    keep = [c for c in keep if c not in names]
    struct, _, field = text_col.rpartition(".")
    columns = [docs[c].alias(f"k{i}") for i, c in enumerate(keep)]
    source = docs.select(*columns, *([] if struct in keep else [F.col(text_col).cast("string").alias("text")]))
    schema = T.StructType([T.StructField(c, docs.schema[c].dataType) for c in keep] + list(fields))
    arrow = [to_arrow_type(f.dataType) for f in fields]
    labels = schema.names

    def run(batches):
        compute = make()
        for part in text_slices(batches):
            texts = part.column(keep.index(struct)).field(field) if struct in keep else part.column(len(keep))
            index, columns = compute(texts.to_pylist())
            kept = part.columns[:len(keep)]
            if index is not None:
                kept = [c.take(pa.array(index)) for c in kept]
            made = [pa.array(c, type=t) for c, t in zip(columns, arrow)]
            yield pa.RecordBatch.from_arrays(kept + made, labels)

    return source.mapInArrow(run, schema)


def pack_row(docs: DataFrame) -> DataFrame:
    """The table as one struct column ``row``.

    A step that adds columns of its own then cannot clash with the table's
    names; ``select("row.*")`` brings the table back.
    """
    return docs.select(F.struct(*docs.columns).alias("row"))
