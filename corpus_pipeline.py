"""From raw documents to packed training sequences, in four stages.

1. ``drop_toxic`` removes documents that read as toxic.
2. ``drop_unidentified`` removes documents whose language can't be told.
3. ``drop_near_duplicates`` keeps one document of each near-duplicate group.
4. ``pack_sequences`` tokenises what is left and packs it into sequences.

Every stage takes ``(spark, docs, data_dir)`` and returns a DataFrame.  All but
the last return rows of the documents table with its columns.  ``run`` writes
each stage's rows before the next one reads them, so that a lost executor never
costs more than the stage it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludex.llm import language, packing, simhash, toxicity
from ludex.llm.jobs import tokenizer_file
from ludex.llm.texts import pack_row
from ludex.session import job_dir
from ludex.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that a lexicon learned from the labelled ones does not find toxic."""
    model = toxicity.train_toxicity(docs, read_table(spark, data_dir, "labels"))
    return toxicity.score_toxicity(pack_row(docs), model, ["row"], "row.text").where("predicted = 0").select("row.*")


def drop_unidentified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with a recognised language; those without letters or with an even split between languages go."""
    model = language.train_languages(docs, tokenizer_file("piece_bpe_32k.model"))
    found = language.identify_languages(pack_row(docs), model, ["row"], "row.text")
    return found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") > 0.5)).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group.

    Fingerprints of 3-word shingles within 2 bits make a group.  Rows are told
    apart by id and text together, so unlike documents that share an id both
    stay; of rows that repeat both, one does.
    """
    keyed = pack_row(docs).withColumn("key", F.xxhash64(F.lit("row"), "row.doc_id", "row.text"))
    first = simhash.near_duplicates(keyed, shingle=3, radius=2, id_col="key", text_col="row.text").where("key = component_id").select("key").distinct()
    # The join leaves the rows sorted by key, so numbering them needs no further shuffle.
    number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return keyed.select("key", "row").join(first, "key", "left_semi").withColumn("n", number).where("n = 1").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 2048 tokens."""
    return packing.packed_pieces(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language ID", drop_unidentified),
    ("SimHash near-dedup", drop_near_duplicates),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables; returns what the last one gives."""
    docs, folder = read_table(spark, data_dir, "documents"), job_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
