"""The operations of this package applied to a folder of tables.

Every job is ``job(spark, data_dir) -> DataFrame`` over whole tables and whole
texts.  Folds of the data for learning are drawn by a checksum of the document
id, so that they stay the same in every run.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm import ann, bpe, infilling, language, lexical, licenses, ngram_lm, packing, sharding, simhash, topk, toxicity
from ludex.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A public tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(folds: int) -> Column:
    """Whether a document is kept from learning: one fold in ``folds``, by its id's checksum.

    A document without an id is not held out.
    """
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0, F.lit(False))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a trigram model of nine tenths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", held_out(10).alias("held_out"))
    model = ngram_lm.train_ngrams(docs, ~F.col("held_out"), order=3)
    return ngram_lm.score_texts(docs, model, ["doc_id", "held_out"])


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2048."""
    return packing.packed_pieces(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", held_out(5).alias("held_out"))
    model = language.train_languages(docs.where(~F.col("held_out")), tokenizer_file("piece_bpe_32k.model"))
    return language.identify_languages(docs, model, ["doc_id", "held_out"])


def document_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document's byte-level BPE encoding and its round trip."""
    return bpe.encoding_digests(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle=3, radius=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", held_out(5).alias("held_out"))
    labels = read_table(spark, data_dir, "labels").where(~held_out(5))
    model = toxicity.train_toxicity(docs.where(~F.col("held_out")), labels)
    return toxicity.score_toxicity(docs, model, ["doc_id", "held_out"])


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of equally many documents, with copies of a text kept together."""
    return sharding.shard_documents(read_table(spark, data_dir, "documents"), shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence texts and licence notices among all documents."""
    return licenses.license_notices(read_table(spark, data_dir, "documents"), licenses.known_licenses(spark))


def top_embedding_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest integer inner products of every hundredth embedding, exactly."""
    return topk.top_scores(read_table(spark, data_dir, "embeddings"), F.col("id") % 100 == 0)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """About the twenty nearest embeddings of every twentieth one."""
    return ann.nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("id") % 20 == 0)


def documents_for_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, to find where the benchmark has leaked."""
    return lexical.best_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def infilling_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is rearranged for infilling, with digests of the result and of the text restored from it."""
    restored = infilling.restore_texts(infilling.fill_in_middle(read_table(spark, data_dir, "documents")))
    return restored.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                           F.sha2(F.col("restored").cast("binary"), 256).alias("restored_sha256"))
