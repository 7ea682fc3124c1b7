"""Preparing text corpora and embeddings for language-model training.

Each module holds one operation on Spark DataFrames; ``jobs`` applies them to
a folder of tables.
"""
