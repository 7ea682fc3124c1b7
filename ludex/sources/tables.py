"""Reading the three inputs of the sales data set from a folder of Parquet tables.

* ``game_rows``   -- one row per line of the sales export, every value as text
* ``game_docs``   -- the document collection, ``(doc_id, doc JSON)``
* ``doc_changes`` -- the ordered change log against the collection
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The export header, in file order.
EXPORT_COLUMNS = (
    "Name", "Platform", "Year_of_Release", "Genre",
    "NA_sales", "EU_sales", "JP_sales", "Other_sales",
    "Critic_Score", "User_Score", "Rating",
)

ROW_ID = "row_id"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table of the data set by name."""
    return spark.read.parquet(table_path(data_dir, name))


def read_game_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "game_rows")


def read_game_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "game_docs")


def read_doc_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "doc_changes")


def require_columns(df: DataFrame, columns, what: str = "input") -> None:
    """Fail fast when a header lacks any expected column."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks column(s) {missing}; found {df.columns}")
