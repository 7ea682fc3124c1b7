"""CSV ingestion of sales exports.

``read_export_csv`` reads with a declared all-text schema, the way the export
is meant to be consumed: nothing is parsed, so dirty values survive to the
cleaning step.  ``read_csv_inferred`` lets Spark infer column types, the way a
typed file reader would; a column holding ``tbd`` then stays text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ludex.sources.tables import EXPORT_COLUMNS, ROW_ID

EXPORT_SCHEMA = StructType([StructField(c, StringType(), True) for c in EXPORT_COLUMNS])


def read_export_csv(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read a headed export CSV file, or all files below a folder, as text.

    Empty or blank fields become NULL, and each line gets a ``row_id`` that is
    unique over all files.  Every file must have exactly the eleven export
    columns, in order.  The first header is checked at once; a file with another
    one fails the job that reads it, so values never move between columns.

    Fields may hold line breaks.  Where none do, ``multiline=False`` lets Spark
    split large files.
    """
    reader = (spark.read.option("header", True).option("escape", '"')
              .option("multiLine", multiline).option("recursiveFileLookup", True))
    header = reader.csv(path).columns
    if header != list(EXPORT_COLUMNS):
        raise ValueError(f"export header is {header}, not {list(EXPORT_COLUMNS)}")
    lines = reader.option("enforceSchema", False).schema(EXPORT_SCHEMA).csv(path)
    return lines.select(F.monotonically_increasing_id().alias(ROW_ID),
                        *[F.when(~F.col(c).rlike(r"^\s*$"), F.col(c)).alias(c) for c in EXPORT_COLUMNS])


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed CSV inferring types from the values (costs an extra pass)."""
    return (spark.read.option("header", True).option("escape", '"')
            .option("inferSchema", True).csv(path))
