"""Read and write CSV files for manual coding of free text, partitioned by dataset.

Quoting follows spreadsheet conventions, so commas, quotes, backslashes, line breaks and
leading or trailing whitespace survive a round trip unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory as CSV files with a header."""
    df.write.options(**CSV_OPTIONS).csv(path)


def write_spreadsheets(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory as ``dataset=<name>/*.csv``."""
    df.write.options(**CSV_OPTIONS, quoteAll=True).partitionBy("dataset").csv(path)


def read_spreadsheets(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read ``dataset=<name>/*.csv``. Headers must match the schema but may omit its last fields."""

    def read_csv(ddl: str, header: bool) -> DataFrame:
        reader = spark.read.options(**CSV_OPTIONS, multiLine=True).option(
            "header", header
        )
        return reader.schema(f"{ddl}, dataset string").csv(path)

    columns = StructType.fromDDL(schema).names
    raw_df = read_csv(", ".join(f"{name} string" for name in columns), header=False)
    header = F.first(F.lower(F.concat_ws(",", *columns, F.lit("")))).alias("header")
    headers_df = raw_df.groupBy("_metadata.file_path").agg(header)
    if mismatch := headers_df.filter(
        ~F.lit(f"{','.join(columns)},").startswith(F.col("header"))
    ).first():
        raise ValueError(
            f"CSV header does not conform to {columns} in {mismatch.file_path}"
        )
    return read_csv(schema, header=True).fillna({"dataset": ""})
