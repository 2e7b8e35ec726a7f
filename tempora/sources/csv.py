"""CSV files delivered by suppliers, read with a declared schema.

Files have a header line, dates as YYYY-MM-DD, an empty field for NULL, and
fields quoted (quotes doubled inside) when they hold a comma, quote or line
break. Because a quoted field may span lines, files are read whole, one task
per file; deliveries of many files still spread over the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tempora.sources.tables import read_table, save_and_reload, schema_of

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "mode": "FAILFAST",
}


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files under ``path`` with the declared ``schema``, inferring nothing.

    A line that does not fit the schema fails the read instead of turning
    into NULLs.
    """
    return read_table(spark, path, format="csv", schema=schema, options=CSV_OPTIONS)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files in the layout :func:`read_csv` reads."""
    options = {k: v for k, v in CSV_OPTIONS.items() if k not in ("multiLine", "mode")}
    df.write.mode("errorifexists").options(**options).csv(path)


def load_csv_table(spark: SparkSession, csv_path: str, schema: str, target: str) -> DataFrame:
    """Load CSV files into a typed Parquet table at ``target`` and return it."""
    typed = read_csv(spark, csv_path, schema)
    return save_and_reload(typed.select([f.name for f in schema_of(schema).fields]), target)
