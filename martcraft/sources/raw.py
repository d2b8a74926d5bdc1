"""Raw table readers.

Raw tables land either as Parquet (``<root>/<table>.parquet``, one file or a
folder of files) or as CSV exports.  Every read declares its schema, so a change
upstream shows up as NULLs in staging rather than as a silently different type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from martcraft.schemas import CATEGORY_LOOKUP, RAW_SCHEMAS, all_text

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)


def table_path(root: str, table: str) -> str:
    """Where a raw table lives under a landing folder."""
    return f"{root.rstrip('/')}/{table}.parquet"


def read_raw_table(
    spark: SparkSession, root: str, table: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read one raw Parquet table with its declared schema.

    Filters and column selections applied later reach the Parquet scan
    (``PushedFilters`` / ``ReadSchema`` in the plan).
    """
    if schema is None:
        if table not in RAW_SCHEMAS:
            raise KeyError(f"unknown raw table {table!r}; pass a schema")
        schema = RAW_SCHEMAS[table]
    return spark.read.schema(schema).parquet(table_path(root, table))


def _csv_reader(spark: SparkSession, schema: T.StructType, multiline: bool):
    # RFC 4180 style: double-quoted fields, inner quotes doubled, empty field -> NULL.
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("mode", "PERMISSIVE")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("enforceSchema", False)
    )


def read_raw_csv(
    spark: SparkSession,
    path: str,
    columns: T.StructType | list[str],
    multiline: bool = True,
) -> DataFrame:
    """Read a raw CSV export with every column declared as text.

    ``columns`` is the raw table's schema (only names are used) or a list of
    names.  Quoted commas, quotes and line breaks are kept inside their field;
    empty fields become NULL.  Multi-line parsing keeps a quoted line break in its
    row but reads each file in one task, so pass ``multiline=False`` for tables
    without free text to let large files split.
    """
    if isinstance(columns, T.StructType):
        schema = all_text(columns)
    else:
        schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    return _csv_reader(spark, schema, multiline).csv(path)


def read_category_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the category lookup from CSV: three text columns, the blank key as NULL."""
    return _csv_reader(spark, CATEGORY_LOOKUP, multiline=False).csv(path)


def read_raw_csv_tables(
    spark: SparkSession, root: str, tables: tuple[str, ...] = RAW_TABLES
) -> dict[str, DataFrame]:
    """Every raw table from CSV exports under ``root`` (``<table>.csv``, a file or a
    folder of files), all columns as text.

    Staging then casts each column to its declared type, so a ``MartSet`` built on
    these frames gives the same marts as one built on the Parquet landing tables.
    Only the review table holds free text with line breaks, so only it is read
    multi-line; the others split across tasks.
    """
    base = root.rstrip("/")
    return {
        t: read_raw_csv(spark, f"{base}/{t}.csv", RAW_SCHEMAS[t], multiline=(t == "order_reviews"))
        for t in tables
    }
