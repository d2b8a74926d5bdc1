"""Stored marts: tables, views, Parquet snapshots and relational databases.

A mart is stored either as a catalog table backed by Parquet files in a folder
of its own, or as a temporary view.  Snapshots are self-contained Parquet folders
(one per mart) for consumers without catalog access, and a relational database
schema can serve marts to other tools.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from martcraft.session import warehouse_root

_NUMERIC_SPLIT_TYPES = (
    T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType,
    T.FloatType, T.DoubleType, T.DateType, T.TimestampType, T.TimestampNTZType,
)

# Where a snapshot run notes the rows of each mart.
_ROWS_WRITTEN = "rows_written"

# Writers in several threads of one session share its catalog.
_CATALOG_LOCK = threading.Lock()


def materialize(
    df: DataFrame,
    name: str,
    location: str | None = None,
    as_: str = "table",
) -> DataFrame:
    """Store ``df`` under ``name`` and return the stored relation.

    ``as_="table"`` writes zstd-compressed Parquet to a new folder under ``<location>/<name>``
    (default location: ``martcraft/`` under the session's warehouse folder), then
    points the catalog table at it, so a rerun replaces rather than appends.  The
    returned rows are those written here, whatever other writers of the table do
    meanwhile.  Folders of earlier versions stay for their readers.
    ``as_="view"`` defines a temporary view instead.  A table of that name whose files
    the catalog manages is left alone and raises an error, since replacing it would remove them.
    """
    spark = df.sparkSession
    if as_ == "view":
        df.createOrReplaceTempView(name)
        return spark.table(name)
    if as_ != "table":
        raise ValueError(f"as_ must be 'table' or 'view', not {as_!r}")
    with _CATALOG_LOCK:
        if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "MANAGED":
            raise ValueError(f"table {name!r} is managed by the catalog; choose another name")
    root = (location or f"{warehouse_root(spark)}/martcraft").rstrip("/")
    path = f"{root}/{name}/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    stored = spark.read.parquet(path)
    with _CATALOG_LOCK:
        spark.catalog.dropTempView(name)
        if spark.catalog.tableExists(name) and spark.table(name).schema == stored.schema:
            spark.sql(f"ALTER TABLE `{name}` SET LOCATION '{path}'")
            spark.catalog.refreshTable(name)
        else:
            spark.sql(f"DROP TABLE IF EXISTS `{name}`")
            spark.catalog.createTable(name, path=path, source="parquet")
    return stored


def read_parquet_mart(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read the snapshot of ``table`` stored under ``root``.

    Raises ``FileNotFoundError`` naming the table when there is no snapshot; it
    never returns an empty result for a missing table.
    """
    path = f"{root.rstrip('/')}/{table}"
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        cond = exc.getCondition() or ""
        if "PATH_NOT_FOUND" in cond or "UNABLE_TO_INFER_SCHEMA" in cond:
            raise FileNotFoundError(f"no snapshot of table {table!r} at {path}") from exc
        raise


def snapshot_marts(
    marts: Mapping[str, DataFrame], out_dir: str, zstd_level: int = 9, parallel_jobs: int = 4
) -> DataFrame:
    """Write each mart as a zstd-compressed Parquet folder named after it.

    Each run needs a folder of its own, since files of earlier runs are never removed; a
    folder that already holds one of the marts raises an error.  For runs that replace each
    other, give every run a later name in a common folder and read ``latest_snapshots`` of
    it.  Up to ``parallel_jobs`` marts are written at once.  Returns ``(table, rows)``, the
    rows written, counted from the snapshot files' footers.
    """
    if not marts:
        raise ValueError("no marts to snapshot")
    spark = next(iter(marts.values())).sparkSession
    root = out_dir.rstrip("/")

    def write(name: str, df: DataFrame) -> tuple[str, int]:
        path = f"{root}/{name}"
        (
            df.write.option("compression", "zstd")
            .option("parquet.compression.codec.zstd.level", str(zstd_level))
            .parquet(path)
        )
        return name, spark.read.parquet(path).count()

    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        counts = list(pool.map(lambda item: write(*item), marts.items()))
    written = spark.createDataFrame(counts, "table string, rows bigint")
    # Written last, so its presence tells that all marts of the run are there.
    written.coalesce(1).write.parquet(f"{root}/{_ROWS_WRITTEN}")
    return written


def latest_snapshots(spark: SparkSession, folder: str) -> str:
    """The folder of the last complete run of ``snapshot_marts`` among those in ``folder``, by name."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/*/{_ROWS_WRITTEN}/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    if not found:
        raise FileNotFoundError(f"no snapshots in {folder}")
    return max(str(status.getPath().getParent().getParent()) for status in found)


@dataclass(frozen=True)
class JdbcConfig:
    """Connection to a relational database that serves marts from one schema."""

    url: str
    schema: str = "analytics"
    properties: Mapping[str, str] = field(default_factory=dict)
    partition_column: str | None = None
    num_partitions: int = 4
    compare_as: str | None = None


# The key that each mart's rows are split by when it is read from a database.
MART_KEYS: dict[str, str] = {
    "dim_customers": "customer_id", "dim_customers_unique": "customer_unique_id",
    "dim_sellers": "seller_id", "dim_products": "product_id", "fct_orders": "order_id",
    "fct_order_items": "order_id", "fct_payments": "order_id", "fct_reviews": "order_id",
}


def _qualified(schema: str | None, table: str) -> str:
    return f"{schema}.{table}" if schema else table


def write_jdbc_table(
    df: DataFrame, url: str, table: str, schema: str | None = "analytics",
    properties: Mapping[str, str] | None = None, mode: str = "overwrite",
) -> None:
    """Store a mart in a database schema, replacing the previous table by default."""
    (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", _qualified(schema, table))
        .options(**dict(properties or {}))
        .mode(mode)
        .save()
    )


def _text_split_predicates(column: str, bounds: Sequence[str], compare_as: str | None = None) -> list[str]:
    quoted = '"' + column.replace('"', '""') + '"'
    if compare_as:
        quoted = f"CAST({quoted} AS {compare_as})"
    lits = ["'" + b.replace("'", "''") + "'" for b in bounds]
    preds = [f"{quoted} < {lits[0]} OR {quoted} IS NULL"]
    preds += [f"{quoted} >= {lo} AND {quoted} < {hi}" for lo, hi in zip(lits, lits[1:])]
    preds.append(f"{quoted} >= {lits[-1]}")
    return preds


def _default_text_bounds(num_partitions: int) -> list[str]:
    """Split points for text keys that are lower-case hexadecimal ids.

    The space of their first digits is divided evenly.  Any other text still lands in
    exactly one range, because the ranges cover the whole ordering.
    """
    digits = len(f"{num_partitions:x}") + 1
    return [f"{i * 16**digits // num_partitions:0{digits}x}" for i in range(1, num_partitions)]


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    schema: str | None = "analytics",
    partition_column: str | None = None,
    num_partitions: int = 4,
    bounds: Sequence[str] | None = None,
    properties: Mapping[str, str] | None = None,
    compare_as: str | None = None,
) -> DataFrame:
    """Read a whole table from a database schema, in parallel when a split column is given.

    A numeric, date or timestamp split column uses the reader's own range
    partitioning between the column's minimum and maximum.  A text column is split
    by range predicates at ``bounds`` (default: the hexadecimal digit space);
    the first range also takes NULLs, so every row is read exactly once.
    ``compare_as`` casts the text column inside the predicates (for example
    ``VARCHAR(128)`` where the stored text type cannot be compared directly);
    every predicate uses the same cast, so each row still matches exactly one.
    """
    props = dict(properties or {})
    fq = _qualified(schema, table)

    def reader():
        # Marts hold timestamps without a time zone; read database timestamps back as such.
        return (
            spark.read.format("jdbc").option("url", url).option("preferTimestampNTZ", True)
            .options(**props)
        )

    if not partition_column or num_partitions <= 1:
        return reader().option("dbtable", fq).load()

    col_type = reader().option("dbtable", fq).load().schema[partition_column].dataType
    if isinstance(col_type, _NUMERIC_SPLIT_TYPES):
        quoted = '"' + partition_column.replace('"', '""') + '"'
        lo_hi = (
            reader()
            .option("dbtable", f"(SELECT MIN({quoted}) AS lo, MAX({quoted}) AS hi FROM {fq}) bounds_q")
            .load()
            .first()
        )
        lo, hi = lo_hi[0], lo_hi[1]
        if lo is None or lo == hi:
            return reader().option("dbtable", fq).load()
        return (
            reader()
            .option("dbtable", fq)
            .option("partitionColumn", partition_column)
            .option("lowerBound", str(lo))
            .option("upperBound", str(hi))
            .option("numPartitions", num_partitions)
            .load()
        )
    preds = _text_split_predicates(
        partition_column, list(bounds or _default_text_bounds(num_partitions)), compare_as
    )
    jprops = {**props, "preferTimestampNTZ": "true"}
    return spark.read.jdbc(url, fq, predicates=preds, properties=jprops)


def load_table(
    spark: SparkSession,
    table: str,
    snapshot_root: str | None = None,
    jdbc: JdbcConfig | None = None,
) -> DataFrame:
    """Load a mart from the configured database, otherwise from Parquet snapshots.

    When a database is configured it is the only source: if it cannot be reached
    the load fails rather than silently serving older snapshots.  A mart is read in
    parallel, split by its key unless the configuration names another column.
    """
    if jdbc is not None:
        return read_jdbc_table(
            spark, jdbc.url, table, schema=jdbc.schema,
            partition_column=jdbc.partition_column or MART_KEYS.get(table),
            num_partitions=jdbc.num_partitions, properties=jdbc.properties, compare_as=jdbc.compare_as,
        )
    if snapshot_root is None:
        raise ValueError("neither a database nor a snapshot folder is configured")
    return read_parquet_mart(spark, snapshot_root, table)


def sql_query(
    spark: SparkSession,
    sql: str,
    tables: Mapping[str, DataFrame] | None = None,
    jdbc: JdbcConfig | None = None,
) -> DataFrame:
    """Run caller-supplied SQL in which each mart resolves by its bare name.

    With ``tables``, each is registered as a temporary view and Spark runs the
    query.  With ``jdbc``, the database runs it (the reader's ``query`` option)
    and Spark reads the result; bare names then resolve in the database's own
    search path.
    """
    if jdbc is not None:
        return (
            spark.read.format("jdbc")
            .option("url", jdbc.url)
            .options(**dict(jdbc.properties))
            .option("query", sql)
            .load()
        )
    for name, df in (tables or {}).items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
