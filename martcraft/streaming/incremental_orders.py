"""Keep a stored ``fct_orders`` current as raw order, line, payment and review rows arrive.

The four raw tables are read as streams and unioned into one stream of changes, which is
appended to a history.  So a micro-batch costs what its rows cost, whatever the fact has
grown to.  ``store_fct_orders`` then brings the stored fact up to date: it takes over the
orders that nothing has happened to since the last stored version and rebuilds the others
from their history with the operator that builds the mart (``operators.marts.fct_orders``).

An order is therefore inserted once and replaced whenever its own row or a child row
arrives, late rows included.  The result equals ``fct_orders`` over the whole input,
whatever the arrival order.  If an order row arrives again with new values, the version
from the latest batch wins.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from martcraft.operators.marts import fct_orders
from martcraft.schemas import ORDER_ITEMS, ORDERS, PAYMENTS, REVIEWS
from martcraft.streaming.sources import append_stream, read_appended, read_stream

SOURCES: dict[str, T.StructType] = {
    "orders": ORDERS,
    "order_items": ORDER_ITEMS,
    "payments": PAYMENTS,
    "reviews": REVIEWS,
}
HISTORY = T.StructType(
    [T.StructField("source", T.StringType()), T.StructField("arrived", T.TimestampType())]
    + list({f.name: f for schema in SOURCES.values() for f in schema.fields}.values())
)


def _change_stream(spark: SparkSession, paths: dict[str, str], max_files_per_trigger: int | None) -> DataFrame:
    parts = []
    for source, schema in SOURCES.items():
        s = read_stream(spark, paths[source], schema, max_files_per_trigger)
        parts.append(s.select(F.lit(source).alias("source"), *[F.col(f.name) for f in schema.fields]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    # Spark gives all rows of a micro-batch the same time.
    return out.withColumn("arrived", F.current_timestamp())


def _latest_orders(orders: DataFrame) -> DataFrame:
    """One row per order: the version from the latest batch (ties: greatest row)."""
    latest = orders.groupBy("order_id").agg(
        F.max(F.struct(F.col("arrived"), F.struct(*ORDERS.fieldNames()).alias("row"))).alias("v")
    )
    return latest.select("v.row.*")


def _build(history: DataFrame) -> DataFrame:
    rows = {s: history.where(F.col("source") == s).select("arrived", *schema.fieldNames()) for s, schema in SOURCES.items()}
    return fct_orders(
        _latest_orders(rows["orders"]), *[rows[source].drop("arrived") for source in ("order_items", "payments", "reviews")]
    )


def _newest_version(spark: SparkSession, table_path: str) -> str | None:
    """Name of the newest version under ``table_path`` that Spark has marked as written completely."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table_path}/*/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done) or []
    return max((status.getPath().getParent().getName() for status in found), default=None)


def store_fct_orders(spark: SparkSession, history_path: str, table_path: str) -> DataFrame:
    """Bring the order fact under ``table_path`` up to date with the history, and return it as stored.

    Each version is a new folder, named after the time of the last change in it; earlier
    ones stay for their readers.  Without new changes nothing is written.
    """
    history = read_appended(spark, history_path, HISTORY)
    until = history.agg(F.max(F.unix_micros("arrived"))).first()[0] or 0
    version = _newest_version(spark, table_path)
    since = int(version.split("-")[0]) if version else None
    if since is not None and since >= until:
        return spark.read.parquet(f"{table_path}/{version}")
    # A stream that goes on meanwhile has later times.
    history = history.where(F.unix_micros("arrived") <= until)
    if version is None:
        current = _build(history)
    else:
        changed = history.where(F.unix_micros("arrived") > since).select(F.col("order_id").alias("changed_id")).distinct()
        is_changed = F.col("order_id").eqNullSafe(F.col("changed_id"))
        kept = spark.read.parquet(f"{table_path}/{version}").join(changed, is_changed, "left_anti")
        current = kept.unionByName(_build(history.join(changed, is_changed, "left_semi")))
    path = f"{table_path}/{until:020d}-{uuid.uuid4().hex}"
    current.write.parquet(path)
    return spark.read.parquet(path)


def start_incremental_fct_orders(
    spark: SparkSession,
    paths: dict[str, str],
    checkpoint_location: str,
    history_path: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream that appends all changes to ``history_path``.

    ``paths`` maps ``orders``, ``order_items``, ``payments`` and ``reviews`` to
    their landing folders (or single files).
    """
    changes = _change_stream(spark, paths, max_files_per_trigger)
    return append_stream(changes, history_path, checkpoint_location, available_now, partition_by="source")
