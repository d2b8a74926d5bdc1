"""Streams from raw tables landing as Parquet files to folders that only grow.

Spark's file sink records which files each micro-batch wrote, so a batch that is run again
after a stop counts once, and readers never see a batch that is half written.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def watch_path(path: str) -> str:
    """The path a file stream should watch for ``path``.

    A landing folder is watched as it is.  A single file is watched through a
    glob that matches only that file, since the file source lists folders.
    """
    local = path[len("file:"):] if path.startswith("file:") else path
    if os.path.isfile(local) and not any(ch in path for ch in "*?[{"):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A Parquet file stream with a declared schema, files taken in arrival order."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(watch_path(path))


def append_stream(
    rows: DataFrame, path: str, checkpoint_location: str, available_now: bool = True, partition_by: str | None = None
) -> StreamingQuery:
    """Append a stream's rows to ``path``; with ``available_now`` it stops once current input is done."""
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_location)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(path)


def read_appended(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows appended to ``path`` so far; none before the first batch."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
