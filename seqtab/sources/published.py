"""Tables that appear all at once, so that a job stopped at any point can start again.

Rows are first written to a new folder and then named in a log. A log entry is one row. All entries
recorded together are one file, which appears by a single rename. Readers only see folders that the log names;
what a stopped job left behind is never read.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "version long, names array<string>, folder string"


def read_log(spark: SparkSession, root: str) -> DataFrame:
    """What was published under ``root``; empty before the first time. Other errors are raised."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{root}/log")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOG_SCHEMA)


def store(rows: DataFrame, root: str) -> str:
    """Write ``rows`` to a new folder and return its name; no reader sees it before ``record`` names it."""
    folder = f"data-{uuid.uuid4().hex}"
    rows.write.parquet(f"{root}/{folder}")
    return folder


def record(spark: SparkSession, root: str, entries: list[tuple[int, list[str], str]]) -> None:
    """Name stored folders in the log, all at once: version, what it covers, folder. One caller at a time."""
    spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/log")


def publish(rows: DataFrame, root: str, version: int, names: list[str] | None = None) -> None:
    """Write ``rows`` as the given version; ``names`` tells what it covers."""
    record(rows.sparkSession, root, [(version, names or [], store(rows, root))])


def latest_version(spark: SparkSession, root: str) -> int | None:
    return read_log(spark, root).agg(F.max("version")).first()[0]


def read_latest(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The rows of the newest version; none before the first one."""
    newest = read_log(spark, root).agg(F.max(F.struct("version", "folder")).alias("last")).first()["last"]
    if newest is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/{newest['folder']}")
