"""Datasets that are made once and then reused."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _finished(spark: SparkSession, folder: str) -> str | None:
    """The attempt in ``folder`` that was completed first, told by the marker Spark leaves when a write is committed."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files, found = path.getFileSystem(spark._jsc.hadoopConfiguration()), []
    for attempt in files.listStatus(path) if files.exists(path) else []:
        marker = spark._jvm.org.apache.hadoop.fs.Path(attempt.getPath(), "_SUCCESS")
        if files.exists(marker):
            found.append((files.getFileStatus(marker).getModificationTime(), attempt.getPath().toString()))
    return min(found)[1] if found else None


def made_once(spark: SparkSession, folder: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The dataset stored in ``folder``, or the result of ``make``, stored there for later calls.

    Every attempt writes to a folder of its own inside, so a dataset is either complete or
    absent: what an interrupted call left is never read, and the next call makes it anew.
    """
    if _finished(spark, folder) is None:
        make().write.parquet(f"{folder}/{uuid.uuid4().hex}")
    return spark.read.parquet(_finished(spark, folder))
