"""Tables stored in buckets of a join key, so that later joins and groupings on it move no rows."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from adpulse.session import new_work_dir


def in_buckets(rows: DataFrame, key: str, buckets: int | None = None) -> DataFrame:
    """Store rows in buckets of ``key`` and return the stored table.

    Rows are shuffled once, here. Tables with the same number of buckets (by default the session's
    number of shuffle partitions) then join on the key bucket by bucket, where they lie.
    """
    spark = rows.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = f"default.adpulse_buckets_{uuid.uuid4().hex}"
    (rows.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
     .option("path", new_work_dir(spark, "buckets")).saveAsTable(table))
    return spark.table(table)
