"""Turning a stream of delivered lines into a stream of complete deliveries.

Lines arrive in ``received_at`` order, in micro-batches of any size, and the
lines of one delivery may span batches. A delivery is complete once a line
with a later ``received_at`` has arrived, or when the stream ends. Each
micro-batch therefore holds back the lines of its latest ``received_at``
in a pending table and releases everything older as complete deliveries.

The pending lines are stored per batch id: batch ``k`` reads the lines
left by batch ``k - 1`` and writes its own, so a batch replayed after a
failure sees exactly the same input and repeats exactly the same writes.
Consumers apply complete deliveries with idempotent writes (whole days or
keyed upserts), which together with Spark's checkpointed offsets gives
exactly-once results across restarts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.session import parquet_exists


class DeliveryAssembler:
    """Buffers incomplete deliveries between micro-batches in ``<state_dir>/pending``."""

    def __init__(self, spark: SparkSession, state_dir: str, columns: list[str],
                 on_complete: Callable[[DataFrame], None]):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.columns = columns
        self.on_complete = on_complete

    def _pending_path(self, batch_id: int) -> str:
        return f"{self.state_dir}/pending/batch={batch_id}"

    def _pending(self, batch_id: int, schema) -> DataFrame:
        if batch_id >= 0 and parquet_exists(self.spark, self._pending_path(batch_id)):
            return self.spark.read.schema(schema).parquet(self._pending_path(batch_id))
        return self.spark.createDataFrame([], schema)

    def last_batch(self) -> int:
        """Highest batch id that left pending lines, or -1 before the first batch."""
        marker = f"{self.state_dir}/last_batch"
        if not parquet_exists(self.spark, marker):
            return -1
        row = self.spark.read.parquet(marker).agg(F.max("batch_id")).first()
        return int(row[0]) if row and row[0] is not None else -1

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` handler: release complete deliveries, keep the rest pending."""
        lines = batch.select(*self.columns)
        prior = self._pending(batch_id - 1, lines.schema)
        buffer = prior.unionByName(lines)
        oldest, newest = buffer.agg(F.min("received_at"), F.max("received_at")).first()
        if newest is None:
            self._store_pending(buffer, batch_id)
            return
        complete = buffer.where(F.col("received_at") < F.lit(newest))
        held = buffer.where(F.col("received_at") == F.lit(newest))
        if oldest < newest:
            self.on_complete(complete)
        self._store_pending(held, batch_id)

    def _store_pending(self, held: DataFrame, batch_id: int) -> None:
        held.write.mode("overwrite").parquet(self._pending_path(batch_id))
        self.spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("append") \
            .parquet(f"{self.state_dir}/last_batch")

    def flush(self) -> None:
        """At the end of the stream every pending line is a complete delivery.

        The pending lines are applied and then emptied in place; repeating a
        flush that failed half-way applies the same deliveries again, which
        the idempotent consumers absorb.
        """
        last = self.last_batch()
        if last < 0:
            return
        path = self._pending_path(last)
        pending = self.spark.read.parquet(path)
        if not pending.isEmpty():
            self.on_complete(pending)
            self.spark.createDataFrame([], pending.schema).write.mode("overwrite").parquet(path)


def run_stream(stream: DataFrame, handler: Callable[[DataFrame, int], None],
               checkpoint_dir: str, name: str) -> None:
    """Run a streaming query over everything available now, then stop.

    ``availableNow`` processes the data present at start in as many batches
    as the source's rate limits ask for and ends; a later call with the same
    checkpoint resumes after the last committed batch.
    """
    query = (stream.writeStream.queryName(name).foreachBatch(handler)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
