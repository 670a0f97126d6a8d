"""Result tables maintained by streaming queries.

A micro-batch writes only the rows it changed, into its own folder
``<path>/epoch=<batch id>/attempt=<id>``, and then records the attempt as
complete.  Structured Streaming replays the last uncommitted batch with the same
id and the same input after a failure, so a batch may have a partial attempt and
more than one complete one; readers use the first complete attempt of each
batch, and nothing is ever deleted.  Readers derive the current table from the
log:

* ``replace`` tables keep, per key, the row of the latest epoch (the batch
  rows are the new values of aggregates or records);
* ``add`` tables sum a ``delta`` column per key and drop keys whose sum is 0
  (the batch rows are signed changes of counts).

So that reads do not grow with a long stream's history, :meth:`compact`
writes the current table as a snapshot, ``<path>/_snapshots/upto=<batch
id>/attempt=<id>``; readers start from the newest snapshot and add only the
batches after it.  Compaction also only adds folders.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pallas.sources.sinks import complete_writes, record_complete


class ResultTable:
    def __init__(self, path: str, keys, mode: str = "replace", schema: str | None = None):
        if mode not in ("replace", "add"):
            raise ValueError("mode must be 'replace' or 'add'")
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.mode = mode
        self.schema = schema

    def write_batch(self, batch: DataFrame, epoch_id: int) -> None:
        """Record the rows one micro-batch changed (idempotent per batch id)."""
        if self.mode == "add":
            batch = batch.groupBy(*self.keys).agg(F.sum("delta").alias("delta")).filter(F.col("delta") != 0)
        else:
            # One row per key within the batch; re-delivered copies are equal.
            batch = batch.dropDuplicates(self.keys)
        attempt = f"a{time.time_ns():020d}{uuid.uuid4().hex[:8]}"
        batch.write.parquet(f"{self.path}/epoch={int(epoch_id)}/attempt={attempt}")
        record_complete(batch.sparkSession, self.path, "epochs", epoch=int(epoch_id), attempt=attempt)

    @property
    def snapshots(self) -> str:
        return f"{self.path}/_snapshots"

    def _one_attempt(self, df: DataFrame, part: str) -> DataFrame:
        """Keep, for every value of ``part``, the rows of its first complete attempt."""
        complete = df.sparkSession.read.parquet(complete_writes(self.path, f"{part}s"))
        first = complete.groupBy(part).agg(F.min("attempt").alias("attempt"))
        return df.join(first, on=[part, "attempt"], how="left_semi").drop("attempt")

    def _changes(self, spark: SparkSession, upto=None):
        """Snapshot rows (as one batch) plus later batch rows, or None."""
        try:
            log = self._one_attempt(spark.read.parquet(self.path), "epoch")
        except AnalysisException:
            log = None
        try:
            snaps = self._one_attempt(spark.read.parquet(self.snapshots), "upto")
        except AnalysisException:
            snaps = None
        if upto is not None and log is not None:
            log = log.filter(F.col("epoch") <= upto)
        if snaps is None:
            return log
        if upto is not None:
            snaps = snaps.filter(F.col("upto") <= upto)
        newest = snaps.agg(F.max("upto")).scalar()
        base = snaps.filter(F.col("upto") == newest).withColumnRenamed("upto", "epoch")
        if log is None:
            return base
        return base.unionByName(log.filter(F.col("epoch") > newest))

    def read(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """The current table (or the table as of batch ``upto``)."""
        log = self._changes(spark, upto)
        if log is None:
            if self.schema is None:
                raise ValueError(f"no result table at {self.path}")
            empty = spark.createDataFrame([], self.schema)
            return empty.withColumnRenamed("delta", "n") if self.mode == "add" else empty
        values = [c for c in log.columns if c not in self.keys and c != "epoch"]
        if self.mode == "add":
            return (
                log.groupBy(*self.keys).agg(F.sum("delta").alias("n"))
                .filter(F.col("n") != 0)
            )
        latest = F.max_by(F.struct(*values), F.col("epoch")).alias("r")
        return log.groupBy(*self.keys).agg(latest).select(*self.keys, *[F.col("r")[v].alias(v) for v in values])

    def compact(self, spark: SparkSession) -> int | None:
        """Write the table as of the latest recorded batch as a snapshot and
        return that batch id (None when nothing is recorded yet)."""
        try:
            upto = spark.read.parquet(complete_writes(self.path, "epochs")).agg(F.max("epoch")).first()[0]
        except AnalysisException:
            return None
        current = self.read(spark, upto)
        if self.mode == "add":
            current = current.withColumnRenamed("n", "delta")
        attempt = f"a{time.time_ns():020d}{uuid.uuid4().hex[:8]}"
        current.write.parquet(f"{self.snapshots}/upto={int(upto)}/attempt={attempt}")
        record_complete(spark, self.path, "uptos", upto=int(upto), attempt=attempt)
        return int(upto)


def start_stream(stream: DataFrame, table: ResultTable, checkpoint: str, output_mode: str = "update",
                 prepare=None, processing_time: str | None = None):
    """Start a streaming query that records each micro-batch in ``table``.

    ``prepare`` optionally turns each micro-batch into the rows to record.
    Progress and operator state live under ``checkpoint``; starting again with
    the same folders continues where the last run stopped.  With
    ``processing_time`` (for example ``"1 minute"``) the query keeps running
    on that trigger; otherwise it processes what is available and stops.
    """
    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        table.write_batch(prepare(batch) if prepare else batch, epoch_id)

    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(each_batch)
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    else:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_available(stream: DataFrame, table: ResultTable, checkpoint: str, output_mode: str = "update",
                  prepare=None, processing_time: str | None = None) -> None:
    """Run the stream until everything available now is recorded.

    Without ``processing_time`` the query then stops; with it the query keeps
    running (find it in ``spark.streams.active``) and later input keeps the
    table current.
    """
    query = start_stream(stream, table, checkpoint, output_mode, prepare, processing_time)
    if processing_time:
        query.processAllAvailable()
    else:
        query.awaitTermination()
