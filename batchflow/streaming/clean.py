"""Cleaning the raw zone as a stream, with results equal to the batch clean.

Every micro-batch is processed by ``foreachBatch`` with plain DataFrame
operators.  A (dt, id) group is decided by its first-arriving record: within
a batch the first arrival is chosen exactly (``dedupe_by_key`` on the
arrival order), and across batches the groups already decided, kept as
``Pieces`` by date, remove groups seen in earlier batches.  A batch reads only
its own dates of that state, in at most ``MAX_PIECES`` folders each.

Outputs and state are written per batch id, replacing that batch's folder,
so a batch replayed after a restart rewrites exactly what it wrote before:
together with the stream checkpoint, no row is lost or repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchflow.functions.schemas import CLEAN_COLUMNS, CLEAN_SCHEMA
from batchflow.operators.dedupe import dedupe_by_key
from batchflow.plans.catalog import ARRIVAL_ORDER, PRICE_LIMIT, keep_valid, line_records, type_records
from batchflow.streaming.pieces import Pieces
from batchflow.workspace import path_exists

LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("dt", T.StringType()),
    T.StructField("object_key", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("landed_at", T.TimestampType()), T.StructField("line", T.StringType()),
])

KEY_SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("dt", T.StringType())])
#: A date's decided groups are merged into one folder once so many batches have added some.
MAX_PIECES = 8


def first_decided(batch: DataFrame, seen: DataFrame) -> DataFrame:
    """Typed first arrivals of a micro-batch's groups, without those ``seen`` before.

    Groups seen before stand in for their first arrivals, ahead of the batch's.
    So they are spread over all tasks with its rows; a join might send them all
    to the driver and to every task.
    """
    arrived = type_records(line_records(batch)).withColumn("_seen", F.lit(False)).unionByName(
        seen.withColumn("_seen", F.lit(True)), allowMissingColumns=True)
    return dedupe_by_key(arrived, ["dt", "id"], [F.desc("_seen"), *ARRIVAL_ORDER]).where(~F.col("_seen")).drop("_seen")


def run_batches(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
                name: str | None = None) -> None:
    """Runs ``process`` on every available micro-batch, then stops (``availableNow``)."""
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


class CleanStream:
    """Stream-cleans raw lines into ``out_root`` (one folder per batch id), state in ``state_root``.

    Optional ``on_clean(clean_rows, batch_id)`` receives each batch's new
    clean rows, for downstream merges and incremental checks.
    """

    def __init__(self, out_root: str, state_root: str, on_clean=None):
        self.out_root = out_root.rstrip("/")
        self.decided = Pieces(state_root, KEY_SCHEMA, "dt")
        self.on_clean = on_clean

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession  # the stream's own
        # Else the persisted rows keep as many partitions as shuffles have, and so does each job on them, whatever the batch's size.
        spark.conf.set("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true")
        current = self.decided.current(spark, before=batch_id)
        dates = [r["dt"] for r in batch.select("dt").distinct().collect()]
        new = first_decided(batch, self.decided.read(spark, current, dates)).persist()
        try:
            full = [d for d in dates if len(current.get(d, [])) >= MAX_PIECES]
            keys = new.select("id", "dt").unionByName(self.decided.read(spark, current, full))
            self.decided.write(keys, batch_id, current, replaced=full)
            clean = keep_valid(new).withColumn("is_price_reasonable", F.col("price") <= PRICE_LIMIT) \
                .select(*CLEAN_COLUMNS)
            clean.write.mode("overwrite").parquet(f"{self.out_root}/batch_id={batch_id}")
            if self.on_clean is not None:
                self.on_clean(self._read_batch(batch.sparkSession, batch_id), batch_id)
        finally:
            new.unpersist()

    def _read_batch(self, spark, batch_id):
        return spark.read.schema(CLEAN_SCHEMA).parquet(f"{self.out_root}/batch_id={batch_id}")

    def result(self, spark: SparkSession) -> DataFrame:
        """All clean rows appended so far."""
        schema = T.StructType(CLEAN_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])
        if not path_exists(spark, f"{self.out_root}/batch_id=*"):
            return spark.createDataFrame([], CLEAN_SCHEMA)
        return spark.read.schema(schema).option("basePath", self.out_root).parquet(
            f"{self.out_root}/batch_id=*").select(*CLEAN_COLUMNS)


def stream_clean(lines: DataFrame, out_root: str, state_root: str, checkpoint: str, on_clean=None) -> CleanStream:
    """Runs the clean over a stream of raw lines until no input is left."""
    sink = CleanStream(out_root, state_root, on_clean)
    run_batches(lines, sink, checkpoint, None)
    return sink
