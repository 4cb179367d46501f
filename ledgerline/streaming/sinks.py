"""Keyed sinks for streaming results, safe across restarts.

A streaming aggregation in update mode emits, per micro-batch, the rows whose
value changed.  :func:`keyed_changelog_writer` stores each micro-batch's rows
in its own ``batch=<id>`` folder, overwriting that folder if the batch is
replayed after a failure, so every batch lands exactly once.
:func:`read_latest` then returns, per key, the row from the latest batch: the
current value of every key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COL = "batch"


def keyed_changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to ``path/batch=<id>``."""

    def write(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.mode("overwrite").parquet(f"{path}/{BATCH_COL}={batch_id}")

    return write


def read_latest(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str], before: int | None = None) -> DataFrame:
    """Current value per key: the row written by the latest micro-batch holding that key.

    ``before`` leaves out that micro-batch and later ones, for a batch that builds
    on earlier results and may be replayed.

    Keys compare null-safely (a null key is a key).  ``max_by`` runs as a
    partial aggregate, so a key updated in every batch costs one row per task.
    """
    fields = list(schema.fields) + [T.StructField(BATCH_COL, T.LongType(), True)]
    try:
        changes = spark.read.schema(T.StructType(fields)).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise
    if before is not None:
        changes = changes.where(F.col(BATCH_COL) < before)
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values]).select(
        *[f.name for f in schema.fields]
    )


def run_until_caught_up(query_builder, checkpoint: str):
    """Start a stream that processes everything available, then stops; wait for it.

    Restarting with the same checkpoint resumes after the last committed
    micro-batch, so rerunning after a stop neither loses nor repeats input.
    """
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def start_continuous(query_builder, checkpoint: str, every: str = "1 minute"):
    """Start a stream that keeps running, one micro-batch per ``every``.

    For a long-lived receipts stream::

        updates = receipts_updates(stream_files(spark, folder, PURCHASES), product_docs)
        writer = updates.writeStream.outputMode("update").foreachBatch(keyed_changelog_writer(sink))
        query = start_continuous(writer, checkpoint)

    Stop it with ``query.stop()`` and start again from the same checkpoint to
    resume; :func:`read_latest` gives the current receipts at any time.
    """
    return query_builder.option("checkpointLocation", checkpoint).trigger(processingTime=every).start()
