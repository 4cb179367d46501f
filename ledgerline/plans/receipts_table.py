"""A receipts table on plain files that accepts merges exactly once.

Spark's built-in file sources have no MERGE, so merges write a new complete
version of the table into its own folder and then append one record to a
commit log.  A version counts only once its commit record exists, so a merge
stopped at any point leaves the table as it was, and rerunning it rewrites
the uncommitted folder from scratch.  Each commit record names the batch it
applied and the upper ``received_at`` bound it covered, which makes repeated
merges of a batch a no-op and lets incremental runs resume where the last
committed run ended.

One job merges into a table at a time (as a scheduler runs one instance of
a job); concurrent writers would need a table format with optimistic
concurrency, such as Delta Lake or Iceberg.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import schemas
from ledgerline.sinks.files import read_files, write_files

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType(), False),
        T.StructField("batch_id", T.StringType(), False),
        T.StructField("bound", T.TimestampType(), True),
    ]
)


def merge_totals(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Add batch totals to existing totals by exact client name (null matches null).

    A null total on either side counts as absent; NaN propagates; clients
    only in the batch are inserted and clients only in the table stay.
    """
    old = existing.select(F.col("client_name").alias("_old_name"), F.col("Total_price_with_gst").alias("_old"))
    new = batch.select(F.col("client_name").alias("_new_name"), F.col("Total_price_with_gst").alias("_new"))
    joined = old.join(new, old["_old_name"].eqNullSafe(new["_new_name"]), "full_outer")
    total = (
        F.when(F.col("_old").isNull(), F.col("_new"))
        .when(F.col("_new").isNull(), F.col("_old"))
        .otherwise(F.col("_old") + F.col("_new"))
    )
    # null-safe keys pair a null name with the null name, so either side's name will do
    name = F.coalesce(F.col("_old_name"), F.col("_new_name"))
    return joined.select(name.alias("client_name"), total.alias("Total_price_with_gst"))


class ReceiptsTable:
    """Versioned receipts folder: ``<root>/version=N/`` plus ``<root>/_commits/``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def _commits_path(self) -> str:
        return f"{self.root}/_commits"

    def _version_path(self, version: int) -> str:
        return f"{self.root}/version={version:08d}"

    def commits(self) -> list[tuple[int, str, dt.datetime | None]]:
        """Committed (version, batch_id, bound) records; one small row per commit."""
        try:
            rows = read_files(self.spark, self._commits_path, COMMIT_SCHEMA, "json").collect()
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return []
            raise
        return sorted((r.version, r.batch_id, r.bound) for r in rows)

    def latest_version(self) -> int:
        commits = self.commits()
        return commits[-1][0] if commits else 0

    def last_bound(self) -> dt.datetime | None:
        """The largest received_at bound any committed run has covered."""
        bounds = [b for _, _, b in self.commits() if b is not None]
        return max(bounds) if bounds else None

    def applied(self, batch_id: str) -> bool:
        return any(b == batch_id for _, b, _ in self.commits())

    def read(self) -> DataFrame:
        """The receipts as of the latest committed version (empty before the first)."""
        version = self.latest_version()
        if version == 0:
            return self.spark.createDataFrame([], schemas.RECEIPTS)
        return self.spark.read.schema(schemas.RECEIPTS).parquet(self._version_path(version))

    def merge(
        self,
        batch_totals: DataFrame,
        batch_id: str,
        bound: dt.datetime | None = None,
        stop_before_commit: bool = False,
    ) -> bool:
        """Merge a batch's client totals; returns False if that batch was already applied.

        ``stop_before_commit`` writes the new version but not its commit
        record, as a run stopped at the worst moment would.
        """
        if self.applied(batch_id):
            return False
        version = self.latest_version() + 1
        merged = merge_totals(self.read(), batch_totals)
        merged.write.mode("overwrite").parquet(self._version_path(version))
        if stop_before_commit:
            return False
        record = self.spark.createDataFrame([(version, batch_id, bound)], COMMIT_SCHEMA)
        write_files(record.coalesce(1), self._commits_path, "json", mode="append")
        return True
