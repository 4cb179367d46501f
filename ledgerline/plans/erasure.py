"""Erasing one client from stored tables, in every spelling of the name.

A :class:`ReplaceableTable` keeps its rows in one folder, named by the last
record of a short log.  A replacement goes to a new folder, then a log record
switches over.  A run stopped at any point leaves the table readable, and the
next run starts from there.

Replaced folders still hold the erased rows.  Those that the same
:class:`ReplaceableTable` wrote are deleted at once.  Older ones are never
touched: :meth:`ReplaceableTable.unused` lists them, and the erasure is complete
when whoever looks after the storage has deleted them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.functions.names import name_key, name_key_text
from ledgerline.session import materialize
from ledgerline.streaming.jobs import payload_field, payload_problem

ERASED = "table_name string, rows_removed long, rows_kept long"


class ReplaceableTable:
    """Parquet rows that can be replaced as a whole without a moment in which they can't be read.

    One job at a time may replace a table's rows.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self._written: set[str] = set()

    def _current(self) -> str | None:
        """Name of the folder that holds the rows; the log has one short record per replacement."""
        try:
            log = self.spark.read.schema("number long, folder string").json(f"{self.root}/switches")
            last = log.orderBy(F.desc("number")).first()
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err):
                return None
            raise
        return last.folder if last else None

    def read(self) -> DataFrame:
        """The current rows; none if nothing was stored yet."""
        folder = self._current()
        if folder is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/{folder}")

    def replace(self, rows: DataFrame) -> None:
        """Store ``rows``, which may be read from this table, in place of all others."""
        folder = f"rows-{uuid.uuid4().hex}"
        self._written.add(folder)
        rows.select(*self.schema.names).write.parquet(f"{self.root}/{folder}")
        self._switch(folder)
        self._delete_own()

    def _switch(self, folder: str) -> None:
        record = self.spark.createDataFrame([(time.time_ns(), folder)], "number long, folder string")
        record.coalesce(1).write.mode("append").json(f"{self.root}/switches")

    def _files(self):
        """The root as a Hadoop path, with its file system."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.root)
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _delete_own(self) -> None:
        """Delete the folders that this object wrote and that no longer hold the rows."""
        _, files = self._files()
        for folder in self._written - {self._current()}:
            files.delete(self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{folder}"), True)
            self._written.discard(folder)

    def unused(self) -> list[str]:
        """Folders with replaced rows, or rows of a stopped run, that are left to delete by hand."""
        path, files = self._files()
        if not files.exists(path):
            return []
        names = {status.getPath().getName() for status in files.listStatus(path)}
        return [f"{self.root}/{n}" for n in sorted(names - {self._current()}) if n.startswith("rows-")]


def spellings(names: DataFrame, client: str) -> DataFrame:
    """Those texts in a single-column table that match a client's name in any case, spacing and Unicode form."""
    name = names.columns[0]
    distinct = names.where(F.col(name).isNotNull()).distinct()
    return distinct.where(name_key(F.col(name)) == name_key_text(client)).select(F.col(name).alias("spelling"))


def _without(rows: DataFrame, names: list[Column], client: str) -> DataFrame:
    """``rows`` of which none of ``names`` is the client; null names are nobody's."""
    hidden = [f"_name_{k}" for k in range(len(names))]
    named = rows.select("*", *(n.alias(h) for n, h in zip(names, hidden)))
    texts = named.select(F.explode(F.array(*hidden)).alias("name"))
    found = materialize(spellings(texts, client), "client-spellings")
    for h in hidden:
        named = named.join(found.withColumnRenamed("spelling", h), h, "left_anti")
    return named.select(*rows.columns)


def erase_client(spark: SparkSession, client: str, tables: dict[str, ReplaceableTable], feed: str | None = None) -> DataFrame:
    """Remove a client from stored tables and tell how many rows went and stayed.

    Rows go by their ``client_name``.  The table named ``feed`` holds order-log
    messages, which go if their key or the name in their payload matches;
    a payload that can't be read leaves the decision to the key.  All other rows
    stay as they are, and a table without the client isn't rewritten.  Running
    this again removes nothing, or what a stopped run had left.  Afterwards, delete
    the folders that each table's :meth:`ReplaceableTable.unused` lists.
    """
    counts = []
    for name, table in tables.items():
        rows = table.read()
        if name == feed:
            payload_name = F.when(payload_problem(F.col("payload")).isNull(), payload_field("client_name"))
            left = _without(rows, [F.col("event_key"), payload_name], client)
        else:
            left = _without(rows, [F.col("client_name")], client)
        before, kept = rows.count(), left.count()
        if kept < before:
            table.replace(left)
        counts.append((name, before - kept, kept))
    return spark.createDataFrame(counts, ERASED)
