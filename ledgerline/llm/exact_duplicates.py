"""Exact duplicate texts, combined in three steps that stay even under skew.

1. Each task merges the equal texts it has read (the partial aggregation).
2. What is left is merged by digest, text and a salt taken from the task, so a
   text that makes up a third of all rows is spread over ``SALTS`` reducers.
3. The salt winners, at most ``SALTS`` per text, are merged into one.

Every step groups by the text itself besides its digest, so two texts that
share a digest never count as equal.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import materialize

SALTS = 32
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def normalised_text(text: Column) -> Column:
    """The text with A-Z as a-z and nothing else changed; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())


def sha256_hex(text: Column) -> Column:
    return F.sha2(text, 256)


def exact_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = sha256_hex) -> DataFrame:
    """Which documents hold the same text, ignoring the case of A-Z, and which one stays.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per row of ``docs``: ``doc_id, keep_id`` (the largest id with that
    text), ``group_size`` (rows with that text), ``kept`` and ``digest``.

    Null texts equal empty ones.  A null id never wins over another id; where
    all ids of a text are null, ``keep_id`` is null and the rows are kept.  Rows
    repeated with one id all carry that id's decision.
    """
    rows = docs.select("doc_id", normalised_text(F.col("text")).alias("text")).withColumn("digest", digest(F.col("text")))
    merged = (
        rows.groupBy("digest", "text", F.pmod(F.spark_partition_id(), F.lit(SALTS)).alias("salt"))
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )
    groups = merged.groupBy("digest", "text").agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    repeated = materialize(
        groups.groupBy("digest")
        .agg(F.count(F.lit(1)).alias("n_texts"), F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        .where("group_size > 1"),
        "repeated-texts",
    )
    decided = rows.select("doc_id", "digest").join(repeated, "digest", "left")
    found = decided.where("n_texts IS NULL OR n_texts = 1").select(
        "doc_id",
        F.when(F.col("n_texts").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        "digest",
    )
    clashing = repeated.where("n_texts > 1").select("digest")
    if not clashing.isEmpty():  # different texts under one digest: match their rows by the text
        apart = groups.join(clashing, "digest", "left_semi")
        found = found.union(
            rows.join(apart, ["digest", "text"]).select("doc_id", "keep_id", F.col("group_size").cast("long"), "digest")
        )
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``docs`` has it in any letter case."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def drop_repeated_rows(docs: DataFrame) -> DataFrame:
    """One row of each id and text, ignoring the case of A-Z; all columns stay, and so do rows without an id."""
    repeated = docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():  # the usual case, which needs no shuffle of texts
        return docs
    again = docs.join(repeated, "doc_id", "left_semi").select(docs.columns)
    same = unused_name(docs, "same")
    single = again.withColumn(same, normalised_text(F.col("text"))).dropDuplicates(["doc_id", same])
    return docs.join(repeated, "doc_id", "left_anti").select(docs.columns).union(single.select(docs.columns))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each text of ``docs``, that with the largest id; all columns stay.

    Rows without an id stay only where no other row has their text.
    """
    dropped = exact_duplicates(docs).where("NOT kept").select("doc_id")
    named = drop_repeated_rows(docs.where("doc_id IS NOT NULL")).join(dropped.where("doc_id IS NOT NULL"), "doc_id", "left_anti")
    nameless = docs.where("doc_id IS NULL")
    if nameless.isEmpty():
        return named.select(docs.columns)
    same = unused_name(docs, "same")
    texts = docs.where("doc_id IS NOT NULL").select(normalised_text(F.col("text")).alias(same)).distinct()
    alone = nameless.withColumn(same, normalised_text(F.col("text"))).dropDuplicates([same]).join(texts, same, "left_anti")
    return named.select(docs.columns).union(alone.select(docs.columns))
