"""Short codes for vectors: each part of a vector is named by its nearest codebook entry.

Codebooks improve in rounds: assign every part to its nearest entry, then move
each entry to the mean of its parts.  Entries settle early, so a round does
little for most parts.  A part whose entry stayed where it was compares its
stored distance with the entries that moved, since no other can have come
nearer; only parts whose entry moved look at the whole codebook again.

All distances are whole numbers and exact, so results don't depend on how the
rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.whole_vectors import matrix, packed, padded, whole_vectors
from ledgerline.session import scratch_path

#: Components worked on at a time, whatever the length of the vectors.
COMPONENTS_AT_ONCE = 1 << 21
COLUMNS = ["vec_id", "label", "vector", "codes", "errors", "sums"]
SUMS = pa.list_(pa.int64())


@dataclass
class Codebooks:
    """``entries[part, entry]`` are vectors; ``moved`` tells which differ from the round before."""

    entries: np.ndarray
    moved: np.ndarray

    def after(self, sums: np.ndarray, counts: np.ndarray) -> Codebooks:
        """Each entry at the mean of its parts, rounded down; entries without parts stay."""
        means = np.where(counts[..., None] > 0, sums // np.maximum(counts, 1)[..., None], self.entries)
        return Codebooks(means, (means != self.entries).any(axis=2))

    def digest(self) -> str:
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def squared_distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Between every part and entry; exact, as doubles hold these whole numbers."""
    return (parts**2).sum(axis=1)[:, None] - 2 * (parts @ entries.T) + (entries**2).sum(axis=1)


def reassign(parts: np.ndarray, entries: np.ndarray, moved: np.ndarray, codes: np.ndarray, errors: np.ndarray) -> None:
    """Bring the codes and errors of one part position up to date, in place.

    The stored code was the lowest index among the nearest entries, so an entry
    that stayed can't replace it, and one that moved does only if it is nearer
    or equally near with a lower index.
    """
    lost = moved[codes]
    again, settled, active = np.flatnonzero(lost), np.flatnonzero(~lost), np.flatnonzero(moved)
    if len(again):
        distances = squared_distances(parts[again], entries)
        codes[again], errors[again] = distances.argmin(axis=1), distances.min(axis=1)
    if len(settled) and len(active):
        distances = squared_distances(parts[settled], entries[active])
        nearest, distance = active[distances.argmin(axis=1)], distances.min(axis=1)
        better = (distance < errors[settled]) | ((distance == errors[settled]) & (nearest < codes[settled]))
        codes[settled[better]], errors[settled[better]] = nearest[better], distance[better]


def _round(books: Codebooks, first: bool):
    """One pass over the rows; a last row of each task holds the sums and counts that move the entries."""
    n_parts, n_entries, width = books.entries.shape
    entries = books.entries.astype(np.float64)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_parts, n_entries, width + 1), dtype=np.int64)
        for whole in batches:
            for start in range(0, whole.num_rows, step := max(1, COMPONENTS_AT_ONCE // (n_parts * width))):
                batch = whole.slice(start, step)
                n = batch.num_rows
                stored = matrix(batch["vector"]).astype(np.int32)
                vectors = stored.astype(np.float64).reshape(n, n_parts, width)
                codes = np.zeros((n, n_parts), dtype=np.int32) if first else matrix(batch["codes"]).copy()
                errors = np.zeros((n, n_parts), dtype=np.int64) if first else matrix(batch["errors"], np.int64).copy()
                for p in range(n_parts):
                    reassign(vectors[:, p], entries[p], books.moved[p], codes[:, p], errors[:, p])
                    holds = (codes[:, p][:, None] == np.arange(n_entries)).astype(np.float64)
                    sums[p, :, :width] += (holds.T @ vectors[:, p]).astype(np.int64)
                    sums[p, :, width] += holds.sum(axis=0).astype(np.int64)
                columns = [batch["vec_id"], batch["label"], packed(stored), packed(codes), packed(errors), pa.nulls(n, SUMS)]
                yield pa.RecordBatch.from_arrays(columns, names=COLUMNS)
        if sums.any():
            nothing = [pa.nulls(1, kind) for kind in (whole["vec_id"].type, whole["label"].type, *[pa.binary()] * 3)]
            yield pa.RecordBatch.from_arrays([*nothing, pa.array([sums.ravel()], type=SUMS)], names=COLUMNS)

    return assign


def _results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes, errors = matrix(batch["codes"]), matrix(batch["errors"], np.int64)
        columns = [batch["vec_id"], batch["label"], pa.array(list(codes), type=pa.list_(pa.int32())), pa.array(errors.sum(axis=1), type=pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "label", "codes", "error"])


def compress_vectors(vectors: DataFrame, n_parts: int = 8, n_entries: int = 16, rounds: int = 6, scale: int = 4096) -> DataFrame:
    """A code for each vector, and how far the codes are from the vectors.

    ``vectors`` needs ``vec_id``, ``embedding`` (an array of numbers) and
    ``label``; other columns are ignored.  Components become ``floor(scale * x)``
    and vectors are cut into ``n_parts`` equal parts.  The codebook of each part
    position starts as that part of the ``n_entries`` vectors with the smallest ids.

    Returns one row per vector: ``vec_id, codes`` (an entry index per part),
    ``error`` (squared distances summed over its parts), ``label_error`` (errors
    summed over the vectors of its label, null labels together) and
    ``codebooks_sha256``, a digest of all final entries.

    Vectors that are null or hold null or non-finite components are left out.
    Shorter vectors are filled up with zeros.  Repeated rows and null ids are
    coded like others; null ids come last in the choice of first entries.
    """
    spark = vectors.sparkSession
    rows = whole_vectors(vectors, scale, "label")
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    rows = padded(rows, -(-longest // n_parts) * n_parts)
    first = [r.vector for r in rows.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(n_entries).collect()]
    entries = np.array(first, dtype=np.int64).reshape(len(first), n_parts, -1 if first else 1).transpose(1, 0, 2)
    books = Codebooks(entries, np.ones(entries.shape[:2], dtype=bool))
    kept = [T.StructField(c, rows.schema[c].dataType) for c in ("vec_id", "label")]
    schema = T.StructType(kept + T.StructType.fromDDL("vector binary, codes binary, errors binary, sums array<bigint>").fields)
    state = rows
    # each round reads one folder and replaces the other, so two copies of the rows exist at most
    folder = scratch_path(spark, "vector-codes")
    for k in range(rounds + 1):
        place = f"{folder}/{k % 2}"
        state.mapInArrow(_round(books, k == 0), schema).write.mode("overwrite").parquet(place)
        written = spark.read.schema(schema).parquet(place)
        state = written.where("sums IS NULL")
        if k == rounds:
            break
        totals = written.where("sums IS NOT NULL").select(F.posexplode("sums").alias("at", "part")).groupBy("at").agg(F.sum("part").alias("total"))
        sums = np.zeros(books.entries.size + books.moved.size, dtype=np.int64)
        for at, total in totals.collect():  # a number for each component of the codebooks
            sums[at] = total
        sums = sums.reshape(*books.moved.shape, books.entries.shape[2] + 1)
        books = books.after(sums[..., :-1], sums[..., -1])
        if not books.moved.any():
            break
    coded = state.mapInArrow(_results, T.StructType(kept + T.StructType.fromDDL("codes array<int>, error bigint").fields))
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "codes", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256")
    )
