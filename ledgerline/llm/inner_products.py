"""Exact search for the largest inner products, by vector length and direction.

Vectors are grouped into buckets of similar length, the longest first.  A few of
the longest vectors give each query a score that its results must reach.  As a
product is at most the product of both lengths, a query skips the buckets whose
vectors are too short for that score.  In the others the score, divided by the
lengths, says how small the angle to a result must be.  Where that is small, a
result's components lie near the query's, and the query's largest component picks
candidates from a sorted list; elsewhere only their lengths do.  Candidates are
then multiplied out in whole numbers, so nothing is lost and ties are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.whole_vectors import matrix, padded, whole_vectors
from ledgerline.session import materialize

#: Vectors in a bucket at most, and queries that meet a bucket in one task.
BUCKET_ROWS = 65_536
QUERIES_PER_TASK = 262_144
#: Long vectors that every query is compared with first.
FIRST_ROWS = 1024
#: From this cosine on, components pick the candidates; below it, almost every vector would pass.
BY_COMPONENT_FROM = 0.95
#: Products worked on at a time.
PRODUCTS_AT_ONCE = 1 << 22
SLACK = 1e-9


def exact_type(left: np.ndarray, right: np.ndarray) -> type:
    """The float type that holds all products of two sets of vectors (given by their lengths) exactly."""
    return np.float32 if left.max(initial=0) * right.max(initial=0) < 2**24 else np.float64


def best(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores; of equal ones, the first."""
    if len(scores) <= k:
        return np.arange(len(scores))
    least = np.partition(scores, -k)[-k]
    above = np.flatnonzero(scores > least)
    return np.concatenate((above, np.flatnonzero(scores == least)[: k - len(above)]))


class Bucket:
    """Vectors of similar length, by ascending id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors.astype(np.float64)
        self.lengths = np.linalg.norm(self.vectors, axis=1)
        self.longest = self.lengths.max(initial=0)
        self.single = self.vectors.astype(np.float32)
        self.by_component: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def near(self, query: np.ndarray, cosine: float) -> np.ndarray:
        """Vectors that can have this cosine with a query of length 1, judged by its largest component.

        For unit vectors at an angle, one component differs from the other's
        share ``q * cosine`` by at most ``sqrt((1 - q**2) * (1 - cosine**2))``.
        """
        c = int(np.abs(query).argmax())
        if c not in self.by_component:
            values = self.vectors[:, c] / np.maximum(self.lengths, SLACK)
            order = np.argsort(values, kind="stable")
            self.by_component[c] = values[order], order
        values, order = self.by_component[c]
        # vectors at a still smaller angle lie within the same bounds, or between them and the query
        reach = np.sqrt(max(0.0, (1 - query[c] ** 2) * (1 - cosine**2))) + SLACK
        low, high = min(query[c], query[c] * cosine) - reach, max(query[c], query[c] * cosine) + reach
        return np.sort(order[np.searchsorted(values, low) : np.searchsorted(values, high, side="right")])

    def search(self, ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """``(query, vectors, scores)`` for queries with results here: up to ``k`` of at least ``least`` each."""
        queries = queries.astype(np.float64)
        lengths = np.linalg.norm(queries, axis=1)
        reach = lengths * self.longest
        cosine = np.where(least > 0, least / np.maximum(reach, SLACK), 0.0)
        exact = exact_type(lengths, self.lengths)
        vectors = self.single if exact is np.float32 else self.vectors
        for q in np.flatnonzero((cosine >= BY_COMPONENT_FROM) & (cosine <= 1 + SLACK)):
            found = self.near(queries[q] / lengths[q], min(1.0, cosine[q]) - SLACK)
            yield from self._chosen(ids[q], found, vectors[found] @ queries[q].astype(exact), least[q], k)
        wide = np.flatnonzero(cosine < BY_COMPONENT_FROM)
        for start in range(0, len(wide), step := max(1, PRODUCTS_AT_ONCE // max(1, len(self.ids)))):
            some = wide[start : start + step]
            needed = np.min(np.where(least[some] > 0, least[some] / np.maximum(lengths[some], SLACK), 0.0))
            long = np.flatnonzero(self.lengths >= needed * (1 - SLACK))
            products = queries[some].astype(exact) @ (vectors if len(long) == len(vectors) else vectors[long]).T
            passing = products >= least[some, None]
            for row in np.flatnonzero(passing.any(axis=1)):
                at = np.flatnonzero(passing[row])
                yield from self._chosen(ids[some[row]], long[at], products[row, at], least[some[row]], k)

    def _chosen(self, query: int, found: np.ndarray, scores: np.ndarray, least: float, k: int) -> Iterator[tuple]:
        fit = (scores >= least) & (self.ids[found] != query)
        found, scores = found[fit], scores[fit]
        if len(found):
            top = best(scores, k)
            yield query, self.ids[found[top]], scores[top].astype(np.int64)


def _first_scores(first: Bucket, longest: np.ndarray, k: int):
    """Adds to each query the score to reach (``least``) and the number of buckets that can hold it."""

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = batch["vec_id"].to_numpy(), matrix(batch["vector"])
            least = np.full(len(ids), -np.inf)
            for start in range(0, len(ids), 1024):
                some = slice(start, start + 1024)
                products = vectors[some].astype(np.float64) @ first.vectors.T
                products[ids[some, None] == first.ids] = -np.inf
                if products.shape[1] >= k:
                    least[some] = np.partition(products, -k, axis=1)[:, -k]
            needed = np.where(least > 0, least / np.maximum(np.linalg.norm(vectors.astype(np.float64), axis=1), SLACK), 0.0) * (1 - SLACK)
            buckets = np.maximum(1, np.searchsorted(-longest, -needed, side="right")).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(least), pa.array(buckets)], names=[*batch.schema.names, "least", "buckets"])

    return bound


def _search(k: int):
    """Reads tiles in order, each one's vectors before its queries; holds one bucket at a time."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, parts, bucket = None, [], None
        for batch in batches:
            tiles, asks = batch["tile"].to_numpy(), batch["least"].is_valid().to_numpy(zero_copy_only=False)
            ids, vectors, least = batch["vec_id"].to_numpy(), matrix(batch["vector"]), batch["least"].to_numpy(zero_copy_only=False)
            changes = np.flatnonzero((tiles[1:] != tiles[:-1]) | (asks[1:] != asks[:-1])) + 1
            results = []
            for start, stop in zip([0, *changes], [*changes, len(tiles)]):
                run = slice(start, stop)
                if tiles[start] != tile:
                    tile, parts, bucket = tiles[start], [], None
                if not asks[start]:
                    parts.append((ids[run], vectors[run]))
                elif parts:
                    bucket = bucket or Bucket(*map(np.concatenate, zip(*parts)))
                    results += bucket.search(ids[run], vectors[run], least[run], k)
            if results:
                queries, found, scores = zip(*results)
                columns = [np.repeat(queries, [len(x) for x in found]), np.concatenate(found), np.concatenate(scores)]
                yield pa.RecordBatch.from_arrays([pa.array(c, type=pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    return search


def top_inner_products(vectors: DataFrame, queries: Column, k: int = 5, scale: int = 256, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """The ``k`` other vectors with the highest inner product, for each vector that ``queries`` selects.

    ``vectors`` needs ``vec_id`` (whole numbers) and ``embedding`` (an array of
    numbers); other columns are ignored.  ``queries`` is a condition on
    ``vec_id``.  Components count as ``floor(scale * x)``.  Returns ``query_id,
    rank`` (from 1), ``vec_id, score``; of equal scores the smaller ``vec_id``
    comes first, and a query has fewer rows only if there are fewer vectors.

    Vectors that are null or hold null or non-finite components take no part,
    nor do those with a null id.  Vectors of different lengths are compared over
    the components they share.  An id that occurs repeatedly is one query, never
    finds itself, and can be found as often as it occurs.
    """
    spark = vectors.sparkSession
    rows = materialize(whole_vectors(vectors.where("vec_id IS NOT NULL"), scale).withColumn("vec_id", F.col("vec_id").cast("long")), "whole-vectors")
    n, n_queries, width = rows.agg(F.count(F.lit(1)), F.count(F.when(queries, 1)), F.max(F.size("vector"))).first()
    norm = F.expr("sqrt(aggregate(vector, 0D, (sum, x) -> sum + double(x) * x))")
    n_buckets = max(2 * spark.sparkContext.defaultParallelism, -(-n // bucket_rows))
    by_length = padded(rows, width or 0).withColumn("length", norm).repartitionByRange(n_buckets, F.desc("length"), "vec_id")
    placed = materialize(by_length.withColumn("bucket", F.spark_partition_id()), "vectors-by-length")
    lengths = dict(placed.groupBy("bucket").agg(F.max("length")).collect())  # one number per bucket
    buckets = sorted(lengths)
    numbered = placed.join(F.broadcast(spark.createDataFrame(list(zip(buckets, range(len(buckets)))), "bucket int, place int")), "bucket")
    first = placed.where(F.col("bucket") == (buckets[0] if buckets else 0)).limit(FIRST_ROWS).collect()
    longest = np.array([lengths[b] for b in buckets])
    start = Bucket(np.array([r.vec_id for r in first], dtype=np.int64), np.array([r.vector for r in first]).reshape(len(first), width or 0))
    asking = placed.where(queries).dropDuplicates(["vec_id"]).select("vec_id", "vector").mapInArrow(
        _first_scores(start, longest, k), "vec_id long, vector array<int>, least double, buckets int"
    )
    shares = max(1, -(-n_queries // QUERIES_PER_TASK))
    tile = lambda place, share: (F.col(place) * F.lit(shares) + F.col(share)).cast("long").alias("tile")
    held = numbered.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1)))).select(
        tile("place", "share"), "vec_id", "vector", F.lit(None).cast("double").alias("least")
    )
    asked = (
        asking.withColumn("share", F.pmod(F.xxhash64("vec_id"), F.lit(shares)))
        .withColumn("place", F.explode(F.expr("sequence(0, buckets - 1)")))
        .select(tile("place", "share"), "vec_id", "vector", "least")
    )
    tiles = held.unionByName(asked).repartition(n_buckets, "tile").sortWithinPartitions("tile", F.asc_nulls_first("least"), "vec_id")
    found = tiles.mapInArrow(_search(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
