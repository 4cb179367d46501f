"""Near-duplicate texts: MinHash bands, odd sketches, then a check on whole shingle sets.

A text is the set of its distinct five-word shingles.  ``BANDS * ROWS``
minimum hashes are taken of each set.  Texts that agree on all ``ROWS`` values
of a band become candidates; at the lowest similarity that counts, 0.75, a pair
escapes all bands with probability 5e-6.  The smallest hashes of each set are
folded into a parity bitmap (odd sketch).  Two bitmaps never differ in more bits
than the samples differ in shingles, which discards most false candidates: for
sets of up to ``SAMPLE`` shingles, which are sampled whole, no link can be lost;
for larger ones the bound leaves six standard deviations.  What remains is
compared on the whole sets.

Groups of copies never become all pairs.  Equal sets are one class.  Within a
band group every class is compared with the group's first one, which settles
groups of true copies in linear time.  Only groups that still hold classes from
different components are looked at again, and only for pairs between those
components: small groups in one join, large ones in blocks, the most alike
pairs first, until none is left untested.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.exact_duplicates import drop_repeated_rows
from ledgerline.llm.words import mix64, numbered_keys, split_words, text_slices
from ledgerline.session import materialize

SHINGLE_WORDS = 5
BANDS = 32
ROWS = 4
SKETCH_BITS = 1024
SKETCH_WORDS = SKETCH_BITS // 64
#: A set's sample holds about this many shingles at most: all, or those with hashes in the lowest half, quarter and so on.
SAMPLE = 512
BLOCK_CLASSES = 4096
#: Band groups of up to this many classes are compared in a plain join, at most half as many pairs as this per class.
SMALL_GROUP = 64

SIGNATURE = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, halvings int, sketch array<long>"


def shingle_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of a text column (repeats included) and the n+1 bounds of each text.

    A text with fewer words than a shingle has its whole word sequence as one.
    """
    words = split_words(texts)
    counts = words.counts()
    n = np.where(counts >= SHINGLE_WORDS, counts - SHINGLE_WORDS + 1, np.minimum(counts, 1))
    bounds = np.concatenate(([0], np.cumsum(n)))
    at = np.arange(bounds[-1]) + np.repeat(words.bounds[:-1] - bounds[:-1], n)
    last = np.repeat(words.bounds[1:], n)
    padded = np.concatenate((words.hashes, np.zeros(SHINGLE_WORDS, dtype=np.uint64)))
    total = np.zeros(len(at), dtype=np.uint64)
    for k, key in enumerate(numbered_keys(SHINGLE_WORDS, 2)):
        total += np.where(at + k < last, padded[at + k], np.uint64(k + 1)) * key
    return mix64(total), bounds


def minimum_hashes(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """``BANDS * ROWS`` minimum hashes per non-empty text."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    out = np.empty((len(starts), BANDS * ROWS), dtype=np.uint64)
    for k, key in enumerate(numbered_keys(BANDS * ROWS, 3)):
        out[:, k] = np.minimum.reduceat(hashes * key, starts)
    return out


def halvings(n_shingles: np.ndarray) -> np.ndarray:
    """How often the range of hashes is halved to sample sets of these sizes."""
    return np.ceil(np.log2(np.maximum(n_shingles, SAMPLE) / SAMPLE)).astype(np.int32)


def odd_sketch(distinct: np.ndarray, halved: int) -> np.ndarray:
    """Parity bitmaps of a set's sample and of the next smaller one, as 64-bit words.

    Sets that are 0.75 alike differ by one halving at most, so they share a sampled range.
    """
    ranks = mix64(distinct ^ np.uint64(7))
    samples = (ranks[ranks <= np.uint64(0xFFFFFFFFFFFFFFFF) >> np.uint64(halved + k)] for k in (0, 1))
    parity = [np.bincount((x % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1 for x in samples]
    return np.packbits(np.concatenate(parity).astype(np.uint8)).view(np.uint64)


def _lists(values: np.ndarray, rows: np.ndarray, n: int) -> pa.Array:
    """A list column with the rows of ``values`` where ``rows`` is true and empty lists elsewhere."""
    offsets = np.concatenate(([0], np.cumsum(np.where(rows, values.shape[1], 0)))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(values.view(np.int64).ravel()))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text", 2 << 20):
        hashes, bounds = shingle_hashes(batch["text"])
        n = np.zeros(batch.num_rows, dtype=np.int64)
        sums = np.zeros((batch.num_rows, 2), dtype=np.uint64)
        halved = np.zeros(batch.num_rows, dtype=np.int32)
        sketches = np.zeros((batch.num_rows, 2 * SKETCH_WORDS), dtype=np.uint64)
        for k in np.flatnonzero(np.diff(bounds)):
            one = np.unique(hashes[bounds[k] : bounds[k + 1]])
            n[k] = len(one)
            sums[k] = (mix64(one ^ np.uint64(5)).sum(), mix64(one ^ np.uint64(6)).sum())
            halved[k] = halvings(n[k])
            sketches[k] = odd_sketch(one, halved[k])
        minima = minimum_hashes(hashes, bounds)
        rows = n > 0
        keys = numbered_keys(ROWS, 4)
        band = mix64((minima.reshape(-1, BANDS, ROWS) * keys).sum(axis=2) + np.arange(BANDS, dtype=np.uint64))
        yield pa.RecordBatch.from_arrays(
            [
                batch["doc_id"].cast(pa.int64()), pa.array(n), pa.array(sums[:, 0].view(np.int64)), pa.array(sums[:, 1].view(np.int64)),
                _lists(band, rows, batch.num_rows), pa.array(halved), _lists(sketches[rows], rows, batch.num_rows),
            ],
            names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "halvings", "sketch"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text", 2 << 20):
        hashes, bounds = shingle_hashes(batch["text"])
        sets = [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), pa.array(sets, type=pa.list_(pa.int64()))], names=["doc_id", "shingles"])


def _may_link() -> Column:
    """Whether the sets of a pair (columns ending in _a and _b) can be 0.75 alike by their sizes and sketches.

    Such sets differ in at most a seventh of their summed sizes, and a sample in its share of that.
    """
    both = "greatest(halvings_a, halvings_b)"
    place = f"{SKETCH_WORDS} * ({both} - halvings_{{0}}) + {{1}}"
    apart = " + ".join(
        f"bit_count(get(sketch_a, {place.format('a', k)}) ^ get(sketch_b, {place.format('b', k)}))" for k in range(SKETCH_WORDS)
    )
    most = f"(n_shingles_a + n_shingles_b) / 7 / power(2, {both})"
    close = f"{apart} <= {most} + if({both} = 0, 0, 6 * sqrt({most}))"
    return F.expr(f"CASE WHEN 100 * least(n_shingles_a, n_shingles_b) >= 75 * greatest(n_shingles_a, n_shingles_b) THEN {close} ELSE false END")


def _closest_between_components(limit: int):
    """For each two components in a block pair, the ``limit`` pairs of classes with the closest sketches."""

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        first = rows[rows.side == 0]
        second = rows[rows.side == 1] if (rows.side == 1).any() else first
        if first.empty:
            return pd.DataFrame({"a": [], "b": [], "more": []}).astype({"a": "int64", "b": "int64", "more": "bool"})
        sketch_a, sketch_b = (np.stack(f.sketch.to_numpy()).astype(np.int64).reshape(-1, 2, SKETCH_WORDS) for f in (first, second))
        (size_a, halved_a, part_a), (size_b, halved_b, part_b) = (
            (f.n_shingles.to_numpy(), f.halvings.to_numpy(), f.component.to_numpy()) for f in (first, second)
        )
        parts = []
        for at in range(0, len(first), 64):
            sizes = size_a[at : at + 64, None]
            alike = 100 * np.minimum(sizes, size_b) >= 75 * np.maximum(sizes, size_b)
            i, j = np.nonzero(alike & (part_a[at : at + 64, None] != part_b))
            i += at
            halved = np.maximum(halved_a[i], halved_b[j])
            apart = np.bitwise_count(sketch_a[i, halved - halved_a[i]] ^ sketch_b[j, halved - halved_b[j]]).sum(axis=1, dtype=np.int64)
            most = (size_a[i] + size_b[j]) / 7 / 2.0**halved
            near = apart <= most + np.where(halved > 0, 6 * np.sqrt(most), 0)
            i, j, apart = i[near], j[near], apart[near]
            a, b, ca, cb = first.node.to_numpy()[i], second.node.to_numpy()[j], part_a[i], part_b[j]
            found = pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b), "low": np.minimum(ca, cb), "high": np.maximum(ca, cb), "apart": apart})
            parts = [pd.concat([*parts, found]).drop_duplicates(["a", "b"]).sort_values(["apart", "a", "b"], kind="stable").groupby(["low", "high"]).head(limit + 1)]
        best = parts[0]
        rank = best.groupby(["low", "high"]).cumcount()
        more = best.groupby(["low", "high"]).a.transform("size") > limit
        return best.assign(more=more)[rank < limit][["a", "b", "more"]]

    return search


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of documents linked by shingle sets at least 0.75 alike.

    ``docs`` needs ``doc_id`` (whole numbers) and ``text``; other columns are
    ignored.  Returns one row per row of ``docs``: ``doc_id, n_shingles``,
    ``component_id`` (smallest id reachable by links, its own included) and
    ``kept`` (it has that id).  Two sets are linked when their intersection is
    at least 75 % of their union.

    A null text, or one without words, has an empty set and links with nothing.
    A row without an id is matched to a group but never names it; with no id in
    its group its component is null.  Rows that share an id share a component.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = materialize(texts.mapInArrow(_signatures, SIGNATURE), "text-signatures")
    filled = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = materialize(filled.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("node")), "shingle-classes")
    first = filled.join(classes.withColumnRenamed("node", "doc_id"), ["set_a", "set_b", "doc_id"], "left_semi")
    banded = first.select(F.col("doc_id").alias("node"), F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("leader"), F.count(F.lit(1)).alias("size")).where("size > 1")
    members = materialize(banded.join(shared, "band"), "band-groups")
    sketches = materialize(
        first.join(members.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi")
        .select(F.col("doc_id").alias("node"), "n_shingles", "halvings", "sketch").dropDuplicates(["node"]),
        "odd-sketches",
    )

    def confirmed(pairs: DataFrame) -> DataFrame:
        """Of candidate pairs ``a, b``, those linked on the whole sets."""
        ends = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
        sets = texts.join(ends, "doc_id", "left_semi").mapInArrow(_sets, "doc_id long, shingles array<long>")
        sets = materialize(sets.dropDuplicates(["doc_id"]), "shingle-sets")
        left, right = sets.toDF("a", "of_a"), sets.toDF("b", "of_b")
        common = F.size(F.array_intersect("of_a", "of_b"))
        return (
            pairs.join(left, "a").join(right, "b")
            .select("a", "b", common.alias("common"), (F.size("of_a") + F.size("of_b")).alias("total"))
            .where("100 * common >= 75 * (total - common)").select("a", "b")
        )

    columns = ("n_shingles", "halvings", "sketch")
    left, right = (sketches.toDF(end, *(f"{c}_{end}" for c in columns)) for end in "ab")
    spokes = members.where("node <> leader").select(F.col("leader").alias("a"), F.col("node").alias("b")).distinct()
    close = spokes.join(left, "a").join(right, "b").where(_may_link()).select("a", "b")
    tested = materialize(close, "candidate-pairs")
    links = materialize(confirmed(tested), "text-links")
    groups = connected_components(links)

    def mixed(sizes: str) -> DataFrame:
        """Members of the band groups of these sizes that still hold more than one component."""
        placed = members.where(sizes).join(groups, "node", "left").select("band", "size", "node", F.coalesce("component", "node").alias("component"))
        open_ = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
        return placed.join(open_.select("band"), "band", "left_semi").join(sketches, "node")

    def test(pairs: DataFrame) -> None:
        """Compare the pairs not compared before and add what is linked to the groups."""
        nonlocal tested, links, groups
        fresh = materialize(pairs.select("a", "b").join(tested, ["a", "b"], "left_anti"), "candidate-pairs")
        if not fresh.isEmpty():
            tested = tested.union(fresh)
            joined = materialize(confirmed(fresh), "text-links")
            if not joined.isEmpty():
                links = links.union(joined)
                groups = connected_components(links)

    small = materialize(mixed(f"size BETWEEN 3 AND {SMALL_GROUP}"), "open-groups")
    left, right = (
        small.select("band", *(F.col(c).alias(f"{c}_{end}") for c in ("component", *columns)), F.col("node").alias(end)) for end in "ab"
    )
    between = left.join(right, "band").where("a < b AND component_a <> component_b").where(_may_link())
    test(between.select("a", "b").distinct())

    limit = 64
    while True:
        blocks = F.ceil(F.col("size") / BLOCK_CLASSES).cast("int")
        tiles = (
            mixed(f"size > {SMALL_GROUP}")
            .withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .select(
                "band", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                F.when(F.col("block") > F.col("other"), 1).otherwise(0).alias("side"), "node", "component", *columns,
            )
        )
        found = tiles.groupBy("band", "i", "j").applyInPandas(_closest_between_components(limit), "a long, b long, more boolean")
        found = materialize(found.groupBy("a", "b").agg(F.max("more").alias("more")), "pairs-between-groups")
        test(found)
        if found.where("more").isEmpty():
            break
        limit *= 16

    named = classes.join(groups, "node", "left").select("set_a", "set_b", F.coalesce("component", "node").alias("component_id"))
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (
        signed.select("doc_id", "n_shingles", "set_a", "set_b").join(named, ["set_a", "set_b"], "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates (the smallest id); all columns stay.

    Documents without words, and rows without an id, stay.  Rows repeated with
    one id and text count once.
    """
    dropped = near_duplicates(docs).where("NOT kept AND doc_id IS NOT NULL").select("doc_id")
    return drop_repeated_rows(docs).join(dropped, "doc_id", "left_anti").select(docs.columns)
