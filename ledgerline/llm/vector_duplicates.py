"""Near-duplicate vectors by cosine, from tiles of 8-bit products.

Vectors of one label are cut into blocks and every pair of blocks is one tile.
A tile multiplies unit vectors rounded to 8-bit integers; the part lost to
rounding has a known length per vector, which bounds the error of each
product.  Only pairs whose bound leaves the threshold open are computed again
in double precision.  A tile returns a link count per vector and a spanning
forest of its links, never the links themselves, so a group of thousands of
alike vectors gives output in proportion to its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.session import materialize

BLOCK_ROWS = 4096
STRIP_ROWS = 512
LEVELS = 127


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows as 8-bit integers, their scales, and the exact length of what rounding lost."""
    scale = np.abs(unit).max(axis=1) / LEVELS
    whole = np.rint(unit / scale[:, None]).astype(np.int8)
    lost = np.linalg.norm(unit - whole * scale[:, None], axis=1)
    return whole, scale, lost


def linked_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row pairs ``(i, j)`` of two blocks with cosine >= threshold, strip by strip.

    With ``u = q + e`` the product ``u.v`` differs from ``q_u.q_v`` by at most
    ``|q_u||e_v| + |q_v||e_u| + |e_u||e_v|`` and ``|q| <= 1 + |e|``.  Integer
    products are exact in single precision while ``127 * 127 * width < 2**24``;
    wider vectors use double precision.
    """
    left_len, right_len = np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1)
    q_left, s_left, e_left = quantise(left / left_len[:, None])
    q_right, s_right, e_right = quantise(right / right_len[:, None])
    exact = np.float32 if LEVELS * LEVELS * left.shape[1] < 2**24 else np.float64
    across = np.ascontiguousarray(q_right.T.astype(exact))
    slack = 1e-9
    for start in range(0, len(left), STRIP_ROWS):
        rows = slice(start, start + STRIP_ROWS)
        product = q_left[rows].astype(exact) @ across
        # one bound for the strip finds the few open pairs; each then gets its own
        widest = e_left[rows].max()
        reach = (1 + widest) * e_right + (1 + e_right) * widest + widest * e_right
        needed = threshold - reach - slack
        least = needed / (s_right * np.where(needed > 0, s_left[rows].max(), s_left[rows].min()))
        i, j = np.nonzero(product >= (least - np.abs(least) * 1e-6)[None, :])
        near = product[i, j].astype(np.float64)
        i += start
        near *= s_left[i] * s_right[j]
        bound = (1 + e_left[i]) * e_right[j] + (1 + e_right[j]) * e_left[i] + e_left[i] * e_right[j] + slack
        sure = near - bound >= threshold
        open_ = ~sure & (near + bound >= threshold)
        for at in range(0, int(open_.sum()), 1 << 16):
            k = np.flatnonzero(open_)[at : at + (1 << 16)]
            cosine = np.einsum("ij,ij->i", left[i[k]], right[j[k]]) / (left_len[i[k]] * right_len[j[k]])
            sure[k] = cosine >= threshold
        yield i[sure], j[sure]


def _smallest_reachable(n: int, i: np.ndarray, j: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Merge labels (positions 0..n-1) over the links until both ends of each agree."""
    while True:
        low = np.minimum(label[i], label[j])
        if np.array_equal(label[i], low) and np.array_equal(label[j], low):
            return label
        np.minimum.at(label, label[i], low)
        np.minimum.at(label, label[j], low)
        while not np.array_equal(label, label[label]):
            label = label[label]


def _tile(threshold: float):
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        first = rows[rows.side == 0].sort_values("node")
        second = rows[rows.side == 1].sort_values("node")
        same = rows.i.iloc[0] == rows.j.iloc[0]
        if not same and (first.empty or second.empty):  # a block can be empty by chance
            return pd.DataFrame({"node": [], "links": [], "root": []}).astype("int64")
        other = first if same else second
        a = np.stack(first.embedding.to_numpy()).astype(np.float64) if len(first) else np.zeros((0, 1))
        b = a if same else np.stack(other.embedding.to_numpy()).astype(np.float64)
        ids = np.concatenate([first.node, other.node if not same else other.node[:0]])
        weights = (first.copies.to_numpy(), other.copies.to_numpy())
        found = np.zeros(len(ids), dtype=np.int64)
        label = np.arange(len(ids))
        shift = 0 if same else len(first)
        for i, j in linked_pairs(a, b, threshold) if len(a) and len(b) else ():
            if same:
                i, j = i[i != j], j[i != j]
            np.add.at(found, i, weights[1][j])
            if not same:
                np.add.at(found, j + shift, weights[0][i])
            label = _smallest_reachable(len(ids), i, j + shift, label)
        hit = found > 0
        return pd.DataFrame({"node": ids[hit], "links": found[hit], "root": ids[label[hit]]})

    return links


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links between vectors of one label with cosine >= ``threshold``, and the groups they form.

    ``vectors`` needs ``vec_id``, ``embedding`` (an array of numbers) and
    ``label``; other columns are ignored.  Returns one row per row of
    ``vectors``: ``vec_id, n_links`` (other rows linked directly),
    ``component_id`` (smallest id reachable by links, its own included) and
    ``kept`` (it has that id).

    A vector that is null, empty, zero or holds a null or non-finite number
    links with nothing, nor does one with a null label or id, or one of
    another length.  Equal vectors are compared once and weighted by their number.
    """
    good = F.expr(
        "label IS NOT NULL AND vec_id IS NOT NULL AND coalesce(size(embedding) > 0"
        " AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))"
        " AND exists(embedding, x -> x <> 0), false)"
    )
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding")).withColumn(
        "vector", F.when(good, F.struct(F.xxhash64("label", "embedding"), F.xxhash64(F.lit(1), "label", "embedding")))
    )
    alike = rows.where("vector IS NOT NULL").groupBy("vector").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    # ids may repeat with other vectors, so a vector's own number, not its id, names it in the tiles
    classes = materialize(alike.withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    distinct = materialize(
        rows.join(classes, (rows.vector == classes.vector) & (rows.vec_id == classes.first_id))
        .select("node", "copies", "label", F.size("embedding").alias("width"), "embedding")
        .dropDuplicates(["node"]),
        "distinct-embeddings",
    )
    blocks = distinct.groupBy("label", "width").agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("n_blocks"))
    placed = distinct.join(F.broadcast(blocks) if blocks.count() < 100_000 else blocks, ["label", "width"]).withColumn(
        "block", F.pmod(F.xxhash64("node"), F.col("n_blocks")).cast("int")
    )
    tiles = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))).select(
        "label", "width",
        F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
        F.when(F.col("block") > F.col("other"), 1).otherwise(0).alias("side"),
        "node", "copies", "embedding",
    )
    found = materialize(
        tiles.groupBy("label", "width", "i", "j").applyInPandas(_tile(threshold), "node long, links long, root long"), "vector-links"
    )
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    named = classes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    result = named.join(smallest, "component").join(links, "node", "left").select(
        "vector", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return rows.select("vec_id", "vector").join(result, "vector", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.col("vec_id").eqNullSafe(F.coalesce("component_id", "vec_id")).alias("kept"),
    )
