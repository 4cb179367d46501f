"""Connected components of a graph given as an edge table.

Every node takes the smallest label among itself and its neighbours, then the
label of that label, until nothing changes.  The second step halves long
chains, so rounds grow with the logarithm of a component's diameter.  Labels
are combined by partial minima before each shuffle, joins read stored tables
so adaptive execution can split a node with very many edges, and each round is
written to the shared checkpoint folder, which keeps the lineage one round long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a, b``, any direction, repeats allowed).

    ``component`` is the smallest node reachable.  Edges with a null end are
    ignored; no edges give no rows.
    """
    edges = materialize(edges.where("a IS NOT NULL AND b IS NOT NULL AND a <> b").select("a", "b").distinct(), "edges")
    both = edges.union(edges.select("b", "a"))
    labels = materialize(
        both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("component")), "labels"
    )
    while True:
        near = both.join(labels, both.b == labels.node).select(F.col("a").alias("node"), "component", F.lit(False).alias("own"))
        smallest = (
            near.union(labels.select("node", "component", F.lit(True)))
            .groupBy("node")
            .agg(F.min("component").alias("component"), F.min(F.when(F.col("own"), F.col("component"))).alias("before"))
        )
        target = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        updated = materialize(
            smallest.join(target, "component", "left").select(
                "node", F.least("component", "further").alias("component"), "before"
            ),
            "labels",
        )
        labels = updated.select("node", "component")
        if updated.where("component <> before").isEmpty():
            return labels
