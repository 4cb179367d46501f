"""Trading networks: connected components of the client-seller purchase graph.

Clients and sellers are two kinds of node (equal text on both sides is still
two nodes) and each purchase record holding both names is an edge.  The
components are found by min-label propagation over the distinct edges:
every node takes the smallest seller name it can reach, two hops per round
(seller <- clients, client <- sellers).  Each round is two joins and two
aggregations with map-side partial minima, so a seller linked to a third of
all clients is pre-reduced in every task.  Rounds continue until no label
changes; each round's labels are written as a table in the shared checkpoint
folder, so lineage stays one round long and a lost executor recomputes one
round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import materialize


def trading_edges(purchases: DataFrame) -> DataFrame:
    """Distinct (client_name, seller_name) pairs with both names non-null and non-empty."""
    named = (F.col("client_name").isNotNull() & (F.col("client_name") != "")) & (
        F.col("seller_name").isNotNull() & (F.col("seller_name") != "")
    )
    return purchases.where(named).select("client_name", "seller_name").distinct()


def _seller_labels(edges: DataFrame, client_labels: DataFrame) -> DataFrame:
    return edges.join(client_labels, "client_name").groupBy("seller_name").agg(F.min("label").alias("label"))


def _client_labels(edges: DataFrame, seller_labels: DataFrame) -> DataFrame:
    return edges.join(seller_labels, "seller_name").groupBy("client_name").agg(F.min("label").alias("label"))


def client_seller_components(purchases: DataFrame) -> DataFrame:
    """Each client's trading network: its smallest seller name and the network's size.

    Returns ``client_name, component, n_clients, n_sellers``; clients whose
    records all lack a seller have no network and are left out.
    """
    edges = materialize(trading_edges(purchases), "trading-edges")
    labels = materialize(edges.groupBy("client_name").agg(F.min("seller_name").alias("label")), "labels")
    while True:
        updated = materialize(_client_labels(edges, _seller_labels(edges, labels)), "labels")
        changed = (
            updated.join(labels.withColumnRenamed("label", "_old"), "client_name")
            .where(F.col("label") != F.col("_old"))
            .limit(1)
            .count()
        )
        labels = updated
        if changed == 0:
            break
    sellers = _seller_labels(edges, labels)
    client_counts = labels.groupBy("label").agg(F.count(F.lit(1)).alias("n_clients"))
    seller_counts = sellers.groupBy("label").agg(F.count(F.lit(1)).alias("n_sellers"))
    return (
        labels.join(client_counts, "label")
        .join(seller_counts, "label")
        .select("client_name", F.col("label").alias("component"), "n_clients", "n_sellers")
    )
