"""Products bought one after the other, on later days, by the same client.

Sequences grow by one product at a time.  To know whether a client can follow a
longer one, the earliest day on which the shorter one can end is enough, so
each client keeps that day per sequence and no list of its purchases.  Only
sequences whose shorter parts are frequent themselves are extended.
"""

from __future__ import annotations

from decimal import ROUND_CEILING, Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import strict_day
from ledgerline.operators.normalize import order_lines
from ledgerline.session import materialize


def purchase_sequences(purchases: DataFrame, min_clients: int = 5, min_share: float = 0.001) -> DataFrame:
    """Sequences of two or three products that many clients buy on strictly later days.

    Returns ``products`` (a product may recur), ``n_members`` (clients who follow
    the sequence, with any other purchases between) and ``support``, their share
    of all clients.  Both limits must be reached.  Records without a client or a
    valid date are left out; repeated records change nothing.
    """
    dated = purchases.select("client_name", strict_day(F.col("purchase_date")).alias("day"), "order_item_list").where(
        "client_name IS NOT NULL AND day IS NOT NULL"
    )
    n_clients = dated.select("client_name").distinct().count()
    least = max(min_clients, int((Decimal(str(min_share)) * n_clients).to_integral_value(ROUND_CEILING)))
    lines = order_lines(dated, header=("client_name", "day")).where("product_id IS NOT NULL")
    # a client's days with a product: at most those of the calendar
    bought = materialize(lines.groupBy("client_name", "product_id").agg(F.array_sort(F.collect_set("day")).alias("days")), "purchase-days")

    def frequent(found: DataFrame, *keys: str) -> DataFrame:
        """Counts of at least ``least``; ``found`` has a row per client and sequence."""
        return found.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_members")).where(F.col("n_members") >= least)

    bought = bought.join(frequent(bought, "product_id").select("product_id"), "product_id", "left_semi")
    first = bought.select("client_name", F.col("product_id").alias("a"), F.col("days")[0].alias("since"))
    later = F.element_at(F.filter("days", lambda day: day > F.col("since")), 1)
    after_a = bought.withColumnRenamed("product_id", "b")
    pairs = first.join(after_a, "client_name").where(F.array_max("days") > F.col("since")).select("client_name", "a", "b", later.alias("since"))
    pairs = materialize(pairs, "ordered-pairs")
    twos = materialize(frequent(pairs, "a", "b"), "frequent-pairs")
    known = twos.select("a", "b")
    after_b = bought.select("client_name", F.col("product_id").alias("c"), F.array_max("days").alias("last"))
    triples = (
        pairs.join(known, ["a", "b"], "left_semi")
        .join(after_b, "client_name")
        .where("last > since")
        .join(known.toDF("b", "c"), ["b", "c"], "left_semi")
        .join(known.toDF("a", "c"), ["a", "c"], "left_semi")
    )
    threes = frequent(triples, "a", "b", "c").select(F.array("a", "b", "c").alias("products"), "n_members")
    found = twos.select(F.array("a", "b").alias("products"), "n_members").unionByName(threes)
    return found.withColumn("support", F.col("n_members") / F.lit(float(n_clients or 1)))
