"""Rankings: top-k reports and scores relative to all clients.

No ranking here sorts a whole table in one task.  Top-k reports keep the
best k per group with Spark's partial top-k (``orderBy().limit()`` becomes a
per-partition take-ordered plus a merge of k rows each) or with a two-level
window whose first level runs on hash buckets of the group.  Scores that need
a client's position among all clients use :func:`count_below`, a distributed
rank built from per-bucket prefix sums.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline import DEFAULT_GST_RATE
from ledgerline.functions.dates import strict_day
from ledgerline.functions.money import MONEY_SCALE, total_units
from ledgerline.operators.billing import client_receipts, enrich_lines
from ledgerline.operators.normalize import order_lines, product_catalog
from ledgerline.session import materialize

# Rank buckets follow the shuffle width so each bucket's window stays about
# one shuffle partition's worth of distinct values.
MIN_BUCKETS = 64


def top_clients(receipts: DataFrame, k: int = 100) -> DataFrame:
    """The k clients with the largest totals (rounded to 4 places), ties by name.

    Null names and null or NaN totals are left out.
    """
    eligible = receipts.where(
        F.col("client_name").isNotNull()
        & F.col("Total_price_with_gst").isNotNull()
        & ~F.isnan("Total_price_with_gst")
    ).withColumn("_key", F.round("Total_price_with_gst", MONEY_SCALE))
    best = eligible.orderBy(F.col("_key").desc(), F.col("client_name").asc()).limit(k)
    order = Window.orderBy(F.col("_key").desc(), F.col("client_name").asc())
    return best.select(
        F.row_number().over(order).cast("int").alias("rank"), "client_name", "Total_price_with_gst"
    )


def default_buckets(df: DataFrame) -> int:
    """Bucket count for two-level rankings: the shuffle width, or ``MIN_BUCKETS`` if that is more."""
    width = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(MIN_BUCKETS, width)


def top_per_group(
    df: DataFrame,
    group_col: str,
    item_col: str,
    score_col: str,
    k: int,
    buckets: int | None = None,
) -> DataFrame:
    """Rank 1..k of items within each group by score descending, ties by item ascending.

    First keeps the best k inside each (group, hash bucket of item), so no
    task sorts a whole large group; the final window sees at most
    ``k x buckets`` rows per group.
    """
    order = [F.col(score_col).desc(), F.col(item_col).asc()]
    bucket = F.pmod(F.xxhash64(item_col), F.lit(buckets or default_buckets(df)))
    local = Window.partitionBy(group_col, "_bucket").orderBy(*order)
    survivors = (
        df.withColumn("_bucket", bucket)
        .withColumn("_local", F.row_number().over(local))
        .where(F.col("_local") <= k)
        .drop("_bucket", "_local")
    )
    final = Window.partitionBy(group_col).orderBy(*order)
    return survivors.withColumn("rank", F.row_number().over(final).cast("int")).where(F.col("rank") <= k)


def top_products_per_category(purchases: DataFrame, product_docs: DataFrame, k: int = 10) -> DataFrame:
    """The k best-selling products by units in each catalog category."""
    enriched = enrich_lines(order_lines(purchases, header=()), product_catalog(product_docs))
    units = (
        enriched.where(F.col("Category").isNotNull())
        .groupBy("Category", "product_id")
        .agg(total_units().alias("units"))
        .where(F.col("units").isNotNull())
    )
    ranked = top_per_group(units, "Category", "product_id", "units", k)
    return ranked.select("Category", "rank", "product_id", "units")


def quantile_cuts(df: DataFrame, cols: list[str], buckets: int) -> dict[str, list[float]]:
    """Approximate quantile cut points for several columns in one pass.

    Returns at most ``buckets - 1`` sorted distinct cuts per column, a
    bounded summary whatever the table size.
    """
    probs = [i / buckets for i in range(1, buckets)]
    accuracy = max(10_000, 4 * buckets)
    row = df.agg(*[F.percentile_approx(c, probs, accuracy).alias(c) for c in cols]).first()
    return {c: sorted({float(v) for v in (row[c] or [])}) for c in cols}


def count_below(
    df: DataFrame,
    value_col: str,
    out_col: str,
    cuts: list[float] | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Add ``out_col``, the number of rows of ``df`` with a strictly smaller value,
    and ``_n_rows``, the number of rows.  Values must be non-null and not NaN.

    Works on distinct values with their multiplicity, so a value shared by a
    third of the rows is one row here.  Values are cut into buckets at
    approximate quantiles (``cuts``, computed here when not given); prefix
    sums over the bucket totals give each bucket's offset, and a window
    inside each bucket gives the rest.  Equal values always share a bucket,
    so ties are exact.
    """
    return df.join(_ranked_values(df, value_col, out_col, cuts, buckets), value_col)


def _ranked_values(df: DataFrame, value_col: str, out_col: str, cuts: list[float] | None, buckets: int | None) -> DataFrame:
    """One row per distinct value: the value, the rows below it and the number of rows."""
    buckets = buckets or default_buckets(df)
    values = df.groupBy(value_col).agg(F.count(F.lit(1)).alias("_m"))
    if cuts is None:
        cuts = quantile_cuts(values, [value_col], buckets)[value_col]
    values = values.withColumn("_v", F.col(value_col).cast("double"))
    splits = [float("-inf")] + [c for c in cuts if c not in (float("-inf"), float("inf"))] + [float("inf")]
    # a value equal to a cut goes to the bucket above it; equal values stay together
    values = (
        Bucketizer(splits=splits, inputCol="_v", outputCol="_b")
        .transform(values)
        .withColumn("_bucket", F.col("_b").cast("int"))
        .drop("_v", "_b")
    )
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # one row per bucket: safe to order in one task and to broadcast
    offsets = (
        values.groupBy("_bucket")
        .agg(F.sum("_m").alias("_bm"))
        .withColumn("_offset", F.coalesce(F.sum("_bm").over(before), F.lit(0)))
        .withColumn("_n_rows", F.sum("_bm").over(everything))
        .drop("_bm")
    )
    inside = Window.partitionBy("_bucket").orderBy(value_col).rowsBetween(Window.unboundedPreceding, -1)
    return (
        values.withColumn("_inside", F.coalesce(F.sum("_m").over(inside), F.lit(0)))
        .join(F.broadcast(offsets), "_bucket")
        .select(value_col, (F.col("_offset") + F.col("_inside")).alias(out_col), "_n_rows")
    )


def _score(worse: str, n: str = "_n_rows"):
    """min(5, 1 + floor(5 x worse / n)) as an INT, in exact integer arithmetic."""
    return F.least(F.lit(5), F.lit(1) + F.expr(f"(5 * {worse}) div {n}")).cast("int")


def rfm_scores(
    purchases: DataFrame,
    product_docs: DataFrame,
    as_of: dt.date = dt.date(2025, 1, 1),
    rate: float = DEFAULT_GST_RATE,
) -> DataFrame:
    """Score each client 1-5 on recency, frequency and taxed spend against all clients.

    A score is min(5, 1 + floor(5 w / n)) where w counts clients strictly
    worse (longer since the last purchase; fewer orders; less spend) among n
    scored clients.  Clients need a non-null name, a receipt total that is
    neither null nor NaN, and at least one valid purchase day.
    """
    receipts = client_receipts(purchases, product_docs, rate).where(
        F.col("client_name").isNotNull()
        & F.col("Total_price_with_gst").isNotNull()
        & ~F.isnan("Total_price_with_gst")
    )
    per_order = (
        purchases.where(F.col("client_name").isNotNull())
        .groupBy("client_name", "purchase_id")
        .agg(F.max(strict_day(F.col("purchase_date"))).alias("_last"))
    )
    stats = per_order.groupBy("client_name").agg(
        F.max("_last").alias("_last"), F.count(F.lit(1)).alias("frequency")
    )
    clients = (
        receipts.join(stats, "client_name")
        .where(F.col("_last").isNotNull())
        .select(
            "client_name",
            F.datediff(F.lit(as_of), F.col("_last")).alias("recency_days"),
            "frequency",
            # spend compared at its exact four-decimal value, so equal totals tie
            F.round("Total_price_with_gst", MONEY_SCALE).alias("monetary"),
        )
    )
    # the scored set is read five times (cut points, three rank passes, the
    # result), so it is written once as a table in the shared checkpoint folder
    clients = materialize(clients.withColumn("_neg_recency", -F.col("recency_days")), "rfm-clients")
    buckets = default_buckets(clients)
    cuts = quantile_cuts(clients, ["_neg_recency", "frequency", "monetary"], buckets)
    # every measure is ranked over the saved table, not over earlier joins
    below = {"_neg_recency": "_w_r", "frequency": "_w_f", "monetary": "_w_m"}
    scored = clients
    for measure, out in below.items():
        ranks = _ranked_values(clients, measure, out, cuts[measure], buckets)
        scored = scored.join(ranks if out == "_w_m" else ranks.drop("_n_rows"), measure)
    return scored.select(
        "client_name",
        F.col("recency_days").cast("int").alias("recency_days"),
        "frequency",
        "monetary",
        _score("_w_r").alias("r_score"),
        _score("_w_f").alias("f_score"),
        _score("_w_m").alias("m_score"),
    )
