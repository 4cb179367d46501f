"""Estimates and samples for quick looks at large data.

Distinct buyers come from HyperLogLog++ sketches and order-value quantiles
from Greenwald-Khanna summaries, both built per partition and merged, so the
state per group is a few kilobytes however many rows it has.  Product
frequencies are counted exactly with a partially aggregated hash count: the
number of products is bounded by the catalog, so exact counting costs one
shuffle of at most one row per product per task and has no error at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import DEFAULT_GST_RATE
from ledgerline.operators.billing import pair_lines, weighted_total
from ledgerline.operators.normalize import order_lines, product_catalog

# Relative standard deviation of the distinct-count sketch (about 1 %).
DISTINCT_RSD = 0.01
# Rank error of the quantile summary is 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_clients(purchases: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct non-null client names per exact seller name."""
    return purchases.groupBy("seller_name").agg(
        F.approx_count_distinct("client_name", rsd).alias("approx_clients")
    )


def order_values(purchases: DataFrame, product_docs: DataFrame, rate: float = DEFAULT_GST_RATE) -> DataFrame:
    """Taxed value of every stored record over its catalog-matched lines.

    Repeated deliveries are separate records, so each record gets its own id
    before its lines are generated.  Records with no non-null amount or a NaN
    value are left out.
    """
    records = purchases.withColumn("_record", F.monotonically_increasing_id())
    lines = order_lines(records, header=("_record", "seller_name"))
    paired = pair_lines(lines, product_catalog(product_docs))
    values = paired.groupBy("_record", "seller_name").agg(weighted_total(rate).alias("order_value"))
    return values.where(F.col("order_value").isNotNull() & ~F.isnan("order_value")).drop("_record")


def approx_order_value_quantiles(
    purchases: DataFrame,
    product_docs: DataFrame,
    rate: float = DEFAULT_GST_RATE,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Per seller: exact number of order values and their approximate p50, p90, p99.

    Each quantile is a value present among the seller's order values, with
    rank error at most 1 / accuracy.
    """
    values = order_values(purchases, product_docs, rate)
    agg = values.groupBy("seller_name").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.percentile_approx("order_value", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return agg.select(
        "seller_name",
        "n_orders",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_top_products(purchases: DataFrame, k: int = 20) -> DataFrame:
    """The k products on the most order lines, with their line counts.

    Counts are exact (a partial hash aggregate per task, then one shuffle of
    per-product subtotals), so they meet any counting-error bound; the top k
    comes from a per-partition take-ordered merged on the driver (k rows).
    """
    lines = order_lines(purchases, header=()).where(F.col("product_id").isNotNull())
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("approx_lines"))
    return counts.orderBy(F.col("approx_lines").desc(), F.col("product_id").asc()).limit(k)


def sample_orders(purchases: DataFrame, fraction: float = 0.01, seed: int = 20240101) -> DataFrame:
    """A reproducible Bernoulli sample of raw records, rows unchanged.

    ``purchases`` must come straight from a file scan.  Each row is kept with
    probability ``fraction`` by a hash of its file name, its position there and
    the seed, so the same stored files give the same rows however they are split.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return purchases.where(F.pmod(place, F.lit(1 << 30)) < int(fraction * (1 << 30)))
