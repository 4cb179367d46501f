"""Sales reports over catalog-matched order lines.

Reports that read no catalog attribute run on :func:`pair_lines` output,
where each line appears once with weight ``n_docs`` (the number of catalog
documents listing its product); sums multiply by the weight, so totals equal
those over the full join.  Reports grouped by a catalog attribute run on the
full :func:`enrich_lines` join, since each document may carry its own value.

Every grouping is a hash aggregate with a map-side partial step, so a client
or seller holding a large share of the lines is pre-summed inside each task
before the shuffle.  Windows run only after aggregation, over at most one row
per day per client.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline import DEFAULT_GST_RATE
from ledgerline.functions.dates import month_start, strict_day
from ledgerline.functions.json_text import parse_item_list
from ledgerline.functions.money import taxed_amount, total_units
from ledgerline.functions.names import name_key
from ledgerline.operators.billing import (
    WEIGHT,
    enrich_lines,
    matched_lines,
    pair_lines,
    weighted_count,
    weighted_total,
)
from ledgerline.operators.dedup import dedup_purchases
from ledgerline.operators.normalize import order_lines, product_catalog


def _paired(purchases: DataFrame, product_docs: DataFrame, header) -> DataFrame:
    return pair_lines(order_lines(purchases, header=tuple(header)), product_catalog(product_docs))


def _enriched(purchases: DataFrame, product_docs: DataFrame) -> DataFrame:
    return enrich_lines(order_lines(purchases), product_catalog(product_docs))


def seller_totals(purchases: DataFrame, product_docs: DataFrame, rate: float = DEFAULT_GST_RATE) -> DataFrame:
    """Taxed sales and line count per exact seller name."""
    paired = _paired(purchases, product_docs, ["seller_name"])
    return paired.groupBy("seller_name").agg(
        weighted_total(rate).alias("total_with_gst"), weighted_count().alias("n_lines")
    )


def client_seller_totals(purchases: DataFrame, product_docs: DataFrame, rate: float = DEFAULT_GST_RATE) -> DataFrame:
    """Taxed spend and line count per (client, seller) pair."""
    paired = _paired(purchases, product_docs, ["client_name", "seller_name"])
    return paired.groupBy("client_name", "seller_name").agg(
        weighted_total(rate).alias("total_with_gst"), weighted_count().alias("n_lines")
    )


def daily_totals(purchases: DataFrame, product_docs: DataFrame, rate: float = DEFAULT_GST_RATE) -> DataFrame:
    """Taxed sales, line count and distinct buyers per purchase day.

    Lines whose date is not exactly a valid yyyy-MM-dd share one null day.
    """
    paired = _paired(purchases, product_docs, ["client_name", "purchase_date"])
    return (
        paired.withColumn("purchase_day", strict_day(F.col("purchase_date")))
        .groupBy("purchase_day")
        .agg(
            weighted_total(rate).alias("total_with_gst"),
            weighted_count().alias("n_lines"),
            F.countDistinct("client_name").alias("n_clients"),
        )
    )


def monthly_client_totals(purchases: DataFrame, product_docs: DataFrame, rate: float = DEFAULT_GST_RATE) -> DataFrame:
    """Taxed spend per client per calendar month of purchase."""
    paired = _paired(purchases, product_docs, ["client_name", "purchase_date"])
    month = month_start(strict_day(F.col("purchase_date")))
    return (
        paired.withColumn("purchase_month", month)
        .groupBy("client_name", "purchase_month")
        .agg(weighted_total(rate).alias("total_with_gst"))
    )


def client_running_totals(purchases: DataFrame, product_docs: DataFrame, rate: float = DEFAULT_GST_RATE) -> DataFrame:
    """Each client's taxed spend per purchase day and cumulated up to that day.

    Lines are summed per (client, day) first, so the window sorts at most one
    row per day for each client, however many lines a large client has.
    """
    paired = _paired(purchases, product_docs, ["client_name", "purchase_date"])
    days = (
        paired.withColumn("purchase_day", strict_day(F.col("purchase_date")))
        .where(F.col("purchase_day").isNotNull() & F.col("client_name").isNotNull())
        .groupBy("client_name", "purchase_day")
        .agg(weighted_total(rate).alias("day_total"))
    )
    upto = Window.partitionBy("client_name").orderBy("purchase_day").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("running_total", F.sum("day_total").over(upto))


def category_totals(purchases: DataFrame, product_docs: DataFrame, rate: float = DEFAULT_GST_RATE) -> DataFrame:
    """Taxed sales, units and line count per catalog category."""
    enriched = _enriched(purchases, product_docs)
    return enriched.groupBy("Category").agg(
        weighted_total(rate, None).alias("total_with_gst"),
        total_units().alias("units"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def brand_color_totals(purchases: DataFrame, product_docs: DataFrame, rate: float = DEFAULT_GST_RATE) -> DataFrame:
    """Taxed sales and units per (Brand, Color), with brand subtotals.

    One grouping-sets aggregate computes both levels in a single shuffle;
    ``grouping()`` tells a subtotal row from a real null Color.
    """
    enriched = _enriched(purchases, product_docs)
    agg = enriched.groupingSets([["Brand", "Color"], ["Brand"]], "Brand", "Color").agg(
        weighted_total(rate, None).alias("total_with_gst"),
        total_units().alias("units"),
        F.grouping("Color").alias("_g"),
    )
    level = F.when(F.col("_g") == 1, "brand").otherwise("brand_color")
    return agg.select(level.alias("level"), "Brand", "Color", "total_with_gst", "units")


def seller_month_rollup(purchases: DataFrame, product_docs: DataFrame, rate: float = DEFAULT_GST_RATE) -> DataFrame:
    """Taxed sales per seller and month, seller subtotals and a grand total, in one rollup."""
    paired = _paired(purchases, product_docs, ["seller_name", "purchase_date"])
    monthly = paired.withColumn("purchase_month", month_start(strict_day(F.col("purchase_date"))))
    agg = monthly.rollup("seller_name", "purchase_month").agg(
        weighted_total(rate).alias("total_with_gst"),
        F.grouping_id("seller_name", "purchase_month").alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "seller_month").when(F.col("_gid") == 1, "seller").otherwise("all")
    return agg.select(level.alias("level"), "seller_name", "purchase_month", "total_with_gst")


def refund_rate_by_seller(purchases: DataFrame, product_docs: DataFrame, rate: float = DEFAULT_GST_RATE) -> DataFrame:
    """Per seller and purchase month: taxed sales, taxed refunds, and refunds as a fraction of sales.

    Lines with a negative quantity are refunds.  The fraction is null where nothing was sold.
    """
    paired = _paired(purchases, product_docs, ["seller_name", "purchase_date"])
    amount = taxed_amount(rate=rate) * F.col(WEIGHT)
    refund = F.coalesce(F.col("quantity") < 0, F.lit(False))
    sums = paired.groupBy("seller_name", month_start(strict_day(F.col("purchase_date"))).alias("purchase_month")).agg(
        F.coalesce(F.sum(F.when(~refund, amount)), F.lit(0.0)).alias("sales_with_gst"),
        (F.lit(0.0) - F.coalesce(F.sum(F.when(refund, amount)), F.lit(0.0))).alias("refunds_with_gst"),
    )
    share = F.when(F.col("sales_with_gst") != 0, F.col("refunds_with_gst") / F.col("sales_with_gst"))
    return sums.withColumn("refund_rate", share)


def product_sales(purchases: DataFrame, product_docs: DataFrame, rate: float = DEFAULT_GST_RATE) -> DataFrame:
    """Lines, units and taxed revenue per product, each catalog-matched line counted once."""
    lines = order_lines(purchases, header=())
    counted = matched_lines(lines, product_catalog(product_docs))
    return counted.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        total_units().alias("units"),
        weighted_total(rate, None).alias("revenue_with_gst"),
    )


def client_order_stats(purchases: DataFrame) -> DataFrame:
    """Per client: records, distinct orders, lines, first and last valid purchase day.

    Aggregates per (client, purchase id) first, so the distinct order count
    is a plain count in the second step and no Expand is needed.
    """
    items = parse_item_list(F.col("order_item_list"))
    day = strict_day(F.col("purchase_date"))
    per_order = purchases.groupBy("client_name", "purchase_id").agg(
        F.count(F.lit(1)).alias("_records"),
        F.sum(F.when(items.isNotNull(), F.size(items)).otherwise(0)).alias("_lines"),
        F.min(day).alias("_first"),
        F.max(day).alias("_last"),
    )
    return per_order.groupBy("client_name").agg(
        F.sum("_records").alias("n_records"),
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("_lines").alias("n_lines"),
        F.min("_first").alias("first_day"),
        F.max("_last").alias("last_day"),
    )


def client_totals_normalized(purchases: DataFrame, product_docs: DataFrame, rate: float = DEFAULT_GST_RATE) -> DataFrame:
    """Client receipts keyed by a name matched regardless of case, spacing and Unicode form.

    Totals are summed per exact name first; the Python name key then runs
    once per distinct name, never once per line.
    """
    paired = _paired(purchases, product_docs, ["client_name"])
    exact = paired.groupBy("client_name").agg(weighted_total(rate).alias("_total"))
    keyed = exact.withColumn("name_key", name_key(F.col("client_name")))
    return keyed.groupBy("name_key").agg(
        F.count("client_name").alias("n_variants"),
        F.sum("_total").alias("Total_price_with_gst"),
    )


def client_retention(purchases: DataFrame) -> DataFrame:
    """How many clients who first bought in ``cohort_month`` buy again ``months_after`` it.

    Records without a client or a valid date are left out.  A client's months
    are gathered as a set, which starts in each task and never exceeds the
    calendar, however many records the client has.
    """
    month = month_start(strict_day(F.col("purchase_date")))
    dated = purchases.select("client_name", month.alias("month")).where("client_name IS NOT NULL AND month IS NOT NULL")
    clients = dated.groupBy("client_name").agg(F.collect_set("month").alias("months"))
    seen = clients.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    after = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    counts = seen.groupBy("cohort_month", after.alias("months_after")).agg(F.count(F.lit(1)).alias("n_active"))
    # every client is active in its first month; a cohort has one row per month
    size = F.first("n_active").over(Window.partitionBy("cohort_month").orderBy("months_after"))
    return counts.select("cohort_month", "months_after", size.alias("n_clients"), "n_active", (F.col("n_active") / size).alias("retention"))


def refund_totals(purchases: DataFrame, product_docs: DataFrame, rate: float = DEFAULT_GST_RATE) -> DataFrame:
    """Per client, catalog-matched refund lines (negative quantities) and the taxed amount they subtract."""
    paired = _paired(purchases, product_docs, ["client_name"]).where(F.col("quantity") < 0)
    return paired.groupBy("client_name").agg(
        weighted_count().alias("n_refund_lines"),
        weighted_total(rate).alias("refund_with_gst"),
    )


def client_name_variants(purchases: DataFrame, product_docs: DataFrame, rate: float = DEFAULT_GST_RATE) -> DataFrame:
    """Raw client names that share a matching key with another spelling, each with its own total.

    Lists the spellings to merge when cleaning client identities; the key is
    the one :func:`client_totals_normalized` groups by.
    """
    paired = _paired(purchases, product_docs, ["client_name"])
    exact = (
        paired.where(F.col("client_name").isNotNull())
        .groupBy("client_name")
        .agg(weighted_total(rate).alias("Total_price_with_gst"))
        .withColumn("name_key", name_key(F.col("client_name")))
        .where(F.col("name_key").isNotNull())
    )
    shared = exact.groupBy("name_key").agg(F.count(F.lit(1)).alias("n_variants")).where(F.col("n_variants") >= 2)
    return exact.join(shared, "name_key").select("name_key", "client_name", "n_variants", "Total_price_with_gst")


def repeat_purchase_gaps(purchases: DataFrame) -> DataFrame:
    """Days between each client's distinct valid purchase days: count, mean and largest gap."""
    days = (
        purchases.select("client_name", strict_day(F.col("purchase_date")).alias("day"))
        .where(F.col("client_name").isNotNull() & F.col("day").isNotNull())
        .distinct()
    )
    order = Window.partitionBy("client_name").orderBy("day")
    gaps = days.withColumn("_gap", F.datediff(F.col("day"), F.lag("day").over(order)))
    return (
        gaps.groupBy("client_name")
        .agg(
            F.count(F.lit(1)).alias("n_days"),
            F.avg("_gap").alias("mean_gap_days"),
            F.max("_gap").cast("int").alias("max_gap_days"),
        )
        .where(F.col("n_days") >= 2)
    )


def basket_size_histogram(purchases: DataFrame) -> DataFrame:
    """How many distinct orders have each number of lines (0 for empty or unreadable)."""
    items = parse_item_list(F.col("order_item_list"))
    size = F.when(items.isNull(), F.lit(0)).otherwise(F.size(items)).cast("int")
    narrow = purchases.select("purchase_id", "received_at", "order_item_list")
    orders = dedup_purchases(narrow).select(size.alias("n_lines"))
    return orders.groupBy("n_lines").agg(F.count(F.lit(1)).alias("n_orders"))


def product_price_stats(purchases: DataFrame) -> DataFrame:
    """Per product, the spread of unit prices charged (each line weighs once).

    Aggregates per (product, price) first so the distinct-price count is a
    plain count and repeated prices of a popular product collapse map-side.
    """
    lines = order_lines(purchases, header=())
    priced = lines.where(
        F.col("product_id").isNotNull() & F.col("unit_price").isNotNull() & ~F.isnan("unit_price")
    )
    per_price = priced.groupBy("product_id", "unit_price").agg(F.count(F.lit(1)).alias("_n"))
    return per_price.groupBy("product_id").agg(
        F.sum("_n").alias("n_lines"),
        F.min("unit_price").alias("min_price"),
        F.max("unit_price").alias("max_price"),
        (F.sum(F.col("unit_price") * F.col("_n")) / F.sum("_n")).alias("avg_price"),
        F.count(F.lit(1)).alias("n_prices"),
    )


__all__ = [
    "WEIGHT",
    "basket_size_histogram",
    "brand_color_totals",
    "category_totals",
    "client_order_stats",
    "client_running_totals",
    "client_seller_totals",
    "client_totals_normalized",
    "daily_totals",
    "monthly_client_totals",
    "product_price_stats",
    "product_sales",
    "refund_totals",
    "client_name_variants",
    "repeat_purchase_gaps",
    "seller_month_rollup",
    "seller_totals",
]
