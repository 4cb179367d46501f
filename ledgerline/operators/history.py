"""What came before each order line: last prices, and goods a client can still return.

A product or client may hold a third of all lines, so no window covers the
whole history of a key.  Lines are ordered within stretches of arrival time
only.  What earlier stretches add to a line is one value per key and stretch,
carried over by a second window on those few values.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline import DEFAULT_GST_RATE
from ledgerline.functions.money import taxed_amount
from ledgerline.operators.billing import catalog_multiplicity
from ledgerline.operators.dedup import dedup_purchases
from ledgerline.operators.normalize import numbered_lines, product_catalog
from ledgerline.session import materialize

#: Order of lines: by arrival, then as stored.
ARRIVAL = ("received_at", "purchase_id", "line_no")
STRETCH_SECONDS = 6 * 3600


def _stretch(seconds: int) -> Column:
    return F.floor(F.unix_seconds("received_at") / seconds)


def running(lines: DataFrame, keys: list[str], aggregate: Callable[[str], Column], value: str, into: str, upto: int, seconds: int) -> DataFrame:
    """Adds ``aggregate(value)`` over a line's predecessors, by arrival among the lines of the same keys.

    ``aggregate`` is a sum or minimum; ``upto`` is 0 if the line itself counts and
    -1 if not.  Null where there is nothing to aggregate.  ``lines`` is read
    twice, so it should be a stored table.
    """
    placed = lines.withColumn("_stretch", _stretch(seconds))
    within = Window.partitionBy(*keys, "_stretch").orderBy(*ARRIVAL).rowsBetween(Window.unboundedPreceding, upto)
    earlier = Window.partitionBy(*keys).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    whole = placed.groupBy(*keys, "_stretch").agg(aggregate(value).alias("_whole"))
    before = whole.select(*keys, "_stretch", aggregate("_whole").over(earlier).alias("_before"))
    both = placed.withColumn("_own", aggregate(value).over(within)).join(before, [*keys, "_stretch"])
    # the aggregate of the two parts, whichever of them there is
    parts = F.filter(F.array("_before", "_own"), lambda x: x.isNotNull())
    joined = F.array_min(parts) if aggregate is F.min else F.coalesce(F.col("_before") + F.col("_own"), "_before", "_own")
    return both.withColumn(into, joined).drop("_own", "_before", "_stretch")


def price_changes(purchases: DataFrame, seconds: int = STRETCH_SECONDS) -> DataFrame:
    """Each order line beside the price last charged for its product, whoever bought or sold it.

    Repeated deliveries count once; lines are in order of arrival.  Lines
    without a product or a price are left out, refunds are not.  A product's
    first line has a null ``previous_price``.  ``seconds`` is the length of the
    stretches that are ordered by one task each.
    """
    lines = numbered_lines(dedup_purchases(purchases.select("purchase_id", "received_at", "order_item_list")), ("purchase_id", "received_at"))
    priced = materialize(
        lines.where("product_id IS NOT NULL AND unit_price IS NOT NULL AND NOT isnan(unit_price)").drop("quantity").withColumn("_stretch", _stretch(seconds)),
        "priced-lines",
    )
    last = priced.groupBy("product_id", "_stretch").agg(F.max(F.struct(*ARRIVAL, "unit_price")).alias("last"))
    by_stretch = Window.partitionBy("product_id").orderBy("_stretch")
    carried = last.select("product_id", "_stretch", F.lag("last.unit_price").over(by_stretch).alias("_carried"))
    before = F.lag("unit_price").over(Window.partitionBy("product_id", "_stretch").orderBy(*ARRIVAL))
    return (
        priced.withColumn("_before", before)
        .join(carried, ["product_id", "_stretch"])
        .select("purchase_id", "line_no", "product_id", "received_at", "unit_price", F.coalesce("_before", "_carried").alias("previous_price"))
    )


def refund_settlement(
    purchases: DataFrame, product_docs: DataFrame, rate: float = DEFAULT_GST_RATE, seconds: int = 30 * 24 * 3600
) -> DataFrame:
    """How far each refund is covered by what the client had bought of the product before.

    Repeated deliveries count once, as do products listed twice; lines of
    unknown products, or without a client or quantity, are left out.  Going by
    arrival, a sale adds to the units a client can return and a refund uses up
    as many of them as it can.  What it can't cover is how far it takes the
    running sum of quantities below zero and below every earlier such sum.
    """
    records = dedup_purchases(purchases.select("purchase_id", "received_at", "client_name", "order_item_list")).where("client_name IS NOT NULL")
    lines = numbered_lines(records, ("purchase_id", "received_at", "client_name")).where("quantity IS NOT NULL")
    ids = catalog_multiplicity(product_catalog(product_docs)).select(F.col("Id").alias("product_id"))
    keys = ["client_name", "product_id"]
    # as decimals, since sums of whole quantities may exceed 64 bits
    known = materialize(lines.join(ids, "product_id", "left_semi").withColumn("units", F.col("quantity").cast("decimal(20,0)")), "known-lines")
    concerned = known.join(known.where("quantity < 0").select(*keys).distinct(), keys, "left_semi")
    summed = materialize(running(materialize(concerned, "refund-histories"), keys, F.sum, "units", "total", 0, seconds), "running-units")
    lowest = running(summed, keys, F.min, "total", "lowest", -1, seconds)
    nothing = F.lit(0).cast("decimal(38,0)")
    uncovered = F.greatest(nothing, F.least(F.coalesce("lowest", nothing), nothing) - F.col("total"))
    refunds = lowest.where("quantity < 0").withColumn("uncovered", uncovered)
    return refunds.select(
        "purchase_id",
        "line_no",
        "client_name",
        "product_id",
        (-F.col("units")).try_cast("long").alias("refunded_units"),
        (-F.col("units") - F.col("uncovered")).try_cast("long").alias("covered_units"),
        F.col("uncovered").try_cast("long").alias("uncovered_units"),
        taxed_amount("unit_price", F.col("uncovered").cast("double"), rate).alias("uncovered_with_gst"),
    )
