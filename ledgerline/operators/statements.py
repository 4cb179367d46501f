"""Documents sent to clients: itemised invoices and monthly statements.

Both bill each record once however often it was delivered, and each line once
however many catalog documents list its product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline import DEFAULT_GST_RATE
from ledgerline.functions.dates import month_start, strict_day, utc_date
from ledgerline.functions.json_text import parse_item_list
from ledgerline.functions.money import taxed_amount
from ledgerline.operators.billing import matched_lines
from ledgerline.operators.dedup import dedup_purchases
from ledgerline.operators.normalize import order_lines, product_catalog

INVOICE_HEADER = ("purchase_id", "client_name", "seller_name", "purchase_date")


def order_invoices(purchases: DataFrame, product_docs: DataFrame, rate: float = DEFAULT_GST_RATE) -> DataFrame:
    """One invoice per record with a billable line: its lines in list order, net and taxed totals.

    A product's name is the first, in code point order, of those listed for its
    Id.  Null amounts stay on the invoice and are left out of its totals.
    """
    names = product_catalog(product_docs).where("Id IS NOT NULL").groupBy("Id").agg(F.min("Name").alias("name"))
    items = dedup_purchases(purchases).select(*INVOICE_HEADER, F.posexplode(parse_item_list(F.col("order_item_list"))).alias("at", "item"))
    lines = items.select(*INVOICE_HEADER, "at", "item.*").join(names, F.col("product_id") == F.col("Id"))
    priced = lines.withColumn("amount_with_gst", taxed_amount(rate=rate)).withColumn("net", taxed_amount(rate=1.0))
    line = F.struct("at", "product_id", "name", "unit_price", "quantity", "amount_with_gst")
    return (
        priced.groupBy(*INVOICE_HEADER)
        .agg(
            F.sort_array(F.collect_list(line)).alias("lines"),
            F.sum("net").alias("net_total"),
            F.sum("amount_with_gst").alias("total_with_gst"),
        )
        .withColumn("lines", F.transform("lines", lambda x: x.dropFields("at")))
    )


def monthly_charges(purchases: DataFrame, product_docs: DataFrame, rate: float = DEFAULT_GST_RATE) -> DataFrame:
    """What each client is charged per month (UTC) of receipt, apart by whether the purchase is of that month.

    ``client_name, statement_month, current_charges, other_charges``; the
    latter holds late and early records and those without a valid date.
    """
    lines = order_lines(dedup_purchases(purchases), header=("client_name", "purchase_date", "received_at"))
    billed = matched_lines(lines, product_catalog(product_docs)).select(
        "client_name",
        month_start(utc_date("received_at")).alias("statement_month"),
        month_start(strict_day(F.col("purchase_date"))).alias("purchase_month"),
        taxed_amount(rate=rate).alias("amount"),
    )
    current = F.col("purchase_month").eqNullSafe(F.col("statement_month"))
    return billed.groupBy("client_name", "statement_month").agg(
        F.coalesce(F.sum(F.when(current, F.col("amount"))), F.lit(0.0)).alias("current_charges"),
        F.coalesce(F.sum(F.when(~current, F.col("amount"))), F.lit(0.0)).alias("other_charges"),
    )


def with_balance(charges: DataFrame, opening: DataFrame | None = None) -> DataFrame:
    """Charges plus each client's running ``balance``, from ``opening`` (``client_name, opened``) if given.

    The running sum reads one row per client and month, so a client with very
    many records is no heavier than others.
    """
    months = Window.partitionBy("client_name").orderBy("statement_month").rowsBetween(Window.unboundedPreceding, 0)
    running = F.sum(F.col("current_charges") + F.col("other_charges")).over(months)
    if opening is None:
        return charges.withColumn("balance", running)
    names = opening.withColumnRenamed("client_name", "_name")
    joined = charges.join(names, F.col("client_name").eqNullSafe(F.col("_name")), "left")
    return joined.withColumn("balance", running + F.coalesce("opened", F.lit(0.0))).drop("_name", "opened")
