"""Matching order lines to the catalog and totalling what each client owes.

Two ways to pair lines with catalog documents:

* :func:`enrich_lines` is the full inner equi-join that attaches each matched
  document's attributes.  A product listed in *n* documents yields *n* rows
  per line, so repeated documents multiply lines, by design.
* :func:`pair_lines` is for totals that read no catalog attribute.  It joins
  each line once to ``(Id, n_docs)``, the catalog pre-aggregated by Id, and
  carries ``n_docs`` as a weight.  Sums of ``amount x n_docs`` equal sums over
  the full join, but the join output never grows with duplicate documents,
  the catalog side shrinks to two columns, and it arrives already hash
  partitioned by Id, so only the lines side is shuffled.

Neither join is hinted.  Adaptive execution turns it into a broadcast hash
join when the measured catalog side is under the broadcast threshold, and
splits a hot product's partition otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import DEFAULT_GST_RATE
from ledgerline.functions.money import taxed_amount
from ledgerline.operators.dedup import dedup_purchases
from ledgerline.operators.normalize import order_lines, product_catalog

WEIGHT = "n_docs"


def catalog_multiplicity(catalog: DataFrame) -> DataFrame:
    """One row per non-null catalog Id with ``n_docs``, the documents listing it."""
    return catalog.where(F.col("Id").isNotNull()).groupBy("Id").agg(F.count(F.lit(1)).alias(WEIGHT))


def enrich_lines(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lines joined to every catalog row of equal Id; the catalog's Id is dropped.

    Null ids never match, unmatched lines are dropped, and line columns come
    first, followed by the catalog's attribute columns.
    """
    joined = lines.join(catalog, lines["product_id"] == catalog["Id"], "inner")
    return joined.drop(catalog["Id"])


def pair_lines(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lines that find at least one catalog row, each once, with weight ``n_docs``."""
    weights = catalog_multiplicity(catalog)
    joined = lines.join(weights, lines["product_id"] == weights["Id"], "inner")
    return joined.drop(weights["Id"])


def matched_lines(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lines that find at least one catalog row, each counted once (a semi-join)."""
    ids = catalog_multiplicity(catalog).select("Id")
    return lines.join(ids, lines["product_id"] == ids["Id"], "left_semi")


def weighted_total(rate: float = DEFAULT_GST_RATE, weight: str | None = WEIGHT):
    """Sum of taxed amounts, each line counted ``weight`` times (or once)."""
    amount = taxed_amount("unit_price", "quantity", rate)
    if weight:
        amount = amount * F.col(weight)
    return F.sum(amount)


def weighted_count(weight: str | None = WEIGHT):
    """Number of joined rows a group stands for."""
    return F.sum(F.col(weight)) if weight else F.count(F.lit(1))


def client_totals(enriched: DataFrame, rate: float = DEFAULT_GST_RATE, name_col: str = "client_name") -> DataFrame:
    """Taxed spend per exact client name over enriched lines.

    The rate is applied per line before summing; null amounts are skipped, a
    group of only null amounts totals null, NaN propagates, refunds subtract.
    Null names form one group.
    """
    weight = WEIGHT if WEIGHT in enriched.columns else None
    return enriched.groupBy(name_col).agg(weighted_total(rate, weight).alias("Total_price_with_gst"))


def client_receipts(purchases: DataFrame, product_docs: DataFrame, rate: float = DEFAULT_GST_RATE) -> DataFrame:
    """What each client owes across all purchases, tax included.

    Only lines whose product is in the catalog count; a product listed in
    several documents counts once per document; repeated purchase records
    count each time.
    """
    lines = order_lines(purchases, header=("client_name",))
    paired = pair_lines(lines, product_catalog(product_docs))
    return client_totals(paired, rate)


def client_receipts_dedup(purchases: DataFrame, product_docs: DataFrame, rate: float = DEFAULT_GST_RATE) -> DataFrame:
    """Client totals free of repeated deliveries and of duplicate catalog documents.

    One record per purchase id (the first received), and a line counts once
    if any catalog document lists its product.
    """
    # only the columns billing reads cross the de-duplication shuffle
    narrow = purchases.select("purchase_id", "received_at", "client_name", "order_item_list")
    lines = order_lines(dedup_purchases(narrow), header=("client_name",))
    counted = matched_lines(lines, product_catalog(product_docs))
    return counted.groupBy("client_name").agg(weighted_total(rate, None).alias("Total_price_with_gst"))
