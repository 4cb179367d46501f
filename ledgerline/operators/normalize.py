"""From raw JSON-bearing records to typed order lines and catalog rows.

The stepwise operators (:func:`parse_items`, :func:`explode_items`,
:func:`parse_product`) keep every input column, for inspection and for jobs
that need the parsed payload.  :func:`order_lines` is the fused form used by
the billing jobs: one ``inline(from_json(...))`` generator, so each item list
is parsed exactly once and no intermediate array column is materialized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import DEFAULT_GST_RATE, schemas
from ledgerline.functions.json_text import parse_item_list, parse_product_doc, parse_product_docs
from ledgerline.functions.money import taxed_amount


# Parquet keeps repeated text once while the distinct texts of a written file stay below 1 MB
LONG_LIST_BYTES = 4_000
TASK_TEXT_BYTES = 600_000


def spread_long_lists(purchases: DataFrame, text_col: str = "order_item_list") -> DataFrame:
    """The same records, those with long item lists dealt over tasks that hold little distinct text each.

    Exploding repeats a record's whole list in each of its rows, so the size of a
    long list counts squared.  Written from such small tasks, Parquet's dictionary
    holds each long text once.  Other records stay where they are.
    """
    size = F.coalesce(F.octet_length(text_col), F.lit(0))
    long = purchases.where(size >= LONG_LIST_BYTES)
    text = long.agg(F.sum(size)).first()[0] or 0
    return purchases.where(size < LONG_LIST_BYTES).union(long.repartition(1 + text // TASK_TEXT_BYTES))


def parse_items(
    purchases: DataFrame,
    text_col: str = "order_item_list",
    out_col: str = "items",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Every record and column, plus the item list parsed into a typed array."""
    # a generator keeps the optimizer from copying the parse into each part of a union
    return purchases.withColumn(out_col, F.explode(F.array(parse_item_list(F.col(text_col), options))))


def explode_items(parsed: DataFrame, items_col: str = "items", out_col: str = "items_exp") -> DataFrame:
    """One row per array element, repeating the record's columns.

    A null or empty array emits nothing; a null element emits a row whose
    element is null.  The outer generator plus a position filter keeps the
    optimizer from copying the JSON parse into inferred size/null filters.
    """
    pos = "_item_pos"
    exploded = parsed.select("*", F.posexplode_outer(items_col).alias(pos, out_col))
    return exploded.where(F.col(pos).isNotNull()).drop(pos)


def parse_product(docs: DataFrame, text_col: str = "products", out_col: str = "PRD", options=None) -> DataFrame:
    """Every catalog document, plus its parsed product struct."""
    return docs.withColumn(out_col, parse_product_doc(F.col(text_col), options))


def product_catalog(docs: DataFrame, text_col: str = "products", options=None) -> DataFrame:
    """Six typed catalog columns per stored document, repeats kept.

    A document that does not parse gives a row of six nulls.  The parse sits
    inside a generator so the optimizer cannot copy it into the null-Id
    filters that joins infer: each document is parsed exactly once.
    """
    return docs.select(F.inline(parse_product_docs(F.col(text_col), options)))


def lines_from_parsed(exploded: DataFrame, header=tuple(schemas.LINE_HEADER), item_col: str = "items_exp") -> DataFrame:
    """The projection step: header columns plus the element's three fields."""
    return exploded.select(*header, f"{item_col}.*")


def order_lines(
    purchases: DataFrame,
    header=tuple(schemas.LINE_HEADER),
    text_col: str = "order_item_list",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """One typed row per purchased line: the header columns, then
    product_id, unit_price and quantity.

    ``header`` may name any purchase columns to carry (for example
    ``purchase_id``).  Records whose list is null, broken or empty give no
    rows; a null element gives three null fields.
    """
    return purchases.select(*header, F.inline(parse_item_list(F.col(text_col), options)))


def numbered_lines(purchases: DataFrame, header: tuple[str, ...], text_col: str = "order_item_list") -> DataFrame:
    """As :func:`order_lines`, with each line's place in its item list, from 1, as ``line_no``."""
    # the outer generator keeps the optimizer from copying the parse into a filter on the list's size
    lines = purchases.select(*header, F.posexplode_outer(parse_item_list(F.col(text_col))).alias("_at", "_item")).where("_at IS NOT NULL")
    return lines.select(*header, (F.col("_at") + 1).alias("line_no"), "_item.*")


def line_amount(lines: DataFrame, rate: float = DEFAULT_GST_RATE, out_col: str = "amount") -> DataFrame:
    """Order lines with their taxed amount, unit_price x quantity x rate, unrounded."""
    return lines.withColumn(out_col, taxed_amount("unit_price", "quantity", rate))
