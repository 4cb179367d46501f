"""Every ledgerline job as a function of ``(spark, data_dir)``.

Each function reads the raw tables it needs from ``data_dir`` with declared
schemas, runs the operators, and returns a lazy DataFrame (jobs whose
purpose is to write also write, then return what they wrote, read back).

Money columns are unrounded doubles, whose last digits can depend on the order
in which a distributed sum adds its partial results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

import datetime as dt

from ledgerline import DEFAULT_GST_RATE, schemas
from ledgerline.operators import (
    approx,
    baskets,
    billing,
    dedup,
    graph,
    history,
    models,
    normalize,
    quality,
    ranking,
    reports,
    sequences,
    similar,
)
from ledgerline.plans import inputs, jobs
from ledgerline.plans.receipts_table import ReceiptsTable
from ledgerline.plans.warehouse import SalesWarehouse, message_orders, purchase_orders
from ledgerline.session import scratch_path
from ledgerline.sinks.files import read_files
from ledgerline.sources import tables
from ledgerline.streaming import jobs as streams
from ledgerline.streaming import quiet

CLIENT_TOTALS_RATE = 1.1


# --- scans -----------------------------------------------------------------


def scan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw purchase records exactly as stored."""
    return tables.scan_orders(spark, inputs.table_path(data_dir, inputs.PURCHASES))


def scan_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw catalog documents exactly as stored."""
    return tables.scan_products(spark, inputs.table_path(data_dir, inputs.PRODUCT_DOCS))


# --- parsing and projection ------------------------------------------------


def parse_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase records with their item list parsed into a typed array."""
    return normalize.parse_items(inputs.purchases(spark, data_dir))


def explode_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per item-list element, with the record's columns and whole array."""
    purchases = normalize.spread_long_lists(inputs.purchases(spark, data_dir))
    return normalize.explode_items(normalize.parse_items(purchases))


def parse_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog documents with their parsed product struct."""
    return normalize.parse_product(inputs.product_docs(spark, data_dir))


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six typed catalog columns per stored document."""
    return normalize.product_catalog(inputs.product_docs(spark, data_dir))


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per purchased line with client, seller and date."""
    return normalize.order_lines(inputs.purchases(spark, data_dir))


def line_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines priced with tax at the default multiplier."""
    lines = normalize.order_lines(inputs.purchases(spark, data_dir))
    return normalize.line_amount(lines, DEFAULT_GST_RATE)


# --- billing ---------------------------------------------------------------


def enrich_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with the attributes of every catalog document of their product."""
    lines = normalize.order_lines(inputs.purchases(spark, data_dir))
    catalog = normalize.product_catalog(inputs.product_docs(spark, data_dir))
    return billing.enrich_lines(lines, catalog)


def client_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxed spend per client over enriched lines at a caller-chosen rate (here 1.1)."""
    lines = normalize.order_lines(inputs.purchases(spark, data_dir), header=("client_name",))
    catalog = normalize.product_catalog(inputs.product_docs(spark, data_dir))
    totals = billing.client_totals(billing.pair_lines(lines, catalog), CLIENT_TOTALS_RATE)
    return totals


def client_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each client owes across all purchases, 3 % tax included."""
    receipts = billing.client_receipts(
        inputs.purchases(spark, data_dir), inputs.product_docs(spark, data_dir), DEFAULT_GST_RATE
    )
    return receipts


def client_receipts_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client totals free of repeated deliveries and duplicate catalog documents."""
    receipts = billing.client_receipts_dedup(
        inputs.purchases(spark, data_dir), inputs.product_docs(spark, data_dir), DEFAULT_GST_RATE
    )
    return receipts


def _inputs(spark: SparkSession, data_dir: str):
    return inputs.purchases(spark, data_dir), inputs.product_docs(spark, data_dir)


# --- writing -----------------------------------------------------------------


def write_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client receipts written as flat JSON Lines to a fresh folder and read back."""
    receipts = billing.client_receipts(*_inputs(spark, data_dir))
    back = jobs.write_and_read(receipts, scratch_path(spark, "write-json"), "json")
    return back


def write_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched lines written as JSON, one folder per seller, and read back."""
    purchases, docs = _inputs(spark, data_dir)
    enriched = billing.enrich_lines(normalize.order_lines(purchases), normalize.product_catalog(docs))
    return jobs.write_and_read(enriched, scratch_path(spark, "write-partitioned"), "json", "seller_name")


def write_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each save mode leaves after writing the receipts twice into one folder."""
    receipts = billing.client_receipts(*_inputs(spark, data_dir))
    out = jobs.save_modes_demo(receipts, scratch_path(spark, "write-modes"))
    return out


def write_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts written in JSON, Parquet, ORC and CSV and read back, tagged by format."""
    receipts = billing.client_receipts(*_inputs(spark, data_dir))
    out = jobs.formats_demo(receipts, scratch_path(spark, "write-formats"))
    return out


RECEIPTS_TABLE = "ledgerline_client_receipts"


def write_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts saved as a named catalog table (created or replaced) and read back by name."""
    receipts = billing.client_receipts(*_inputs(spark, data_dir))
    return jobs.save_receipts_table(receipts, RECEIPTS_TABLE)


def receipts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The billing job from files to JSON partitioned by client, read back."""
    out = jobs.receipts_job(
        spark,
        inputs.table_path(data_dir, inputs.PURCHASES),
        inputs.table_path(data_dir, inputs.PRODUCT_DOCS),
        scratch_path(spark, "receipts-job"),
    )
    return out


def scan_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts from copies of both raw tables in Parquet, ORC, JSON and CSV, tagged by format."""
    purchases, docs = _inputs(spark, data_dir)
    out = jobs.receipts_by_format(spark, purchases, docs, scratch_path(spark, "scan-formats"))
    return out


def receipts_any_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts of the billing job on catalog tables and on delimited files, tagged by source."""
    purchases, docs = _inputs(spark, data_dir)
    out = jobs.receipts_by_source(spark, purchases, docs, scratch_path(spark, "any-source"))
    return out


def order_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """An itemised invoice per order, written as JSON Lines and read back."""
    out = jobs.issue_invoices(*_inputs(spark, data_dir), scratch_path(spark, "invoices"))
    return out


def monthly_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each client's charges per month of receipt, late ones apart, with the running balance."""
    out = jobs.issue_statements(*_inputs(spark, data_dir), scratch_path(spark, "statements"))
    return out


def refund_rate_by_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refunds as a share of taxed sales, per seller and month."""
    out = reports.refund_rate_by_seller(*_inputs(spark, data_dir))
    return out


def order_lines_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order lines kept as Parquet partitioned by purchase date, read back."""
    path = scratch_path(spark, "lines-by-day")
    jobs.load_lines_by_day(inputs.purchases(spark, data_dir), path)
    return jobs.read_lines_by_day(spark, path)


def sales_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order lines of all three sources, each order once, from stored sales, client, seller and product tables."""
    store = SalesWarehouse(spark, scratch_path(spark, "sales-warehouse"))
    orders = purchase_orders(inputs.purchases(spark, data_dir), inputs.PURCHASES)
    orders = orders.unionByName(purchase_orders(inputs.member_purchases(spark, data_dir), inputs.MEMBER_PURCHASES))
    orders = orders.unionByName(message_orders(inputs.order_feed(spark, data_dir), inputs.ORDER_FEED))
    store.load(orders, inputs.product_docs(spark, data_dir))
    return store.order_lines()


# --- quality ---------------------------------------------------------------


def purchase_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose item list yields no lines, set aside in their own table with a reason."""
    path = scratch_path(spark, "purchase-quarantine")
    jobs.quarantine_purchases(inputs.purchases(spark, data_dir), path)
    return read_files(spark, path, schemas.QUARANTINED_PURCHASES, "parquet")


def bad_product_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog documents without a usable Id, set aside in their own table with a reason."""
    return jobs.set_aside_bad_product_docs(inputs.product_docs(spark, data_dir), scratch_path(spark, "bad-docs"))


def orphan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines the catalog join drops, with the reason."""
    return quality.orphan_lines(*_inputs(spark, data_dir))


def null_amount_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog-matched lines whose amount is null, with the reason."""
    return quality.null_amount_lines(*_inputs(spark, data_dir))


def duplicate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product ids listed in more than one catalog document."""
    return quality.duplicate_products(normalize.product_catalog(inputs.product_docs(spark, data_dir)))


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of product ids that seem to name the same product."""
    return similar.similar_products(normalize.product_catalog(inputs.product_docs(spark, data_dir)))


def bad_purchase_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose purchase date is missing, misformatted or impossible."""
    return quality.bad_purchase_dates(inputs.purchases(spark, data_dir))


def late_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that landed more than seven days after their purchase day."""
    return quality.late_purchases(inputs.purchases(spark, data_dir))


def item_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys found in item objects and how many objects hold each."""
    return quality.item_key_profile(inputs.purchases(spark, data_dir))


def missing_catalog_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered product ids absent from the catalog, with what they leave unbilled."""
    return quality.missing_catalog_products(*_inputs(spark, data_dir))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts at each stage of the billing job."""
    return quality.load_reconciliation(*_inputs(spark, data_dir))


# --- deduplication ------------------------------------------------------------


def dedup_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per purchase id, the one received first."""
    return dedup.dedup_purchases(inputs.purchases(spark, data_dir))


def feed_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redelivered log messages and the original each repeats."""
    return dedup.feed_duplicates(inputs.order_feed(spark, data_dir))


# --- reports -------------------------------------------------------------------


def seller_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxed sales and line count per seller over catalog-matched lines."""
    return reports.seller_totals(*_inputs(spark, data_dir))


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxed sales, line count and distinct buyers per valid purchase day."""
    return reports.daily_totals(*_inputs(spark, data_dir))


def category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxed sales, units and line count per catalog category."""
    return reports.category_totals(*_inputs(spark, data_dir))


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, units and taxed revenue per product, each matched line counted once."""
    return reports.product_sales(*_inputs(spark, data_dir))


def client_seller_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxed spend and line count per (client, seller) pair."""
    return reports.client_seller_totals(*_inputs(spark, data_dir))


def monthly_client_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxed spend per client per calendar month of purchase."""
    return reports.monthly_client_totals(*_inputs(spark, data_dir))


def client_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each client's taxed spend per purchase day and cumulated to that day."""
    return reports.client_running_totals(*_inputs(spark, data_dir))


def client_order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client: records, distinct orders, lines, first and last valid purchase day."""
    return reports.client_order_stats(inputs.purchases(spark, data_dir))


def brand_color_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxed sales and units per catalog brand and color, with brand subtotals."""
    return reports.brand_color_totals(*_inputs(spark, data_dir))


def seller_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxed sales per seller and month, seller subtotals and a grand total."""
    return reports.seller_month_rollup(*_inputs(spark, data_dir))


def client_totals_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client totals keyed by a name matched regardless of case, spacing and Unicode form."""
    return reports.client_totals_normalized(*_inputs(spark, data_dir))


def refund_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client, refund lines and the taxed amount they subtract."""
    return reports.refund_totals(*_inputs(spark, data_dir))


def client_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw client names sharing a matching key with another spelling, each with its total."""
    return reports.client_name_variants(*_inputs(spark, data_dir))


def repeat_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between each client's distinct purchase days: count, mean and largest gap."""
    return reports.repeat_purchase_gaps(inputs.purchases(spark, data_dir))


def basket_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct orders per basket size, empty and unreadable orders as size 0."""
    return reports.basket_size_histogram(inputs.purchases(spark, data_dir))


def product_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, the spread of unit prices charged."""
    return reports.product_price_stats(inputs.purchases(spark, data_dir))


def client_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many clients of each first month buy again in each later month."""
    return reports.client_retention(inputs.purchases(spark, data_dir))


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order line beside the price last charged for its product."""
    return history.price_changes(inputs.purchases(spark, data_dir))


def refund_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each refund is covered by what the client had bought before."""
    return history.refund_settlement(*_inputs(spark, data_dir))


def member_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that club members buy one after the other."""
    return sequences.purchase_sequences(inputs.member_purchases(spark, data_dir))


# --- rankings ------------------------------------------------------------------


def top_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred clients with the largest taxed totals."""
    receipts = billing.client_receipts(*_inputs(spark, data_dir))
    return ranking.top_clients(receipts)


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-selling products by units in each catalog category."""
    return ranking.top_products_per_category(*_inputs(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and spend scores (1-5) of each client against all clients."""
    return ranking.rfm_scores(*_inputs(spark, data_dir))


# --- estimates and samples ---------------------------------------------------------


def approx_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buyers per seller (HyperLogLog++, about 1 % error)."""
    return approx.approx_distinct_clients(inputs.purchases(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of taxed order value per seller."""
    return approx.approx_order_value_quantiles(*_inputs(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty products on the most order lines, with their line counts."""
    return approx.approx_top_products(inputs.purchases(spark, data_dir))


def sample_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible 1 % sample of raw records (drawn from the scan itself, so reruns agree)."""
    return approx.sample_orders(scan_orders(spark, data_dir))


# --- baskets, networks and models ----------------------------------------------------


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products bought together in at least five orders, with support."""
    return baskets.product_pairs(inputs.purchases(spark, data_dir))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of up to three products in at least 0.2 % of orders."""
    return baskets.frequent_itemsets(inputs.purchases(spark, data_dir))


def client_seller_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading networks of clients and sellers linked by purchases."""
    return graph.client_seller_components(inputs.purchases(spark, data_dir))


def client_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client segments from k-means on recency, frequency and spend."""
    return models.client_segments(*_inputs(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten recommended catalog products per client from what is bought together."""
    return models.product_recommendations(*_inputs(spark, data_dir))


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxed daily sales forecast for thirty days after the data ends, per seller and overall."""
    return models.revenue_forecast(*_inputs(spark, data_dir))


# --- merges and incremental runs ----------------------------------------------------

UPSERT_CUT = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
INCREMENTAL_RUNS = 4


def receipts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts of records received before 2024-07-01 UTC, with the later batch merged in."""
    purchases, docs = _inputs(spark, data_dir)
    out = jobs.receipts_upsert(spark, purchases, docs, scratch_path(spark, "receipts-upsert"), UPSERT_CUT)
    return out


def incremental_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts kept current by runs that each take only newly received records."""
    purchases, docs = _inputs(spark, data_dir)
    root = scratch_path(spark, "incremental-receipts")
    for bound in jobs.run_bounds(purchases, INCREMENTAL_RUNS):
        jobs.incremental_run(spark, purchases, docs, root, bound)
    return ReceiptsTable(spark, root).read()


# --- streams -------------------------------------------------------------------


def _pattern(data_dir: str, table: str) -> str:
    """A pattern for one table; a file stream opens a single file, or a folder of them, only by a pattern."""
    return f"{data_dir.rstrip('/')}/{table}.parque[t]"


def _purchase_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.stream_files(spark, _pattern(data_dir, inputs.PURCHASES), schemas.PURCHASES)


def _feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.stream_files(spark, _pattern(data_dir, inputs.ORDER_FEED), schemas.ORDER_FEED)


def receipts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client receipts maintained from the purchase files read as a stream."""
    run = scratch_path(spark, "receipts-stream")
    out = streams.receipts_stream(
        _purchase_stream(spark, data_dir), inputs.product_docs(spark, data_dir), f"{run}/sink", f"{run}/checkpoint"
    )
    return out


def daily_revenue_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxed sales per purchase day kept current from the purchase stream."""
    run = scratch_path(spark, "daily-revenue-stream")
    out = streams.daily_revenue_stream(
        _purchase_stream(spark, data_dir), inputs.product_docs(spark, data_dir), f"{run}/sink", f"{run}/checkpoint"
    )
    return out


def watermarked_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily taxed sales closed after a three-day lateness allowance."""
    run = scratch_path(spark, "watermarked-daily-revenue")
    out = streams.watermarked_daily_revenue(
        _purchase_stream(spark, data_dir), inputs.product_docs(spark, data_dir), f"{run}/sink", f"{run}/checkpoint"
    )
    return out


def arrival_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, lines and quarantined records per hour of arrival, from the purchase stream."""
    run = scratch_path(spark, "arrival-rate-stream")
    return streams.arrival_rate_stream(_purchase_stream(spark, data_dir), f"{run}/sink", f"{run}/checkpoint")


def quiet_clients_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spells of more than ninety days in which a client ordered nothing, from the purchase stream."""
    run = scratch_path(spark, "quiet-clients-stream")
    return quiet.quiet_clients_stream(_purchase_stream(spark, data_dir), f"{run}/sink", f"{run}/checkpoint")


def feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-log messages landed as purchase-shaped rows; bad payloads quarantined."""
    run = scratch_path(spark, "feed-ingest")
    return streams.feed_ingest(
        _feed_stream(spark, data_dir), f"{run}/landing", f"{run}/quarantine", f"{run}/checkpoint"
    )


def feed_receipts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client receipts from the order log, each redelivered payload counted once."""
    run = scratch_path(spark, "feed-receipts-stream")
    out = streams.feed_receipts_stream(
        _feed_stream(spark, data_dir), inputs.product_docs(spark, data_dir), f"{run}/sink", f"{run}/checkpoint"
    )
    return out

