"""End-to-end jobs: read raw inputs, compute, write, and hand back what was written.

Every job takes its input and output locations as arguments.  Writes are
single Spark actions, so a job stopped midway and run again with overwrite
leaves exactly the new result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import DEFAULT_GST_RATE, schemas
from ledgerline.operators.billing import client_receipts
from ledgerline.operators.normalize import order_lines
from ledgerline.operators.quality import bad_product_docs, split_purchases
from ledgerline.operators.statements import monthly_charges, order_invoices, with_balance
from ledgerline.plans.receipts_table import ReceiptsTable
from ledgerline.session import materialize
from ledgerline.sinks.files import (
    FILE_FORMATS,
    SAVE_MODES,
    local_folder,
    read_files,
    read_json_folders,
    save_table,
    write_files,
    write_json_folders,
    write_with_mode,
)
from ledgerline.sinks.files import READ_OPTIONS
from ledgerline.sources.tables import scan_orders, scan_products, scan_table


def _read_input(spark: SparkSession, scan, path: str, fmt: str, options: dict[str, str] | None) -> DataFrame:
    """A catalog table by name, or files read by ``scan`` with the caller's options over our own."""
    if fmt == "table":
        return scan_table(spark, path)
    return scan(spark, path, fmt, READ_OPTIONS.get(fmt, {}) | (options or {}))


def receipts_job(
    spark: SparkSession,
    purchases_path: str,
    product_docs_path: str,
    output_path: str,
    rate: float = DEFAULT_GST_RATE,
    fmt: str = "json",
    partition_column: str | None = "client_name",
    mode: str = "overwrite",
    input_format: str = "parquet",
    input_options: dict[str, str] | None = None,
    docs_format: str | None = None,
    docs_options: dict[str, str] | None = None,
) -> DataFrame:
    """The billing job: raw purchases and catalog documents in, client receipts out.

    Writes one ``client_name=<name>`` folder per client by default (pass
    ``partition_column=None`` or ``""`` for a flat output, which is far
    cheaper for many clients), and returns the output read back with the
    declared receipts schema.  Null and empty names share Spark's default
    partition folder and both read back as null.  JSON that replaces a folder
    on a local or mounted disk is written and read by the tasks themselves,
    which is much faster for many clients.

    Inputs are files in any format Spark reads.  Text formats are read as this
    library writes them unless ``input_options`` say otherwise.  With the
    format ``"table"`` a path is the name of a catalog table.  The catalog
    documents are read like the purchases unless ``docs_format`` is given.
    A missing input stops the job before it touches earlier output.
    """
    if docs_format is None:
        docs_format, docs_options = input_format, docs_options or input_options
    purchases = _read_input(spark, scan_orders, purchases_path, input_format, input_options)
    docs = _read_input(spark, scan_products, product_docs_path, docs_format, docs_options)
    receipts = client_receipts(purchases, docs, rate)
    if (fmt, mode) == ("json", "overwrite") and partition_column in receipts.columns:
        folder = local_folder(spark, output_path)
        if folder:
            write_json_folders(receipts, folder, partition_column)
            return read_json_folders(spark, folder, schemas.RECEIPTS, partition_column)
    # one row per client: hash them over every core so the many small
    # folders are created in parallel
    write_files(receipts, output_path, fmt, mode, partition_by=partition_column or None, cluster="hash")
    back = read_files(spark, output_path, schemas.RECEIPTS, fmt)
    return back.select(*[f.name for f in schemas.RECEIPTS.fields])


def write_and_read(
    df: DataFrame, path: str, fmt: str = "json", partition_by: str | None = None, cluster: str = "rebalance"
) -> DataFrame:
    """Write ``df`` (overwrite) and return the folder read back with ``df``'s schema.

    Partition columns move to the end, as Spark restores them from folder names.
    """
    write_files(df, path, fmt, "overwrite", partition_by=partition_by, cluster=cluster)
    fields = [f for f in df.schema.fields if f.name != partition_by]
    if partition_by:
        fields.append(T.StructField(partition_by, df.schema[partition_by].dataType, True))
    return read_files(df.sparkSession, path, T.StructType(fields), fmt)


def save_modes_demo(receipts: DataFrame, base_path: str, fmt: str = "json") -> DataFrame:
    """What each save mode leaves in a folder written twice, tagged by mode.

    The first write always succeeds; error modes refuse the second write
    (the refusal is caught) and leave the first copy untouched.  The receipts
    are computed once.
    """
    receipts = materialize(receipts, "receipts")
    results = []
    for mode in SAVE_MODES:
        path = f"{base_path}/{mode}"
        write_files(receipts, path, fmt, "overwrite")
        write_with_mode(receipts, path, mode, fmt)
        back = read_files(receipts.sparkSession, path, receipts.schema, fmt)
        results.append(back.select(F.lit(mode).alias("save_mode"), *receipts.columns))
    out = results[0]
    for part in results[1:]:
        out = out.unionByName(part)
    return out


def formats_demo(receipts: DataFrame, base_path: str, formats=FILE_FORMATS) -> DataFrame:
    """Receipts computed once, written in each file format and read back, tagged by format."""
    receipts = materialize(receipts, "receipts")
    results = []
    for fmt in formats:
        back = write_and_read(receipts, f"{base_path}/{fmt}", fmt)
        results.append(back.select(F.lit(fmt).alias("file_format"), *receipts.columns))
    out = results[0]
    for part in results[1:]:
        out = out.unionByName(part)
    return out


def save_receipts_table(receipts: DataFrame, table_name: str) -> DataFrame:
    """Create or replace a named catalog table with the receipts and read it back by name."""
    save_table(receipts, table_name, "overwrite")
    return receipts.sparkSession.table(table_name)


def copy_raw_tables(
    purchases: DataFrame, product_docs: DataFrame, base_path: str, formats=FILE_FORMATS
) -> dict[str, tuple[str, str]]:
    """Copy both raw tables once into each format; returns format -> (purchases, docs) paths."""
    paths = {}
    for fmt in formats:
        p_path, d_path = f"{base_path}/{fmt}/purchases", f"{base_path}/{fmt}/product_docs"
        write_files(purchases, p_path, fmt, "overwrite")
        write_files(product_docs, d_path, fmt, "overwrite")
        paths[fmt] = (p_path, d_path)
    return paths


def receipts_by_format(
    spark: SparkSession,
    purchases: DataFrame,
    product_docs: DataFrame,
    base_path: str,
    rate: float = DEFAULT_GST_RATE,
    formats=FILE_FORMATS,
) -> DataFrame:
    """Receipts computed from copies of the raw tables in every format, tagged by format.

    Each copy is read back with the declared raw schemas; identical receipts
    across formats show that every value survived the copy.
    """
    results = []
    for fmt, (p_path, d_path) in copy_raw_tables(purchases, product_docs, base_path, formats).items():
        p_copy = read_files(spark, p_path, schemas.PURCHASES, fmt)
        d_copy = read_files(spark, d_path, schemas.PRODUCT_DOCS, fmt)
        receipts = client_receipts(p_copy, d_copy, rate)
        results.append(receipts.select(F.lit(fmt).alias("source_format"), "client_name", "Total_price_with_gst"))
    out = results[0]
    for part in results[1:]:
        out = out.unionByName(part)
    return out


def receipts_by_source(
    spark: SparkSession, purchases: DataFrame, product_docs: DataFrame, base_path: str, rate: float = DEFAULT_GST_RATE
) -> DataFrame:
    """Receipts of the billing job on catalog tables and on semicolon-delimited files, tagged by source.

    Stores both raw tables each way first, then runs the same job on either.
    """
    semicolons = {"sep": ";"}
    kinds = {"table": ("table", None), "delimited": ("csv", semicolons)}
    places = {"table": [], "delimited": []}
    for name, df in (("purchases", purchases), ("product_docs", product_docs)):
        places["table"].append(f"ledgerline_raw_{name}")
        save_table(df, places["table"][-1])
        places["delimited"].append(f"{base_path}/delimited/{name}")
        write_files(df, places["delimited"][-1], "csv", options=semicolons)
    results = []
    for source, (fmt, options) in kinds.items():
        receipts = receipts_job(
            spark, *places[source], f"{base_path}/receipts-{source}", rate, partition_column=None, input_format=fmt, input_options=options
        )
        results.append(receipts.select(F.lit(source).alias("source"), *receipts.columns))
    return results[0].unionByName(results[1])


def issue_invoices(purchases: DataFrame, product_docs: DataFrame, path: str, rate: float = DEFAULT_GST_RATE) -> DataFrame:
    """Write one itemised invoice per order as a line of JSON and return them read back."""
    return write_and_read(order_invoices(purchases, product_docs, rate), path)


STATEMENTS_SCHEMA = "client_name string, current_charges double, other_charges double, balance double, statement_month date"


def issue_statements(
    purchases: DataFrame,
    product_docs: DataFrame,
    path: str,
    first_month: dt.date | None = None,
    rate: float = DEFAULT_GST_RATE,
) -> DataFrame:
    """Write each client's statements from ``first_month`` on (all by default) and return every stored one.

    Each month is a folder of its own.  A run replaces the months it issues
    and reads earlier balances from the folders before them, which stay as
    they are; issuing a month again gives the same statements.
    """
    spark = purchases.sparkSession
    schema = T.StructType.fromDDL(STATEMENTS_SCHEMA)
    charges, opening = monthly_charges(purchases, product_docs, rate), None
    if first_month is not None:
        charges = charges.where(F.col("statement_month") >= F.lit(first_month))
        issued = read_files(spark, path, schema, "parquet").where(F.col("statement_month") < F.lit(first_month))
        opening = materialize(
            issued.groupBy("client_name").agg(F.sum(F.col("current_charges") + F.col("other_charges")).alias("opened")), "opening-balances"
        )
    write_files(
        with_balance(charges, opening), path, "parquet", partition_by="statement_month",
        options={"partitionOverwriteMode": "dynamic"}, cluster="rebalance",
    )
    return read_files(spark, path, schema, "parquet").select(
        "client_name", "statement_month", "current_charges", "other_charges", "balance"
    )


LINES_BY_DAY_SCHEMA = T.StructType(
    [
        T.StructField("client_name", T.StringType(), True),
        T.StructField("seller_name", T.StringType(), True),
        T.StructField("product_id", T.LongType(), True),
        T.StructField("unit_price", T.DoubleType(), True),
        T.StructField("quantity", T.LongType(), True),
        T.StructField("purchase_date", T.StringType(), True),
    ]
)


def load_lines_by_day(purchases: DataFrame, table_path: str) -> None:
    """Write typed order lines as Parquet, one folder per purchase_date text.

    Dynamic partition overwrite replaces exactly the days present in this
    load and leaves every other day's folder as it was.  The writer
    rebalances lines by day, so each day's folder gets few files.
    """
    lines = order_lines(purchases).select(*[f.name for f in LINES_BY_DAY_SCHEMA.fields])
    write_files(
        lines,
        table_path,
        "parquet",
        "overwrite",
        partition_by="purchase_date",
        options={"partitionOverwriteMode": "dynamic"},
        cluster="rebalance",
    )


def read_lines_by_day(spark: SparkSession, table_path: str) -> DataFrame:
    """The lines-by-day table, purchase_date read back as text, exactly as written."""
    return read_files(spark, table_path, LINES_BY_DAY_SCHEMA, "parquet")


def quarantine_purchases(purchases: DataFrame, quarantine_path: str) -> DataFrame:
    """Write records whose item list yields no lines to their own Parquet table.

    Returns the remaining records unchanged, ready for billing.
    """
    good, quarantined = split_purchases(purchases)
    write_files(quarantined, quarantine_path, "parquet", "overwrite")
    return good


def set_aside_bad_product_docs(product_docs: DataFrame, path: str) -> DataFrame:
    """Write catalog documents without a usable Id, with the reason, to their own table."""
    bad = bad_product_docs(product_docs)
    write_files(bad, path, "parquet", "overwrite")
    return read_files(product_docs.sparkSession, path, bad.schema, "parquet")


def receipts_upsert(
    spark: SparkSession,
    purchases: DataFrame,
    product_docs: DataFrame,
    table_root: str,
    cut: dt.datetime,
    rate: float = DEFAULT_GST_RATE,
) -> DataFrame:
    """Build the receipts table from records received before ``cut``, then merge the rest in.

    Both steps are idempotent merges named by their batch, so rerunning the
    job (or a single step) never counts a record twice.
    """
    table = ReceiptsTable(spark, table_root)
    before = purchases.where(F.col("received_at") < F.lit(cut))
    after = purchases.where(F.col("received_at") >= F.lit(cut))
    table.merge(client_receipts(before, product_docs, rate), f"before {cut.isoformat()}")
    table.merge(client_receipts(after, product_docs, rate), f"from {cut.isoformat()}")
    return table.read()


def incremental_run(
    spark: SparkSession,
    purchases: DataFrame,
    product_docs: DataFrame,
    table_root: str,
    run_bound: dt.datetime,
    rate: float = DEFAULT_GST_RATE,
    stop_before_commit: bool = False,
) -> bool:
    """One incremental run: records received after the last committed bound, up to ``run_bound``.

    The bound and the merged totals commit together, so a run stopped
    midway and started again neither skips nor double counts a record.
    Returns whether anything was committed.
    """
    table = ReceiptsTable(spark, table_root)
    lower = table.last_bound()
    if lower is not None and lower >= run_bound:
        return False
    window = F.col("received_at") <= F.lit(run_bound)
    if lower is not None:
        window = window & (F.col("received_at") > F.lit(lower))
    batch = client_receipts(purchases.where(window), product_docs, rate)
    batch_id = f"({lower.isoformat() if lower else '-inf'}, {run_bound.isoformat()}]"
    return table.merge(batch, batch_id, run_bound, stop_before_commit)


def run_bounds(purchases: DataFrame, runs: int) -> list[dt.datetime]:
    """``runs`` upper bounds splitting the received_at range into equal spans (last = max)."""
    lo, hi = purchases.agg(F.min("received_at"), F.max("received_at")).first()
    if lo is None:
        return []
    step = (hi - lo) / runs
    return [lo + step * (i + 1) for i in range(runs - 1)] + [hi]
