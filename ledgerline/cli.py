"""Command line for the billing job.

    spark-submit ledgerline/cli.py --purchases IN/purchases.parquet \\
        --products IN/product_docs.parquet --output OUT/total_price

or ``python -m ledgerline.cli ...`` for a local run.  Delimited files that need
read options, beside a catalog table::

    --input-format csv --input-option "sep=;" --products shop.catalog --products-format table

Every setting of the job
is a flag; defaults are 1.03 tax, JSON, one folder per client, overwrite.
"""

from __future__ import annotations

import argparse
import sys

from ledgerline import DEFAULT_GST_RATE


def read_option(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not name or not equals:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="ledgerline", description="Total each client's spend including tax.")
    parser.add_argument("--purchases", required=True, help="raw purchase records (file or folder)")
    parser.add_argument("--products", required=True, help="raw catalog documents (file or folder)")
    parser.add_argument("--output", required=True, help="output folder for the receipts")
    parser.add_argument("--rate", type=float, default=DEFAULT_GST_RATE, help="tax multiplier, e.g. 1.03")
    parser.add_argument("--format", default="json", help="output file format: json, parquet, orc or csv")
    parser.add_argument(
        "--partition-column", default="client_name", help="one output folder per value; empty for a flat output"
    )
    parser.add_argument("--mode", default="overwrite", help="save mode: overwrite, append, ignore, error")
    parser.add_argument("--input-format", default="parquet", help="file format of the inputs, or table for catalog tables")
    parser.add_argument("--input-option", type=read_option, action="append", metavar="NAME=VALUE", help="read option, repeatable")
    parser.add_argument("--products-format", default=None, help="format of the catalog documents, if another than that of the purchases")
    parser.add_argument("--products-option", type=read_option, action="append", metavar="NAME=VALUE", help="read option of the documents")
    parser.add_argument("--master", default=None, help="Spark master when not set by spark-submit")
    parser.add_argument("--shuffle-partitions", type=int, default=None)
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse_args(argv)
    from ledgerline.plans.jobs import receipts_job
    from ledgerline.session import build_session

    spark = build_session(args.master, app_name="ledgerline-receipts", shuffle_partitions=args.shuffle_partitions)
    written = receipts_job(
        spark,
        args.purchases,
        args.products,
        args.output,
        rate=args.rate,
        fmt=args.format,
        partition_column=args.partition_column or None,
        mode=args.mode,
        input_format=args.input_format,
        input_options=dict(args.input_option or []),
        docs_format=args.products_format,
        docs_options=dict(args.products_option or []),
    )
    print(f"wrote receipts for {written.count()} clients to {args.output}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
