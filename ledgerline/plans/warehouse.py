"""A sales warehouse: the orders of every source as sales that refer to clients, sellers and products.

Clients and sellers are known by a key made from their exact name, so any load,
anywhere, gives a name the same key without looking it up.  Every load writes
new folders and then one log record, which makes its rows visible in all
tables at once; a load stopped before that leaves the warehouse as it was and
can be run again.  One load runs at a time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import DEFAULT_GST_RATE
from ledgerline.functions.dates import strict_day
from ledgerline.functions.money import taxed_amount
from ledgerline.operators.dedup import dedup_purchases, feed_duplicates
from ledgerline.operators.normalize import numbered_lines, product_catalog
from ledgerline.session import materialize
from ledgerline.streaming.jobs import land_messages

ORDER_COLUMNS = ("source", "order_ref", "client_name", "seller_name", "purchase_date")
TABLES = {
    "clients": "client_key binary, client_name string",
    "sellers": "seller_key binary, seller_name string",
    "products": "product_id long, product_name string, load_number long",
    "sales": "source string, order_ref string, line_no int, client_key binary, seller_key binary, purchase_day date, "
    "product_id long, unit_price double, quantity long, amount_with_gst double",
}


def name_digest(name: str) -> Column:
    """The key of an exact name: half of its SHA-256 digest; null has none."""
    return F.substring(F.unhex(F.sha2(F.col(name), 256)), 1, 16)


def purchase_orders(purchases: DataFrame, source: str) -> DataFrame:
    """Purchase records as orders, each id once."""
    return dedup_purchases(purchases).select(
        F.lit(source).alias("source"), F.col("purchase_id").cast("string").alias("order_ref"), *ORDER_COLUMNS[2:], "order_item_list"
    )


def message_orders(feed: DataFrame, source: str) -> DataFrame:
    """Readable order-log messages as orders, without those that repeat another message of ``feed``."""
    position = ["feed_partition", "feed_offset"]
    first = feed.join(feed_duplicates(feed).select(*position), position, "left_anti")
    return land_messages(first).where("_problem IS NULL").select(
        F.lit(source).alias("source"), F.concat_ws(":", *position).alias("order_ref"), *ORDER_COLUMNS[2:], "order_item_list"
    )


class SalesWarehouse:
    """Stored tables ``clients``, ``sellers``, ``products`` and ``sales`` under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _loads(self) -> list[str]:
        """Folder names of the finished loads, one short record each."""
        try:
            return [r.load for r in self.spark.read.schema("load string").json(f"{self.root}/loads").collect()]
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err):
                return []
            raise

    def table(self, name: str) -> DataFrame:
        """Rows of all finished loads."""
        folders = [f"{self.root}/{name}/{load}" for load in self._loads()]
        if not folders:
            return self.spark.createDataFrame([], TABLES[name])
        return self.spark.read.schema(TABLES[name]).parquet(*folders)

    def products(self) -> DataFrame:
        """Each product id with its latest name; products that left the catalog stay."""
        latest = F.max_by(F.struct("product_name"), "load_number").alias("latest")
        return self.table("products").groupBy("product_id").agg(latest).select("product_id", "latest.product_name")

    def load(self, orders: DataFrame, product_docs: DataFrame, rate: float = DEFAULT_GST_RATE) -> None:
        """Add the lines of those orders that aren't stored yet, and whatever names they bring.

        ``orders`` has the columns ``source``, ``order_ref`` (unique in its source),
        ``client_name``, ``seller_name``, ``purchase_date`` and ``order_item_list``.
        A product listed under several names gets the first in code point order.
        """
        stored = self.table("sales").where("line_no = 1").select("source", "order_ref")
        new = orders.join(stored, ["source", "order_ref"], "left_anti")
        lines = materialize(numbered_lines(new, ORDER_COLUMNS), "sales-lines")
        lines = lines.withColumns({"client_key": name_digest("client_name"), "seller_key": name_digest("seller_name")})

        rows = {"sales": lines.withColumns({"purchase_day": strict_day(F.col("purchase_date")), "amount_with_gst": taxed_amount(rate=rate)})}
        for table, key, name in (("clients", "client_key", "client_name"), ("sellers", "seller_key", "seller_name")):
            names = lines.where(F.col(name).isNotNull()).select(key, name).distinct()
            rows[table] = names.join(self.table(table), key, "left_anti")
        listed = product_catalog(product_docs).where("Id IS NOT NULL").groupBy(F.col("Id").alias("product_id")).agg(F.min("Name").alias("product_name"))
        known = self.products().select(F.col("product_id").alias("known_id"), F.col("product_name").alias("known_name"))
        same = (F.col("product_id") == F.col("known_id")) & F.col("product_name").eqNullSafe(F.col("known_name"))
        rows["products"] = listed.join(known, same, "left_anti").withColumn("load_number", F.lit(len(self._loads())).cast("long"))

        load = f"load-{uuid.uuid4().hex}"
        for table, df in rows.items():
            columns = self.spark.createDataFrame([], TABLES[table]).columns
            df.select(*columns).write.parquet(f"{self.root}/{table}/{load}")
        self._finish(load)

    def _finish(self, load: str) -> None:
        self.spark.createDataFrame([(load,)], "load string").coalesce(1).write.mode("append").json(f"{self.root}/loads")

    def order_lines(self) -> DataFrame:
        """Every stored sale with the names of its client, seller and product, null where it has none."""
        # one client or product can hold a large share of all sales: a hash of the names lets
        # those sales stream past, where a sort-merge join would sort them all in one task
        clients = self.table("clients").hint("shuffle_hash")
        products = self.products().withColumn("in_catalog", F.lit(True)).hint("shuffle_hash")
        sales = self.table("sales").join(clients, "client_key", "left").join(self.table("sellers"), "seller_key", "left")
        return sales.join(products, "product_id", "left").select(
            "source", "order_ref", "line_no", "client_name", "seller_name", "purchase_day", "product_id", "product_name",
            F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"), "unit_price", "quantity", "amount_with_gst",
        )
