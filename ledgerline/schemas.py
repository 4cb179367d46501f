"""Declared schemas for the raw inputs and the JSON payloads they carry.

Raw tables are always read with these schemas, never inferred, so a file
whose types drift fails loudly instead of silently changing the results.
"""

from pyspark.sql import types as T

# One purchased line inside an order's JSON item list.
ITEM = T.StructType(
    [
        T.StructField("product_id", T.LongType(), True),
        T.StructField("unit_price", T.DoubleType(), True),
        T.StructField("quantity", T.LongType(), True),
    ]
)

# The whole item list: a JSON array of item objects (nulls allowed).
ITEM_LIST = T.ArrayType(ITEM, True)

# One catalog document.
PRODUCT = T.StructType(
    [
        T.StructField("Id", T.LongType(), True),
        T.StructField("Name", T.StringType(), True),
        T.StructField("Category", T.StringType(), True),
        T.StructField("Brand", T.StringType(), True),
        T.StructField("Color", T.StringType(), True),
        T.StructField("Material", T.StringType(), True),
    ]
)

CATALOG_COLUMNS = [f.name for f in PRODUCT.fields]
ATTRIBUTE_COLUMNS = CATALOG_COLUMNS[1:]

# Raw purchase records as delivered by the shop.
PURCHASES = T.StructType(
    [
        T.StructField("purchase_id", T.LongType(), True),
        T.StructField("client_name", T.StringType(), True),
        T.StructField("seller_name", T.StringType(), True),
        T.StructField("purchase_date", T.StringType(), True),
        T.StructField("order_item_list", T.StringType(), True),
        T.StructField("received_at", T.TimestampType(), True),
    ]
)

# Raw catalog documents.
PRODUCT_DOCS = T.StructType([T.StructField("products", T.StringType(), True)])

# Messages of the partitioned order log.
ORDER_FEED = T.StructType(
    [
        T.StructField("feed_partition", T.IntegerType(), True),
        T.StructField("feed_offset", T.LongType(), True),
        T.StructField("published_at", T.TimestampType(), True),
        T.StructField("event_key", T.StringType(), True),
        T.StructField("payload", T.StringType(), True),
    ]
)

# The JSON object inside an order-log message.  The item list is declared as
# text: Spark keeps an array as its JSON text and a JSON string as its content.
FEED_PAYLOAD = T.StructType(
    [
        T.StructField("client_name", T.StringType(), True),
        T.StructField("seller_name", T.StringType(), True),
        T.StructField("purchase_date", T.StringType(), True),
        T.StructField("order_item_list", T.StringType(), True),
    ]
)

# Order-line header columns carried from the purchase record.
LINE_HEADER = ["client_name", "seller_name", "purchase_date"]
LINE_COLUMNS = LINE_HEADER + [f.name for f in ITEM.fields]

# Client receipts, the billing job's result.
RECEIPTS = T.StructType(
    [
        T.StructField("client_name", T.StringType(), True),
        T.StructField("Total_price_with_gst", T.DoubleType(), True),
    ]
)

# Enriched order lines: the line columns, then the catalog attributes.
ENRICHED_LINES = T.StructType(
    [
        T.StructField("client_name", T.StringType(), True),
        T.StructField("seller_name", T.StringType(), True),
        T.StructField("purchase_date", T.StringType(), True),
        T.StructField("product_id", T.LongType(), True),
        T.StructField("unit_price", T.DoubleType(), True),
        T.StructField("quantity", T.LongType(), True),
    ]
    + [T.StructField(c, T.StringType(), True) for c in ATTRIBUTE_COLUMNS]
)

# Purchase records set aside because their item list yields no lines.
QUARANTINED_PURCHASES = T.StructType(
    [
        T.StructField("purchase_id", T.LongType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("order_item_list", T.StringType(), True),
        T.StructField("reason", T.StringType(), True),
    ]
)
