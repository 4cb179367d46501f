"""Structured Streaming jobs over purchase files and the order log.

Sources are file streams with declared schemas (new files in a folder are
new input); the catalog is a static table joined to every micro-batch.
State (running sums, seen payloads, open windows) lives in Spark's
checkpointed state store, so a job stopped at any point and restarted from
its checkpoint continues without loss or double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import DEFAULT_GST_RATE, schemas
from ledgerline.functions.dates import strict_day, utc_date
from ledgerline.functions.json_text import (
    first_char,
    is_json,
    item_list_problem,
    parse_item_list,
)
from ledgerline.operators.billing import WEIGHT, catalog_multiplicity, weighted_count, weighted_total
from ledgerline.operators.dedup import payload_hash
from ledgerline.operators.normalize import order_lines, product_catalog
from ledgerline.session import materialize
from ledgerline.streaming.sinks import keyed_changelog_writer, read_latest, run_until_caught_up


def stream_files(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    fmt: str = "parquet",
    name_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A file stream: every file (matching ``name_glob``) arriving in ``folder`` is new input."""
    reader = spark.readStream.format(fmt).schema(schema)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def catalog_weights(product_docs: DataFrame) -> DataFrame:
    """The static catalog as ``(Id, n_docs)``, parsed once and saved as a table.

    A stream-static join re-evaluates its static side in every micro-batch;
    reading this small saved table avoids parsing every catalog document
    again for each batch.
    """
    return materialize(catalog_multiplicity(product_catalog(product_docs)), "catalog-weights")


def _paired_stream(lines: DataFrame, weights: DataFrame) -> DataFrame:
    """Stream-static join of streaming lines with the catalog's (Id, n_docs)."""
    joined = lines.join(weights, lines["product_id"] == weights["Id"], "inner")
    return joined.drop(weights["Id"])


# --- running receipts ------------------------------------------------------


def receipts_updates(purchase_stream: DataFrame, product_docs: DataFrame, rate: float = DEFAULT_GST_RATE) -> DataFrame:
    """Running client totals over a purchase stream (an update-mode aggregation)."""
    lines = order_lines(purchase_stream, header=("client_name",))
    paired = _paired_stream(lines, catalog_weights(product_docs))
    return paired.groupBy("client_name").agg(weighted_total(rate).alias("Total_price_with_gst"))


def receipts_stream(
    purchase_stream: DataFrame,
    product_docs: DataFrame,
    sink_path: str,
    checkpoint: str,
    rate: float = DEFAULT_GST_RATE,
) -> DataFrame:
    """Maintain client receipts from purchase files as they arrive; return the current receipts."""
    updates = receipts_updates(purchase_stream, product_docs, rate)
    writer = updates.writeStream.outputMode("update").foreachBatch(keyed_changelog_writer(sink_path))
    run_until_caught_up(writer, checkpoint)
    return read_latest(purchase_stream.sparkSession, sink_path, schemas.RECEIPTS, ["client_name"])


DAY_TOTALS = T.StructType(
    [
        T.StructField("purchase_day", T.DateType(), True),
        T.StructField("total_with_gst", T.DoubleType(), True),
        T.StructField("n_lines", T.LongType(), True),
    ]
)


def daily_revenue_stream(
    purchase_stream: DataFrame,
    product_docs: DataFrame,
    sink_path: str,
    checkpoint: str,
    rate: float = DEFAULT_GST_RATE,
) -> DataFrame:
    """Taxed sales and line count per valid purchase day, updated whenever a record arrives.

    No watermark: a day stays open for records arriving however late.
    """
    lines = order_lines(purchase_stream, header=("purchase_date",))
    paired = _paired_stream(lines, catalog_weights(product_docs)).withColumn(
        "purchase_day", strict_day(F.col("purchase_date"))
    )
    updates = (
        paired.where(F.col("purchase_day").isNotNull())
        .groupBy("purchase_day")
        .agg(weighted_total(rate).alias("total_with_gst"), weighted_count().alias("n_lines"))
    )
    writer = updates.writeStream.outputMode("update").foreachBatch(keyed_changelog_writer(sink_path))
    run_until_caught_up(writer, checkpoint)
    return read_latest(purchase_stream.sparkSession, sink_path, DAY_TOTALS, ["purchase_day"])


def watermarked_daily_revenue(
    purchase_stream: DataFrame,
    product_docs: DataFrame,
    sink_path: str,
    checkpoint: str,
    lateness: str = "3 days",
    rate: float = DEFAULT_GST_RATE,
) -> DataFrame:
    """Daily taxed sales that close once the event-time watermark passes the day.

    Event time is the purchase day (midnight UTC).  The watermark trails the
    latest purchase day seen by ``lateness``; a day's row is written once,
    when the watermark passes its end, and records for a closed day are
    dropped.  Records dated over a day after they were received are left out:
    one mistyped year would otherwise close every day at once.  State holds only open days.  Returns the closed days written
    so far (``purchase_day, total_with_gst, n_lines``).
    """
    day = strict_day(F.col("purchase_date"))
    believable = purchase_stream.where(day <= F.date_add(utc_date("received_at"), 1))
    lines = order_lines(believable, header=("purchase_date",))
    paired = _paired_stream(lines, catalog_weights(product_docs))
    timed = paired.where(day.isNotNull()).withColumn(
        "event_time", F.timestamp_seconds(F.unix_date(day).cast("long") * F.lit(86400))
    )
    closed = (
        timed.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 day"))
        .agg(weighted_total(rate).alias("total_with_gst"), weighted_count().alias("n_lines"))
        .select(
            utc_date(F.col("window.start")).alias("purchase_day"),
            "total_with_gst",
            "n_lines",
        )
    )
    writer = closed.writeStream.outputMode("append").format("parquet").option("path", sink_path)
    run_until_caught_up(writer, checkpoint)
    return purchase_stream.sparkSession.read.schema(DAY_TOTALS).parquet(sink_path)


ARRIVALS = T.StructType(
    [
        T.StructField("window_start", T.TimestampType(), True),
        T.StructField("n_records", T.LongType(), True),
        T.StructField("n_lines", T.LongType(), True),
        T.StructField("n_quarantined", T.LongType(), True),
    ]
)


def arrival_rate_stream(
    purchase_stream: DataFrame, sink_path: str, checkpoint: str, lateness: str | None = None
) -> DataFrame:
    """Records, order lines and quarantined records per UTC hour of arrival.

    Without ``lateness`` every hour stays open (state grows by one row per
    hour); with it, an hour's state is dropped once arrivals run that far
    past its end, and later records for it are ignored.
    """
    items = parse_item_list(F.col("order_item_list"))
    if lateness:
        purchase_stream = purchase_stream.withWatermark("received_at", lateness)
    per_record = purchase_stream.select(
        "received_at",
        F.when(items.isNotNull(), F.size(items)).otherwise(0).alias("_lines"),
        item_list_problem(F.col("order_item_list"), items).isNotNull().alias("_bad"),
    )
    updates = (
        per_record.groupBy(F.window("received_at", "1 hour"))
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.sum("_lines").cast("long").alias("n_lines"),
            F.count(F.when(F.col("_bad"), 1)).alias("n_quarantined"),
        )
        .select(F.col("window.start").alias("window_start"), "n_records", "n_lines", "n_quarantined")
    )
    writer = updates.writeStream.outputMode("update").foreachBatch(keyed_changelog_writer(sink_path))
    run_until_caught_up(writer, checkpoint)
    return read_latest(purchase_stream.sparkSession, sink_path, ARRIVALS, ["window_start"])


# --- the order log -----------------------------------------------------------

LANDED = T.StructType(
    [
        T.StructField("feed_partition", T.IntegerType(), True),
        T.StructField("feed_offset", T.LongType(), True),
        T.StructField("published_at", T.TimestampType(), True),
        T.StructField("client_name", T.StringType(), True),
        T.StructField("seller_name", T.StringType(), True),
        T.StructField("purchase_date", T.StringType(), True),
        T.StructField("order_item_list", T.StringType(), True),
    ]
)

FEED_QUARANTINE = T.StructType(
    [
        T.StructField("feed_partition", T.IntegerType(), True),
        T.StructField("feed_offset", T.LongType(), True),
        T.StructField("reason", T.StringType(), True),
    ]
)


def payload_problem(payload) -> F.Column:
    """'tombstone' (null), 'not_json', 'not_object', or null for a JSON object payload."""
    return (
        F.when(payload.isNull(), F.lit("tombstone"))
        .when(~is_json(payload), F.lit("not_json"))
        .when(first_char(payload) != F.lit("{"), F.lit("not_object"))
    )


def payload_field(name: str) -> F.Column:
    """One field of a message's payload, parsed with the declared schema."""
    return F.from_json(F.col("payload"), schemas.FEED_PAYLOAD).getField(name)


def land_messages(feed: DataFrame) -> DataFrame:
    """Log messages as purchase-shaped rows plus a ``_problem`` column (null when landed).

    The payload is parsed with a declared schema; an item list given as an
    array keeps its JSON text and one given as a JSON string keeps its content.
    """
    body = F.from_json(F.col("payload"), schemas.FEED_PAYLOAD)
    fields = {f.name: body.getField(f.name) for f in schemas.FEED_PAYLOAD.fields}
    # the parser quotes a bare NaN when it copies the list's text
    quoted = F.col("payload").rlike(r"""NaN\\?["']""")
    bare = F.regexp_replace(fields["order_item_list"], r':\s*"NaN"', ":NaN")
    fields["order_item_list"] = F.when(quoted, fields["order_item_list"]).otherwise(bare)
    return feed.select(
        "feed_partition",
        "feed_offset",
        "published_at",
        *[value.alias(name) for name, value in fields.items()],
        payload_problem(F.col("payload")).alias("_problem"),
        "payload",
    )


def feed_ingest(
    feed_stream: DataFrame,
    landing_path: str,
    quarantine_path: str,
    checkpoint: str,
) -> DataFrame:
    """Land order-log messages as raw purchase rows; quarantine tombstones and unreadable payloads.

    Each micro-batch writes its landed rows and its quarantined positions
    (partition, offset, reason) to its own folders, replacing them if the
    batch is replayed; the checkpoint records committed offsets, so a
    restart resumes after the last committed message and writes each
    message once.  Returns the landing table.
    """
    tagged = land_messages(feed_stream)
    landed_cols = [f.name for f in LANDED.fields]

    def write(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        batch_df.where(F.col("_problem").isNull()).select(*landed_cols).write.mode("overwrite").parquet(
            f"{landing_path}/batch={batch_id}"
        )
        batch_df.where(F.col("_problem").isNotNull()).select(
            "feed_partition", "feed_offset", F.col("_problem").alias("reason")
        ).write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")
        batch_df.unpersist()

    run_until_caught_up(tagged.writeStream.foreachBatch(write), checkpoint)
    return read_landed(feed_stream.sparkSession, landing_path)


def read_landed(spark: SparkSession, landing_path: str) -> DataFrame:
    """The landing table (the per-batch folder names are not part of it)."""
    return spark.read.schema(LANDED).parquet(landing_path).select(*[f.name for f in LANDED.fields])


def read_feed_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Quarantined message positions with their reason."""
    cols = [f.name for f in FEED_QUARANTINE.fields]
    return spark.read.schema(FEED_QUARANTINE).parquet(quarantine_path).select(*cols)


def feed_receipts_stream(
    feed_stream: DataFrame,
    product_docs: DataFrame,
    sink_path: str,
    checkpoint: str,
    rate: float = DEFAULT_GST_RATE,
) -> DataFrame:
    """Client receipts kept from the order log, each redelivered payload counted once.

    Redeliveries are dropped by payload identity (the 32-byte SHA-256 digest
    of the text) kept in checkpointed state; the landed rows then follow the
    receipts rules.
    """
    landed = (
        land_messages(feed_stream)
        .where(F.col("_problem").isNull())
        .withColumn("_h", F.unhex(payload_hash(F.col("payload"))))
        .dropDuplicates(["_h"])
    )
    updates = receipts_updates(landed, product_docs, rate)
    writer = updates.writeStream.outputMode("update").foreachBatch(keyed_changelog_writer(sink_path))
    run_until_caught_up(writer, checkpoint)
    return read_latest(feed_stream.sparkSession, sink_path, schemas.RECEIPTS, ["client_name"])


__all__ = [
    "WEIGHT",
    "arrival_rate_stream",
    "daily_revenue_stream",
    "feed_ingest",
    "feed_receipts_stream",
    "land_messages",
    "read_feed_quarantine",
    "read_landed",
    "receipts_stream",
    "receipts_updates",
    "stream_files",
    "watermarked_daily_revenue",
]
