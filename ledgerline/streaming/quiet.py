"""Alerts for clients who stop ordering, from the purchase stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.session import materialize
from ledgerline.streaming.sinks import keyed_changelog_writer, read_latest, run_until_caught_up

DAY_MICROS = 86_400_000_000
LAST_ORDERS = T.StructType([T.StructField("client_name", T.StringType()), T.StructField("last_order_at", T.TimestampType())])
SPELLS = T.StructType([*LAST_ORDERS.fields, T.StructField("returned_at", T.TimestampType())])
CLOCK = T.StructType([T.StructField("name", T.StringType()), T.StructField("latest", T.TimestampType())])


def quiet_spells(orders: DataFrame, days: int) -> DataFrame:
    """Gaps of more than ``days`` days between a client's orders (``client_name, received_at``).

    A gap that long can only lie between stretches of half its length.  So each
    client's orders shrink to the first and last of every stretch before any are
    put in order, in each task already.
    """
    stretch = F.floor(F.unix_micros("received_at") / (days * DAY_MICROS // 2))
    ends = orders.groupBy("client_name", stretch.alias("stretch")).agg(F.min("received_at").alias("first"), F.max("received_at").alias("last_order_at"))
    next_order = F.lead("first").over(Window.partitionBy("client_name").orderBy("stretch"))
    spells = ends.select("client_name", "last_order_at", next_order.alias("returned_at"))
    return spells.where(F.unix_micros("returned_at") - F.unix_micros("last_order_at") > days * DAY_MICROS)


def quiet_clients_stream(purchase_stream: DataFrame, sink_path: str, checkpoint: str, days: int = 90) -> DataFrame:
    """One row per spell of more than ``days`` days without an order of a client.

    An alert (``returned_at`` null) is written by the first micro-batch that holds
    any record received that long after the client's last order; the one in which
    the client returns writes the same spell again, with the time.  Returns the
    current state of all spells.

    Only the first delivery of a purchase is an order.  Records are expected in
    order of receipt: one that arrives after later ones of its client can't undo
    an alert.  Each micro-batch builds on what those before it have stored and
    replaces its own output when replayed, so a restart loses and repeats nothing.
    """
    spark = purchase_stream.sparkSession
    alerts, last_orders, clock = (f"{sink_path}/{name}" for name in ("alerts", "last-orders", "clock"))
    # a repeated delivery brings up the first one again, which is no later than the client's last order
    deliveries = purchase_stream.groupBy("purchase_id").agg(
        F.min(F.struct("received_at", "client_name")).alias("first"), F.max("received_at").alias("latest")
    )

    def update(batch: DataFrame, batch_id: int) -> None:
        rows = materialize(batch.select("first.client_name", "first.received_at", "latest"), "order-batch")
        before = read_latest(spark, clock, CLOCK, ["name"], before=batch_id)
        was = before.agg(F.max(F.unix_micros("latest"))).first()[0]
        now = rows.agg(F.max(F.unix_micros("latest"))).first()[0]
        if now is None:
            return
        now = max(now, was or now)

        known = read_latest(spark, last_orders, LAST_ORDERS, ["client_name"], before=batch_id).withColumnRenamed("last_order_at", "known")
        joined = rows.where("client_name IS NOT NULL").join(known, "client_name", "left")
        fresh = joined.where("known IS NULL OR received_at > known")
        # the last order known goes before the new ones
        timeline = fresh.select("client_name", "received_at").union(fresh.where("known IS NOT NULL").select("client_name", "known").distinct())
        returned = quiet_spells(timeline, days)
        newest = materialize(fresh.groupBy("client_name").agg(F.max("received_at").alias("last_order_at")), "last-orders")
        due = F.unix_micros("last_order_at") + days * DAY_MICROS
        # alerts fall due once: when the stream passes them, or at once for orders that are long past when read
        waiting = known.join(newest, "client_name", "left_anti").withColumnRenamed("known", "last_order_at").where(due >= (was or 0))
        silent = waiting.unionByName(newest).where(due < now).withColumn("returned_at", F.lit(None).cast("timestamp"))

        keyed_changelog_writer(alerts)(returned.unionByName(silent), batch_id)
        keyed_changelog_writer(last_orders)(newest, batch_id)
        keyed_changelog_writer(clock)(spark.range(1).select(F.lit("stream").alias("name"), F.timestamp_micros(F.lit(now)).alias("latest")), batch_id)

    run_until_caught_up(deliveries.writeStream.outputMode("update").foreachBatch(update), checkpoint)
    return read_latest(spark, alerts, SPELLS, ["client_name", "last_order_at"])
