"""Sales lines and orders as two streams: a line that lands first waits for its order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.entities import ORDER_DETAILS, ORDERS
from quayside.functions.time import UTC, ts_literal
from quayside.streaming.jobs import _run

HEADER = ["CustomerID", "OrderDate", "ShipperID"]
# No row lands this late; a row with this time tells that a stream has ended.
END = dt.datetime(3000, 1, 1, tzinfo=UTC)
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def _timed(rows: DataFrame, ends: DataFrame, time: str, lateness: str) -> DataFrame:
    """The stream with its watermark, which an end mark moves past everything but the mark itself."""
    # Without an order's number, Spark would leave the mark out before it sees its time.
    mark = ends.select(F.col("ended_at").alias(time), F.lit(0).cast("long").alias("OrderID"))
    marked = rows.unionByName(mark, allowMissingColumns=True)
    return marked.withWatermark(time, lateness)


def lines_with_orders(
    lines: DataFrame, orders: DataFrame, ends: DataFrame, before: str = "30 days", wait: str = "5 days", lateness: str = "1 day"
) -> DataFrame:
    """Each distinct line once, with the header of its order.

    The order may have landed up to ``before`` earlier than the line or up to
    ``wait`` later; among its versions landed in that time the silver rule
    chooses. A line comes out once no such version can arrive any more, and
    Spark forgets it and the orders of that time. Rows may arrive up to
    ``lateness`` after rows that landed later.
    """
    # Lines without an order match nothing; keys of their own spread them over the tasks.
    alone = F.concat(F.lit("none "), F.xxhash64(*ORDER_DETAILS.columns))
    lines = _timed(lines, ends, "landed_at", lateness).withColumn("line_order", F.coalesce(F.col("OrderID").cast("string"), alone))
    version = F.struct("updated_at", *ORDERS.tie_columns).alias("version")
    orders = _timed(orders.withColumnRenamed("landed_at", "order_landed_at"), ends, "order_landed_at", lateness)
    orders = orders.select(F.col("OrderID").cast("string").alias("order"), "order_landed_at", version)
    in_time = F.expr(
        f"line_order = order AND order_landed_at >= landed_at - INTERVAL {before} AND order_landed_at <= landed_at + INTERVAL {wait}"
    )
    columns = [*ORDER_DETAILS.columns, "landed_at"]
    matched = lines.join(orders, in_time, "left_outer").select(*columns, "version")
    chosen = matched.groupBy(*columns).agg(F.max("version").alias("version"))
    return chosen.select(*columns, *(F.col(f"version.{c}").alias(c) for c in HEADER), F.col("version").isNotNull().alias("has_order"))


def stream_lines_await_orders(
    lines: DataFrame, orders: DataFrame, folder: str, ended: bool = False, available_now: bool = True
) -> DataFrame:
    """Write lines with their orders to a table under ``folder`` and return it.

    Run it again with the same folder to go on where it stopped. ``ended``
    tells that no more rows will come, so lines that still wait come out too.
    State lies on the executors' disks, so it may exceed their memory.
    """
    spark = lines.sparkSession
    marks, output = f"{folder}/ends", f"{folder}/lines"
    ends = spark.readStream.schema("ended_at timestamp").parquet(f"{folder}/end[s]")
    mark = spark.range(1).select(ts_literal(END).alias("ended_at"))
    mark.where("false").write.mode("append").parquet(marks)
    joined = lines_with_orders(lines, orders, ends)

    def run() -> None:
        provider = spark.conf.get(PROVIDER)
        spark.conf.set(PROVIDER, ROCKSDB)
        try:
            _run(joined.writeStream.outputMode("append").format("parquet").option("path", output), f"{folder}/checkpoint", available_now)
        finally:
            spark.conf.set(PROVIDER, provider)

    run()
    if ended:
        mark.write.mode("append").parquet(marks)
        run()
    return spark.read.schema(joined.schema).parquet(output)
