"""Streaming loads equal the batch load across restarts and batch boundaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quayside.jobs import load_landing_lines


def test_lines_await_orders_across_batches_and_restarts(spark, small, tmp_path):
    from quayside.entities import ORDER_DETAILS, ORDERS
    from quayside.sources.raw import RawZone
    from quayside.streaming.awaiting import stream_lines_await_orders
    from quayside.streaming.oracle_sql import STREAM_LINES_AWAIT_ORDERS_SQL
    from tests.oracle import assert_same

    zone = RawZone(spark, small)

    def arrive(entity, first, last):
        landed = F.date_format("landed_at", "yyyy-MM")
        rows = zone.bronze(entity).where((landed >= first) & (landed <= last))
        rows.coalesce(1).write.parquet(str(tmp_path / entity.name / first))

    def run(ended=False):
        streams = (
            spark.readStream.schema(e.bronze_schema).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/{e.name}/*")
            for e in (ORDER_DETAILS, ORDERS)
        )
        return stream_lines_await_orders(*streams, str(tmp_path / "out"), ended)

    # The lines are months ahead of the orders, then the other way round.
    arrive(ORDER_DETAILS, "0000-00", "2024-06")
    arrive(ORDER_DETAILS, "2024-07", "2024-09")
    arrive(ORDERS, "0000-00", "2024-04")
    assert run().count() > 0
    arrive(ORDERS, "2024-05", "2024-08")
    arrive(ORDERS, "2024-09", "9999-99")
    run()
    arrive(ORDER_DETAILS, "2024-10", "9999-99")
    assert_same(run(ended=True), small, STREAM_LINES_AWAIT_ORDERS_SQL)
