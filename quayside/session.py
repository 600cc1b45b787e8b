"""Session settings the warehouse relies on, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# All warehouse times are UTC: month and hour buckets, the timestamp text
# hashed into date keys and the run calendar are computed in this zone.
WAREHOUSE_TIME_ZONE = "UTC"


def use_warehouse_time_zone(spark: SparkSession) -> None:
    """Make the session render and truncate timestamps in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != WAREHOUSE_TIME_ZONE:
        spark.conf.set("spark.sql.session.timeZone", WAREHOUSE_TIME_ZONE)


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors for tables, landings and checkpoints.

    The cluster names it in ``spark.checkpoint.dir``; a session without
    that setting works under its warehouse folder, which all executors
    reach as well.
    """
    configured = spark.sparkContext.getCheckpointDir() or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    return (configured or f"{spark.conf.get('spark.sql.warehouse.dir')}/_shared").rstrip("/")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder path under the shared folder, never used before."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
