"""Operational monitors over the bronze history and the current tables.

Each monitor runs per bronze table and unions the results; every count is
a grouped aggregate that combines partially before its shuffle. The key
of a bronze table is its first column.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.entities import ALL, BY_BRONZE_TABLE, Entity
from quayside.functions.time import FIRST_RUN, FLOOR_MARK, LAST_RUN, due_run, ts_literal
from quayside.operators.incremental import latest_per_key
from quayside.operators.quality import NOT_NULL, UNIQUE, run_checks
from quayside.functions.text import normalize_country

BRONZE_TABLES = [e.bronze_table for e in ALL]
DAY_SECONDS = 86400


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _per_table(bronze: Mapping[str, DataFrame], fn) -> DataFrame:
    return _union([fn(BY_BRONZE_TABLE[t], bronze[t]).select(F.lit(t).alias("table_name"), "*") for t in bronze])


def high_water_marks(spark: SparkSession, bronze: Mapping[str, DataFrame | None]) -> DataFrame:
    """Greatest change time held by each bronze table, the floor when none.

    ``mark_seconds`` is the mark cut to whole seconds, as written into the
    next extraction filter. A missing table reports the floor and no rows.
    """
    parts = []
    floor = ts_literal(FLOOR_MARK)
    for name, df in bronze.items():
        if df is None:
            row = spark.range(1).select(F.lit(None).cast("timestamp").alias("m"), F.lit(0).cast("bigint").alias("rows"))
        else:
            row = df.agg(F.max("updated_at").alias("m"), F.count(F.lit(1)).alias("rows"))
        parts.append(
            row.select(
                F.lit(name).alias("table_name"),
                F.coalesce("m", floor).alias("mark"),
                F.date_trunc("second", F.coalesce("m", floor)).alias("mark_seconds"),
                "rows",
            )
        )
    return _union(parts)


def daily_change_volume(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, keys, new keys, updated keys and NULL keys landed per table and run."""

    def one(entity: Entity, df: DataFrame) -> DataFrame:
        key = entity.key
        per_run = df.groupBy("landed_at").agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(F.col(key).isNull()).alias("null_keys")
        )
        key_runs = df.where(F.col(key).isNotNull()).groupBy(key, "landed_at").agg(F.count(F.lit(1)).alias("n"))
        first = key_runs.groupBy(key).agg(F.min("landed_at").alias("first_landed"))
        keys = (
            key_runs.join(first, on=key)
            .groupBy("landed_at")
            .agg(
                F.count(F.lit(1)).alias("keys"),
                F.count_if(F.col("landed_at") == F.col("first_landed")).alias("new_keys"),
            )
        )
        joined = per_run.join(keys, on="landed_at", how="left")
        return joined.select(
            "landed_at",
            "rows",
            F.coalesce("keys", F.lit(0)).cast("bigint").alias("keys"),
            F.coalesce("new_keys", F.lit(0)).cast("bigint").alias("new_keys"),
            (F.coalesce("keys", F.lit(0)) - F.coalesce("new_keys", F.lit(0))).cast("bigint").alias("updated_keys"),
            "null_keys",
        )

    return _per_table(bronze, one)


def replayed_duplicate_rows(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows, extra copies and repeated groups per bronze table."""

    def one(entity: Entity, df: DataFrame) -> DataFrame:
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        stats = groups.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count_if(F.col("n") > 1).alias("repeated_groups"),
        )
        return stats.select(
            "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("extra_copies"), "repeated_groups"
        )

    return _per_table(bronze, one)


def null_business_keys(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Rows with a NULL business key per bronze table (zero counts when clean)."""

    def one(entity: Entity, df: DataFrame) -> DataFrame:
        groups = df.where(F.col(entity.key).isNull()).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        return groups.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("null_key_rows"),
            F.count(F.lit(1)).alias("null_key_distinct"),
            F.max("landed_at").alias("latest_landed_at"),
        )

    return _per_table(bronze, one)


def unextractable_changes(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Rows a strict change-time extraction never picks up, by reason."""
    floor = ts_literal(FLOOR_MARK)

    def one(entity: Entity, df: DataFrame) -> DataFrame:
        reason = (
            F.when(F.col("updated_at").isNull(), F.lit("null_updated_at"))
            .when(F.col("updated_at") <= floor, F.lit("at_or_before_floor"))
        )
        tagged = df.select(reason.alias("reason"), F.col(entity.key).alias("k")).where(F.col("reason").isNotNull())
        per_key = tagged.groupBy("reason", "k").agg(F.count(F.lit(1)).alias("n"))
        return per_key.groupBy("reason").agg(F.sum("n").cast("bigint").alias("rows"), F.count("k").alias("distinct_keys"))

    return _per_table(bronze, one)


def late_arrivals(bronze: Mapping[str, DataFrame], first_run: dt.datetime = FIRST_RUN) -> DataFrame:
    """Rows landed after the nightly run that was due to extract them."""

    def one(entity: Entity, df: DataFrame) -> DataFrame:
        due = due_run("updated_at", first_run)
        late = df.where(F.col("updated_at").isNotNull()).select("landed_at", due.alias("due")).where(
            F.col("landed_at") > F.col("due")
        )
        days = F.floor((F.unix_micros("landed_at") - F.unix_micros("due")) / F.lit(DAY_SECONDS * 1_000_000))
        return late.groupBy("landed_at").agg(
            F.count(F.lit(1)).alias("late_rows"), F.max(days).cast("bigint").alias("max_days_late")
        )

    return _per_table(bronze, one)


def missed_silver_changes(
    bronze: Mapping[str, DataFrame],
    first_run: dt.datetime = FIRST_RUN,
    last_run: dt.datetime = LAST_RUN,
    silver_delay: dt.timedelta = dt.timedelta(hours=1),
) -> DataFrame:
    """Rows an incremental silver run skips: changed before the previous silver run.

    Silver runs ``silver_delay`` after each nightly load and keeps rows
    changed after its own previous run; a row landed at run k with a change
    time at or before silver run k-1 is never picked up.
    """

    def one(entity: Entity, df: DataFrame) -> DataFrame:
        previous_silver = F.col("landed_at") - F.expr("INTERVAL 1 DAY") + F.make_dt_interval(
            F.lit(0), F.lit(silver_delay.seconds // 3600), F.lit(silver_delay.seconds % 3600 // 60), F.lit(0)
        )
        missed = df.where(
            (F.col("landed_at") > ts_literal(first_run))
            & (F.col("landed_at") <= ts_literal(last_run))
            & F.col("updated_at").isNotNull()
            & (F.col("updated_at") <= previous_silver)
        ).select("landed_at", F.col(entity.key).alias("k"))
        per_key = missed.groupBy("landed_at", "k").agg(F.count(F.lit(1)).alias("n"))
        return per_key.groupBy("landed_at").agg(
            F.sum("n").cast("bigint").alias("missed_rows"), F.count("k").alias("missed_keys")
        )

    return _per_table(bronze, one)


def _versions(entity: Entity, df: DataFrame) -> DataFrame:
    """Distinct rows over all columns but landed_at."""
    return df.select(*entity.columns).distinct()


def key_version_counts(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """How many keys have each number of distinct versions, per table."""

    def one(entity: Entity, df: DataFrame) -> DataFrame:
        per_key = (
            _versions(entity, df.where(F.col(entity.key).isNotNull()))
            .groupBy(entity.key)
            .agg(F.count(F.lit(1)).alias("versions"))
        )
        return per_key.groupBy("versions").agg(F.count(F.lit(1)).alias("keys"))

    return _per_table(bronze, one)


def same_time_conflicts(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Keys whose latest change time is shared by differing versions."""

    def one(entity: Entity, df: DataFrame) -> DataFrame:
        keyed = df.where(F.col(entity.key).isNotNull() & F.col("updated_at").isNotNull())
        per_time = (
            _versions(entity, keyed).groupBy(entity.key, "updated_at").agg(F.count(F.lit(1)).alias("versions"))
        )
        latest = latest_per_key(per_time, [entity.key], ["updated_at"])
        return latest.where(F.col("versions") > 1).select(
            F.col(entity.key).alias("key_value"), "updated_at", "versions"
        )

    return _per_table(bronze, one)


def country_spelling_variants(customers: DataFrame) -> DataFrame:
    """Normalised countries written in more than one raw spelling."""
    tagged = customers.select(
        normalize_country("dsc_customer_country").alias("country_norm"), F.col("dsc_customer_country").alias("raw")
    ).where(F.col("country_norm").isNotNull())
    per_spelling = tagged.groupBy("country_norm", "raw").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_spelling.groupBy("country_norm")
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("n").cast("bigint").alias("customers"))
        .where(F.col("spellings") >= 2)
    )


# Relations between current tables: (name, referencing table, column, referenced table, key).
RELATIONS = [
    ("order_details.code_order", "silver_order_details", "code_order", "silver_orders", "code_order"),
    ("order_details.code_product", "silver_order_details", "code_product", "silver_products", "code_product"),
    ("orders.code_customer", "silver_orders", "code_customer", "silver_customers", "code_customer"),
    ("orders.code_shipper", "silver_orders", "code_shipper", "silver_shippers", "code_shipper"),
    ("products.code_category", "silver_products", "code_category", "silver_categories", "code_category"),
]


def orphan_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Non-NULL references to keys with no current row, counted per key."""
    parts = []
    for name, src, col, dst, key in RELATIONS:
        refs = tables[src].where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("referencing_rows"))
        known = tables[dst].where(F.col(key).isNotNull()).select(F.col(key).alias(col))
        orphans = refs.join(known, on=col, how="left_anti")
        parts.append(orphans.select(F.lit(name).alias("relation"), F.col(col).alias("missing_key"), "referencing_rows"))
    return _union(parts)


# The 27 checks run after every build: {table: [(column, check)]}.
QUALITY_CHECKS: dict[str, list[tuple[str, str]]] = {
    "silver_categories": [("code_category", UNIQUE), ("code_category", NOT_NULL), ("audit_updated_at", NOT_NULL)],
    "silver_customers": [("code_customer", UNIQUE), ("code_customer", NOT_NULL), ("audit_updated_at", NOT_NULL)],
    "silver_products": [("code_product", UNIQUE), ("code_product", NOT_NULL), ("audit_updated_at", NOT_NULL)],
    "silver_shippers": [("code_shipper", UNIQUE), ("code_shipper", NOT_NULL), ("audit_updated_at", NOT_NULL)],
    "silver_order_details": [
        ("code_order_detail", UNIQUE),
        ("code_order_detail", NOT_NULL),
        ("audit_updated_at", NOT_NULL),
    ],
    "silver_orders": [("audit_updated_at", NOT_NULL)],
    "gold_dim_customers": [("sk_customer", UNIQUE), ("sk_customer", NOT_NULL)],
    "gold_dim_products": [("sk_product", UNIQUE), ("sk_product", NOT_NULL)],
    "gold_dim_shippers": [("sk_shipper", UNIQUE), ("sk_shipper", NOT_NULL)],
    "gold_fact_order_details": [
        ("dd_code_order", NOT_NULL),
        ("sk_product", NOT_NULL),
        ("sk_customer", NOT_NULL),
        ("sk_shipper", NOT_NULL),
        ("sk_date_order", NOT_NULL),
    ],
}


def quality_report(
    tables: Mapping[str, DataFrame], checks: Mapping[str, list[tuple[str, str]]] = QUALITY_CHECKS
) -> DataFrame:
    """The 27 post-build checks: failures per check and whether it passed."""
    return run_checks(tables, checks)


def fact_grain_check(fact: DataFrame) -> DataFrame:
    """(order, product) combinations held by more than one fact row."""
    return (
        fact.groupBy("dd_code_order", "sk_product")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


