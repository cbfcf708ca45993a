"""Streaming ingestion of raw events into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, spark_partition_id

from signupsieve.functions import dates
from signupsieve.operators.repeats import without_repeats
from signupsieve.plans.validation import quarantine, with_error_flags
from signupsieve.scoring import lookups
from signupsieve.sources.store import Store
from signupsieve.sources.warehouse import Warehouse
from signupsieve.streaming.sinks import FileSink, run_available_now, upsert_to_table

# Maximum number of partitions combined into one output file for a day. This avoids a small file per
# partition on low-volume days while keeping writes parallel on high-volume days.
_PARTITIONS_PER_FILE = 4


def stream_registration_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest flattened, deduplicated registrations partitioned by day, and quarantine invalid rows.

    The tables are written to the ``registrations`` and ``quarantine`` folders.
    """
    warehouse = Warehouse(spark, data_dir)
    store = Store.at(spark, output_dir)
    deduplicated_df = without_repeats(
        warehouse.event_stream("registrations", files_per_batch)
    )
    repartition_cols = {
        "registration_day": dates.utc_day(col("event_timestamp")),
        "writer": floor(spark_partition_id() / _PARTITIONS_PER_FILE),
    }
    partitioned_df = (
        deduplicated_df.withColumns(repartition_cols)
        .repartition(*repartition_cols)
        .drop("writer")
    )
    registrations_sink = FileSink(
        partitioned_df, store, "registrations", partition_by=["registration_day"]
    )

    flagged_df = with_error_flags(
        warehouse.raw_stream("registrations", files_per_batch), "registrations"
    )
    quarantine_sink = FileSink(
        quarantine(flagged_df, "registrations"), store, "quarantine"
    )
    run_available_now(spark, registrations_sink.writer, quarantine_sink.writer)
    return registrations_sink.read()


def stream_latest_login(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each user's latest login and device state, handling out-of-order events."""
    logins = Warehouse(spark, data_dir).event_stream("logins", files_per_batch)
    latest_logins = lookups.get_latest_logins(
        logins, ("device_is_blacklisted", "ip_address")
    )
    return upsert_to_table(
        latest_logins, Store.at(spark, output_dir), "latest_login", ["user_id"]
    )
