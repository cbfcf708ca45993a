"""Validate the raw sources and quarantine invalid rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, when, zeroifnull

from signupsieve.functions.text import is_user_id
from signupsieve.operators.unions import union_by_name
from signupsieve.sources.schemas import EVENT_TABLES, RAW_SOURCES
from signupsieve.sources.store import Store
from signupsieve.sources.warehouse import Warehouse, flatten

# Required key and time columns for each source.
KEY_COLUMNS = {
    **dict.fromkeys(EVENT_TABLES, "header.user_id"),
    "active_metrics": "user_id",
    "user_zip": "user_id",
    "zip_state": "zip",
    "domain_list": "domain",
}
TIME_COLUMNS = {
    **dict.fromkeys(EVENT_TABLES, "event_timestamp"),
    "active_metrics": "activity_date_pacific_time",
}
# Sources keyed by a user ID stored as a string.
TEXT_ID_SOURCES = ("active_metrics", "user_zip")
ERROR_FLAGS = ("bad_key", "bad_time")


def with_error_flags(raw: DataFrame, source: str) -> DataFrame:
    """Add the ``ERROR_FLAGS`` columns to a source's raw rows."""
    key = col(KEY_COLUMNS[source])
    time_column = TIME_COLUMNS.get(source)
    return raw.withColumns(
        {
            "bad_key": ~is_user_id(key) if source in TEXT_ID_SOURCES else key.isNull(),
            "bad_time": col(time_column).isNull() if time_column else lit(False),
        }
    )


def _is_invalid() -> Column:
    return col("bad_key") | col("bad_time")


def quarantine(flagged_df: DataFrame, source: str) -> DataFrame:
    """Return raw rows flagged by ``with_error_flags``, adding ``source_table`` and ``reason``."""
    reason = concat_ws(",", *(when(col(flag), flag) for flag in ERROR_FLAGS))
    invalid_df = flagged_df.filter(_is_invalid())
    return invalid_df.withColumns({"source_table": lit(source), "reason": reason}).drop(
        *ERROR_FLAGS
    )


def count_validation_errors(flagged_df: DataFrame, source: str) -> DataFrame:
    """Aggregate ``with_error_flags`` output into a single row of validation counts.

    When counting duplicates, a null header equals a header whose fields are all null.
    """

    def count_where(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("copies"))))

    flat_df = flatten(flagged_df) if source in EVENT_TABLES else flagged_df
    total_count = zeroifnull(F.sum("copies"))
    invalid_count = count_where(_is_invalid())
    return (
        flat_df.groupBy(*flat_df.columns)
        .agg(count("*").alias("copies"))
        .select(
            lit(source).alias("source_table"),
            total_count.alias("row_count"),
            (total_count - count("*")).alias("repeated_rows"),
            *(count_where(col(flag)).alias(f"{flag}_rows") for flag in ERROR_FLAGS),
            invalid_count.alias("quarantined_rows"),
            (total_count - invalid_count).alias("accepted_rows"),
        )
    )


def source_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate raw source schemas and publish the ``report`` and ``quarantine/<source>`` tables."""
    warehouse = Warehouse(spark, data_dir).checked(*RAW_SOURCES)
    flagged_dfs = {
        name: with_error_flags(warehouse.raw(name), name) for name in RAW_SOURCES
    }
    report = union_by_name(
        *(count_validation_errors(df, name) for name, df in flagged_dfs.items())
    )
    invalid_dfs = {
        f"quarantine/{name}": quarantine(df, name) for name, df in flagged_dfs.items()
    }
    store = Store.at(spark, output_dir)
    store.commit(store.stage_all({"report": report, **invalid_dfs}))
    return store.read("report")
