"""Exports of the final rule-based scores, with native types or cast to strings."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, initcap, lit

from signupsieve.scoring.base import LABEL, USER_TIME_COLUMNS
from signupsieve.scoring.drift import SCORED_COLUMNS, WEEK
from signupsieve.scoring.first_layer import MISSING_TEXT
from signupsieve.scoring.run import ScoringRun
from signupsieve.session import WIDE_ROWS_CONF, temporary_defaults
from signupsieve.settings import DEFAULTS, Settings
from signupsieve.sources.store import Store

# Columns that the downstream warehouse expects as strings.
TEXT_COLUMNS = tuple(
    """risk_scores registration_day registration_week registration_date registration_hour
    score_bin ua_part1 user_agent state_name zip firewall_bot_score first_name
    device_is_blacklisted email app_version app_build device_type iphone_type os os_type
    os_version lang email_handle email_domain email_nums sb_email_handle""".split()
)


def cast_to_string(
    df: DataFrame, names: Iterable[str], missing: str | None = MISSING_TEXT
) -> DataFrame:
    """Cast columns to strings, with booleans as ``True``/``False`` and nulls as ``missing``."""
    dtypes = dict(df.dtypes)

    def cast_column(name: str) -> Column:
        value = col(name).cast("string")
        return coalesce(
            initcap(value) if dtypes[name] == "boolean" else value, lit(missing)
        )

    return df.withColumns({name: cast_column(name) for name in names})


def drift_adjusted_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the final rule-based scores with all columns and return the score breakdown."""
    scores = ScoringRun.over(spark, data_dir, settings).published_scores()
    with temporary_defaults(spark, WIDE_ROWS_CONF):
        Store.at(spark, output_dir).publish(
            "drift_adjusted_scores", scores.select(*SCORED_COLUMNS)
        )
    return scores.select(
        *USER_TIME_COLUMNS,
        WEEK,
        "email",
        LABEL,
        "layer1_score",
        "drift_points",
        "risk_score",
    )


def warehouse_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the final scores with ``TEXT_COLUMNS`` as strings; return those with ID and score."""
    scores = ScoringRun.over(spark, data_dir, settings).published_scores()
    export_df = cast_to_string(scores.select(*SCORED_COLUMNS), TEXT_COLUMNS)
    with temporary_defaults(spark, WIDE_ROWS_CONF):
        published = Store.at(spark, output_dir).publish("warehouse_export", export_df)
    return published.select("user_id", "risk_score", *TEXT_COLUMNS)
