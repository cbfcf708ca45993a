"""Streaming sign-up scoring that reuses the operators of the batch jobs."""

from __future__ import annotations

import uuid
from dataclasses import fields

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    struct,
    to_json,
    xxhash64,
)

from signupsieve.functions import bands, dates
from signupsieve.functions.ratios import ratio
from signupsieve.models.dataset import MODEL_FEATURES, examples_of, train_on
from signupsieve.models.forest import fit_forest, load_forest, save_forest
from signupsieve.models.training import with_predictions
from signupsieve.models.verdicts import raised
from signupsieve.operators.hot_keys import HotKeys
from signupsieve.operators.repeats import without_repeats
from signupsieve.operators.unions import union_by_name
from signupsieve.scoring.base import (
    JOIN_KEYS,
    LABEL,
    SIGNUP_COLUMNS,
    VARIANT_COLUMNS,
    USER_TIME_COLUMNS,
    ScoringLookups,
    enrich,
)
from signupsieve.scoring.catalogue import RULES_BY_NAME
from signupsieve.scoring.lists import RuleLists
from signupsieve.scoring.rules import apply_rules, with_signatures
from signupsieve.scoring.run import ScoringRun
from signupsieve.settings import DEFAULTS, Settings
from signupsieve.sources.files import TABLE_PREFIX, Folder, read_parquet_stream
from signupsieve.sources.keyed_table import KeyedTable
from signupsieve.sources.schemas import SCORING_SOURCES
from signupsieve.sources.scratch import materialize
from signupsieve.sources.store import Store
from signupsieve.sources.warehouse import Warehouse
from signupsieve.streaming.sinks import append_to_files, for_each_batch, upsert_to_table

# Rules that depend only on the sign-up row and need no lookups.
ROW_LEVEL_RULES = ("bot_score_bucket", "origin", "signup_method", "registration_hour")
_LOOKUP_NAMES = [field.name for field in fields(ScoringLookups)]
_SIGNUP_KEY_COLUMNS = ["user_id", "signup_key"]
_LOGGED_COLUMNS = (
    *USER_TIME_COLUMNS,
    "email",
    "score",
    "risk_score",
    "risk_rules_triggered",
)
_SCORES_SCHEMA = """user_id BIGINT, registration_day DATE, registration_hour INT, email STRING,
    score INT, risk_score INT, risk_rules_triggered STRING, signup_key BIGINT, variant STRING"""


def _signup_key() -> Column:
    """Return a hash that, with ``user_id``, identifies a sign-up across all its base rows."""
    return xxhash64(to_json(struct(*SIGNUP_COLUMNS))).alias("signup_key")


def prepare_lookups(run: ScoringRun, store: Store) -> None:
    """Write the stream's lookup tables and rule lists, or refresh them between runs."""
    fingerprints = {run.warehouse.folder: run.warehouse.fingerprint(*SCORING_SOURCES)}
    tables = {name: getattr(run.knowledge, name) for name in _LOOKUP_NAMES}
    # No rule uses the latest login, so the stream skips logins, the largest source.
    null_flag = lit(None).cast("boolean")
    tables["users"] = tables["users"].withColumn("device_is_blacklisted", null_flag)
    tables["lists"] = run.warehouse.table("rule_lists")
    staged = store.stage_all({f"lookups/{name}": df for name, df in tables.items()})
    store.commit(staged, lookups_from=fingerprints)


def _are_lookups_stale(store: Store, warehouse: Warehouse) -> bool:
    """Return whether the lookups were built from this source folder and it has since changed."""
    stored_fingerprint = store.notes["lookups_from"].get(warehouse.folder)
    return (
        stored_fingerprint is not None
        and stored_fingerprint != warehouse.fingerprint(*SCORING_SOURCES)
    )


def stream_rule_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    *,
    files_per_batch: int | None = None,
    keep_lookups: bool = False,
) -> DataFrame:
    """Score each incoming sign-up once, using the rule catalogue and precomputed lookups.

    Each run first refreshes the lookups if the sources have changed. ``keep_lookups`` skips the
    refresh, so sign-ups from users missing from the lookups produce no rows. Each micro-batch
    shuffles only the lookup rows and existing scores that match its users, devices and addresses.
    """
    run = ScoringRun.over(spark, data_dir, settings)
    store = Store.at(spark, output_dir)
    is_first_run = "lookups_from" not in store.notes
    if is_first_run or not keep_lookups and _are_lookups_stale(store, run.warehouse):
        prepare_lookups(run, store)
    lookups = ScoringLookups(
        **{name: store.read(f"lookups/{name}") for name in _LOOKUP_NAMES}
    )
    rule_lists = RuleLists(store.read("lookups/lists"))
    table = KeyedTable(store, "rule_scores", [*_SIGNUP_KEY_COLUMNS, "variant"]).create(
        _SCORES_SCHEMA
    )

    def score_batch(batch_df: DataFrame, _: int) -> None:
        signups = materialize(batch_df, "arrivals")
        batch_lookups = lookups.about(signups)
        hot_keys = HotKeys.find(
            union_by_name(signups, batch_lookups.handles), *JOIN_KEYS
        )
        scores = apply_rules(
            enrich(signups, batch_lookups, settings.window_start, hot_keys),
            rule_lists,
            settings,
        )
        key_columns = (
            _signup_key(),
            to_json(struct(*VARIANT_COLUMNS)).alias("variant"),
        )
        output_df = with_signatures(scores, settings).select(
            *_LOGGED_COLUMNS, *key_columns
        )
        table.upsert(
            output_df.join(table.read(only=signups), _SIGNUP_KEY_COLUMNS, "left_anti")
        )

    registrations = run.warehouse.event_stream("registrations", files_per_batch)
    recent_df = registrations.filter(
        col("event_timestamp") >= dates.timestamp_literal(settings.window_start)
    )
    for_each_batch(recent_df, store, "rule_scores", "append", score_batch)
    return table.read().select(*_LOGGED_COLUMNS)


def stream_rule_volumes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain daily hit counts for ``ROW_LEVEL_RULES`` over deduplicated registrations."""
    registrations = Warehouse(spark, data_dir).event_stream(
        "registrations", files_per_batch
    )
    input_columns = ("event_timestamp", "firewall_bot_score", "origin", "signup_method")
    signups = without_repeats(registrations, kept=input_columns).withColumns(
        {
            "registration_day": dates.utc_day(col("event_timestamp")),
            "registration_hour": dates.utc_hour(col("event_timestamp")),
            "bot_score_bucket": bands.bot_score_bucket(col("firewall_bot_score")),
        }
    )
    rules = [RULES_BY_NAME[name] for name in ROW_LEVEL_RULES]
    hit_counts = (count_if(expr(rule.condition)).alias(rule.name) for rule in rules)
    volumes = (
        signups.groupBy("registration_day")
        .agg(count("*").alias("signups"), *hit_counts)
        .unpivot(
            ["registration_day", "signups"], list(ROW_LEVEL_RULES), "rule", "fired"
        )
        .select("registration_day", "rule", "signups", "fired")
        .withColumn("fire_rate", ratio(col("fired"), col("signups")))
    )
    store = Store.at(spark, output_dir)
    return upsert_to_table(volumes, store, "rule_volumes", ["registration_day", "rule"])


def predict_arrivals(features_df: DataFrame, model_path: str) -> DataFrame:
    """Apply the random forest saved at ``model_path`` to a stream of feature rows."""
    forest, features = load_forest(features_df.sparkSession, model_path)
    return with_predictions(features_df, features, {"rf_pred": forest}).select(
        "user_id",
        "registration_day",
        LABEL,
        col("risk_score").alias("risk_score_rules"),
        "rf_pred",
        raised(col("risk_score"), greatest("rf_pred", LABEL)).alias("risk_score_ml"),
    )


def stream_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score incoming feature rows with a saved random forest, trained on the first run only.

    The stream reads the ``features`` folder in the output directory. Each run first appends the
    feature rows of any sign-ups that are not already there.
    """
    store = Store.at(spark, output_dir)
    run = ScoringRun.over(spark, data_dir, settings)
    features_dir = f"{store.path}/features"
    features_df = examples_of(run, signup_key=_signup_key())
    if "model" not in store.notes:
        forest = train_on(features_df.drop("signup_key"), settings, forest=fit_forest)[
            "forest"
        ]
        model_subdir = f"models/{uuid.uuid4().hex}"
        save_forest(spark, f"{store.path}/{model_subdir}", forest, MODEL_FEATURES)
        store.commit({}, model=model_subdir)

    schema = features_df.schema.toDDL()
    folder = Folder(spark, features_dir)
    existing_df = spark.read.schema(schema).parquet(*folder.tables())
    folder.add_table(features_df.join(existing_df, _SIGNUP_KEY_COLUMNS, "left_anti"))
    feature_stream = read_parquet_stream(
        spark, f"{features_dir}/{TABLE_PREFIX}*", schema, files_per_batch
    )
    predictions = predict_arrivals(
        feature_stream, f"{store.path}/{store.notes['model']}"
    )
    return append_to_files(predictions, store, "predictions")
