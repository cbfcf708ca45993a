"""Login traffic analysis by source IP address."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    spark_partition_id,
    struct,
    when,
)

from signupsieve.functions import addresses
from signupsieve.operators.hot_keys import HotKeys
from signupsieve.operators.unions import union_by_name
from signupsieve.scoring import evidence

# 2^12 registers give a 1.6% standard error. Low-cardinality sketches stay compact and nearly exact.
_ACCOUNT_HLL_LG_CONFIG_K = 12
# Spread the input partitions over this many frequent-items sketches so no task merges them all.
_NUM_SKETCHES = 256


def count_fraud_address_logins(
    logins: DataFrame, fraud_addresses: DataFrame, softblocks: DataFrame
) -> DataFrame:
    """Count logins for users who are not softblocked but have logged in from a fraud address."""
    logins = evidence.get_successful_logins(logins)
    login_counts = logins.groupBy("user_id", "ip_address").agg(
        count_distinct("event_timestamp").alias("logins"),
        F.min("event_timestamp").alias("first_at"),
    )
    valid_fraud_addresses = fraud_addresses.filter(
        addresses.is_non_placeholder(col("ip_address"))
    )
    flagged_counts = HotKeys.find(logins, "ip_address").join(
        login_counts,
        valid_fraud_addresses.withColumn("is_fraud", lit(True)),
        "ip_address",
    )
    block_events = evidence.get_softblock_events(softblocks).withColumnRenamed(
        "event_timestamp", "blocked_at"
    )
    is_fraud = col("is_fraud")
    return (
        union_by_name(flagged_counts, block_events)
        .groupBy("user_id")
        .agg(
            F.sum("logins").alias("all_logins"),
            F.sum(when(is_fraud, col("logins"))).alias("fraud_logins"),
            count(is_fraud).alias("fraud_addresses"),
            F.min(when(is_fraud, col("first_at"))).alias("first_fraud_login_at"),
            count("blocked_at").alias("softblocks"),
        )
        .filter((col("fraud_addresses") > 0) & (col("softblocks") == 0))
        .drop("softblocks")
    )


def estimate_accounts_per_address(logins: DataFrame) -> DataFrame:
    """Estimate the number of distinct users logging in from each IP address using HyperLogLog."""
    account_count = hll_sketch_estimate(
        hll_sketch_agg("user_id", _ACCOUNT_HLL_LG_CONFIG_K)
    )
    return (
        evidence.get_successful_logins(logins)
        .filter(col("ip_address").isNotNull())
        .groupBy("ip_address")
        .agg(account_count.alias("accounts"))
    )


def find_heavy_hitter_addresses(logins: DataFrame, min_share: float) -> DataFrame:
    """Find IPs with roughly ``min_share`` of all logins or more, in one pass with a small shuffle.

    Frequent-items sketches that track k items have a count error below 6/k of all rows. With
    k = 60 / min_share the error is below 0.1 * min_share, so a threshold of 0.9 * min_share finds
    every address that reaches min_share and none below 0.8 * min_share. At most 1.25 / min_share
    addresses can exceed that lower bound, so only that many need to be compared with the total.
    """
    max_tracked = math.ceil(60 / min_share)
    max_candidates = math.ceil(1.25 / min_share)
    address = col("ip_address")
    login_count = col("login_count")
    top_k = call_function("approx_top_k", address, lit(max_tracked), lit(max_tracked))
    # Encode the total as the count of a null address so it is aggregated in the same pass.
    total_entry = array(struct(lit(None).alias("item"), count("*").alias("count")))
    total_logins = F.max(when(address.isNull(), login_count)).over(Window.partitionBy())
    return (
        evidence.get_successful_logins(logins)
        .filter(address.isNotNull() & col("event_timestamp").isNotNull())
        .select(address, (spark_partition_id() % _NUM_SKETCHES).alias("sketch"))
        .groupBy("sketch")
        .agg(concat(top_k, total_entry).alias("counts"))
        .select(inline("counts").alias("ip_address", "logins"))
        .groupBy(address)
        .agg(F.sum("logins").alias("login_count"))
        .orderBy(login_count.desc())
        .limit(max_candidates + 1)
        .withColumn("total_logins", total_logins)
        .filter(
            address.isNotNull() & (login_count >= 0.9 * min_share * col("total_logins"))
        )
    )
