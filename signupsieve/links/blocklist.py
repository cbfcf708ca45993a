"""Match IP addresses against blocklists of individual addresses and CIDR networks.

To avoid a range join, addresses are equi-joined on a few fixed prefix lengths. A network with any
other prefix length is split into subnets of the next longer fixed length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count_distinct,
    explode,
    lit,
    sequence,
    when,
)

from signupsieve.functions import addresses
from signupsieve.functions.text import piece

# Each join key covers at most 65,536 addresses, so a network such as 0.0.0.0/0 cannot skew the join
# onto one task. A network with a prefix longer than /16 expands to at most eight subnets.
KEY_LENGTHS = (16, 20, 24, 28, 32)


def _leading_bits(ip_int: Column, num_bits: Column) -> Column:
    return call_function("shiftright", ip_int, 32 - num_bits)


def _parse_network_blocks(blocklist: DataFrame) -> DataFrame:
    """Expand valid entries into subnet rows with ``feed``, ``prefix``, ``key_length`` and ``key``."""
    network = col("network")
    prefix = col("prefix")
    network_bits = _leading_bits(addresses.ipv4_number(piece(network, "/", 0)), prefix)
    key_length = coalesce(*(when(prefix <= length, length) for length in KEY_LENGTHS))
    num_subnets = F.pow(2, col("key_length") - prefix).cast("bigint")
    first_key = col("bits") * num_subnets
    return (
        blocklist.filter(addresses.is_ipv4_network(network))
        .withColumn("prefix", coalesce(piece(network, "/", 1).try_cast("int"), lit(32)))
        .select(
            "feed", "prefix", network_bits.alias("bits"), key_length.alias("key_length")
        )
        .distinct()
        .withColumn("key", explode(sequence(first_key, first_key + num_subnets - 1)))
    )


def check_addresses(observed_ips: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Count the blocklist networks and feeds that match each distinct ``ip_address``."""
    address = col("ip_address")
    distinct_ips = observed_ips.select(address).filter(address.isNotNull()).distinct()
    # An address matches at most one network per prefix length, so a bitmask can count the networks.
    prefix_bitmask = bit_or(F.pow(2, "prefix").cast("bigint"))
    matches = (
        distinct_ips.withColumn("number", addresses.ipv4_number(address))
        .withColumn("key_length", explode(lit(list(KEY_LENGTHS))))
        .withColumn("key", _leading_bits(col("number"), col("key_length")))
        .join(_parse_network_blocks(blocklist), ["key", "key_length"])
        .groupBy(address)
        .agg(
            bit_count(prefix_bitmask).cast("bigint").alias("matched_networks"),
            count_distinct("feed").alias("matched_feeds"),
            F.max("prefix").alias("longest_prefix"),
        )
    )
    return (
        distinct_ips.withColumn("is_ipv4", addresses.is_ipv4(address))
        .join(matches, "ip_address", "left")
        .fillna(0, ["matched_networks", "matched_feeds"])
    )
