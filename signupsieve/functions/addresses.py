"""Cleaning, validation and parsing of client-reported IP addresses."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, substring_index, when

UNKNOWN_ADDRESS = "0.0.0.0"
# Sentinel values written by event tracking when the IP address is missing.
MISSING_VALUE_MARKERS = (" ", "nan", "NaN")
PLACEHOLDER_ADDRESSES = ("", *MISSING_VALUE_MARKERS, UNKNOWN_ADDRESS)

_OCTET = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
_IPV4 = f"{_OCTET}(?:[.]{_OCTET}){{3}}"
_PREFIX_LENGTH = "(?:3[0-2]|[0-2]?[0-9])"


def cleaned(address: Column) -> Column:
    """Replace nulls and missing-value markers with ``0.0.0.0``."""
    is_missing = address.isNull() | address.isin(*MISSING_VALUE_MARKERS)
    return when(is_missing, UNKNOWN_ADDRESS).otherwise(address)


def is_non_placeholder(address: Column) -> Column:
    """Check that the address is not a placeholder. Returns null for null input."""
    return ~address.isin(*PLACEHOLDER_ADDRESSES)


def is_ipv4(address: Column) -> Column:
    """Check whether the entire string is a valid dotted-decimal IPv4 address."""
    return address.rlike(rf"\A{_IPV4}\z")


def is_ipv4_network(network: Column) -> Column:
    """Check whether the string is an IPv4 address with an optional CIDR prefix length (0-32)."""
    return network.rlike(rf"\A{_IPV4}(?:/{_PREFIX_LENGTH})?\z")


def ipv4_number(address: Column) -> Column:
    """Convert an IPv4 address to its unsigned 32-bit value, or null if it is invalid."""
    ip_int = lit(0)
    for position in (1, 2, 3, 4):
        octet = substring_index(substring_index(address, ".", position), ".", -1)
        ip_int = ip_int * 256 + octet.try_cast("bigint")
    return when(is_ipv4(address), ip_int)
