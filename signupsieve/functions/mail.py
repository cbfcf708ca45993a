"""Email address parsing. Values are not trimmed or case-folded unless stated otherwise."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_substr,
    substring_index,
    trim,
    when,
)

from signupsieve.functions.conditions import any_of
from signupsieve.functions.text import ascii_lower

# Dot sequences that never occur in a valid address, and common typos of ".com".
INVALID_DOT_SEQUENCES = ("..", ".@", "@.")
MISTYPED_TLDS = (".cm", ".co")


def handle(address: Column) -> Column:
    """Extract the leading ASCII letters, digits and ``_ . + -``, or null if there are none."""
    return regexp_substr(address, lit("^[a-zA-Z0-9_.+-]+"))


def domain(address: Column) -> Column:
    """Extract the rest of the line after the first ``@`` followed by text, or an empty string.

    The result is never null, so joining on it does not re-evaluate the regex in a null filter.
    """
    return regexp_extract(coalesce(address, lit("")), r"@([^\n]+)", 1)


def normalise_domain(raw_domain: Column) -> Column:
    """Trim surrounding spaces from a domain and lowercase its ASCII letters."""
    return ascii_lower(trim(raw_domain))


def top_level_domain(address: Column) -> Column:
    """Extract the suffix starting at the last dot anywhere in the address, or null if no dot."""
    return when(
        address.contains("."), concat(lit("."), substring_index(address, ".", -1))
    )


def digit_runs(address: Column) -> Column:
    """Extract all ASCII digit sequences, comma-separated: ``ab12cd34@x`` gives ``12,34``."""
    return array_join(regexp_extract_all(address, lit("[0-9]+"), 0), ",")


def looks_invalid(
    address: Column, email_handle: Column, email_domain: Column
) -> Column:
    """Check whether an address is a plus alias, is malformed, or has a likely ``.com`` typo."""
    has_one_at_sign = address.contains("@") & (
        substring_index(address, "@", 2) == address
    )
    has_dotted_host = substring_index(address, "@", -1).contains(".")
    return (
        email_handle.contains("+")
        | ~(has_one_at_sign & has_dotted_host)
        | any_of(address.contains(sequence) for sequence in INVALID_DOT_SEQUENCES)
        | any_of(email_domain.endswith(tld) for tld in MISTYPED_TLDS)
    )
