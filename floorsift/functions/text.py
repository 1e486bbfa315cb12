"""Normalize and validate the labels, IDs and addresses in property records."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    ltrim,
    nullif,
    regexp_like,
    regexp_replace,
    replace,
    trim,
    url_decode,
)


def normalize_label(text: Column | str) -> Column:
    """Lowercase the text and trim leading and trailing spaces."""
    return lower(trim(text))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is empty or contains only spaces."""
    return ltrim(text) == ""


def null_if_empty(text: Column) -> Column:
    return nullif(text, lit(""))


def is_real_uprn(uprn: Column | str) -> Column:
    """Check that a UPRN is all digits and not a placeholder like ``000000000000``. Never null."""
    return coalesce(regexp_like(uprn, lit(r"\A(\d)\1*+\d++\z")), lit(False))


def normalize_address(address: Column | str) -> Column:
    """Lowercase and trim an address, collapsing commas and spaces to one space; null if empty."""
    return null_if_empty(trim(regexp_replace(lower(address), "[ ,]+", " ")))


def normalize_postcode(postcode: Column | str) -> Column:
    """Lowercase a postcode and remove its spaces; null if the result is empty."""
    return null_if_empty(replace(lower(postcode), lit(" ")))


def place(address: Column | str, postcode: Column | str) -> Column:
    """Build an address key from the normalized postcode and address; null if either is missing."""
    # A normalized postcode has no spaces, so the first space always separates the two parts.
    return concat(normalize_postcode(postcode), lit(" "), normalize_address(address))


def percent_decode(text: Column | str) -> Column:
    """Decode the ``%XX`` escapes in a path, leaving ``+`` and incomplete escapes unchanged."""
    sanitized = regexp_replace(text, r"%(?!\p{XDigit}{2})", "%25")
    return url_decode(replace(sanitized, lit("+"), lit("%2B")))
