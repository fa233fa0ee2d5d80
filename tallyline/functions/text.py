"""String expressions for hex fields, addresses and directory names."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyline.functions.columns import ColumnOrName, as_column

BITS_PER_HEX_DIGIT = 4
NO_METHOD = "none"


def count_hex_digits(column: ColumnOrName) -> Column:
    """Return the length in code points minus two for ``0x``, even if the prefix is missing."""
    return F.length(column) - 2


def extract_method_selector(calldata: ColumnOrName = "input") -> Column:
    """Extract the leading method selector (``0x`` and eight hex digits), or ``none`` if absent."""
    selector = F.substring(calldata, 1, 10)
    return F.when(selector.rlike(r"\A0x[0-9a-fA-F]{8}\z"), selector).otherwise(
        NO_METHOD
    )


def normalize_address(address: ColumnOrName) -> Column:
    """Trim ASCII whitespace from an address and lowercase only its ASCII letters."""
    address = as_column(address)
    trimmed = F.btrim(address, F.lit(string.whitespace))
    lowercased = F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(address.rlike(r"[A-Z\s]"), lowercased).otherwise(address)


def to_safe_dir_name(name: ColumnOrName) -> Column:
    """Return ``name`` if it is a portable directory name, otherwise its SHA-256 hash."""
    name = as_column(name)
    return F.when(name.rlike(r"\A[0-9A-Za-z][\w.-]{0,127}\z"), name).otherwise(
        F.sha2(name, 256)
    )
