"""Conversions for hashes, pool ids and addresses, which are binary internally and hex strings for I/O."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swapmill.functions.columns import ColumnLike, to_column
from swapmill.schemas import ADDRESS_BYTES, AMOUNT_TYPE

# Regex patterns for the hex prefixes used by the data sources.
ANY_PREFIX = r"(?:0x|\\x)?"
OPTIONAL_0X = r"(?:0x)?"
REQUIRED_0X = r"0x"


def to_hex(value: ColumnLike) -> Column:
    """Encode bytes as lowercase hex without a prefix."""
    return F.lower(F.hex(value))


def from_hex(text: ColumnLike) -> Column:
    """Decode a hex string of any length to bytes, returning null if it has an odd number of digits."""
    has_prefix = F.substring(text, 1, 2).isin("0x", r"\x")
    digits = F.when(has_prefix, F.substr(text, F.lit(3))).otherwise(to_column(text))
    return F.when(F.octet_length(text) % 2 == 0, F.unhex(digits))


def parse_id(text: str) -> bytes:
    """Parse a user-supplied hex id, which is case-insensitive and may have a prefix."""
    match = re.fullmatch(rf"{ANY_PREFIX}((?:[0-9a-f]{{2}})*)", text, re.IGNORECASE)
    if not text or not match:
        raise ValueError(f"{text!r} is not an id in hex")
    return bytes.fromhex(match[1])


def parse_address(text: ColumnLike, prefix: str = ANY_PREFIX) -> Column:
    """Parse ``text`` as an address, returning null unless it is ``prefix`` followed by 40 hex digits."""
    num_digits = 2 * ADDRESS_BYTES
    text = to_column(text)
    is_valid = text.rlike(rf"\A{prefix}\p{{XDigit}}{{{num_digits}}}\z")
    return F.when(is_valid, F.unhex(F.substring(text, -num_digits, num_digits)))


def normalize_hex(text: ColumnLike) -> Column:
    """Lowercase a hex string and strip its prefix, giving the canonical form for matching string ids."""
    return F.regexp_replace(F.lower(text), rf"\A{ANY_PREFIX}", "")


def to_prefixed_hex(text: ColumnLike) -> Column:
    """Convert a hex string to the ``0x`` format that chain nodes and block explorers expect."""
    return F.concat(F.lit("0x"), normalize_hex(text))


def last_byte(value: ColumnLike) -> Column:
    """Return an id's last byte as an integer, which is effectively random. Returns 0 for an empty id."""
    return F.ascii(F.decode(F.substring(value, -1, 1), "ISO-8859-1"))


def format_for_display(df: DataFrame) -> DataFrame:
    """Format binary columns as lowercase hex and amount columns as exact integer strings."""
    templates = {
        "binary": "lower(hex(`{0}`)) AS `{0}`",
        AMOUNT_TYPE: "CAST(`{0}` AS string) AS `{0}`",
    }
    return df.selectExpr(
        *[templates.get(dtype, "`{0}`").format(name) for name, dtype in df.dtypes]
    )
