"""Parsing and validation of raw item ID, rating, device and IP address fields."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, rlike, substring_index, when

# Device types reported by the shop's first-party clients.
KNOWN_DEVICES = ("desktop", "mobile", "tablet")

# A rating is a single digit.
LOWEST_STARS, HIGHEST_STARS = 0, 9

# In Java regular expressions, \d matches only ASCII digits.
_ITEM_ID_PATTERN = r"\A\d{1,18}+\z"
_RATING_PATTERN = r"\A\d\z"
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_IPV4_PATTERN = rf"\A{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}\z"


def is_item_number(text: Column | str) -> Column:
    """Check whether the string is 1 to 18 ASCII digits, which always fits in a bigint."""
    return rlike(text, lit(_ITEM_ID_PATTERN))


def parse_item_id(text: str = "item_id") -> Column:
    """Parse an item ID as a bigint, returning null if it is invalid."""
    return when(is_item_number(text), col(text).try_cast("bigint"))


def is_rating(text: Column | str) -> Column:
    """Check whether the string is a single ASCII digit."""
    return rlike(text, lit(_RATING_PATTERN))


def parse_rating(text: str = "stars") -> Column:
    """Parse a star rating as an integer, returning null if it is invalid."""
    return when(is_rating(text), col(text).try_cast("int"))


def is_known_device(text: str) -> Column:
    """Check whether the string exactly matches one of `KNOWN_DEVICES`."""
    return col(text).isin(*KNOWN_DEVICES)


def is_ipv4(text: Column | str) -> Column:
    """Check whether the string is a dotted-decimal IPv4 address without leading zeros or spaces."""
    return rlike(text, lit(_IPV4_PATTERN))


def subnet(ipv4: Column | str) -> Column:
    """Return the /24 subnet of an IPv4 address, such as `192.0.2.0/24`."""
    return concat(substring_index(ipv4, ".", 3), lit(".0/24"))
