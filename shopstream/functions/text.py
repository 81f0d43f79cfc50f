"""Column expressions for review text: blank checks, normalization, fingerprinting and tokenization."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    replace,
    sha2,
    size,
    trim,
    unhex,
    zip_with,
)

# The only non-ASCII characters whose lowercase form contains an ASCII letter.
_LOWERED_TO_ASCII = ("\N{KELVIN SIGN}", "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}")


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return coalesce(trim(text) == "", lit(True))


def has_content() -> Column:
    """Check whether a review's title and text are both non-blank."""
    return ~(is_blank("review_title") | is_blank("review_text"))


def normalized(text: Column | str) -> Column:
    """Trim and lowercase the text. Texts with the same normalized form are considered duplicates."""
    return lower(trim(text))


def fingerprint(text: Column | str) -> Column:
    """Return a SHA-256 digest of the full normalized text, to avoid shuffling the text itself."""
    return unhex(sha2(normalized(text), 256))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase the text without mapping any non-ASCII character to an ASCII letter."""
    for character in _LOWERED_TO_ASCII:
        text = replace(text, lit(character), lit("\N{REPLACEMENT CHARACTER}"))
    return lower(text)


def ascii_words(text: Column | str) -> Column:
    """Tokenize the text into lowercase ASCII alphanumeric words, preserving their order."""
    return regexp_extract_all(ascii_lower(text), lit("[a-z0-9]+"), 0)


def word_bigrams(words: Column | str) -> Column:
    """Build space-separated bigrams from an array of words."""
    bigram_count = greatest(size(words) - 1, lit(0))
    return zip_with(
        F.slice(words, 1, bigram_count),
        F.slice(words, 2, bigram_count),
        lambda first, second: concat_ws(" ", first, second),
    )
