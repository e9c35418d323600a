"""Column expressions for strings and arrays."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_text(value: Column | str) -> Column:
    """Return false for null, empty or space-only strings, and true otherwise."""
    return F.coalesce(F.trim(value) != "", F.lit(False))


def list_length(values: Column | str) -> Column:
    """Return the array size, or 0 for a null array."""
    return F.coalesce(F.array_size(values), F.lit(0))


def list_sum(values: Column) -> Column:
    """Sum an array of doubles, treating null elements as 0."""
    zero = F.lit(0.0)
    return F.aggregate(
        values, zero, lambda total, value: total + F.coalesce(value, zero)
    )


def search_terms(text: Column) -> Column:
    """Tokenize text into lowercase sequences of Unicode letters and decimal digits."""
    tokens = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), 0)
    return F.transform(tokens, lambda token: F.lower(token))


def count_word(text: Column | str, word: str) -> Column:
    """Count case-insensitive matches of `word` that are not adjacent to ASCII letters or digits."""
    if not re.fullmatch("[A-Za-z0-9]+", word):
        raise ValueError(
            f"A search word consists of ASCII letters and digits, unlike {word!r}"
        )
    return F.regexp_count(text, F.lit(f"(?i)(?<![a-z0-9]){word}(?![a-z0-9])"))


def percent_encoded(text: Column | str) -> Column:
    """Percent-encode a string according to RFC 3986."""
    encoded = F.url_encode(text)
    # Fix the three characters where Spark's form encoding differs from the RFC.
    for form_encoding, rfc_encoding in (("+", "%20"), ("*", "%2A"), ("%7E", "~")):
        encoded = F.replace(encoded, F.lit(form_encoding), F.lit(rfc_encoding))
    return encoded


def wildcard_regex(pattern: str) -> str:
    """Convert a `*` wildcard pattern to an anchored regex that is valid in Python and Java."""
    return "^" + ".*".join(re.escape(part) for part in pattern.split("*")) + "$"
