"""Text cleaning."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# All Unicode whitespace; the highest code point is U+3000 (ideographic space). Spark's `trim` only removes U+0020.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip(text: Column | str) -> Column:
    return F.btrim(text, F.lit(WHITESPACE))


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def is_blank(text: Column | str) -> Column:
    """Check whether a string is null, empty or whitespace-only."""
    return strip(null_to_empty(text)) == ""


def first_non_empty(*texts: Column) -> Column:
    """Return the first string that is neither null nor empty, or '' if there is none."""
    return F.coalesce(*(F.when(text != "", text) for text in texts), F.lit(""))


def normalize_domain(name: Column | str) -> Column:
    """Strip leading and trailing dots and lowercase A-Z only, since DNS is case-insensitive only for ASCII."""
    trimmed = F.btrim(name, F.lit("."))
    ascii_lowercased = F.translate(
        trimmed, string.ascii_uppercase, string.ascii_lowercase
    )
    # Fast path: nearly all names are pure ASCII, where `lower` is equivalent to `translate` and much faster.
    return F.when(F.length(name) == F.octet_length(name), F.lower(trimmed)).otherwise(
        ascii_lowercased
    )
