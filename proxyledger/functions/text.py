"""Case folding, full-string regex matching and hashing."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only, as required for hostnames and content types."""
    value = F.col(text) if isinstance(text, str) else text
    lowercased = F.translate(value, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(value.rlike("[A-Z]"), lowercased).otherwise(value)


def unicode_lower(text: Column | str) -> Column:
    """Lowercase using Unicode case mapping, independent of the system locale."""
    return F.lower(F.collate(text, "UNICODE")).cast("string")


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether all of `text` matches `pattern`. Unlike `$`, this does not allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest, used as a fixed-size key for a line in shuffles and persisted state."""
    return F.unhex(F.sha2(text, 256))
