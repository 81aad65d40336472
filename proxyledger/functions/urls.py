"""Extract site keys, hosts and search phrases from request URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from proxyledger.functions.text import ascii_lower, unicode_lower
from proxyledger.schemas import ESCAPED_QUOTE

# A string is treated as a hostname if its prefix matches `[a-z0-9]+([-.][a-z0-9]+)*.[a-z]{2}`.
# Java's regex engine recurses once per label on that pattern, causing a stack overflow on very long names.
# This equivalent pattern matches in one forward pass, consuming label characters until the suffix matches.
_HOST_SUFFIX = "[a-z0-9].[a-z]{2}"
_LOOKS_LIKE_HOST = rf"(?is)\A(?:(?!{_HOST_SUFFIX})[a-z0-9][-.]?+)*+{_HOST_SUFFIX}"

_SCHEME = r"\A[A-Za-z]+://"
# Capture everything between the optional scheme and the first slash, excluding a numeric port.
_HOST = r"\A(?:[A-Za-z]++://)?+((?:[^/:]++|:(?![0-9]++(?:/|\z)))*+)"
_REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"


def without_scheme(site: Column | str) -> Column:
    return F.regexp_replace(site, _SCHEME, "")


def site_key(site: Column | str, strip_scheme: bool = False) -> Column:
    """Return a URL's grouping key for reports: the last two labels of its host, preserving port and case.

    The URL is truncated at its first slash, so by default every `http://` URL has the key `http:`,
    matching the stored summaries. Set `strip_scheme` to get the actual domain. Values that do not
    look like hostnames, such as IP addresses, are not reduced to two labels.
    """
    prefix = F.substring_index(without_scheme(site) if strip_scheme else site, "/", 1)
    return F.when(
        prefix.rlike(_LOOKS_LIKE_HOST), F.substring_index(prefix, ".", -2)
    ).otherwise(prefix)


def host_of(site: Column | str) -> Column:
    """Extract the lowercase host from a URL or tunnel target, without the scheme, path or port."""
    return ascii_lower(F.regexp_extract(site, _HOST, 1))


def extract_path(site: Column | str) -> Column:
    """Extract the path from its leading slash up to any query or fragment, or an empty string if there is none."""
    return F.regexp_extract(without_scheme(site), r"\A[^/]*+(/[^?#]*)", 1)


def extract_file_extension(path: Column | str) -> Column:
    """Extract the file extension, e.g. `.png`, or an empty string if there is none."""
    return F.regexp_extract(path, r"\.[A-Za-z][A-Za-z0-9]*+\z", 0)


def extract_query_string(site: Column | str) -> Column:
    """Extract the query string between the first `?` and any `#`, or an empty string if there is none."""
    return F.regexp_extract(site, r"\?([^#]*)", 1)


def normalize_content_type(content_type: Column | str) -> Column:
    """Return the lowercase media type without its parameters."""
    return ascii_lower(F.substring_index(content_type, ";", 1))


def extract_raw_search_phrase(site: Column | str) -> Column:
    """Extract the first `q` parameter's URL-encoded value without escaped quotes, or an empty string if absent."""
    without_quotes = F.replace(site, F.lit(ESCAPED_QUOTE), F.lit(""))
    return F.regexp_extract(
        extract_query_string(without_quotes), r"(?:\A|&)q=([^&]*)", 1
    )


def decode_search_phrase(encoded: Column) -> Column:
    """URL-decode a form value, lowercase it and normalize spaces. Return null for invalid escapes or UTF-8."""
    # The decoder silently replaces invalid UTF-8 with U+FFFD, so mask existing U+FFFD characters to detect errors.
    masked_decoded = F.try_url_decode(
        F.regexp_replace(encoded, f"(?i)%EF%BF%BD|{_REPLACEMENT_CHARACTER}", "x")
    )
    is_valid = ~encoded.rlike("%(?![0-9A-Fa-f]{2})") & ~masked_decoded.contains(
        _REPLACEMENT_CHARACTER
    )
    return F.when(
        is_valid,
        F.trim(F.regexp_replace(unicode_lower(F.try_url_decode(encoded)), " +", " ")),
    )
