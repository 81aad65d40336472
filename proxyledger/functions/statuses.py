"""What a status such as `TCP_MISS/200` says about a request. All tests are case-sensitive."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def extract_http_code(status: Column | str) -> Column:
    """Extract the trailing three-digit HTTP code after the last slash, or an empty string if there is none."""
    return F.regexp_extract(status, r"/([0-9]{3})\z", 1)


def is_denied(status: Column | str) -> Column:
    return F.contains(status, F.lit("DENIED"))


def is_cache_hit(status: Column | str) -> Column:
    """Return whether the response body was served from the cache, with or without revalidation."""
    return F.contains(status, F.lit("HIT")) | F.contains(
        status, F.lit("REFRESH_UNMODIFIED")
    )


def is_auth_challenge(status: Column | str) -> Column:
    """Return whether the proxy asked the client for credentials (HTTP 407)."""
    return F.endswith(status, F.lit("/407"))


def is_server_error(status: Column | str) -> Column:
    return extract_http_code(status).startswith("5")
