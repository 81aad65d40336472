"""Derive subnets from IPv4 and IPv6 client addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from proxyledger.functions.text import is_full_match

UNKNOWN_SUBNET = "unknown"

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_HEXTET = "[0-9A-Fa-f]{1,4}"
_IPV4 = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
_FULL_IPV6 = f"{_HEXTET}(?::{_HEXTET}){{7}}"
_OPTIONAL_HEXTETS = f"(?:{_HEXTET}(?::{_HEXTET}){{0,6}})?"
_COMPRESSED_IPV6 = f"{_OPTIONAL_HEXTETS}::{_OPTIONAL_HEXTETS}"


def subnet_of(address: Column) -> Column:
    """Return the subnet in CIDR notation (/24 for IPv4, /64 for IPv6), or `unknown` for any other input."""
    hextet_count = F.regexp_count(address, F.lit(_HEXTET))
    is_ipv6 = is_full_match(address, _FULL_IPV6) | (
        is_full_match(address, _COMPRESSED_IPV6) & (hextet_count < 8)
    )
    zero_padding = F.concat(F.repeat(F.lit(":0"), 8 - hextet_count), F.lit(":"))
    expanded = F.btrim(F.replace(address, F.lit("::"), zero_padding), F.lit(":"))
    ipv6_prefix = F.regexp_replace(
        F.substring_index(expanded, ":", 4), r"\b0+(?=[0-9A-Fa-f])", ""
    )
    return (
        F.when(
            is_full_match(address, _IPV4),
            F.concat(F.substring_index(address, ".", 3), F.lit(".0/24")),
        )
        .when(
            is_ipv6,
            F.concat(F.translate(ipv6_prefix, "ABCDEF", "abcdef"), F.lit("::/64")),
        )
        .otherwise(UNKNOWN_SUBNET)
    )
