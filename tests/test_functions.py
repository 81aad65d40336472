import ipaddress
import itertools
import re
from datetime import UTC, date, datetime

from pyspark.sql import functions as F

from proxyledger.frames import create_local_dataframe
from proxyledger.functions import clock, urls
from proxyledger.functions.addresses import subnet_of
from proxyledger.functions.text import ascii_lower, unicode_lower


def apply(spark, function, values, data_type="string"):
    df = create_local_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return dict(df.select("value", function(F.col("value"))).collect())


def test_site_keys(spark):
    expected = {
        "www.example.com:443": ("example.com:443", "example.com:443"),
        "a.b.example.org/p/q": ("example.org", "example.org"),
        "http://news.example.org/a": ("http:", "example.org"),
        "203.0.113.7:443": ("203.0.113.7:443", "203.0.113.7:443"),
        "[2001:db8::1]:443": ("[2001:db8::1]:443", "[2001:db8::1]:443"),
        "www.example.co.uk:443": ("co.uk:443", "co.uk:443"),
        "localhost:3128": ("localhost:3128", "localhost:3128"),
        "my_host.cdn.example.com:443": ("example.com:443", "example.com:443"),
        "_srv.a.example.com:443": ("_srv.a.example.com:443", "_srv.a.example.com:443"),
        "WWW.Example.COM:443": ("Example.COM:443", "Example.COM:443"),
        "/index.html": ("", ""),
    }
    assert (
        apply(
            spark,
            lambda site: F.struct(urls.site_key(site), urls.site_key(site, True)),
            expected,
        )
        == expected
    )


def test_site_key_matches_reference_regex_on_all_short_strings(spark):
    pattern = re.compile(
        r"[a-z0-9]+([-.][a-z0-9]+)*.[a-z]{2}", re.ASCII | re.IGNORECASE
    )
    sites = [
        "".join(prefix) + ".1.2"
        for size in range(7)
        for prefix in itertools.product("A1.-é", repeat=size)
    ]
    assert apply(spark, urls.site_key, sites) == {
        site: "1.2" if pattern.match(site) else site for site in sites
    }


def test_long_hostnames_are_fully_parsed(spark):
    labels = "1." * 100_000
    expected = {f"{labels}example.test": "example.test", f"{labels}2": f"{labels}2"}
    assert apply(spark, urls.site_key, expected) == expected
    colons = "a:" * 100_000
    assert apply(spark, urls.host_of, [f"{colons}b:80/"]) == {
        f"{colons}b:80/": f"{colons}b"
    }


def test_host_extraction(spark):
    expected = {
        "HTTP://WWW.Example.TEST:8080/A:1": "www.example.test",
        "[2001:DB8::1]:443": "[2001:db8::1]",
        "a:1:2": "a:1",
        "a:80\n": "a:80\n",
        "É.test:": "É.test:",
        "svn+ssh://a.test/": "svn+ssh:",
        "http://": "",
        "/x": "",
    }
    assert apply(spark, urls.host_of, expected) == expected


def test_search_phrase_extraction(spark):
    expected = {
        "/?faq=1&q=+Two++WORDS%21+&q=other": "two words!",
        "/?&quotq&quot=%C3%89t%C3%A9#x": "été",
        "/?q=%2541%2B": "%41+",
        "/?q=%ef%bf%bd": "\N{REPLACEMENT CHARACTER}",
        "/?q=%C3": None,
        "/?q=%ED%A0%80": None,
        "/?q=%+1": None,
        "/?q=5%": None,
        "/?Q=no#&q=no": "",
    }
    assert (
        apply(
            spark,
            lambda site: urls.decode_search_phrase(
                urls.extract_raw_search_phrase(site)
            ),
            expected,
        )
        == expected
    )


def test_subnets_match_standard_library(spark):
    def get_expected_subnet(ip):
        try:
            address = ipaddress.ip_address(ip)
        except ValueError:
            return "unknown"
        if address.version == 4:
            return str(ipaddress.ip_network(f"{ip}/24", strict=False))
        return (
            ":".join(f"{int(group, 16):x}" for group in address.exploded.split(":")[:4])
            + "::/64"
        )

    ips = [
        ":".join(groups)
        for size in range(11)
        for groups in itertools.product(["", "0A0"], repeat=size)
    ]
    ips += [
        "0:00:000:0000:1:2:3:4",
        "12345::",
        "g::",
        "0.0.0.0",
        "255.249.199.9",
        "1.2.3.256",
        "1.2.03.4",
        "1.2.3",
    ]
    assert apply(spark, subnet_of, ips) == {ip: get_expected_subnet(ip) for ip in ips}


def test_case_folding(spark):
    texts = ["ÉVA", "İI", "ΟΔΟΣ", "\N{KELVIN SIGN}"]
    assert apply(spark, unicode_lower, texts) == {text: text.lower() for text in texts}
    assert apply(spark, ascii_lower, texts) == {
        text: text.encode().lower().decode() for text in texts
    }


def test_time_functions_ignore_session_time_zone(spark):
    # Read as local time, the third timestamp falls in a DST gap of the test session's time zone.
    timestamps_ms = [0, 1_728_889_509_030, 1_710_037_800_000, 253_402_300_799_999]
    datetimes = {ms: datetime.fromtimestamp(ms // 1000, UTC) for ms in timestamps_ms}
    expected_iso = {
        ms: f"{dt:%Y-%m-%dT%H:%M:%S}.{ms % 1000:03d}Z" for ms, dt in datetimes.items()
    }
    assert apply(spark, clock.iso_time, timestamps_ms, "bigint") == expected_iso
    expected_hours = {ms: dt.weekday() * 24 + dt.hour for ms, dt in datetimes.items()}
    assert apply(spark, clock.week_hour, timestamps_ms, "bigint") == expected_hours
    assert apply(spark, clock.day_of, [-1], "bigint") == {-1: date(1969, 12, 31)}
