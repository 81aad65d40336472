"""Generate candidate PII spans and their format and context features, using only DataFrame functions.

Repeated groups in the patterns are possessive or bounded, and a pattern is not retried inside a run
where it has already failed. Matching therefore takes linear time and bounded stack space for any text length.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from proxyledger.llm.corpus import evaluate_once

VALIDATED_KINDS = ("email", "ip", "card", "phone")
KINDS = (*VALIDATED_KINDS, "secret")
CONTEXT_CHARS = 24

# Keywords preceding a value that make it more or less likely to be PII.
CONTEXT_KEYWORDS = {
    "email": ("mail", "email", "e-mail", "contact", "write to", "correo", "courriel"),
    "ip": ("ip", "host", "client", "address", "login from"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "secret": (
        "password",
        "passwd",
        "token",
        "secret",
        "key",
        "bearer",
        "passwort",
        "contraseña",
    ),
    "harmless": tuple(
        "version order invoice isbn ref total commit checksum date item section".split()
    ),
}

_OCTET = r"0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_AT = r"(?: ?(?:@|[\[(]at[\])]) ?| at )"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?| dot )"


class SpanRecognizer(NamedTuple):
    """A regex for one kind of PII. Matches that pass the optional `check` are confirmed regardless of model score."""

    kind: str
    pattern: str
    check: Callable[[Column], Column] | None = None


def extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def luhn_sum(digits: Column) -> Column:
    """Compute the Luhn sum of a digit string. The sum is a multiple of ten for a valid number."""

    def luhn_term(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.ascii(F.when(index % 2 == 1, doubled).otherwise(digit)) - ord("0")

    return F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), luhn_term),
        F.lit(0),
        lambda acc, x: acc + x,
    )


def _passes_luhn(value: Column, least_digits: int = 16) -> Column:
    digits = extract_digits(value)
    return F.when(
        F.length(digits).between(least_digits, 19), luhn_sum(digits) % 10 == 0
    ).otherwise(False)


def _is_ipv4(value: Column) -> Column:
    return value.rlike(rf"^{_OCTET}(\.{_OCTET}){{3}}$")


RECOGNIZERS = (
    SpanRecognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    SpanRecognizer("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ipv4),
    SpanRecognizer("card", r"[0-9](?:[\x20-]?[0-9])++", _passes_luhn),
    SpanRecognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(extract_digits(value)).between(8, 15),
    ),
    SpanRecognizer(
        "email",
        rf"(?i)(?<![\pL0-9._%+-])[\pL0-9._%+-]++{_AT}[\pL0-9-]++(?:{_DOT}[\pL0-9-]++)++",
    ),
    SpanRecognizer(
        "ip", r"[0-9](?<![0-9]{2})[0-9]{0,2}(?:(?:\.|\[\.\])[0-9]{1,3}){3}(?![0-9])"
    ),
    SpanRecognizer(
        "ip",
        r"[0-9A-Fa-f](?<![\w:].)[0-9A-Fa-f]{0,3}+(?:::?[0-9A-Fa-f]{1,4}+){2,7}(?![\w:])",
    ),
    SpanRecognizer(
        "card",
        r"[0-9](?<![0-9]{2})(?:[0-9]{12,18}|[0-9]{3}([ .-])[0-9]{4,6}(?:\1[0-9]{4,5}){1,2})(?![0-9])",
    ),
    SpanRecognizer("phone", r"[+(0-9](?:[ ()./-]{0,2}[0-9]){6,}+"),
    SpanRecognizer(
        "phone",
        r"(?:\([0-9]{3}\) ?|[0-9](?<![0-9]{2})[0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    ),
    SpanRecognizer(
        "secret", r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{12,}+"
    ),
)


def find_candidate_spans(texts: DataFrame) -> DataFrame:
    """Return all recognizer matches in (key, text) rows. Matches may overlap; duplicate rows count once.

    Each output row has `key`, `kind`, `start` and `end` in code points, the matched `value`, the context
    `before` and `after` it, and a `confirmed` flag that is set if it passed the recognizer's check.
    """
    text = F.col("text")
    values = F.col("found.values")
    gaps = F.col("found.gaps")
    has_at = text.rlike(r"@|[\[(](?i:at|dot)[\])]| (?i:dot) ").alias("has_at")
    flagged = texts.select(
        "key", "text", text.rlike("[0-9]").alias("has_digit"), has_at
    )

    def extract_matches(recognizer: SpanRecognizer) -> Column:
        def with_gaps(matched_values: Column) -> Column:
            gap_texts = F.when(
                F.size(matched_values) > 0, F.split(text, recognizer.pattern)
            )
            return F.struct(matched_values.alias("values"), gap_texts.alias("gaps"))

        passes_prefilter = F.col(
            "has_at" if recognizer.kind == "email" else "has_digit"
        )
        return evaluate_once(
            F.when(
                passes_prefilter,
                F.regexp_extract_all(text, F.lit(recognizer.pattern), 0),
            ),
            with_gaps,
        )

    def with_context(value: Column, index: Column) -> Column:
        return F.struct(
            index.alias("place"),
            value.alias("value"),
            (F.length(gaps[index]) + F.length(value)).alias("advance"),
            F.right(gaps[index], F.lit(CONTEXT_CHARS)).alias("before"),
            F.left(gaps[index + 1], F.lit(CONTEXT_CHARS)).alias("after"),
        )

    matches = flagged.select(
        "key",
        F.posexplode(F.array(*map(extract_matches, RECOGNIZERS))).alias(
            "generator", "found"
        ),
    )
    spans = matches.select(
        "key", "generator", F.inline(F.transform(values, with_context))
    )
    # regexp_extract_all returns no offsets, so derive them from a running sum of gap and match lengths.
    end = (
        F.sum("advance")
        .over(Window.partitionBy("key", "generator").orderBy("place"))
        .cast("int")
    )
    spans_with_offsets = spans.distinct().repartition("key").withColumn("end", end)
    validators = {
        index: recognizer.check
        for index, recognizer in enumerate(RECOGNIZERS)
        if recognizer.check
    }
    checks = [
        F.when(F.col("generator") == index, validator(F.col("value")))
        for index, validator in validators.items()
    ]
    return spans_with_offsets.select(
        "key",
        F.lit([recognizer.kind for recognizer in RECOGNIZERS])[
            F.col("generator")
        ].alias("kind"),
        (F.col("end") - F.length("value")).alias("start"),
        "end",
        "value",
        "before",
        "after",
        F.coalesce(*checks, F.lit(False)).alias("confirmed"),
    )


def span_features() -> dict[str, Column]:
    """Return integer feature columns for the format and context of a candidate span."""
    value = F.col("value")
    before = F.col("before")
    after = F.col("after")
    count_patterns = {
        "digits": "[0-9]",
        "digit_runs": "[0-9]+",
        "capitals": "[A-Z]",
        "non_hex_letters": "[G-Zg-z]",
        "spaces": " ",
        "dots": r"\.",
        "dashes": "-",
        "colons": ":",
        "slashes": "/",
        "brackets": r"[\[(]",
        "at_signs": "@",
    }
    features = {
        **{f"is_{kind}": F.col("kind") == kind for kind in KINDS},
        **{
            f"n_{name}": F.regexp_count(value, F.lit(pattern))
            for name, pattern in count_patterns.items()
        },
        "n_chars": F.length(value),
        "first_run": F.length(F.regexp_extract(value, "[0-9]+", 0)),
        "last_run": F.length(F.regexp_extract(F.reverse(value), "[0-9]+", 0)),
        "has_dial_prefix": value.rlike(r"^\(?[+0]"),
        "has_key_prefix": value.rlike("^(AKIA|ASIA|gh[pousr]_|sk[-_]|xox[abp]-|AIza)"),
        "has_spelled_dot": value.rlike(r"(?i)\bdot\b"),
        "has_year": value.rlike(r"\b(19|20)[0-9]{2}\b"),
        "passes_luhn": _passes_luhn(value, least_digits=13),
        "has_valid_octets": _is_ipv4(F.translate(value, "[]", "")),
        "glued_before": before.rlike(r"([\pL0-9]|[0-9][.,-])\z"),
        "glued_after": after.rlike(r"^([\pL0-9]|[.,-][0-9])"),
        "number_before": before.rlike(r"[0-9] \z"),
        "number_after": after.rlike("^ [0-9]"),
        "after_own_cue": F.coalesce(
            *(
                F.when(F.col("kind") == kind, _follows_context_keyword(kind))
                for kind in KINDS
            )
        ),
        "after_harmless_cue": _follows_context_keyword("harmless"),
    }
    return {name: feature.cast("int") for name, feature in features.items()}


def _follows_context_keyword(kind: str) -> Column:
    return F.col("before").rlike(
        rf"(?iu)(?<!\pL)({'|'.join(CONTEXT_KEYWORDS[kind])})( is| no| number)?[^\pL0-9]{{1,5}}\z"
    )
