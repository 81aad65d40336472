"""Generate synthetic training examples for the PII model, for corpora without labelled spans.

Synthetic PII values and similar-looking non-PII values (hard negatives) are inserted into text sampled
from the corpus. This exposes the model to formats that no strict pattern accepts, in realistic context.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proxyledger.llm.corpus import sample_by_id
from proxyledger.llm.pii_candidates import CONTEXT_KEYWORDS, extract_digits, luhn_sum

# Each template placeholder expands to a random character from its alphabet; `!` expands to a Luhn check digit.
ALPHABETS = {
    "#": string.digits,
    "%": "23456789",
    "~": string.ascii_lowercase,
    "&": "0123456789abcdef",
    "^": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
}
KEYWORD_SEPARATORS = (" ", ": ", "=", ' = "', " is ")


class ValueFormats(NamedTuple):
    """Templates for one PII kind, or for non-PII. `cues` names the `CONTEXT_KEYWORDS` groups that may precede them."""

    kind: str | None
    cues: tuple[str | None, ...]
    shapes: tuple[str, ...]


# Templates that count as PII only when preceded by a context keyword.
_BARE_NUMBER_TEMPLATES = ("%#########", "%#######", "%##-####")
_BARE_CARD_TEMPLATES = ("%###############", "%### #### #### ####")
_BARE_TOKEN_TEMPLATES = (
    "&" * 12,
    "&" * 18,
    "&" * 32,
    "&" * 40,
    "*" * 16,
    "*" * 32,
    "^" * 24,
)

VALUE_FORMATS = (
    ValueFormats(
        "email",
        ("email", None),
        (
            "~~~~~.~~~~@~~~~~~.com",
            "~~~~~é@~~~~.fr",
            "~~~~## @ ~~~~~.org",
            "~~~~~ [at] ~~~~~~ [dot] com",
            "~~~.~~~~(at)~~~~~.de",
            "~~~~~~ at ~~~~~ dot net",
        ),
    ),
    ValueFormats(
        "ip",
        ("ip", None),
        (
            "1##.%#.1##.%#",
            "%#[.]1##[.]%#[.]1##",
            "2&&&:&&&:&&&&::&&&:&&&&",
            "2&&&" + ":&&&&" * 7,
            "fe80::&&&&:&&&&",
        ),
    ),
    ValueFormats(
        "card",
        ("card", None),
        (
            "4##############!",
            "5### #### #### ###!",
            "4###.####.####.###!",
            "37## ###### ####!",
            "37############!",
        ),
    ),
    ValueFormats(
        "phone",
        ("phone", None),
        (
            "(%##) %##-####",
            "%##-%##-####",
            "%##.%##.####",
            "+1 (###) ###-####",
            "+%# ## ### ####",
            "0%# #### ####",
            "0% ## ## ## ##",
            "0%#/#######",
        ),
    ),
    ValueFormats(
        "secret",
        ("secret", None),
        ("AKIA" + "^" * 16, "ghp_" + "*" * 36, "sk-" + "*" * 32),
    ),
    ValueFormats("phone", ("phone",), _BARE_NUMBER_TEMPLATES),
    ValueFormats("card", ("card",), _BARE_CARD_TEMPLATES),
    ValueFormats("secret", ("secret",), _BARE_TOKEN_TEMPLATES),
    ValueFormats(
        None,
        ("harmless", None),
        (*_BARE_NUMBER_TEMPLATES, *_BARE_CARD_TEMPLATES, *_BARE_TOKEN_TEMPLATES),
    ),
    ValueFormats(
        None,
        ("harmless", None),
        (
            "20##-0%-1#",
            "1#.0%.19##",
            "0%/1#/20##",
            "20##-0%-1# 1#:3#:2#",
            "19##-20##",
            "% ### ###",
            "%## ### ###.##",
            "#.########",
            "%# %# %# %# %#",
            "978-#-##-######-#",
            "978##########",
            "#.#.9##.#.##",
            "%.#.9##.#",
            "&&&&&&&&-&&&&-&&&&-&&&&-&&&&&&&&&&&&",
            "~~~~~~-~~~~-20##",
            "~~~~~_~~~~~~_v#",
            "~~~~~~ at ~~~~~~.com",
        ),
    ),
)


def generate_synthetic_examples(
    documents: DataFrame, sample_size: int = 1_000, examples: int = 8_000
) -> DataFrame:
    """Generate `examples` short texts as (doc_id, text, spans), with context from at most `sample_size` documents.

    `spans` holds the `kind`, `start` and `end` of the inserted value, or is empty if the value is not PII.
    Documents are sampled by a hash of their id; if there are none, the values get no surrounding corpus text.
    """
    sampled_ids = sample_by_id(documents.select("doc_id"), sample_size)
    first_trigram = F.regexp_extract(
        "text", r"(?<!\pL)\pL{1,20}(?:[ ,.]{1,2}\pL{1,20}){2}", 0
    ).alias("words")
    sample = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_ids), "doc_id", "semi")
        .select(first_trigram)
    )
    contexts = sample.select(
        F.sort_array(F.array_append(F.collect_set("words"), ""))
    ).scalar()
    choices = [
        f"{one.kind or ''}|{cue or ''}|{template}"
        for one in VALUE_FORMATS
        for cue in one.cues
        for template in one.shapes
    ]
    example_specs = documents.sparkSession.range(examples, numPartitions=1).select(
        "id",
        F.split(_choose_by_hash(F.lit(choices), "spelling"), r"\|").alias("choice"),
        _choose_by_hash(contexts, "left").alias("left"),
        _choose_by_hash(contexts, "right").alias("right"),
    )
    kind, keyword_group, template = (F.col("choice")[index] for index in range(3))
    keyword = F.coalesce(
        *(
            F.when(keyword_group == name, _choose_by_hash(F.lit(list(words)), "cue"))
            for name, words in CONTEXT_KEYWORDS.items()
        )
    )
    prefix = F.coalesce(
        F.concat(keyword, _choose_by_hash(F.lit(list(KEYWORD_SEPARATORS)), "ending")),
        F.lit(""),
    )
    parts = example_specs.withColumns(
        {
            "left": F.concat("left", F.lit(" "), prefix),
            "value": _fill_template(template),
        }
    )
    check_digit = F.pmod(
        -luhn_sum(F.concat(extract_digits(F.col("value")), F.lit("0"))), 10
    ).cast("string")
    value = F.replace("value", F.lit("!"), check_digit)
    start = F.length("left")
    span = F.struct(
        kind.alias("kind"),
        start.alias("start"),
        (start + F.length("value")).alias("end"),
    )
    return parts.select(
        F.col("id").alias("doc_id"),
        F.concat(
            "left",
            value,
            _choose_by_hash(F.lit([" ", ". ", ", ", '" ']), "stop"),
            "right",
        ).alias("text"),
        F.filter(
            F.array(span), lambda inserted_span: inserted_span["kind"] != ""
        ).alias("spans"),
    )


def _choose_by_hash(options: Column, salt: str) -> Column:
    return F.get(options, F.pmod(F.hash("id", F.lit(salt)), F.size(options)))


def _fill_template(template: Column) -> Column:
    alphabets = F.create_map(
        *(F.lit(item) for pair in ALPHABETS.items() for item in pair)
    )

    def fill_placeholder(char: Column, index: Column) -> Column:
        alphabet = F.coalesce(F.try_element_at(alphabets, char), char)
        return F.substring(
            alphabet,
            F.pmod(F.hash("id", index), F.greatest(F.length(alphabet), F.lit(1))) + 1,
            1,
        )

    return F.array_join(F.transform(F.split(template, ""), fill_placeholder), "")
