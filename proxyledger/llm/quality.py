"""Filter low-quality documents with a provable bound on the false rejection rate, using only DataFrame functions.

Each rule has a nominal limit, and a document's `excess` is its largest metric-to-limit ratio. Scaling
all limits by one factor therefore gives a grid of nested filters. The grid is fixed before any label
is seen, so all labels serve as a holdout. Per stratum, a factor is certified if an exact binomial test
shows that its false rejection rate is within the bound ("Learn then Test", Angelopoulos et al., 2021).
Fixed-sequence testing runs from the loosest factor to the first failure, and the significance level is
split across strata (Bonferroni correction), so all guarantees hold simultaneously.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from proxyledger.llm.corpus import WORD_PATTERN, text_or_empty
from proxyledger.operators.joins import lookup
from proxyledger.sources.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Rule name -> (numerator column, denominator column, nominal limit of the ratio).
RULES = {
    "symbols": ("n_symbols", "n_words", 0.1),
    "exclamations": ("n_exclamations", "n_words", 0.1),
    "capitals": ("n_capitals", "word_chars", 0.2),
    "duplicate_lines": ("n_dup_lines", "n_lines", 0.5),
    "repeated_phrases": ("n_repeat_words", "n_words", 0.4),
    "long_words": ("word_chars", "n_words", 10.0),
    "short_words": ("n_words", "word_chars", 1 / 3),
}

# The grid of factors ranges from 1/4 to 16.
GRID_STEPS_PER_DOUBLING = 8
TIGHTEST_RUNG, LOOSEST_RUNG = -16, 32

_TRIGRAM_FIELDS = ("first", "second", "third")


@dataclass(frozen=True)
class RiskConfig:
    """Risk bound: with at least `confidence`, no stratum's cutoff exceeds the `false_rejection` rate on good documents."""

    false_rejection: float = 0.05
    confidence: float = 0.95


def evaluate_quality(
    documents: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    risk: RiskConfig = RiskConfig(),
) -> DataFrame:
    """Return the `measure_quality` columns, the stratum's `cutoff` and a `kept` flag for each input row.

    A document is kept unless it fails the base rules or its excess is above the cutoff. A stratum with
    too few good labels to certify any cutoff gets a null cutoff and is filtered by the base rules only.
    """
    metrics = materialize(measure_quality(documents, stratum_col))
    cutoffs = materialize(calibrate_cutoffs(metrics, labels, risk))
    # Wrap the stratum in an array for a null-safe join, so a null stratum matches its own cutoff.
    join_key = F.array("stratum").alias("key")
    joined = lookup(
        metrics.select("*", join_key), cutoffs.select(join_key, "cutoff"), ["key"]
    ).drop("key")
    within_cutoff = F.col("cutoff").isNull() | (F.col("excess") <= F.col("cutoff"))
    return joined.withColumn("kept", ~F.col("base_failed") & within_cutoff)


def measure_quality(documents: DataFrame, stratum_col: str = "lang") -> DataFrame:
    """Return `doc_id`, `stratum`, the counts in `RULES`, `base_failed`, `excess` and `worst_rule` for each input row.

    Text is tokenized on ASCII whitespace, and a null text has no words. Blank lines are not counted.
    `n_repeat_words` counts the words covered by any trigram that occurs more than once. A document fails
    the base rules if it has fewer than 50 words or more than half of them are repeated.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    tokenized = documents.select(
        "doc_id",
        F.col(stratum_col).alias("stratum"),
        text_or_empty().alias("text"),
        F.regexp_extract_all(text_or_empty(), F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(
            F.split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
        ).alias("lines"),
    )
    with_trigrams = tokenized.withColumn("windows", _sorted_trigrams(words))
    with_repeats = with_trigrams.withColumn(
        "repeats", _repeated_trigram_starts(F.col("windows"))
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_covered_words(F.col("repeats")),
        "n_lines": F.size(lines),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_exclamations": F.octet_length(text)
        - F.octet_length(F.replace(text, F.lit("!"))),
    }
    metrics = with_repeats.select(
        "doc_id",
        "stratum",
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    worst = F.greatest(
        *(
            F.struct(
                (F.col(numerator) / F.greatest(denominator, F.lit(1)) / limit).alias(
                    "excess"
                ),
                F.lit(rule).alias("rule"),
            )
            for rule, (numerator, denominator, limit) in RULES.items()
        )
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | too_repetitive
    return metrics.withColumns(
        {
            "base_failed": base_failed,
            "excess": worst["excess"],
            "worst_rule": worst["rule"],
        }
    )


def calibrate_cutoffs(
    metrics: DataFrame, labels: DataFrame, risk: RiskConfig = RiskConfig()
) -> DataFrame:
    """Return `cutoff`, `p_value`, `n_good` and rejection counts for each stratum with a certified factor.

    `labels` has `doc_id` and `quality`, 1 for good and 0 for bad; nulls are ignored, and a document with
    conflicting labels counts as good. The guarantee applies to documents that pass the base rules and come from
    the same distribution as the labelled ones. Among certified factors with the fewest errors, the median is chosen.
    """
    histogram = _count_labels_by_grid_step(metrics, labels)
    grid_steps = F.explode(
        F.sequence(F.lit(TIGHTEST_RUNG), F.lit(LOOSEST_RUNG + 1))
    ).alias("rung")
    strata = histogram.select("stratum").distinct()
    grid = strata.select("stratum", grid_steps).unionByName(
        histogram, allowMissingColumns=True
    )
    counts = grid.groupBy("stratum", "rung").agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in ("good", "bad"))
    )
    stratum_window = Window.partitionBy("stratum")
    looser_steps_window = stratum_window.orderBy(F.desc("rung")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rejection_counts = counts.select(
        "stratum",
        "rung",
        F.sum("good").over(stratum_window).alias("n_good"),
        F.sum("good").over(looser_steps_window).alias("good_rejected"),
        F.sum("bad").over(looser_steps_window).alias("bad_rejected"),
    ).filter(F.col("rung") <= LOOSEST_RUNG)
    # Tighter filters reject more, so p-values never decrease as the factor shrinks: no step passes after a failure.
    tested = rejection_counts.withColumn(
        "p_value",
        binomial_cdf(F.col("good_rejected"), F.col("n_good"), risk.false_rejection),
    )
    certified = tested.filter(
        F.col("p_value") * strata.select(F.count("*")).scalar() <= 1 - risk.confidence
    )
    gain = F.col("bad_rejected") - F.col("good_rejected")
    best = certified.withColumn("best", F.max(gain).over(stratum_window)).filter(
        gain == F.col("best")
    )
    candidate = F.struct(
        _cutoff_factor(F.col("rung")).alias("cutoff"),
        "p_value",
        "n_good",
        "good_rejected",
        "bad_rejected",
    )
    candidates = best.groupBy("stratum").agg(
        F.sort_array(F.collect_list(candidate)).alias("choices")
    )
    median_candidate = F.get("choices", F.shiftright(F.size("choices"), 1))
    return candidates.select("stratum", median_candidate.alias("choice")).select(
        "stratum", "choice.*"
    )


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Return P(X <= successes) for a binomial X, summing terms in log space to avoid underflow."""

    def make_state(log_term: Column, log_total: Column) -> Column:
        return F.struct(log_term.alias("term"), log_total.alias("total"))

    def add_term(acc: Column, k: Column) -> Column:
        log_term = (
            acc["term"]
            + F.log((trials - k + 1) / k)
            + math.log(probability / (1 - probability))
        )
        return make_state(
            log_term,
            F.greatest(log_term, acc["total"])
            + F.log1p(F.exp(-F.abs(log_term - acc["total"]))),
        )

    log_pmf_zero = trials * math.log1p(-probability)
    log_cdf = F.aggregate(
        F.sequence(F.lit(1), successes),
        make_state(log_pmf_zero, log_pmf_zero),
        add_term,
    )["total"]
    return F.exp(
        F.when(successes == 0, log_pmf_zero)
        .when(successes >= trials, 0.0)
        .otherwise(log_cdf)
    )


def _count_labels_by_grid_step(metrics: DataFrame, labels: DataFrame) -> DataFrame:
    """Count `good` and `bad` documents by stratum and the tightest grid step (`rung`) that keeps them."""
    doc_labels = (
        labels.groupBy("doc_id")
        .agg((F.max(F.col("quality").cast("int")) > 0).alias("is_good"))
        .dropna()
    )
    holdout = (
        metrics.filter(~F.col("base_failed"))
        .select("doc_id", "stratum", "excess")
        .join(doc_labels, "doc_id")
    )
    grid_steps = F.sequence(F.lit(TIGHTEST_RUNG), F.lit(LOOSEST_RUNG))
    tightest_step = TIGHTEST_RUNG + F.size(
        F.filter(grid_steps, lambda step: _cutoff_factor(step) < F.col("excess"))
    )
    counts = F.count_if("is_good").alias("good"), F.count_if(~F.col("is_good")).alias(
        "bad"
    )
    return materialize(
        holdout.distinct().groupBy("stratum", tightest_step.alias("rung")).agg(*counts)
    )


def _cutoff_factor(step: Column) -> Column:
    return F.pow(2.0, step / GRID_STEPS_PER_DOUBLING)


def _sorted_trigrams(words: Column) -> Column:
    """Return all word trigrams with their start positions, sorted so that duplicates are adjacent."""
    n_trigrams = F.greatest(F.size(words) - 2, F.lit(0))
    shifted = (
        F.slice(words, position, n_trigrams).alias(name)
        for position, name in enumerate(_TRIGRAM_FIELDS, 1)
    )
    return F.sort_array(
        F.slice(
            F.arrays_zip(*shifted, F.sequence(F.lit(0), n_trigrams).alias("start")),
            1,
            n_trigrams,
        )
    )


def _repeated_trigram_starts(trigrams: Column) -> Column:
    def equals_next(index: Column) -> Column:
        current = F.get(trigrams, index)
        following = F.get(trigrams, index + 1)
        return reduce(
            and_,
            (current[name] == following[name] for name in reversed(_TRIGRAM_FIELDS)),
        )

    duplicate_indices = F.filter(F.sequence(F.lit(0), F.size(trigrams)), equals_next)
    starts = F.transform(
        duplicate_indices,
        lambda index: F.array(trigrams[index]["start"], trigrams[index + 1]["start"]),
    )
    return F.sort_array(F.flatten(starts))


def _count_covered_words(starts: Column) -> Column:
    new_word_counts = F.transform(
        starts, lambda start, index: F.least(start - F.get(starts, index - 1), F.lit(3))
    )
    return F.aggregate(new_word_counts, F.lit(0), lambda acc, x: acc + x)
