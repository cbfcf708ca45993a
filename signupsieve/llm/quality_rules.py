"""Quality rules with cutoffs calibrated to bound the false rejection rate.

The method is "Learn then Test" (Angelopoulos et al., 2021). A quarter of the labels defines a
sequence of increasingly strict rule sets, each tightening one cutoff. Using the remaining labels,
each stratum advances through the sequence while an exact binomial test shows that the whole set's
false rejection rate is within the limit. Fixed-sequence testing needs no multiple-testing
correction within a stratum; a Bonferroni correction is applied across strata. The limit therefore
holds in all strata simultaneously at the stated confidence, for documents that pass the base rules
and come from the same distribution as the labelled ones.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    col,
    count_if,
    lit,
    pmod,
    posexplode,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from signupsieve.functions.names import make_unique_column_name
from signupsieve.llm.frames import join_lookup, resolve_labels, with_struct_fields
from signupsieve.llm.texts import DictionaryEncodedWords, apply_batched_udf
from signupsieve.sources.scratch import materialize

COUNT_COLUMNS = (
    """n_words word_chars n_symbols n_dup_lines n_repeat_words n_lines n_shouted_words
    n_letterless_words n_stuttered_words""".split()
)
SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 5
# Base rules, applied in every stratum.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

_CUTOFFS_PER_RULE = 24
_DESIGN_FOLDS = 4


class Rule(NamedTuple):
    """Rejects a document if the ratio of two ``COUNT_COLUMNS`` exceeds a cutoff from a range."""

    name: str
    counted: str
    per: str
    loosest: float
    strictest: float


RULES = (
    Rule("symbols", "n_symbols", "n_words", 2.0, 0.02),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", 0.9, 0.1),
    Rule("shouting", "n_shouted_words", "n_words", 0.9, 0.1),
    Rule("letterless_words", "n_letterless_words", "n_words", 0.9, 0.1),
    Rule("stutter", "n_stuttered_words", "n_words", 0.9, 0.05),
    Rule("long_words", "word_chars", "n_words", 40.0, 6.0),
    Rule("short_words", "n_words", "word_chars", 0.8, 0.25),
)


@dataclass(frozen=True)
class Thresholds:
    """Quality rules and their calibrated cutoffs per stratum.

    Attributes:
        rules: The rules that were calibrated.
        stratum: The name of the stratification column.
        strata: One row per labelled ``stratum``, with its ``cutoffs`` (one per rule, infinite if
            the rule is disabled), the holdout's ``good_docs`` and ``false_rejections``, and the
            exact upper ``risk_bound``.
    """

    rules: Sequence[Rule]
    stratum: str
    strata: DataFrame


def _count_repeated_words(words: DictionaryEncodedWords) -> np.ndarray:
    """Count each text's words in repeated n-grams by extending repeated prefixes word by word."""
    doc_idx = words.owners
    starts = np.flatnonzero(
        np.arange(len(doc_idx)) + REPEAT_WINDOW <= words.offsets[doc_idx + 1]
    )
    prefix_ids = doc_idx[starts]
    for step in range(REPEAT_WINDOW):
        prefix_keys = prefix_ids * len(words.vocabulary) + words.codes[starts + step]
        _, prefix_ids, counts = np.unique(
            prefix_keys, return_inverse=True, return_counts=True
        )
        is_repeated = counts[prefix_ids] > 1
        starts = starts[is_repeated]
        prefix_ids = prefix_ids[is_repeated]
    is_covered = np.zeros(len(doc_idx), bool)
    is_covered[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return np.bincount(doc_idx[is_covered], minlength=len(words.lengths))


def _count(texts: pa.Array) -> pa.Array:
    words = DictionaryEncodedWords.between_spaces(texts)
    lines = DictionaryEncodedWords.of_lists(pc.split_pattern(texts, "\n"))
    has_word = np.asarray(pc.not_equal(pc.ascii_trim_whitespace(lines.vocabulary), ""))
    line_doc_idx, line_codes, _ = lines.counts()
    distinct_lines = np.bincount(
        line_doc_idx[has_word[line_codes]], minlength=len(texts)
    )
    vocabulary = words.vocabulary
    doc_idx = words.owners
    has_letter = pc.match_substring_regex(vocabulary, r"\p{L}")
    repeats_previous = (np.diff(words.codes) == 0) & (np.diff(doc_idx) == 0)
    counts = {
        "n_words": words.lengths,
        "word_chars": words.totals(pc.utf8_length(vocabulary)),
        "n_symbols": words.totals(pc.count_substring_regex(vocabulary, SYMBOL_PATTERN)),
        "n_dup_lines": lines.totals(has_word) - distinct_lines,
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": lines.totals(has_word),
        "n_shouted_words": words.totals(pc.utf8_is_upper(vocabulary)),
        "n_letterless_words": words.totals(pc.invert(has_letter)),
        "n_stuttered_words": np.bincount(
            doc_idx[1:][repeats_previous], minlength=len(texts)
        ),
    }
    return pa.record_batch(counts).to_struct_array()


def with_counts(docs: DataFrame) -> DataFrame:
    """Add the ``COUNT_COLUMNS`` (all 0 for null or blank text) and a ``base_failed`` flag.

    Words are split on ASCII whitespace. Only non-blank lines are counted, and a line is a duplicate
    if it equals an earlier one. ``n_repeat_words`` counts words in a 5-gram that occurs at least
    twice, ``n_shouted_words`` counts all-caps words, and ``n_stuttered_words`` counts words equal
    to the previous word.
    """
    schema = ", ".join(f"{name} BIGINT" for name in COUNT_COLUMNS)
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    counts_df = with_struct_fields(
        docs, apply_batched_udf(_count, schema, "text"), COUNT_COLUMNS
    )
    return counts_df.withColumn("base_failed", (n_words < MIN_WORDS) | is_repetitive)


def binomial_cdf(failures: int, trials: int, rate: float) -> float:
    """Return the exact binomial probability P(X <= failures), for 0 < rate < 1."""
    # By Hoeffding's inequality, the sum of all terms further from the mean underflows a double.
    margin = 20 * math.isqrt(trials) + 20
    low = max(0, int(trials * rate) - margin)
    high = min(failures, int(trials * rate) + margin)
    if high < low:
        return 0.0
    log_coeff = (
        math.lgamma(trials + 1) - math.lgamma(low + 1) - math.lgamma(trials - low + 1)
    )
    first_log_pmf = (
        log_coeff + low * math.log(rate) + (trials - low) * math.log1p(-rate)
    )
    k = np.arange(low + 1, high + 1)
    log_ratios = np.log((trials - k + 1) / k * rate / (1 - rate))
    return min(
        1.0, float(np.exp(np.cumsum(np.append(first_log_pmf, log_ratios))).sum())
    )


def clopper_pearson_upper_bound(failures: int, trials: int, alpha: float) -> float:
    """Return the one-sided Clopper-Pearson upper confidence bound on the failure rate."""
    low, high = 0.0, 1.0
    for _ in range(40):
        middle = (low + high) / 2
        if binomial_cdf(failures, trials, middle) <= alpha:
            high = middle
        else:
            low = middle
    return high


def _ratio(rule: Rule) -> Column:
    return zeroifnull(try_divide(rule.counted, rule.per))


def _build_cutoff_grid(rule: Rule) -> list[float]:
    return (
        np.geomspace(rule.loosest, rule.strictest, _CUTOFFS_PER_RULE).round(4).tolist()
    )


def _count_cutoffs_passed(rule: Rule) -> Column:
    """Count the rule's cutoffs that the document passes, starting from the loosest."""
    return size(
        F.filter(lit(_build_cutoff_grid(rule)), lambda cutoff: _ratio(rule) <= cutoff)
    )


def _path(design_df: DataFrame, rule_count: int) -> np.ndarray:
    """Return the 1-based step at which each cutoff of each rule takes effect.

    Cutoffs that reject fewer good documents come first, so a rule that does not suit the corpus
    cannot block the others.
    """
    levels = design_df.filter("is_good").select(
        posexplode("levels").alias("rule", "level")
    )
    first_rejected = np.zeros((rule_count, _CUTOFFS_PER_RULE + 1), int)
    for rule, level, doc_count in levels.groupBy("rule", "level").count().collect():
        first_rejected[rule, level] = doc_count
    rejected = first_rejected.cumsum(axis=1)[:, :-1]
    order = np.argsort(
        rejected * _CUTOFFS_PER_RULE + np.arange(_CUTOFFS_PER_RULE), None, "stable"
    )
    return np.argsort(order).reshape(rejected.shape) + 1


def calibrate(
    counts_df: DataFrame,
    labels: DataFrame,
    column: str = "quality",
    *,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    rules: Sequence[Rule] = RULES,
) -> Thresholds:
    """Calibrate cutoffs for each stratum using all labelled documents that pass the base rules.

    Among the rule sets certified on a stratum's holdout, select the one with the fewest
    misclassifications, taking the middle one in a tie. If there are too few good examples to
    certify any, the stratum's rules stay disabled. Null is treated as its own stratum, and rows are
    deduplicated by ``doc_id``.

    Args:
        counts_df: The output of ``with_counts``.
        labels: ``doc_id`` and a label, 1 for good documents and 0 for bad ones.
        column: The name of the label column.
        stratum: The column to stratify by; it may have any cardinality.
        max_false_rejection: The maximum fraction of good documents rejected in each stratum.
        confidence: The probability that this limit holds in all strata simultaneously.
        rules: The rules to calibrate.
    """
    candidates = counts_df.filter(~col("base_failed")).select(
        "doc_id",
        col(stratum).cast("string").alias("stratum"),
        array(*map(_count_cutoffs_passed, rules)).alias("levels"),
    )
    doc_labels = resolve_labels(labels, column).select(
        "doc_id", (col("label") > 0).alias("is_good")
    )
    deduplicated = candidates.groupBy("doc_id").agg(
        F.max(struct("levels", "stratum")).alias("doc")
    )
    labelled = materialize(
        deduplicated.select("doc_id", "doc.*").join(doc_labels, "doc_id"), "labelled"
    )
    is_design = pmod(xxhash64("doc_id"), lit(_DESIGN_FOLDS)) == 0

    steps = _path(labelled.filter(is_design), len(rules))
    grids = np.array(list(map(_build_cutoff_grid, rules)))
    sentinel_step = steps.size + 1
    rejection_steps = [
        lit([*rule_steps, sentinel_step])[col("levels")[i]]
        for i, rule_steps in enumerate(steps.tolist())
    ]
    histogram = (
        labelled.filter(~is_design)
        .groupBy("stratum", array_min(array(*rejection_steps)).alias("step"))
        .agg(count_if("is_good").alias("good"), count_if(~col("is_good")).alias("junk"))
    )
    alpha = (1 - confidence) / max(labelled.select("stratum").distinct().count(), 1)

    def select_cutoffs(bins: pa.Table) -> pa.Table:
        cum_good, cum_bad = (
            np.bincount(bins["step"], bins[label], sentinel_step + 1)
            .cumsum()
            .astype(int)
            for label in ("good", "junk")
        )

        def is_certified(step: int) -> bool:
            return (
                binomial_cdf(
                    cum_good[step], cum_good[sentinel_step], max_false_rejection
                )
                <= alpha
            )

        certified_steps = [0, *takewhile(is_certified, range(1, sentinel_step))]
        errors = (cum_good - cum_bad)[certified_steps]
        best_steps = np.flatnonzero(errors == errors.min())
        step = best_steps[len(best_steps) // 2]
        risk_bound = (
            clopper_pearson_upper_bound(cum_good[step], cum_good[sentinel_step], alpha)
            if step
            else 0.0
        )
        return pa.table(
            {
                "stratum": bins["stratum"][:1],
                "cutoffs": [np.where(steps <= step, grids, np.inf).min(axis=1)],
                "good_docs": [cum_good[sentinel_step]],
                "false_rejections": [cum_good[step]],
                "risk_bound": [risk_bound],
            }
        )

    schema = """stratum STRING, cutoffs ARRAY<DOUBLE>, good_docs BIGINT, false_rejections BIGINT,
        risk_bound DOUBLE"""
    strata = histogram.groupBy("stratum").applyInArrow(select_cutoffs, schema)
    return Thresholds(rules, stratum, materialize(strata, "thresholds"))


def apply_thresholds(counts_df: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Add ``broken_rules`` (failed rule names) and a ``kept`` flag to ``with_counts`` output.

    A ratio equal to its cutoff passes. In a stratum without labels, only the base rules apply.
    """
    join_key = make_unique_column_name(counts_df, "stratum_key")
    cutoffs_col = make_unique_column_name(counts_df, "cutoffs")
    lookup = thresholds.strata.select(xxhash64("stratum"), "cutoffs").toDF(
        join_key, cutoffs_col
    )
    keyed = counts_df.withColumn(
        join_key, xxhash64(col(thresholds.stratum).cast("string"))
    )
    violations = [
        when(_ratio(rule) > col(cutoffs_col)[i], rule.name)
        for i, rule in enumerate(thresholds.rules)
    ]
    return (
        join_lookup(keyed, lookup, join_key)
        .withColumn("broken_rules", array_compact(array(*violations)))
        .withColumn("kept", ~col("base_failed") & (size("broken_rules") == 0))
        .drop(join_key, cutoffs_col)
    )
