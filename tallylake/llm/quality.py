"""Quality filtering with thresholds calibrated to bound the false rejection rate per stratum.

This is split fixed-sequence testing from Angelopoulos et al., "Learn then Test" (2021):

1. The proposal split (all documents labelled bad and a quarter of the good ones) determines, per
   stratum, the order in which to tighten the thresholds. Each step greedily maximizes the gain on
   the documents that pass the earlier steps.
2. The remaining good documents are the holdout. Thresholds are tightened in that order, one level
   at a time, for as long as an exact binomial test rules out that the combined rules exceed the
   allowed false rejection rate.

Stopping at the first failed test corrects for multiple testing, and the error probability is split
equally across strata (Bonferroni). Only histograms are collected to the driver.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    ceil,
    coalesce,
    col,
    desc,
    expr,
    get,
    greatest,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tallylake.llm.frames import join_on_row_key, row_key
from tallylake.llm.signals import compute_signals
from tallylake.sources.workspace import keep

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_FALSE_REJECTION_RATE = 0.05
ERROR_PROBABILITY = 0.05
# One in this many good documents goes to the proposal split; the rest form the holdout.
PROPOSAL_SPLIT_MODULUS = 4
MAX_STEPS = 12
# At most this many of the largest strata get their own thresholds; the rest are pooled.
MAX_STRATA = 200

# (numerator, denominator) per rule. A document is rejected if the ratio exceeds the threshold.
RULES = {
    "symbols": ("n_symbols", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "capitals": ("n_capitals", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "exclamations": ("n_exclamations", "n_words"),
    "long_words": ("word_chars", "n_words"),
    "short_words": ("n_words", "word_chars"),
    "short_lines": ("n_lines", "n_words"),
}
# Candidate thresholds form a geometric grid from 2^-8 to 2^6. A level (notch) is a grid index.
_LOWEST_POWER = -8
_NOTCHES_PER_DOUBLING = 8
_NOTCHES = 113

Step = tuple[int, int]


@dataclass(frozen=True)
class Certificate:
    """The certified threshold level of each active rule, with the supporting holdout statistics.

    ``bound`` is the exact (Clopper-Pearson) upper confidence bound on the false rejection rate.
    """

    notches: Mapping[str, int]
    held_out: int
    rejected: int
    bound: float

    @property
    def cutoffs(self) -> dict[str, float]:
        return {
            rule: 2 ** (_LOWEST_POWER + level / _NOTCHES_PER_DOUBLING)
            for rule, level in self.notches.items()
        }


@dataclass(frozen=True)
class Thresholds:
    """Certificates keyed by value of the ``stratum`` column, with a pooled fallback for the rest."""

    stratum: str
    own: Mapping[str, Certificate]
    pooled: Certificate


def calibrate(
    signals: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    false_rejection: float = MAX_FALSE_REJECTION_RATE,
    error_probability: float = ERROR_PROBABILITY,
) -> Thresholds:
    """Calibrate thresholds from ``compute_signals`` output and ``doc_id``, ``quality`` labels.

    With probability ``1 - error_probability``, no stratum loses more than ``false_rejection`` of
    the good documents that pass the base rules, assuming the labelled ones are a random sample.
    Strata with too few labels, and the null stratum, are pooled and share a single guarantee. If
    the pool is also too small, only the base rules apply to it.

    Quality 1 is good and 0 is bad; other labels and null ids are ignored. A document with
    conflicting labels is treated as good. Rows and labels are deduplicated.
    """
    labels_by_doc = labels.filter(col("quality").isin(0, 1)).groupBy("doc_id")
    is_held_out = col("good") & (
        pmod(xxhash64("doc_id"), lit(PROPOSAL_SPLIT_MODULUS)) != 0
    )
    examples = keep(
        signals.filter(~_fails_base_rules())
        .select(
            "doc_id",
            col(stratum).cast("string").alias("stratum"),
            _compute_rule_levels().alias("levels"),
        )
        .join(labels_by_doc.agg((F.max("quality") == 1).alias("good")), "doc_id")
        .distinct()
        .select("stratum", "levels", "good", is_held_out.alias("held_out")),
        "quality-examples",
    )
    strata = _find_certifiable_strata(examples, false_rejection, error_probability)
    examples = examples.withColumn("group", _stratum_index(col("stratum"), strata))
    paths = _propose_threshold_paths(examples.filter(~col("held_out")), len(strata) + 1)
    rejection_counts = _count_holdout_rejections(examples.filter("held_out"), paths)
    pooled, *per_stratum = (
        _certify(
            path,
            rejection_counts[group],
            false_rejection,
            error_probability / len(paths),
        )
        for group, path in enumerate(paths)
    )
    return Thresholds(stratum, dict(zip(strata, per_stratum)), pooled)


def apply_thresholds(signals: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Add or replace ``base_failed``, ``failed_rules`` and ``kept`` in ``compute_signals`` output.

    The base rules need no labels: they reject texts of under 50 words (including null and empty
    ones) and texts that are more than half repetition. A ratio equal to its threshold passes.
    """
    certificates = [thresholds.pooled, *thresholds.own.values()]
    lookup_table = _numbers(
        [[cert.notches.get(rule, _NOTCHES) for rule in RULES] for cert in certificates]
    )
    max_levels = lookup_table[
        _stratum_index(col(thresholds.stratum).cast("string"), list(thresholds.own))
    ]
    exceeded = zip_with(
        _compute_rule_levels(), max_levels, lambda level, max_level: level > max_level
    )
    failed = zip_with(exceeded, lit(list(RULES)), lambda fails, rule: when(fails, rule))
    return signals.withColumns(
        {"base_failed": _fails_base_rules(), "failed_rules": array_compact(failed)}
    ).withColumn("kept", ~col("base_failed") & (F.size("failed_rules") == 0))


def assess(
    docs: DataFrame, labels: DataFrame, stratum: str = "lang", **risk_params: float
) -> DataFrame:
    """Compute signals, calibrate thresholds and apply them to every row, scanning the texts once."""
    texts = docs.select(
        "doc_id", row_key().alias("row"), col(stratum).alias("stratum"), "text"
    )
    signals = keep(compute_signals(texts), "quality-counts")
    return apply_thresholds(
        signals, calibrate(signals, labels, "stratum", **risk_params)
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, stratum: str = "lang", **risk_params: float
) -> DataFrame:
    """Return the rows that pass ``assess``, with all their columns.

    Rows with the same id and text are kept or dropped together.
    """
    rejected = (
        assess(docs, labels, stratum, **risk_params).filter(~col("kept")).select("row")
    )
    return join_on_row_key(docs, keep(rejected, "low-quality"), "left_anti")


def binomial_tail(successes: int, trials: int, p: float) -> float:
    """Return the exact binomial CDF, ``P(X <= successes)``, computed in log space."""
    if successes >= trials:
        return 1.0
    counts = np.arange(1, successes + 1)
    log_ratios = np.log((trials - counts + 1) / counts * p / (1 - p))
    log_pmf = trials * math.log1p(-p) + np.append(0.0, np.cumsum(log_ratios))
    return float(np.exp(np.logaddexp.reduce(log_pmf)))


def upper_bound(successes: int, trials: int, error_probability: float) -> float:
    """Compute the one-sided Clopper-Pearson upper confidence bound by bisection."""
    low, high = 0.0, 1.0
    for _ in range(40):
        mid = (low + high) / 2
        if binomial_tail(successes, trials, mid) <= error_probability:
            high = mid
        else:
            low = mid
    return high


def _fails_base_rules() -> Column:
    n_words = col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )


def _compute_rule_levels() -> Column:
    """Return the lowest threshold level the document passes per rule, or ``_NOTCHES`` if none."""

    def to_level(ratio: Column) -> Column:
        level = ceil((log2(ratio) - _LOWEST_POWER) * _NOTCHES_PER_DOUBLING)
        return least(greatest(level, lit(0)), lit(_NOTCHES)).cast("int")

    return array(*[to_level(try_divide(*ratio_cols)) for ratio_cols in RULES.values()])


def _numbers(rows: Iterable[Sequence[int]]) -> Column:
    rows_sql = ", ".join(f"array({', '.join(map(str, row))})" for row in rows)
    return expr(f"CAST(array({rows_sql}) AS array<array<int>>)")


def _stratum_index(stratum: Column, strata: list[str]) -> Column:
    """Return the 1-based index of the stratum, or 0 if it is pooled."""
    position = array_position(lit(strata).cast("array<string>"), stratum)
    return coalesce(position, lit(0)).cast("int")


def _find_certifiable_strata(
    examples: DataFrame, max_rate: float, error_probability: float
) -> list[str]:
    """Return the largest strata whose holdout could pass the test even with one false rejection."""
    sizes = (
        examples.filter("held_out AND stratum IS NOT NULL").groupBy("stratum").count()
    )
    largest = sizes.orderBy(desc("count"), "stratum").take(MAX_STRATA)
    return [
        stratum
        for n_groups, (stratum, size) in enumerate(largest, 2)
        if binomial_tail(1, size, max_rate) <= error_probability / n_groups
    ]


def _first_rejection(paths: Sequence[Sequence[Step]]) -> Column:
    """Return the first rejecting step in the group's path and the document's level, or null."""
    rules, max_levels = (
        _numbers([step[field] for step in path] for path in paths)[col("group")]
        for field in (0, 1)
    )
    step_levels = transform(
        rules,
        lambda rule, step: struct(
            step.alias("step"), col("levels")[rule].alias("level")
        ),
    )
    return get(F.filter(step_levels, lambda x: x.level > max_levels[x.step]), 0)


def _propose_threshold_paths(examples: DataFrame, n_groups: int) -> list[list[Step]]:
    """Greedily build each group's sequence of ``(rule index, target level)`` tightening steps."""
    paths: list[list[Step]] = [[] for _ in range(n_groups)]
    weight = when(col("good"), -PROPOSAL_SPLIT_MODULUS).otherwise(1)
    for _ in range(MAX_STEPS):
        passed = examples.filter(_first_rejection(paths).isNull())
        levels = passed.select(
            "group", "good", posexplode("levels").alias("rule", "level")
        )
        histogram = np.zeros((n_groups, len(RULES), _NOTCHES + 1), np.int64)
        for *index, total in (
            levels.groupBy("group", "rule", "level").agg(F.sum(weight)).collect()
        ):
            histogram[tuple(index)] = total
        gains = histogram.sum(axis=2, keepdims=True) - histogram.cumsum(axis=2)
        if gains.max() <= 0:
            break
        for path, gain in zip(paths, gains):
            if gain.max() > 0:
                # Break ties with the midpoint of the widest range, for the most margin either side.
                is_best = gain == gain.max()
                rule = int(is_best.sum(axis=1).argmax())
                best_levels = np.flatnonzero(is_best[rule])
                path.append((rule, int(best_levels[len(best_levels) // 2])))
    return paths


def _count_holdout_rejections(
    holdout: DataFrame, paths: Sequence[Sequence[Step]]
) -> dict[int, dict]:
    """Count each group's documents by first rejecting ``(step, level)``, or None if not rejected."""
    rejection_counts: dict[int, dict] = defaultdict(dict)
    for group, rejection, count in (
        holdout.groupBy("group", _first_rejection(paths)).count().collect()
    ):
        rejection_counts[group][rejection and tuple(rejection)] = count
    return rejection_counts


def _certify(
    path: Sequence[Step],
    rejection_counts: Mapping,
    max_rate: float,
    error_probability: float,
) -> Certificate:
    n_held_out = sum(rejection_counts.values())
    n_rejected = 0
    max_levels = {}
    sequence = [
        (step, list(RULES)[rule], level)
        for step, (rule, target_level) in enumerate(path)
        for level in range(_NOTCHES - 1, target_level - 1, -1)
    ]
    for step, rule, level in sequence:
        next_rejected = n_rejected + rejection_counts.get((step, level + 1), 0)
        if binomial_tail(next_rejected, n_held_out, max_rate) > error_probability:
            break
        n_rejected, max_levels[rule] = next_rejected, min(
            level, max_levels.get(rule, level)
        )
    bound = (
        upper_bound(n_rejected, n_held_out, error_probability) if max_levels else 0.0
    )
    return Certificate(max_levels, n_held_out, n_rejected, bound)
