"""Cutoff calibration with a bounded false rejection rate, using Learn then Test (Angelopoulos et al., 2021).

A training split of the labelled items selects a candidate cutoff for each stratum and rule. Each stratum's cutoffs
are then tested jointly on the holdout split with an exact binomial test, and relaxed step by step until they pass.
Looser cutoffs never reject more items, so the tests form a fixed sequence and share one significance level. That
level is divided among the strata (Bonferroni correction), so the guarantee holds for all strata simultaneously.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    ceil,
    col,
    collect_list,
    count,
    exp,
    explode,
    expr,
    first,
    get,
    lit,
    log,
    map_from_entries,
    max_by,
    min_by,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from tradelake.llm.text import indexes
from tradelake.staging import materialize

_NUM_CUTOFF_STEPS = 24


class Rule(NamedTuple):
    """Rejects an item whose ``measure``, a SQL expression, exceeds a cutoff between two positive bounds."""

    name: str
    measure: str
    strictest: float
    loosest: float

    def ladder(self) -> Column:
        """Return the candidate cutoffs as an ascending geometric sequence."""
        factor = (self.loosest / self.strictest) ** (1 / (_NUM_CUTOFF_STEPS - 1))
        return transform(
            indexes(lit(_NUM_CUTOFF_STEPS)),
            lambda step: self.strictest * F.pow(factor, step),
        )


def calibrate_cutoffs(
    examples: DataFrame, rules: Sequence[Rule], max_risk: float, confidence: float
) -> DataFrame:
    """Calibrate per-stratum cutoffs whose combined false rejection rate is at most ``max_risk``.

    ``examples`` must be independent items with a non-null ``stratum``, the booleans ``good`` and ``held_out``, and
    the columns the rules use. The guarantee holds with probability ``confidence``. The result has the ``stratum``,
    its ``cutoffs`` by rule name (null for disabled rules), and the test statistics: ``n_good`` held-out good items,
    ``n_rejected`` among them, and the ``p_value``. Strata with too few examples to pass the test are omitted.
    """
    if not (0 < max_risk < 1 and 0.5 < confidence < 1):
        raise ValueError(
            f"max_risk must lie in (0, 1) and confidence in (0.5, 1), got {max_risk!r} and {confidence!r}"
        )
    exceeded = array(*(_count_cutoffs_exceeded(rule) for rule in rules)).alias(
        "exceeded"
    )
    profiles = materialize(
        examples.groupBy("stratum", "good", "held_out", exceeded).agg(
            count("*").alias("items")
        )
    )
    holdout = profiles.filter("held_out AND good").join(
        _select_candidate_steps(profiles.filter("NOT held_out")), "stratum"
    )
    excess = array_max(
        transform(
            "exceeded", lambda steps, rule: steps - try_element_at("proposal", rule)
        )
    )
    trials = holdout.withColumn("excess", excess).withColumn(
        "slack", explode(indexes(lit(_NUM_CUTOFF_STEPS)))
    )
    test_stats = trials.groupBy("stratum", "slack").agg(
        first("proposal").alias("proposal"),
        F.sum("items").alias("n_good"),
        F.sum(when(col("excess") > col("slack"), col("items")).otherwise(0)).alias(
            "n_rejected"
        ),
    )

    alpha = (1 - confidence) / max(1, profiles.select("stratum").distinct().count())
    candidates = test_stats.filter(col("n_rejected") < max_risk * col("n_good"))
    tested = candidates.withColumn(
        "p_value", binomial_cdf(col("n_rejected"), col("n_good"), max_risk)
    )
    cutoffs = [
        get(
            rule.ladder(), try_element_at("proposal", lit(rule_idx)) + col("slack")
        ).alias(rule.name)
        for rule_idx, rule in enumerate(rules)
    ]
    outcome = struct(
        struct(*cutoffs).alias("cutoffs"), "n_good", "n_rejected", "p_value"
    )
    passed = (
        tested.filter(col("p_value") <= alpha)
        .groupBy("stratum")
        .agg(min_by(outcome, "slack").alias("outcome"))
    )
    return materialize(passed.select("stratum", "outcome.*"))


def broken_rules(rules: Sequence[Rule], cutoffs: Column) -> Column:
    """Return the names of the rules whose measure exceeds the cutoff."""
    return array_compact(
        array(
            *(
                when(expr(rule.measure) > cutoffs[rule.name], rule.name)
                for rule in rules
            )
        )
    )


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Return the exact binomial probability ``P(X <= successes)``, computing each term in log space."""

    def add_term(acc: Column, k: Column) -> Column:
        next_term = acc["term"] + log(
            (trials - k) / (k + 1) * (probability / (1 - probability))
        )
        return struct(
            next_term.alias("term"), (acc["total"] + exp(acc["term"])).alias("total")
        )

    initial = struct(
        (trials * math.log1p(-probability)).alias("term"), lit(0.0).alias("total")
    )
    return aggregate(sequence(lit(0), successes), initial, add_term)["total"]


def _count_cutoffs_exceeded(rule: Rule) -> Column:
    return size(F.filter(rule.ladder(), lambda cutoff: expr(rule.measure) > cutoff))


def _select_candidate_steps(profiles: DataFrame) -> DataFrame:
    """For each stratum, map each rule to the cutoff step with the highest positive gain, if any.

    Gain is bad items rejected minus good items rejected. Ties use the midpoint to maximize the margin on both sides.
    """
    by_rule = profiles.select(
        "stratum", "good", "items", posexplode("exceeded").alias("rule", "steps")
    )
    rejections = by_rule.withColumn("step", explode(indexes(col("steps"))))
    gain = F.sum(when(col("good"), -col("items")).otherwise(col("items"))).alias("gain")
    gains = rejections.groupBy("stratum", "rule", "step").agg(gain).filter("gain > 0")
    loosest, strictest = (
        max_by("step", struct("gain", order)) for order in (col("step"), -col("step"))
    )
    best = gains.groupBy("stratum", "rule").agg(
        ceil((loosest + strictest) / 2).cast("int").alias("step")
    )
    return best.groupBy("stratum").agg(
        map_from_entries(collect_list(struct("rule", "step"))).alias("proposal")
    )
