"""Token association rules that predict a bad label, mined with FP-growth and matched through an inverted index."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    ceil,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
)

from tradelake.arguments import require_positive, require_fraction
from tradelake.llm.skew import lookup
from tradelake.staging import cached, materialize

_TOKENS_PER_CHUNK = 3


def mine_rules(
    examples_df: DataFrame,
    min_support: float = 0.01,
    min_confidence: float = 0.9,
    min_count: int = 5,
    max_tokens: int = 3,
    enough_count: int = 50,
) -> DataFrame:
    """Mine all minimal rules of up to ``max_tokens`` tokens that meet the support and confidence thresholds.

    ``examples_df`` has an array of distinct ``tokens`` and a boolean ``bad`` label. A rule's support is the number of
    bad examples containing all its tokens. It must reach ``min_count``, and either ``min_support`` as a fraction of
    all examples or ``enough_count``. This caps the threshold on large tables at what is needed to rule out chance.
    A rule is minimal if it contains no shorter qualifying rule. The result has the ``combination``, its rarest
    token as ``index_token``, the ``support`` and the ``confidence``.
    """
    require_positive(
        min_support=min_support,
        min_count=min_count,
        max_tokens=max_tokens,
        enough_count=enough_count,
    )
    require_fraction(min_support=min_support, min_confidence=min_confidence)
    indexed_df = materialize(
        examples_df.select(
            "tokens", "bad", monotonically_increasing_id().alias("example")
        )
    )
    support_threshold = max(
        min_count, min(enough_count, math.ceil(min_support * indexed_df.count()))
    )
    postings_df = indexed_df.select("example", "bad", explode("tokens").alias("token"))
    token_counts_df = postings_df.groupBy("token").agg(
        count("*").alias("uses"), count_if("bad").alias("support")
    )
    frequent_df = materialize(
        token_counts_df.filter(col("support") >= support_threshold).drop("support")
    )
    tokens_by_frequency = sort_array(collect_list(struct("uses", "token")))["token"]
    pruned_df = (
        lookup(postings_df, frequent_df, ["token"], "uses")
        .groupBy("example", "bad")
        .agg(tokens_by_frequency.alias("tokens"))
    )
    pruned_df = materialize(pruned_df)

    itemsets_df = _frequent_itemsets(
        pruned_df.filter("bad"), support_threshold, max_tokens
    )
    items_df = lookup(
        itemsets_df.withColumn("token", explode("combination")),
        frequent_df,
        ["token"],
        "uses",
    )
    candidates_df = materialize(
        items_df.groupBy("combination").agg(tokens_by_frequency[0].alias("index_token"))
    )
    token_sets_df = pruned_df.groupBy("tokens").agg(
        count("*").alias("uses"), count_if("bad").alias("support")
    )
    scored = matches(token_sets_df, candidates_df).groupBy("combination", "index_token")
    scored = scored.agg(
        F.sum("support").alias("support"),
        (F.sum("support") / F.sum("uses")).alias("confidence"),
    )
    rules_df = materialize(
        scored.filter(
            (col("support") >= support_threshold)
            & (col("confidence") >= min_confidence)
        )
    )

    subsets_df = matches(rules_df.select(col("combination").alias("tokens")), rules_df)
    redundant_df = subsets_df.filter(size("combination") < size("tokens")).select(
        col("tokens").alias("combination")
    )
    return materialize(rules_df.join(redundant_df, "combination", "left_anti"))


def matches(df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Join each row to the rules whose combination is a subset of its ``tokens``, keyed on each rule's rarest token."""
    exploded_df = df.withColumn("index_token", explode("tokens"))
    return exploded_df.join(rules_df, "index_token").filter(
        size(array_except("combination", "tokens")) == 0
    )


def _frequent_itemsets(df: DataFrame, min_count: int, max_tokens: int) -> DataFrame:
    """Return a superset of the itemsets of up to ``max_tokens`` tokens that occur in at least ``min_count`` rows.

    FP-growth has no limit on itemset length, so forty co-occurring tokens would produce a trillion itemsets. To bound
    this, each row is split into chunks, and every combination of ``max_tokens`` chunks becomes a basket. No short
    itemset is missed, but some are overcounted, so the caller must recompute support.
    """
    last_chunk = ceil(size("tokens") / _TOKENS_PER_CHUNK).cast("int") - 1
    baskets_df = df.select(
        "tokens", lit(-1).alias("chunk"), array().cast("array<string>").alias("items")
    )
    for remaining_chunks in reversed(range(max_tokens)):
        min_chunk = col("chunk") + 1
        max_chunk = greatest(min_chunk, last_chunk - remaining_chunks)
        exploded_df = baskets_df.withColumn(
            "chunk", explode(sequence(min_chunk, max_chunk))
        )
        chunk_tokens = F.slice(
            "tokens", col("chunk") * _TOKENS_PER_CHUNK + 1, _TOKENS_PER_CHUNK
        )
        baskets_df = exploded_df.withColumn("items", concat("items", chunk_tokens))
    with cached(baskets_df.select("items")) as transactions_df:
        transaction_count = transactions_df.count()
        if transaction_count < min_count:
            return df.select(col("tokens").alias("combination")).limit(0)
        itemsets_df = (
            FPGrowth(minSupport=(min_count - 0.5) / transaction_count)
            .fit(transactions_df)
            .freqItemsets
        )
        short_itemsets_df = itemsets_df.filter(size("items") <= max_tokens)
        return materialize(
            short_itemsets_df.select(sort_array("items").alias("combination"))
        )
