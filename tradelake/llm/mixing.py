"""Mix sources to target weights on a low-discrepancy schedule, using only built-in Spark expressions.

Each source is shuffled and split into blocks of equal word count. The unit interval is divided among the sources
in proportion to their block counts, and slot ``i`` of the schedule is assigned to the source whose range contains
the ``i``-th van der Corput point. A source's ``k``-th slot gets its ``k``-th block. Any contiguous range of slots
therefore stays close to the target proportions: a source's error in blocks grows logarithmically, compared with
square-root growth for random sampling.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    conv,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    lpad,
    monotonically_increasing_id,
    reverse,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tradelake.arguments import require_non_negative, require_positive
from tradelake.llm.rows import document_key, unwrap_rows, wrap_distinct_rows
from tradelake.llm.skew import (
    hint_shuffle_hash,
    lookup,
    shuffle_partitions,
    with_range_slices,
    with_prefix_sums,
)
from tradelake.llm.text import word_count
from tradelake.staging import materialize

WeightingStrategy = Callable[[DataFrame], DataFrame]
"""Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``."""


class Mixture(NamedTuple):
    documents: DataFrame
    """One row per input row: a unique ``row_id``, its key ``doc``, its source as ``origin``, and its ``size``."""
    sources: DataFrame
    """One row per ``origin``: its ``source``, ``n_documents``, ``source_size``, ``weight`` and ``target`` words."""
    schedule: DataFrame
    """The read schedule, to be ordered by ``slot`` and ``offset``. Each row selects ``n_words`` words of ``row_id``,
    starting at ``first_word``, for one ``epoch`` of its ``source``. Slot numbers are not contiguous."""

    def usage(self) -> DataFrame:
        """Return each document with its source statistics and the number of words ``taken``, including repeats."""
        words_taken = self.schedule.groupBy("row_id").agg(
            F.sum("n_words").alias("taken")
        )
        enriched_df = lookup(self.documents, self.sources, ["origin"], "n_documents")
        return enriched_df.join(words_taken, "row_id", "left").fillna({"taken": 0})


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightingStrategy:
    """Return a strategy that assigns weights by source name, using ``default`` for unlisted sources."""
    require_non_negative(weight=min([default, *weights.values()]))

    def assign_weights(sources: DataFrame) -> DataFrame:
        cases = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*cases, lit(float(default))))

    return assign_weights


def cycled_weights(*weights: float) -> WeightingStrategy:
    """Return a strategy that assigns ``weights`` round-robin to sources in code point order, with nulls last."""
    require_non_negative(weight=min(weights))

    def assign_weights(sources: DataFrame) -> DataFrame:
        order = asc_nulls_last("source")
        ranked_df = with_prefix_sums(
            with_range_slices(sources, order), [], [order], rank=lit(1)
        )
        cycle = lit([float(weight) for weight in weights])
        return ranked_df.select(
            *sources.columns,
            get(cycle, (col("rank") % len(weights)).cast("int")).alias("weight"),
        )

    return assign_weights


def mix_sources(
    docs: DataFrame,
    weighting: WeightingStrategy,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1_024,
    seed: int = 0,
) -> Mixture:
    """Schedule ``budget_share`` times the corpus word count, allocated across ``source`` values by weight.

    Each source is capped at ``max_epochs`` epochs, and any shortfall is redistributed to the others by weight.
    Each source supplies its target rounded to whole words, so its last document may be truncated. Null is treated
    as a separate source. Texts with no words are never selected, and duplicate rows count as separate documents.
    The result is deterministic for the given rows and ``seed``, regardless of row order or partitioning.
    """
    require_positive(
        budget_share=budget_share, max_epochs=max_epochs, block_words=block_words
    )
    doc_sizes = docs.select(
        document_key("source"),
        struct("source").alias("origin"),
        word_count("text").alias("size"),
    )
    documents = materialize(
        doc_sizes.withColumn("row_id", monotonically_increasing_id())
    )
    totals = documents.groupBy("origin").agg(
        count("*").alias("n_documents"), F.sum("size").alias("source_size")
    )
    targets = _with_targets(
        weighting(totals.withColumn("source", col("origin.source"))),
        budget_share,
        max_epochs,
    )
    quotas = targets.withColumn("quota", F.round("target").cast("long"))
    quotas = quotas.withColumn("n_blocks", _ceil_div(col("quota"), block_words))
    sources = materialize(
        with_prefix_sums(
            quotas, [], _saturation_order(), first_point=col("n_blocks")
        ).drop("slice")
    )

    blocks = _build_shuffled_blocks(documents, sources, block_words, seed)
    schedule = blocks.join(_rank_slots(sources), ["first_point", "block"])
    return Mixture(
        documents,
        sources.select(
            "origin", "source", "n_documents", "source_size", "weight", "target"
        ),
        schedule.select(
            "slot",
            "offset",
            "source",
            "row_id",
            "doc",
            "size",
            "epoch",
            "first_word",
            "n_words",
        ),
    )


def materialize_mixture(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return the mixture as whole documents, emitting each input row once per epoch that uses at least half of it.

    Rows with the same ID, text and source are interchangeable.
    """
    epoch_usage = mixture.schedule.groupBy("doc", "row_id", "epoch", "size").agg(
        F.sum("n_words").alias("taken")
    )
    use_counts = (
        epoch_usage.filter("2 * taken >= size")
        .groupBy("doc")
        .agg(count("*").alias("uses"))
    )
    selected_df = wrap_distinct_rows(docs, "source").join(
        hint_shuffle_hash(use_counts), "doc"
    )
    return unwrap_rows(selected_df.withColumn("use", explode(sequence(lit(1), "uses"))))


def van_der_corput(index: Column, bits: int) -> Column:
    """Return the van der Corput point at ``index``, scaled by ``2 ** bits``, by reversing the bits of the index."""
    return conv(reverse(lpad(F.bin(index), bits, "0")), 2, 10).cast("long")


def _saturation_order() -> list[Column]:
    """Return the sort order in which sources reach their caps as the budget grows."""
    return [try_divide("source_size", "weight").asc_nulls_last(), col("origin")]


def _with_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Add each source's ``target`` word count, allocating the budget by non-iterative water-filling.

    For each source, assume all preceding sources are capped and divide the remaining budget by the remaining
    weight. The fill level is the maximum of these ratios.
    """
    cap = col("source_size") * max_epochs
    weight = col("weight")
    order = _saturation_order()
    sliced_df = with_range_slices(materialize(sources), *order)
    total_words, total_weight = sliced_df.select(
        zeroifnull(F.sum("source_size")), zeroifnull(F.sum(weight))
    ).first()
    prefix_sums = with_prefix_sums(
        sliced_df.filter(weight > 0), [], order, caps=cap, weights=weight
    )
    words_per_weight = try_divide(
        budget_share * total_words - col("caps"), total_weight - col("weights")
    )
    (fill_level,) = prefix_sums.select(zeroifnull(F.max(words_per_weight))).first()
    return sliced_df.withColumn(
        "target", least(cap.cast("double"), weight * fill_level)
    )


def _rank_slots(sources: DataFrame) -> DataFrame:
    """Return each ``slot`` with its source's ``first_point`` and its rank within that source as ``block``.

    The first ``2 ** bits`` points are a permutation of ``range(2 ** bits)``, so a source gets exactly one slot per
    block. Points beyond the last source are dropped. The range join of points to sources uses equal-width bins.
    """
    spark = sources.sparkSession
    n_points, n_sources = sources.select(
        zeroifnull(F.sum("n_blocks")), count("*")
    ).first()
    bits = max(1, (n_points - 1).bit_length())
    n_slices = _num_slices(sources)
    bin_width = n_points // max(n_slices, n_sources) + 1
    first_point = col("first_point")
    last_point = col("first_point") + col("n_blocks") - 1
    bins = explode(
        sequence(_div(first_point, bin_width), _div(last_point, bin_width))
    ).alias("cell")
    source_ranges = sources.filter("n_blocks > 0").select(
        "first_point", "n_blocks", bins
    )

    points = spark.range(1 << bits).select(
        col("id").alias("slot"), van_der_corput(col("id"), bits).alias("point")
    )
    slots = points.withColumn("cell", _div(col("point"), bin_width)).join(
        source_ranges, "cell"
    )
    slots = slots.filter(col("point").between(first_point, last_point))
    sliced_df = slots.select(
        "slot",
        "first_point",
        _div(col("slot"), (1 << bits) // n_slices + 1).alias("slice"),
    )
    return with_prefix_sums(sliced_df, ["first_point"], ["slot"], block=lit(1)).drop(
        "slice"
    )


def _build_shuffled_blocks(
    documents: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Concatenate each source's documents up to its quota, reshuffling every epoch, and split them into blocks."""
    eligible_df = lookup(
        documents.filter("size > 0"),
        sources.filter("quota > 0"),
        ["origin"],
        "n_documents",
    )
    epochs = sequence(lit(0), _ceil_div(col("quota"), col("source_size")) - 1)
    epoch_docs = eligible_df.withColumn("epoch", explode(epochs))
    epoch_docs = epoch_docs.withColumn(
        "draw", shiftrightunsigned(xxhash64(lit(seed), "epoch", "doc"), 32)
    )
    n_slices = _num_slices(documents)
    sliced_df = materialize(
        epoch_docs.withColumn(
            "slice", col("epoch") * n_slices + shiftright(col("draw") * n_slices, 32)
        )
    )
    doc_offsets = with_prefix_sums(
        sliced_df, ["first_point"], ["draw", "doc", "row_id"], start=col("size")
    )

    start = col("start")
    end = least(col("start") + col("size"), "quota")
    block_ids = sequence(_div(start, block_words), _div(end - 1, block_words))
    block_start = col("block") * block_words
    chunk_start = greatest(start, block_start)
    chunk_end = least(end, block_start + block_words)
    chunks = doc_offsets.filter("start < quota").withColumn("block", explode(block_ids))
    return chunks.withColumns(
        {
            "offset": chunk_start - block_start,
            "first_word": chunk_start - start,
            "n_words": chunk_end - chunk_start,
        }
    )


def _num_slices(df: DataFrame) -> int:
    """Return a slice count large enough to spread a single source about evenly across all tasks."""
    return 4 * shuffle_partitions(df)


def _div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _ceil_div(dividend: Column, divisor: Column | int) -> Column:
    return _div(dividend + divisor - 1, divisor)
