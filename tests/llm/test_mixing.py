from collections import Counter, defaultdict
from itertools import accumulate, cycle

import pytest

from tests.llm.support import (
    documents,
    edge_case_rows,
    random_text,
    sample,
    split,
    count_text_shuffles,
)
from tests.support import assert_same_rows, settings, collect_sorted_tuples
from tradelake.llm.mixing import (
    cycled_weights,
    mix_sources,
    materialize_mixture,
    named_weights,
)
from tradelake.llm.queries import source_mixing

BLOCK_WORDS = 16
SOURCES = ["hot"] * 6 + ["Z", "a", "\uffff", "\U00010000"]
ROWS = [
    *[
        (n, random_text(n, 5 + n % 40), "en", SOURCES[n % len(SOURCES)])
        for n in range(300)
    ],
    *[(doc_id, text, None, None) for doc_id, text in edge_case_rows(3_000)],
    (400, "just four words here", "en", "tiny"),
    (401, "", "en", "silent"),
]


def reference_source_targets(rows: list[tuple]) -> tuple[Counter, dict]:
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split(text))
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((1, 2, 3))
        )
    )
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        over_cap = {
            source: 3 * sizes[source]
            for source in uncapped
            if scale * uncapped[source] > 3 * sizes[source]
        }
        if not over_cap:
            return sizes, capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= over_cap


def assert_meets_targets(usage: list, rows: list[tuple]) -> None:
    sizes, targets = reference_source_targets(rows)
    expected = [
        (doc_id, len(split(text)), sizes[source], float(targets[source]))
        for doc_id, text, _, source in rows
    ]
    assert_same_rows([row[:4] for row in usage], expected)
    sampled_words = Counter()
    for row in usage:
        assert 0 <= row.taken <= 3 * row.size
        sampled_words[row.source] += row.taken
    assert sampled_words == pytest.approx(targets, abs=0.5)


@pytest.fixture(scope="module")
def mixture(spark):
    return mix_sources(
        documents(spark, ROWS), cycled_weights(1, 2, 3), block_words=BLOCK_WORDS
    )


@pytest.fixture(scope="module")
def schedule(mixture):
    return sorted(
        mixture.schedule.drop("row_id").collect(),
        key=lambda chunk: (chunk.slot, chunk.offset),
    )


def test_each_source_meets_its_target(mixture):
    usage = mixture.usage().select(
        "doc.id", "size", "source_size", "target", "taken", "source"
    )
    assert_meets_targets(usage.collect(), ROWS)


def test_blocks_have_equal_size_and_every_prefix_has_target_proportions(schedule):
    chunks_by_slot = defaultdict(list)
    for chunk in schedule:
        chunks_by_slot[chunk.slot].append(chunk)
    partial_blocks = Counter()
    for chunks in chunks_by_slot.values():
        *offsets, total = accumulate((chunk.n_words for chunk in chunks), initial=0)
        assert [chunk.offset for chunk in chunks] == offsets and len(
            {chunk.source for chunk in chunks}
        ) == 1
        partial_blocks[chunks[0].source] += total != BLOCK_WORDS
    assert max(partial_blocks.values()) <= 1
    slot_sources = [chunks[0].source for chunks in chunks_by_slot.values()]
    for source, n_blocks in Counter(slot_sources).items():
        running_counts = accumulate(
            slot_source == source for slot_source in slot_sources
        )
        assert (
            max(
                abs(count - n_blocks * pos / len(slot_sources))
                for pos, count in enumerate(running_counts, 1)
            )
            < 4
        )


def test_mixture_is_independent_of_row_order_and_partitioning(spark, schedule):
    three_partitions = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, three_partitions):
        remixed = mix_sources(
            documents(spark, ROWS[::-1]),
            cycled_weights(1, 2, 3),
            block_words=BLOCK_WORDS,
        )
        assert_same_rows(remixed.schedule.drop("row_id").collect(), schedule)


def test_whole_documents_are_upsampled_or_dropped(spark):
    docs = documents(
        spark,
        [(1, "a b", "en", "up")] * 2
        + [(2, "c " * 20, "en", "off"), (None, "d", None, None)],
    )
    mixed = materialize_mixture(
        docs, mix_sources(docs, named_weights({"up": 1, None: 1}), max_epochs=2)
    )
    assert mixed.dtypes == docs.dtypes
    assert (
        collect_sorted_tuples(mixed, "doc_id", "text", "size")
        == [(None, "d", "theirs")] * 2 + [(1, "a b", "theirs")] * 4
    )
    assert count_text_shuffles(mixed) == 1


def test_empty_input_returns_empty_mixture(spark):
    assert (
        mix_sources(documents(spark, []), cycled_weights(1, 2)).usage().collect() == []
    )


def test_query_meets_source_targets(spark, corpus_dir):
    rows = sample(corpus_dir, "documents", "doc_id", "text", "lang", "source")
    assert_meets_targets(source_mixing(spark, corpus_dir).collect(), rows)
