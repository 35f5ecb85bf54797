import math
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    documents,
    lower_ascii,
    edge_case_rows,
    random_text,
    sample,
    split,
)
from tests.support import assert_same_rows, collect_sorted_tuples
from tradelake.llm import bit_models, context_mixing, unigram
from tradelake.llm.arrays import by_bytes
from tradelake.llm.context_mixing import score_texts, train_context_model
from tradelake.llm.queries import language_model_scores
from tradelake.llm.unigram import count_tokens, score_unigrams

ORDERS = (2, 4)
TRAINING = [
    (n, " ".join(random_text(n * word % 37, 1) for word in range(80)).title())
    for n in range(60)
]


def reference_unigram_scores(training: list[tuple], rows: list[tuple]) -> list[tuple]:
    def tokenize(text: str | None) -> list:
        return [*split(lower_ascii(text)), None]

    counts = Counter(token for _, text in training for token in tokenize(text))
    total = counts.total() + 0.1 * (len(counts) + 1)
    return [
        (
            doc_id,
            len(tokenize(text)),
            sum(token in counts for token in tokenize(text)),
            counts.total(),
            sum(math.log10((counts[token] + 0.1) / total) for token in tokenize(text)),
        )
        for doc_id, text in rows
    ]


@pytest.fixture(scope="module")
def contexts():
    batches = bit_models.count_bytes(pa.array([text for _, text in TRAINING]), ORDERS)
    context, byte, count = (
        column.to_numpy()
        for column in pa.Table.from_batches(batches).sort_by("context").columns
    )
    assert count.sum() == (len(ORDERS) + 1) * sum(
        len(text.encode()) + 1 for _, text in TRAINING
    )
    keys, starts = np.unique(context, return_index=True)
    return pa.table(
        {
            "context": keys,
            **bit_models.compute_context_odds(
                byte, count, np.append(starts, len(context))
            ),
        }
    )


@pytest.fixture(scope="module")
def table(contexts):
    return bit_models.ContextLookupTable(contexts)


def bits(table: bit_models.ContextLookupTable, *texts: str) -> np.ndarray:
    return bit_models.compute_code_lengths(pa.array(texts), ORDERS, table)


def measure_memory(func: Callable[[], object]) -> tuple[int, int]:
    """Return the retained and peak bytes that Python and NumPy allocate for a call to ``func``."""
    results = [func()]
    # Measure only the second call, because the first may import modules.
    tracemalloc.start()
    try:
        results.append(func())
        return tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize(
    ("training", "broadcast_words"),
    [(TRAINING + edge_case_rows(50), 5), ([], 5)],
    ids=["some", "none"],
)
def test_unigram_scores_match_reference(spark, training, broadcast_words):
    rows = [*TRAINING[:5], (70, "  x" + "y" * 100), *edge_case_rows()]
    scored = score_unigrams(
        documents(spark, rows),
        count_tokens(documents(spark, training)),
        0.1,
        broadcast_words,
    )
    actual = collect_sorted_tuples(
        scored, "doc.id", "n_tokens", "n_known", "train_tokens", "score"
    )
    assert_same_rows(actual, reference_unigram_scores(training, rows))


@pytest.mark.parametrize("before", [b"\0" * 8, TRAINING[1][1].encode().lower()[:8]])
def test_next_byte_probabilities_sum_to_one(table, before):
    steps = np.array([[*before, byte] for byte in range(256)], np.uint8)
    mixers = bit_models._Mixers(256, len(ORDERS) + 1)
    mixers.bends += 0.2
    code_lengths = mixers.code(
        np.ascontiguousarray(bit_models._look_up_predictions(steps, ORDERS, table))
    )
    assert np.sum(2.0**-code_lengths) == pytest.approx(1, abs=1e-4)


def test_in_domain_text_compresses_well_and_mixer_adapts_to_out_of_domain_text(
    table, monkeypatch
):
    in_domain = " ".join(random_text(word * word % 37, 1) for word in range(900))
    out_of_domain = random_text("strange", 900)
    adaptive = bits(table, in_domain, out_of_domain)
    assert adaptive[0] / len(in_domain) < 2 < 4 < adaptive[1] / len(out_of_domain)
    monkeypatch.setattr(bit_models, "_MIXER_RATE", 0)
    refined_only = bits(table, in_domain, out_of_domain)
    monkeypatch.setattr(bit_models, "_REFINER_RATE", 0)
    assert adaptive[1] < refined_only[1] < bits(table, out_of_domain)[0]


@pytest.mark.parametrize("broadcast_bytes", [0, 5_000, 1 << 20])
def test_spark_training_and_per_text_scores_match_local_model(
    spark, contexts, table, broadcast_bytes
):
    model = train_context_model(documents(spark, TRAINING), ORDERS)
    assert (
        model.contexts.drop("uses").toArrow().sort_by("context").to_pylist()
        == contexts.to_pylist()
    )
    rows = TRAINING * 7 + edge_case_rows()
    actual = collect_sorted_tuples(
        score_texts(documents(spark, rows), model, broadcast_bytes), "doc.id", "score"
    )
    local_scores = {
        text: -math.log10(2) * bits(table, text or "")[0] for _, text in set(rows)
    }
    expected = sorted(
        ((doc_id, local_scores[text]) for doc_id, text in rows),
        key=lambda row: (row[0] is not None, row),
    )
    assert [score for _, score in actual] == pytest.approx(
        [score for _, score in expected], rel=1e-6
    )


def test_predictions_are_cached_for_repeated_histories(contexts, monkeypatch):
    table = bit_models.ContextLookupTable(contexts)
    lookup_counts = []
    predict = table.predict
    texts = [text for _, text in TRAINING] * 40
    monkeypatch.setattr(
        table,
        "predict",
        lambda keys, current: lookup_counts.append(len(keys)) or predict(keys, current),
    )
    bits(table, *texts)
    assert 0 < sum(lookup_counts) < sum(map(len, texts)) / 4


@pytest.mark.parametrize("orders", [ORDERS, (0,), (2, 4, 8)])
def test_cached_predictions_are_correct_despite_slot_collisions(
    contexts, monkeypatch, orders
):
    monkeypatch.setattr(bit_models, "_REMEMBERED_BITS", 8)
    table = bit_models.ContextLookupTable(contexts)
    data = (
        bytes(8)
        + f"{TRAINING[1][1].lower()} unübersehbarkeiten\0\0\0\0\0 {random_text('other', 50)}".encode()
    )
    steps = np.array(
        [list(data[pos - 8 : pos + 1]) for pos in range(8, len(data))], np.uint8
    )

    def predict_uncached(model_number: int, order: int | None) -> np.ndarray:
        histories = [step[:8].tobytes() for step in steps]
        suffixes = [
            (
                re.split(rb"[\x00- ]", history)[-1]
                if order is None
                else history[8 - order :]
            )
            for history in histories
        ]
        keys = [
            (int.from_bytes(suffix, "little") + model_number * 0x0123456789ABCDEF)
            % 2**64
            for suffix in suffixes
        ]
        return table.predict(np.array(keys, np.uint64), steps[:, 8])

    expected = [
        predict_uncached(model_number, order)
        for model_number, order in enumerate([*orders, None], 1)
    ]
    for _ in range(2):
        assert np.array_equal(
            bit_models._look_up_predictions(steps, orders, table)[..., 0], expected
        )


def test_scores_are_independent_of_blocks_and_shards(spark, table, monkeypatch):
    monkeypatch.setattr(context_mixing, "_LOOKUPS_PER_SHARD", 100)
    docs = documents(spark, TRAINING).repartition(5)
    actual = collect_sorted_tuples(
        score_texts(docs, train_context_model(docs, ORDERS), 0), "doc.id", "score"
    )
    expected = -math.log10(2) * bits(table, *(text for _, text in TRAINING))
    assert [score for _, score in actual] == pytest.approx(expected, rel=1e-9)


def test_lookup_table_uses_less_than_twice_its_input_memory(contexts):
    retained_bytes, _ = measure_memory(lambda: bit_models.ContextLookupTable(contexts))
    assert retained_bytes < 2 * contexts.nbytes


def test_count_bytes_does_not_copy_entire_input(monkeypatch):
    monkeypatch.setattr(bit_models, "_COUNTED_AT_ONCE", 1 << 15)
    monkeypatch.setattr(bit_models, "_HELD_COUNT_BYTES", 80 << 14)
    texts = pa.array([text for _, text in TRAINING] * 300)
    _, peak_bytes = measure_memory(lambda: list(bit_models.count_bytes(texts, ORDERS)))
    assert peak_bytes < texts.nbytes / 2


def test_task_input_batches_are_bounded_in_size(spark, tmp_path, monkeypatch):
    def by_bytes_with_size_check(batches, column, size):
        for batch in batches:
            if batch.nbytes > 5_000_000:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield from by_bytes([batch], column, size)

    monkeypatch.setattr(context_mixing, "by_bytes", by_bytes_with_size_check)
    monkeypatch.setattr(unigram, "by_bytes", by_bytes_with_size_check)
    docs = spark.range(0, 800, 1, 1).selectExpr(
        "id AS doc_id", "repeat('made up text ', 800) AS text"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted_tuples(
        language_model_scores(spark, str(tmp_path)), "doc_id", "n_known"
    ) == [(n, 2401) for n in range(800)]


def test_varied_texts_produce_smaller_scoring_blocks(monkeypatch):
    monkeypatch.setattr(context_mixing, "_BLOCK_HISTORIES", 2_000)
    identical = [random_text(0, 100)] * 40
    varied = [random_text(n, 100) for n in range(40)]
    assert (
        len(
            list(
                context_mixing._iter_scoring_blocks(
                    [pa.record_batch({"text": identical})], ORDERS
                )
            )
        )
        == 1
    )
    blocks = list(
        context_mixing._iter_scoring_blocks([pa.record_batch({"text": varied})], ORDERS)
    )
    assert [text for block, _ in blocks for text in block["text"].to_pylist()] == varied
    assert max(len(histories) for _, histories in blocks) <= 2_000


def test_results_are_independent_of_batch_and_buffer_sizes(
    spark, contexts, table, monkeypatch
):
    rows = TRAINING + edge_case_rows(500)
    local_scores = [
        (doc_id, -math.log10(2) * bits(table, text or "")[0]) for doc_id, text in rows
    ]
    size_overrides = {
        unigram: {
            "_PIECE_BYTES": 1_000,
            "_COUNTED_BYTES": 3_000,
            "_SCORED_BYTES": 3_000,
        },
        bit_models: {"_COUNTED_AT_ONCE": 700, "_HELD_COUNT_BYTES": 10_000},
        context_mixing: {
            "_PIECE_BYTES": 1_000,
            "_BLOCK_BYTES": 5_000,
            "_BLOCK_HISTORIES": 1_000,
            "_ODDS_AT_ONCE": 3,
        },
    }
    for module, values in size_overrides.items():
        for name, value in values.items():
            monkeypatch.setattr(module, name, value)
    training = documents(spark, TRAINING)
    docs = documents(spark, rows)
    model = train_context_model(training, ORDERS)
    assert (
        model.contexts.drop("uses").toArrow().sort_by("context").to_pylist()
        == contexts.to_pylist()
    )
    assert_same_rows(
        collect_sorted_tuples(score_texts(docs, model, 5_000), "doc.id", "score"),
        local_scores,
    )
    scored = score_unigrams(docs, count_tokens(training), 0.1, 5)
    actual = collect_sorted_tuples(
        scored, "doc.id", "n_tokens", "n_known", "train_tokens", "score"
    )
    assert_same_rows(actual, reference_unigram_scores(TRAINING, rows))


def test_each_context_is_counted_separately(spark):
    rows = edge_case_rows(2_000)
    next_nibbles = defaultdict(list)
    for _, text in rows:
        data = bytes(8) + lower_ascii(text).encode() + b"\xff"
        for pos in range(8, len(data)):
            word = re.split(rb"[\x00- ]", data[pos - 8 : pos])[-1]
            for context in enumerate([data[pos - 2 : pos], data[pos - 4 : pos], word]):
                next_nibbles[context].append(divmod(data[pos], 16))

    def compute_odds(nibbles: list[tuple]) -> bytes:
        highs = [high for high, _ in nibbles]
        slots = [
            highs,
            *(
                [low for high, low in nibbles if high == prefix]
                for prefix in sorted(set(highs))
            ),
        ]
        return bit_models.compute_log_odds(
            np.array([np.bincount(slot, minlength=16) for slot in slots])
        ).tobytes()

    actual = train_context_model(documents(spark, rows), ORDERS).contexts.collect()
    expected = Counter(
        (len(nibbles), compute_odds(nibbles)) for nibbles in next_nibbles.values()
    )
    assert Counter((row.uses, bytes(row.odds)) for row in actual) == expected


def test_unseen_contexts_predict_uniformly_in_large_model(spark):
    model = train_context_model(
        documents(spark, [(n, random_text(n, 10_000)) for n in range(6)])
    )
    digits = "".join(map(str, range(1_000)))
    scores = dict(
        collect_sorted_tuples(
            score_texts(documents(spark, [(1, "0"), (2, digits)]), model),
            "doc.id",
            "score",
        )
    )
    assert (scores[1] - scores[2]) / math.log10(2) == pytest.approx(
        8 * (len(digits) - 1), abs=0.01
    )


def test_untrained_model_scores_eight_bits_per_byte(spark):
    model = train_context_model(documents(spark, []), ORDERS)
    assert collect_sorted_tuples(
        score_texts(documents(spark, [(1, None), (2, "abc")]), model), "bits_per_byte"
    ) == [(8,), (8,)]
    assert score_texts(documents(spark, []), model).collect() == []


def test_query_outperforms_zlib_on_held_out_texts(spark, corpus_dir):
    rows = sample(corpus_dir, "documents", "doc_id", "text")
    held_out = {
        doc_id: text
        for doc_id, text in rows
        if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    scores = language_model_scores(spark, corpus_dir).collect()
    expected = reference_unigram_scores(
        [row for row in rows if row[0] not in held_out], rows
    )
    assert_same_rows([(row.doc_id, *row[2:6]) for row in scores], expected)
    assert {row.doc_id for row in scores if row.held_out} == held_out.keys()
    held_out_bits = -sum(row.score for row in scores if row.held_out) / math.log10(2)
    assert held_out_bits < 8 * sum(
        len(zlib.compress(lower_ascii(text).encode(), 9)) for text in held_out.values()
    )
