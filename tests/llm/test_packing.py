import random
import statistics
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.support import documents, edge_case_rows, random_text, sample
from tests.support import physical_plan
from tradelake.llm.packing import AttentionCost, balance, pack_documents
from tradelake.llm.queries import cost_balanced_packing, resolve_tokenizer_path
from tradelake.llm.tokens import ColumnEncoder


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("name", ["byte_bpe_50k", "word_bpe_49k"])
def test_per_word_encoding_matches_full_text_encoding(name):
    tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path().replace("byte_bpe_50k", name)
    )
    rng = random.Random(1)
    fragments = [*"  \n\t aé語'.,", "The", "'s", "12", "<|endoftext|>"]
    for texts in (
        ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(400)],
        [""],
    ):
        ids, offsets = ColumnEncoder(tokenizer.to_str()).encode(pa.array(texts))
        actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


def test_assigns_document_to_lowest_cost_sequence_with_capacity():
    def assign_sequences(cost: AttentionCost) -> list[int]:
        return [
            chunk.sequence
            for chunk in sorted(
                balance([7, 4, 4, 2], 10, cost), key=lambda chunk: chunk.document
            )
        ]

    assert assign_sequences(AttentionCost(linear=1, quadratic=0)) == [0, 1, 1, 0]
    assert assign_sequences(AttentionCost(linear=1, quadratic=1)) == [0, 1, 1, 1]
    assert [chunk.length for chunk in balance([6, 6, 6], 9, AttentionCost())] == [
        6,
        3,
        6,
        3,
    ]


def test_cost_balancing_has_lower_cost_variance_than_token_balancing():
    rng = random.Random(3)
    cost = AttentionCost(quadratic=1 / 100)
    lengths = [min(1_000, int(rng.lognormvariate(4, 1)) + 1) for _ in range(2_000)]

    def compute_cost_stddev(balancing_cost: AttentionCost) -> float:
        totals = Counter()
        for chunk in balance(lengths, 4_096, balancing_cost):
            totals[chunk.sequence] += cost.of(chunk.length)
        return statistics.pstdev(totals.values())

    assert compute_cost_stddev(cost) < compute_cost_stddev(AttentionCost(quadratic=0))


def test_unpacking_returns_every_token_exactly_once(spark, ids_of):
    rows = [(n, random_text(n, n * 7 % 90)) for n in range(80)] + edge_case_rows()
    packed = pack_documents(
        documents(spark, rows),
        resolve_tokenizer_path(),
        capacity=128,
        group_bytes=9_000,
    )
    sequences, actual = packed.collect(), Counter()
    for sequence in sequences:
        ids = np.frombuffer(sequence.token_ids, "<u4").tolist()
        *offsets, total = accumulate(
            (chunk.length for chunk in sequence.pieces), initial=0
        )
        assert [
            chunk.offset for chunk in sequence.pieces
        ] == offsets and total == sequence.n_tokens == len(ids) <= 128
        for doc_id, start, length, doc_tokens, offset in sequence.pieces:
            actual.update(
                (doc_id, doc_tokens, start + pos, ids[offset + pos])
                for pos in range(length)
            )
    encoded = [(doc_id, ids_of(text)) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded
        for token in enumerate(ids)
    )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert "Exchange" not in physical_plan(packed)


def test_packing_ignores_row_order_within_partition_and_handles_empty_input(spark):
    def pack_rows(rows: list[tuple]) -> list:
        return pack_documents(
            documents(spark, rows).coalesce(1), resolve_tokenizer_path(), capacity=16
        ).collect()

    rows = [(n, "the same length") for n in range(20)]
    assert pack_rows(rows) == pack_rows(rows[::-1])
    assert pack_rows([]) == []


def test_query_checksums_chunks_and_minimizes_padding(spark, corpus_dir, ids_of):
    ids_by_doc = {
        doc_id: ids_of(text)
        for doc_id, text in sample(corpus_dir, "documents", "doc_id", "text")
    }
    chunks = sorted(cost_balanced_packing(spark, corpus_dir).collect())
    covered = defaultdict(int)
    for chunk in chunks:
        token_ids = ids_by_doc[chunk.doc_id]
        assert (chunk.start, chunk.doc_tokens) == (
            covered[chunk.doc_id],
            len(token_ids),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            np.array(token_ids[chunk.start : chunk.start + chunk.length], "<u4")
        )
        covered[chunk.doc_id] += chunk.length
    assert covered == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert (
        1_024 * len({chunk.sequence_id for chunk in chunks}) - sum(covered.values())
        < 1_024
    )
