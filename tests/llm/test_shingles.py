import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm import support
from tradelake.llm.shingles import letters_and_digits, not_white_space, shingles, xxh64


def test_xxh64_matches_xxhash_library_across_input_lengths():
    data = random.Random(0).randbytes(400)
    lengths = np.arange(330)
    actual = xxh64(np.frombuffer(data, np.uint8), lengths % 7, lengths % 7 + lengths)
    assert actual.tolist() == [
        xxhash.xxh64_intdigest(data[n % 7 : n % 7 + n], seed=42) for n in lengths
    ]


@pytest.mark.parametrize(
    ("in_word", "pattern"),
    [(not_white_space, r"[^ \t-\r]+"), (letters_and_digits, r"[^\W_]+")],
)
@pytest.mark.parametrize("size", [1, 4])
def test_shingle_hashes_match_reference(size, in_word, pattern):
    rng = random.Random(size)
    texts = [
        "".join(rng.choices("aZ09é語 \n\t\u00a0“_@`", k=length))
        for length in [*range(60), 0, 300_000, 5]
    ]
    actual = shingles(pa.array(texts), size, in_word)
    tokenized_texts = [re.findall(pattern, text) for text in texts]
    expected = [
        [
            xxhash.xxh64_intdigest(shingle.encode(), seed=42)
            for shingle in support.shingles(words, size)
        ]
        for words in tokenized_texts
    ]
    assert [
        doc_hashes.tolist()
        for doc_hashes in np.split(actual.hashes.view(np.uint64), actual.offsets[1:-1])
    ] == expected
    assert actual.n_words.tolist() == list(map(len, tokenized_texts))
