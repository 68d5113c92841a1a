"""Tests that automaton-based BPE encoding and decoding match sequential merging and the tokenizers library."""

import hashlib
import json
import os
import random
import struct
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from foliomark.llm import bpe, queries
from foliomark.llm.token_automaton import TokenAutomaton
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import evaluate, generate_text

FRAGMENTS = [
    *"aA'sé1!. \n\t\x00\x1c\x85\xa0̸́ 　<=İΣßẞ中🙂",
    "'ll",
    "the",
    "<|endoftext|>",
    "</w>",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request) -> tuple[bpe.Tokenizer, tokenizers.Tokenizer]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    return bpe.load_tokenizer(path), tokenizers.Tokenizer.from_file(path)


def apply_merges_sequentially(word: list[int], merges: list[tuple]) -> list[int]:
    for left, right, merged in merges:
        for i in range(len(word)):
            if word[i : i + 2] == [left, right]:
                word[i : i + 2] = [merged]
    return word


@pytest.mark.parametrize("seed", range(25))
def test_automaton_matches_sequential_merges_on_all_short_words(seed):
    rng, pairs = random.Random(seed), []
    while len(pairs) < 14:
        pair = (rng.randrange(2 + len(pairs)), rng.randrange(2 + len(pairs) // 2))[
            :: rng.choice([1, -1])
        ]
        if pair not in pairs:
            pairs.append(pair)
    merges = [(*pair, 2 + rank) for rank, pair in enumerate(pairs)]
    words = [
        list(word) for length in range(10) for word in product((0, 1), repeat=length)
    ]
    automaton = TokenAutomaton([0, 1], merges)
    for batch in (words, rng.sample(words, 9)):
        tokens, offsets = automaton.encode(
            np.array(sum(batch, [])), np.cumsum([0, *map(len, batch)])
        )
        actual = [tokens[start:end].tolist() for start, end in pairwise(offsets)]
        assert actual == [
            apply_merges_sequentially(list(word), merges) for word in batch
        ]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=30).map(
            "".join
        ),
        min_size=1,
    )
)
def test_encode_and_decode_match_reference_tokenizer(both, texts):
    tokenizer, reference = both
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids = tokenizer.encode(pa.array(["skipped", *texts])[1:])
    assert ids.to_pylist() == expected
    assert tokenizer.decode(ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


def test_spark_encode_and_decode_handle_edge_cases(spark, both):
    tokenizer, reference = both
    texts = [
        None,
        "",
        "same",
        "same",
        "a" * 50_001,
        generate_text(1, 100_000),
        "<|endof",
        "text|>",
    ]
    expected = [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert evaluate(spark, lambda text: bpe.encode(text, tokenizer), texts) == expected
    assert evaluate(spark, lambda text: bpe.encode(text, tokenizer), []) == []
    decoded = evaluate(
        spark,
        lambda ids: bpe.decode(ids, tokenizer),
        [None, [], [500, None, -1, 10**6, 160]],
        "array<int>",
    )
    assert decoded == ["", "", reference.decode([500, 160])]


def test_token_digests_match_reference_on_sample_data(spark, sample_data):
    reference = tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    expected = []
    for doc_id, text in collect_sorted_rows(
        spark.read.parquet(f"{sample_data}/documents.parquet"), "doc_id", "text"
    ):
        ids = reference.encode(text, add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert collect_sorted_rows(queries.token_digests(spark, sample_data)) == expected


def test_rejects_unsupported_normalizer_and_out_of_order_merges():
    spec = json.loads(
        Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE).read_text("utf-8")
    )
    with pytest.raises(ValueError, match="normalizer"):
        bpe.Tokenizer(json.dumps(spec | {"normalizer": {"type": "NFKC"}}))
    with pytest.raises(ValueError, match="made before"):
        TokenAutomaton([0, 1], [(0, 3, 2), (0, 1, 3)])
