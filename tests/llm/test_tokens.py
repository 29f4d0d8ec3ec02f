"""Tests for token counting and batch packing."""

import os
import random
from collections import defaultdict
from itertools import combinations
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from changeflow.errors import ConfigError
from changeflow.llm.packing import (
    BatchingConfig,
    optimal_bucket_boundaries,
    pack_into_batches,
)
from changeflow.llm.token_counts import TokenCounter, Vocabulary, count_tokens
from changeflow.session import create_small_df
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text

# Fragments used to generate edge-case texts.
TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\r",
    "\u00a0",
    "\u2003",
    "\u3000",
    "\u0085",
    "\u0301",
    "▁",
    "'s",
    "'",
    "a",
    "Σ",
    "İ",
]
TEXT_FRAGMENTS += [
    "é",
    "the",
    "7",
    ".",
    "漢",
    "🙂",
    "\x00",
    "\x1c",
    "<|endoftext|>",
    "<s>",
]


@pytest.fixture(
    scope="module",
    params=["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"],
)
def tokenizer(request):
    """Return a vocabulary, its TokenCounter, and a reference counter that runs the library on unsplit text."""
    path = str(Path(os.environ["TOKENIZER_DIR"], request.param))
    vocabulary = Vocabulary.load(request.param)
    if path.endswith(".json"):
        hf_tokenizer = Tokenizer.from_file(path)
        return (
            vocabulary,
            TokenCounter(vocabulary),
            lambda text: len(hf_tokenizer.encode(text or "", add_special_tokens=False)),
        )
    processor = SentencePieceProcessor(model_file=path)
    return (
        vocabulary,
        TokenCounter(vocabulary),
        lambda text: len(processor.encode(text or "")),
    )


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
        max_size=8,
    )
)
def test_splitting_preserves_token_counts(tokenizer, texts):
    _, counter, reference_count = tokenizer
    assert counter.splits_texts
    assert counter.count(pa.array(texts, pa.string())).tolist() == list(
        map(reference_count, texts)
    )


def test_counts_match_reference_for_edge_case_and_long_texts(spark, tokenizer):
    vocabulary, _, reference_count = tokenizer
    texts = [*EDGE_CASE_TEXTS, generate_text(60_000, 1), "a<|endoftext|>b"]
    assert collect_by_id(
        count_tokens(documents(spark, texts), vocabulary), "n_tokens"
    ) == dict(enumerate(map(reference_count, texts)))


def test_texts_are_not_split_when_tokens_span_spaces():
    phrase_tokenizer = Tokenizer(models.WordLevel({"?": 0, "x y": 1}, unk_token="?"))
    assert TokenCounter(Vocabulary(".json", phrase_tokenizer.to_str().encode())).count(
        pa.array(["x y", None])
    ).tolist() == [1, 0]


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**6), max_size=9),
    st.integers(1, 4),
)
def test_bucket_boundaries_minimize_padding(histogram, n_buckets):
    def count_padded_tokens(boundaries) -> float:
        return sum(
            count
            * min((bound for bound in boundaries if bound >= length), default=1e18)
            for length, count in histogram.items()
        )

    boundaries = optimal_bucket_boundaries(histogram, n_buckets)
    assert len(boundaries) <= n_buckets
    assert count_padded_tokens(boundaries) == min(
        map(
            count_padded_tokens, combinations(histogram, min(n_buckets, len(histogram)))
        )
    )


def test_packing_assigns_each_token_once_and_fills_batches(spark):
    rng = random.Random(1)
    lengths = [
        None,
        0,
        -3,
        100,
        101,
        25_000,
        *[7] * 700,
        *(rng.randrange(1, 150) for _ in range(900)),
    ]
    df = create_small_df(spark, enumerate(lengths), "doc_id long, n_tokens int")
    config = BatchingConfig(100, 4, 450)
    rows = pack_into_batches(df, config).orderBy("doc_id", "piece").collect()
    assert (
        rows
        == pack_into_batches(df.repartition(5), config)
        .orderBy("doc_id", "piece")
        .collect()
    )

    assert [tuple(row)[1:] for row in rows[:3]] == [
        (0, 0, 0, None, None, None, None)
    ] * 3
    packed_tokens = defaultdict(int)
    batches = defaultdict(list)
    boundaries = sorted({row.padded_length for row in rows[3:]})
    for row in rows[3:]:
        assert row.first_token == packed_tokens[row.doc_id]
        assert (
            row.padded_length
            == boundaries[row.bucket]
            == min(bound for bound in boundaries if bound >= row.n_tokens)
        )
        packed_tokens[row.doc_id] += row.n_tokens
        batches[row.batch_id, row.padded_length].append(row.slot)
    assert list(packed_tokens.values()) == lengths[3:] and len(boundaries) == 4
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    assert all(
        sorted(slots) == list(range(min(len(slots), 450 // length)))
        for (_, length), slots in batches.items()
    )
    assert (
        sum(len(slots) < 450 // length for (_, length), slots in batches.items()) <= 4
    )


def test_rejects_token_budget_below_max_length():
    with pytest.raises(ConfigError):
        BatchingConfig(max_length=100, token_budget=99)
