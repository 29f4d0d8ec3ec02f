"""Tests for benchmark decontamination and repeated span removal."""

import os
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from changeflow.llm.decontamination import find_contamination
from changeflow.llm.repeated_spans import remove_repeats
from changeflow.llm.run_length_index import RunLengthIndex
from changeflow.session import create_small_df
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    generate_text,
    words,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def test_finds_contamination_from_long_short_and_edge_case_items(spark, either_join):
    item_words = words(30, 1)
    benchmark_items = [
        (10, " ".join(item_words)),
        (9, " ".join(item_words[5:25])),
        (2, "Two, words!"),
        (3, "école"),
        (None, "x"),
        (4, "ab " * 20),
    ]
    benchmark_items += [
        (5, None),
        (6, "?!"),
        (7, generate_text(12, 2)),
        (8, "never seen anywhere"),
        benchmark_items[0],
    ]
    texts = [
        " ".join(item_words[:12]),
        "; ".join(item_words[:13]).upper(),
        " ".join([*words(247, 3), *item_words[17:]]),
        " ".join([*words(248, 3), *item_words[17:]]),
        " ".join([*item_words[3:20], "gap", *item_words, *item_words[::-1]]),
        f"{generate_text(60_000, 4)} {generate_text(12, 2)}",
        "ÉCOLE",
        *EDGE_CASE_TEXTS,
    ]
    result_df = find_contamination(
        documents(spark, texts),
        create_small_df(spark, benchmark_items, BENCHMARK_SCHEMA),
    )
    expected = brute_force.contamination(dict(enumerate(texts)), benchmark_items)
    assert [expected[doc_id][3] for doc_id in range(7)] == [
        False,
        True,
        True,
        False,
        True,
        False,
        False,
    ]
    assert (
        collect_by_id(result_df, "n_words", "n_hit", "item_ids", "contaminated")
        == expected
    )
    assert collect_by_id(result_df, "spans")[2] == [(247, 13)]


@given(st.lists(st.integers(1, 3), max_size=60))
def test_matching_statistics_agree_with_brute_force(symbols):
    text = [*symbols, 0]
    expected = [
        max(
            (
                len(os.path.commonprefix([text[i:], text[j:]]))
                for j in range(len(text))
                if j != i
            ),
            default=0,
        )
        for i in range(len(text))
    ]
    assert RunLengthIndex.of(np.array(text)).matching_statistics().tolist() == expected


def test_run_length_index_stores_bwt_and_compresses_repeated_text():
    index = RunLengthIndex.of(np.frombuffer(b"banana\0", np.uint8))
    assert np.repeat(index.run_symbols, index.run_lengths).tobytes() == b"annb\0aa"
    base_index, repeated_index = (
        RunLengthIndex.of(
            np.frombuffer(generate_text(200, 1).encode() * num_copies + b"\0", np.uint8)
        )
        for num_copies in (1, 50)
    )
    assert len(repeated_index.run_lengths) <= len(base_index.run_lengths) + 5


def assert_repeats_removed(spark, texts, min_length, **options):
    actual = collect_by_id(
        remove_repeats(documents(spark, texts), min_length, **options)
    )
    assert actual == brute_force.remove_repeated_passages(
        dict(enumerate(texts)), min_length
    )


def test_removes_repeats_within_and_across_documents(spark, either_join):
    passage = generate_text(80, 1)
    base_text = generate_text(600, 2)
    boundary_text = generate_text(200, 3)
    texts = [
        *(
            f"{generate_text(30, seed)} {passage} {generate_text(30, -seed - 1000)}"
            for seed in range(10, 60)
        ),
        *(replace_random_words(base_text, 6, seed) for seed in range(25)),
        *[generate_text(100, 4)] * 20,
        *(
            f"<{boundary_text[:200]}>{boundary_text[300:499]}<",
            f"[{boundary_text[:200]}]{boundary_text[300:499]}[",
        ),
        *(boundary_text[500:650], boundary_text[650:800], boundary_text[500:800]),
        f"{generate_text(50, 5)} é {generate_text(20_000, 6)} è {generate_text(50, 5)} è",
        "z" * 200,
        "y" * 201,
        *EDGE_CASE_TEXTS,
    ]
    assert_repeats_removed(spark, texts, 200, shard_bytes=4000)


@pytest.mark.parametrize("width", [1, 9])
def test_removes_short_repeats_with_small_alphabet(spark, width):
    rng = random.Random(width)
    texts = ["".join(rng.choices("abé", k=rng.randrange(60))) for _ in range(40)]
    assert_repeats_removed(spark, [*texts, "q"], width, shard_bytes=300)
