"""Tests for PII detection and redaction. All addresses, numbers and identifiers are synthetic."""

import time

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import create_map, lit

from changeflow.llm.pii import (
    PLACEHOLDER,
    BootstrapConfig,
    find_pii,
    learn_patterns,
    redact_pii,
)
from changeflow.llm.pii_rules import IDENTIFIER, mentions
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text

TEXT_FRAGMENTS = [
    "a",
    "é",
    "@",
    ".",
    "-",
    " ",
    "\n",
    "+",
    "(",
    ")",
    "%",
    "0",
    "1",
    "25",
    "256",
    "٣",
    "b@c.de",
    "1.2.3.4",
    "4242",
    "+49 30",
]
TEXT_FRAGMENTS += ["4242 4242 4242 4242", "000000000000"]


@settings(max_examples=1000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_seed_spans_are_leftmost_matches_that_pass_validation(text):
    assert [
        span for span in mentions(text) if span.kind != IDENTIFIER
    ] == brute_force.find_seed_spans(text)


def test_matching_takes_linear_time_on_repetitive_input():
    start_time = time.process_time()
    for fragment in ("a", "1", "a.", "@a", "+1 ", "1-"):
        mentions(fragment * 100_000 + "@")
    assert time.process_time() - start_time < 20


def test_bootstrapping_learns_new_patterns_from_previous_matches(spark, either_join):
    def pad_with_random_words(phrase: str, seed: int) -> str:
        return f"{generate_text(6, seed)} {phrase} {generate_text(6, seed + 10**6)}"

    texts = [
        pad_with_random_words("customer ref ZZ-90001", 1),
        pad_with_random_words("see the XK-123456", 2),
        pad_with_random_words("order of 20250101", 3),
    ]
    texts += [
        pad_with_random_words(f"Contact: user{i}@example.com", i)
        for i in range(100, 250)
    ]
    texts += [pad_with_random_words(f"contact: AB-{i}00", i) for i in range(300, 330)]
    texts += [
        pad_with_random_words(f"customer ref AB-{i}00", i + 100)
        for i in range(300, 330)
    ]
    texts += [
        pad_with_random_words(f"customer ref 10.0.0.{i}", i + 500) for i in range(40)
    ]
    texts += [
        pad_with_random_words(f"the 10.0.1.{i}", i + 600) + " the end" * 40
        for i in range(40)
    ]
    texts += [pad_with_random_words("order of one@example.com", 4)] * 200
    docs = documents(spark, texts + EDGE_CASE_TEXTS)

    assert set(learn_patterns(docs, BootstrapConfig(iterations=1))) == {
        f"contact:{PLACEHOLDER}"
    }
    patterns = learn_patterns(docs)
    assert set(patterns) == {
        f"contact:{PLACEHOLDER}",
        f"ref{PLACEHOLDER}",
        f"customer ref{PLACEHOLDER}",
    }
    spans_by_id = collect_by_id(find_pii(docs, patterns), "spans")
    assert [
        [texts[doc_id][span.start : span.end] for span in spans_by_id[doc_id]]
        for doc_id in range(3)
    ] == [["ZZ-90001"], [], []]
    assert not any(spans_by_id[len(texts) + i] for i in range(len(EDGE_CASE_TEXTS)))


def test_borderline_pattern_is_applied_despite_many_higher_confidence_patterns(
    spark, either_join
):
    def make_line(context_id: int, seed: int) -> str:
        word = "".join(chr(ord("a") + int(digit)) for digit in str(context_id))
        return f"p{word} q{word} u{seed}@example.com r{word} s{word}"

    texts = ["badge: ZZ-90001", "badge: ZZ-90001", "order ZZ-90002", None]
    texts += [f"badge: u{seed}@example.com" for seed in range(15)]
    texts += [
        "\n".join(make_line(context_id, seed) for seed in range(10))
        for context_id in range(25_001)
    ]
    docs = documents(spark, texts)
    patterns = learn_patterns(docs, BootstrapConfig(iterations=1))

    input_df = docs.filter("doc_id < 4").withColumn(
        "tags", create_map(lit("id"), "doc_id")
    )
    redacted_df = redact_pii(input_df, patterns)
    assert collect_by_id(redacted_df, "text") == dict(
        enumerate(["badge: [IDENTIFIER]"] * 2 + texts[2:4])
    )
    assert redacted_df.columns == input_df.columns
    assert collect_by_id(find_pii(input_df, patterns), "spans") == dict(
        enumerate([[(IDENTIFIER, 7, 15)]] * 2 + [[], []])
    )
    assert patterns.count == 4 * 25_001 + 1


def test_redaction_replaces_overlapping_spans_and_preserves_other_text(spark):
    long_text = generate_text(100_000, 1)
    texts = [
        "🙂 a@1.2.3.4, id: X-12345!",
        "+1 (555) 010-9999 or 4242-4242-4242-4242",
        f"{long_text} a@b.cd",
        "v1.2.3 in 2025",
    ]
    expected = [
        "🙂 [EMAIL], id: [IDENTIFIER]!",
        "[PHONE] or [CARD]",
        f"{long_text} [EMAIL]",
        "v1.2.3 in 2025",
    ]
    assert collect_by_id(
        redact_pii(
            documents(spark, texts + EDGE_CASE_TEXTS), {f"id:{PLACEHOLDER}": 0.9}
        )
    ) == dict(enumerate(expected + EDGE_CASE_TEXTS))
