"""Tests for toxicity scoring, URL filtering and perplexity. All texts, insults and URLs are synthetic."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from changeflow.errors import ConfigError
from changeflow.llm.frames import ScratchSpace
from changeflow.llm.kneser_ney import train_language_model
from changeflow.llm.quality import score_quality
from changeflow.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from changeflow.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    apply_rules,
    judge_urls,
    train_url_model,
)
from changeflow.session import create_small_df
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text

PAGES_SCHEMA = "page_id long, url string"


def make_comment(doc_id: int) -> str:
    """Generate a comment. Every fourth contains a toxic unigram or a toxic skip-gram of two otherwise benign words."""
    if doc_id % 8 == 0:
        phrase = "Blorg!"
    else:
        phrase = (
            f"you {generate_text(1, doc_id)} turnip"
            if doc_id % 4 == 0
            else f"turnip {generate_text(3, doc_id)} you"
        )
    return f"{generate_text(30, doc_id)} {phrase} {generate_text(30, doc_id + 10**6)}"


def test_toxicity_training_learns_sparse_model_from_unigrams_and_skip_grams(spark):
    texts = (
        [make_comment(doc_id) for doc_id in range(1600)]
        + EDGE_CASE_TEXTS
        + [f"{generate_text(100_000, 1)} blorg", generate_text(100_000, 1)]
    )
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(1200)] + [
        (1600, 0),
        (1601, None),
        (None, 1),
        (1, 7),
    ]
    docs = documents(spark, texts)
    model = train_toxicity(
        docs,
        create_small_df(spark, labels, "doc_id long, toxic int"),
        TrainingConfig(shard_bytes=150_000),
    )
    actual = collect_by_id(score_toxicity(docs, model), "score", "predicted")

    assert len(model.features) < 50
    assert [actual[doc_id][1] for doc_id in range(1200, len(texts))] == [
        1,
        0,
        0,
        0,
    ] * 100 + [0] * len(EDGE_CASE_TEXTS) + [1, 0]
    assert 0 < actual[1600][0] == actual[1601][0] < 0.5
    assert set(collect_by_id(drop_toxic(docs, model))) == {
        doc_id for doc_id, (_, toxic) in actual.items() if not toxic
    }


def test_apply_rules_parses_urls_and_uses_longest_match(spark):
    rules = [
        Rule(ALLOW, "org", "/"),
        Rule(BLOCK, "example.org", "/es/"),
        Rule(ALLOW, "example.org", "/es/"),
    ]
    cases = {
        "HTTP://A.Example.ORG/es/X?q=/1#f": (
            "a.example.org",
            "/es/X",
            "example.org/es/",
            BLOCK,
        ),
        "x://notexample.org/es/\n": ("notexample.org", "/es/\n", "org/", ALLOW),
        "x://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "://org/": ("org", "/", "org/", ALLOW),
        "x://É.org?to=y://b.org/": ("É.org", "", None, None),
        "x://example.org:80/es/": ("example.org:80", "/es/", None, None),
        "example.org/es/": ("", "", None, None),
        None: ("", "", None, None),
    }
    actual = collect_by_id(
        apply_rules(create_small_df(spark, enumerate(cases), PAGES_SCHEMA), rules),
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert actual == dict(enumerate(cases.values()))
    with pytest.raises(ConfigError):
        apply_rules(
            create_small_df(spark, [], PAGES_SCHEMA), [Rule("deny", "org", "/")]
        )


def test_unmatched_urls_are_classified_by_model(spark):
    rng = random.Random(1)

    def make_url(is_spam: bool, tld: str) -> str:
        parts = rng.choices(
            (
                ["casino", "jackpot", "pills"]
                if is_spam
                else ["library", "museum", "school"]
            ),
            k=4,
        )
        return f"https://{parts[0]}{rng.randrange(999)}.{tld}/{'-'.join(parts[1:])}"

    urls = [make_url(i % 2, "net") for i in range(100)] + [
        make_url(i % 2, ["org", "com"][i % 2]) for i in range(600)
    ]
    pages = create_small_df(
        spark,
        enumerate([*urls, *EDGE_CASE_TEXTS, "x://a.net/" + "casino-" * 50_000]),
        PAGES_SCHEMA,
    )
    actual = collect_by_id(
        judge_urls(pages, [Rule(ALLOW, "org", "/"), Rule(BLOCK, "com", "/")]),
        "verdict",
        "block_probability",
    )
    assert [actual[page_id][0] for page_id in range(100)] == [ALLOW, BLOCK] * 50
    assert actual[len(actual) - 1][0] == BLOCK
    assert all(0 <= probability <= 1 for _, probability in actual.values())


def test_url_verdicts_are_independent_of_broadcast_context_count(spark, either_join):
    rules = [Rule(ALLOW, "org", "/"), Rule(BLOCK, "com", "/")]
    hosts = [generate_text(3, seed).replace(" ", "-") for seed in range(60)]
    urls = [f"x://{host}.net/" for host in hosts] * 2 + EDGE_CASE_TEXTS
    urls += [
        f"x://{hosts[i % 60]}.{['org', 'com'][i % 2]}/{generate_text(1, i)}"
        for i in range(600)
    ]
    pages = create_small_df(spark, enumerate(urls), PAGES_SCHEMA)
    full_broadcast, partial_broadcast = (
        collect_by_id(
            judge_urls(
                pages,
                rules,
                train_url_model(apply_rules(pages, rules), 5, 3, common_contexts),
            )
        )
        for common_contexts in (100_000, 20)
    )
    assert partial_broadcast == full_broadcast
    assert [partial_broadcast[page_id][-2] for page_id in range(60)] == [
        ALLOW,
        BLOCK,
    ] * 30


def test_url_model_is_normalized_and_calibrates_to_base_rate_without_signal(spark):
    examples = [
        (f"x://{generate_text(3, i)}", BLOCK if i % 4 == 0 else ALLOW)
        for i in range(3000)
    ]
    model = train_url_model(
        create_small_df(spark, examples, "url string, verdict string"), order=2
    )
    probability_sums = (
        np.add.reduceat(model.shares, np.searchsorted(model.grams >> 9, model.contexts))
        + model.escapes
    )
    assert probability_sums == pytest.approx(1)
    logits = (
        model.slope
        * model.ratio(
            pa.array([f"x://{generate_text(3, seed)}" for seed in range(5000, 5200)])
        )
        + model.intercept
    )
    assert np.mean(1 / (1 + np.exp(-logits))) == pytest.approx(0.25, abs=0.05)


def generate_skewed_text(num_words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{int(rng.paretovariate(0.6))}" for _ in range(num_words))


@pytest.mark.parametrize(
    ("min_count", "either_join"),
    [(1, "broadcast"), (2, "shuffled")],
    indirect=["either_join"],
)
def test_perplexity_matches_reference_model_regardless_of_sharding(
    spark, monkeypatch, either_join, min_count
):
    monkeypatch.setattr("changeflow.llm.ngram_counts._SHARD_BYTES", 1500)
    training_texts = [
        generate_skewed_text(80, seed) for seed in range(60)
    ] + EDGE_CASE_TEXTS
    texts = [
        *training_texts[50:],
        *(generate_skewed_text(50, seed) for seed in range(100, 130)),
        generate_skewed_text(40_000, 7),
        *[generate_text(20, 1)] * 3,
    ]
    languages = [[None, "en", "fr"][doc_id % 3] for doc_id in range(len(texts))]
    docs = create_small_df(
        spark,
        zip(range(len(texts)), texts, languages),
        "doc_id long, text string, lang string",
    )
    with ScratchSpace(docs, "test") as model_scratch:
        model = train_language_model(
            documents(spark, training_texts), model_scratch, min_count
        )
        actual = collect_by_id(
            score_quality(docs, model, keep_share=0.5, common_grams=40),
            "perplexity",
            "threshold",
            "kept",
        )

    reference_model = brute_force.KneserNey(training_texts, min_count)
    for context in [("<s>", "<s>"), (b"w1", b"w2"), (b"new", b"w1")]:
        assert sum(
            reference_model.probability((*context, *unigram))
            for unigram in [*reference_model.counts[1], (b"new",)]
        ) == pytest.approx(1)
    expected = {
        doc_id: reference_model.perplexity(text)
        for doc_id, text in enumerate(texts)
        if (text or "").strip()
    }
    assert {
        doc_id: row[0] for doc_id, row in actual.items() if row[0] or row[2]
    } == pytest.approx(expected, rel=1e-5)
    for doc_id, perplexity in expected.items():
        lang_perplexities = sorted(
            value
            for other_id, value in expected.items()
            if languages[other_id] == languages[doc_id]
        )
        assert actual[doc_id][1] == pytest.approx(
            lang_perplexities[math.ceil(len(lang_perplexities) / 2) - 1], rel=1.1e-3
        )
        assert actual[doc_id][2] == (perplexity <= actual[doc_id][1])
