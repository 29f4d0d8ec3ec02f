"""Small synthetic corpora for tests."""

import random

from changeflow.session import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "x",
    "Two Words",
    "ÉCOLE école Σ İ 漢字 🙂\x00\x1f end",
    "a" * 5000,
    "ab " * 3000,
]


def words(num_words: int, seed: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(chr(ord("a") + int(digit)) for digit in str(rng.randrange(vocabulary)))
        for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: int, vocabulary: int = 5000) -> str:
    return " ".join(words(num_words, seed, vocabulary))


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Return the text with up to `num_edits` randomly chosen words replaced."""
    rng, tokens = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = f"new{rng.randrange(10**6)}"
    return " ".join(tokens)


def documents(spark, texts):
    """Create a multi-partition DataFrame of texts, using each text's index as its `doc_id`."""
    return create_small_df(
        spark, enumerate(texts), "doc_id long, text string"
    ).repartition(3)


def collect_by_id(df, *columns) -> dict:
    """Collect `columns` (default: all but the first) into a dict keyed by the first column, which must be unique."""
    rows = df.select(df.columns[0], *(columns or df.columns[1:])).collect()
    values_by_id = {row[0]: row[1] if len(row) == 2 else tuple(row[1:]) for row in rows}
    assert len(values_by_id) == len(rows)
    return values_by_id
