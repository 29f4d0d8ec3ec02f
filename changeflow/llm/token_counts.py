"""Token counts from a tokenizer file, computed in Arrow functions that return lengths only.

Texts are split where no token can cross: before a space or line feed that follows a visible character and, if the
tokenizer itself parts them, between a letter and a punctuation mark. However long a text is, the tokenizer therefore
sees only short pieces, in batches of even bytes, and a piece that a worker has counted before is not encoded again.
"""

import os
import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from changeflow.errors import ConfigError
from changeflow.llm import arrays
from changeflow.llm.frames import share

# The last UTF-8 bytes of all white space and control characters, and of the mark that stands for a space in pieces.
_BLANK_ENDINGS = {*range(0x21), *range(0x7F, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF}
_ENDS_VISIBLE = np.array([byte not in _BLANK_ENDINGS for byte in range(256)])
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])

# A vocabulary that counts any of these differently in pieces than whole is given whole texts.
_PROBE_TEXTS = [
    "of the end, in a way.\nIt's  12 34 \n\n x\t y ",
    " a ́b 漢字 漢 ",
    "one.\ntwo!\n\nthree\n",
    "x y",
]

_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_LATIN_WORD_PATTERN = rf"\A [{_LATIN_LETTERS}]+\z"
_ENCODE_BYTES = 1 << 16
_CACHE_BITS = 23
_COUNT_BITS = 16


@dataclass(frozen=True)
class Vocabulary:
    """The content of a `tokenizers` file (.json) or a `sentencepiece` file (.model)."""

    suffix: str
    content: bytes

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "Vocabulary":
        """Read a file from the folder, by default `$TOKENIZER_DIR`. Executors get it by broadcast."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), name)
        if path.suffix not in (".json", ".model"):
            raise ConfigError(f"{name} is neither a .json nor a .model vocabulary")
        return cls(path.suffix, path.read_bytes())

    def count(self, texts: pa.Array) -> np.ndarray:
        return self._counter.count(texts)

    @cached_property
    def _counter(self) -> "TokenCounter":
        """Made on a worker, where it lives as long as the broadcast and so serves one task after another."""
        return TokenCounter(self)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Every row, with `n_tokens` of its whole text: no special tokens added, nothing cut. Null and empty count 0."""
    shared = share(docs.sparkSession, vocabulary)

    @arrow_udf("long")
    def n_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.count(texts))

    return docs.withColumn("n_tokens", n_tokens("text"))


class TokenCounter:
    """A tokenizer with a memory of fixed size for the counts of pieces, which are known by 64-bit hashes."""

    def __init__(self, vocabulary: Vocabulary):
        if vocabulary.suffix == ".json":
            # A task has one core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer = Tokenizer.from_buffer(vocabulary.content)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self._encode = lambda texts: tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            self._lead = ""
            marks = _find_boundary_punctuation(tokenizer)
            self._count_word = _build_word_token_counter(tokenizer)
        else:
            processor = SentencePieceProcessor(model_proto=vocabulary.content)
            self._encode = lambda texts: processor.encode(texts, num_threads=1)
            # These models put a space before every input, so a later piece is counted behind a stand-in word.
            self._lead = "a"
            marks = b""
            self._count_word = None
        self._lead_tokens = len(self._encode([self._lead])[0])
        self._may_cut = np.zeros((256, 256), bool)
        self._may_cut[list(b" \n")], self._may_cut[list(marks)] = (
            _ENDS_VISIBLE,
            _IS_LETTER,
        )
        self._memory = np.zeros(1 << _CACHE_BITS, np.uint64)
        probes = pa.array(_PROBE_TEXTS)
        self.splits_texts = np.array_equal(
            self._count_in_pieces(probes), self._count_whole(probes)
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        counts = np.zeros(len(texts), np.int64)
        for rows in arrays.slice_by_bytes(texts):
            counts[rows] = (
                self._count_in_pieces if self.splits_texts else self._count_whole
            )(texts[rows])
        return counts

    def _count_whole(self, texts: pa.Array, lead: str = "") -> np.ndarray:
        counts = []
        strings = lead + texts.fill_null("").to_numpy(zero_copy_only=False)
        for rows in arrays.slice_by_bytes(texts, _ENCODE_BYTES):
            counts += map(len, self._encode(strings[rows].tolist()))
        return np.array(counts, np.uint64)

    def _count_in_pieces(self, texts: pa.Array) -> np.ndarray:
        data, offsets = arrays.text_bytes(texts)
        raw = data.tobytes()
        byte_pairs = np.ndarray(len(raw) + 1, "<u2", b"\0" + raw + b"\0", strides=1)
        cuts = self._may_cut.ravel().take(byte_pairs)
        cuts[offsets] = True
        bounds = np.flatnonzero(cuts)
        pieces = pa.LargeStringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(raw)
        )
        counts = self._count_later_pieces(
            pieces, arrays.span_hashes(raw, bounds[:-1], bounds[1:])
        )
        first_pieces = np.searchsorted(bounds, offsets)
        opening = first_pieces[:-1][np.diff(first_pieces) > 0]
        counts[opening] = self._count_whole(pieces.take(opening))
        return arrays.RaggedArray(counts, first_pieces).sums()

    def _count_later_pieces(self, pieces: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """A hash's leading bits choose its slot, which holds its other bits and, below them, the count."""
        slots = (hashes >> (64 - _CACHE_BITS)).view(np.int64)
        tags = hashes << _COUNT_BITS
        counts = self._memory[slots] ^ tags
        unknown = np.flatnonzero(counts >> _COUNT_BITS)
        _, firsts, places = np.unique(
            hashes[unknown], return_index=True, return_inverse=True
        )
        new = unknown[firsts]
        counts[unknown] = self._count_new(pieces.take(new))[places]
        new = new[counts[new] >> _COUNT_BITS == 0]
        self._memory[slots[new]] = tags[new] | counts[new]
        return counts

    def _count_new(self, pieces: pa.Array) -> np.ndarray:
        counts = np.zeros(len(pieces), np.uint64)
        is_word = np.zeros(len(pieces), bool)
        if self._count_word:
            is_word = pc.match_substring_regex(pieces, _LATIN_WORD_PATTERN).to_numpy(
                zero_copy_only=False
            )
            counts[is_word] = list(
                map(
                    self._count_word,
                    pieces.filter(is_word).to_numpy(zero_copy_only=False),
                )
            )
        counts[~is_word] = (
            self._count_whole(pieces.filter(~is_word), self._lead) - self._lead_tokens
        )
        return counts


def _build_word_token_counter(tokenizer: Tokenizer) -> Callable[[str], int] | None:
    """A faster count for a space and Latin letters, if the tokenizer only respells these before its model sees them."""
    added = (
        token.content.strip() for token in tokenizer.get_added_tokens_decoder().values()
    )
    if not tokenizer.pre_tokenizer or any(
        not content or content.isalpha() for content in added
    ):
        return None

    def prepared(word: str) -> list[str]:
        normal = (
            tokenizer.normalizer.normalize_str(word) if tokenizer.normalizer else word
        )
        return [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normal)]

    word = "".join(prepared(" a"))
    spelling = {
        ord(letter): "".join(prepared(f" a{letter}")).removeprefix(word)
        for letter in _LATIN_LETTERS
    }
    spelling[ord(" ")] = word.removesuffix(spelling[ord("a")])
    all_pairs = " " + "".join(
        first + second for first in _LATIN_LETTERS for second in _LATIN_LETTERS
    )
    if prepared(all_pairs) != [all_pairs.translate(spelling)]:
        return None
    tokenize = tokenizer.model.tokenize
    return lambda word: len(tokenize(word.translate(spelling)))


def _find_boundary_punctuation(tokenizer: Tokenizer) -> bytes:
    """The punctuation marks that never share a token with the letter before them."""
    if not tokenizer.pre_tokenizer:
        return b""
    reserved = "'" + "".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    parts = tokenizer.pre_tokenizer.pre_tokenize_str
    return "".join(
        mark
        for mark in string.punctuation
        if mark not in reserved and len(parts(f"a{mark}")) == 2
    ).encode()
