"""Exact token counts of every prefix of a text.

A text's byte-pair encoding ends in exactly one token whose predecessor is the
last token of the encoding before it. So the encoding of each prefix follows
from those of shorter ones: among the vocabulary entries that end at a
position, take the one that stays next to the last token of the remaining
prefix, and add one to its count. The counts are stored per document, and
questions such as "how many tokens has the first half" or "where must the text
be cut to fit 512 tokens" are answered from them without encoding again.

The store is one binary value per document: for each code point a
16-bit step from the count before it. (Counts can fall: ``hel`` may take two
tokens and ``hello`` one.)
"""

from __future__ import annotations

import functools
from array import array
from operator import sub

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.llm.batches import map_slices
from lakemart.llm.bpe import Vocabulary, byte_characters, tokenizer_path, vocabulary
from lakemart.sources.tables import read_input

BYTE_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
CACHED_CHUNKS = 1_000_000
CACHED_PAIRS = 1_000_000
CACHED_LENGTH = 64
PAIR_BITS = 20

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SPACES = regex.compile(r"\s\s")
RUN_BEFORE_WORD = regex.compile(r"\s\s+(?=\S)")
STEP = np.dtype("int16")


def byte_tokens(vocab: Vocabulary) -> dict[bytes, int]:
    """Ids of a byte-level vocabulary by the bytes they stand for, without special tokens."""
    plain = {c: b for b, c in enumerate(byte_characters())}
    return {bytes(plain[c] for c in s): i for s, i in vocab.ids.items() if s not in vocab.special}


class PrefixCounter:
    """Counts the tokens of every prefix of a text for a byte-level vocabulary."""

    def __init__(self, vocab: Vocabulary):
        self.vocab = vocab
        self.tokens = byte_tokens(vocab)
        self.spelled = {i: b for b, i in self.tokens.items()}
        self.single = [self.tokens[bytes([b])] for b in range(256)]
        self.matches = ahocorasick.Automaton()
        for b, i in self.tokens.items():
            self.matches.add_word(b.decode("latin-1"), (len(b), i))
        self.matches.make_automaton()
        self.pairs: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}
        # A pattern that takes any text as one word: pairs of tokens are encoded as they stand.
        self.joined = tiktoken.Encoding("joined", pat_str="(?s:.+)", mergeable_ranks=self.tokens, special_tokens={})
        self.special = regex.compile("|".join(map(regex.escape, vocab.special)) or r"(?!)")

    def counts(self, text: str) -> np.ndarray:
        """Tokens of ``text[:i + 1]`` for every ``i``."""
        parts, start, before = [], 0, 0
        for found in self.special.finditer(text):
            # Until its last character, a special string is ordinary text.
            plain = self._plain(text[start : found.end() - 1])
            own = found.start() - start
            whole = (plain[own - 1] if own else 0) + 1
            parts.append(np.append(plain, whole) + before)
            before, start = parts[-1][-1], found.end()
        parts.append(self._plain(text[start:]) + before)
        return np.concatenate(parts)

    def _plain(self, text: str) -> np.ndarray:
        if SPACES.search(text) is None:
            # Single spaces: each belongs to the word after it.
            first, *rest = text.split(" ")
            steps = [self._steps(first), *[self._steps(" " + c) for c in rest]]
            return self._sum(steps)
        counts = self._sum([self._steps(w) for w in WORDS.findall(text)])
        for run in RUN_BEFORE_WORD.finditer(text):
            # A prefix that ends with the run has it as one word; a longer one gives its last space away.
            s, e = run.span()
            counts[e - 1] = (counts[s - 1] if s else 0) + self._sum([self._steps(run[0])])[-1]
        return counts

    @staticmethod
    def _sum(steps: list[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(steps), STEP).cumsum(dtype=np.int64)

    def _steps(self, chunk: str) -> bytes:
        steps = self.known.get(chunk)
        if steps is None:
            words = WORDS.findall(chunk)
            found = list(map(self.words.get, words))
            for i, known in enumerate(found):
                if known is None:
                    found[i] = _keep(self.words, words[i], self._word(words[i]), CACHED_CHUNKS)
            steps = _keep(self.known, chunk, b"".join(found), CACHED_CHUNKS)
        return steps

    def _word(self, word: str) -> bytes:
        data = word.encode("utf-8", "replace")
        counts, last, pairs = [0] * (len(data) + 1), [-1] * (len(data) + 1), self.pairs
        for end, (size, token) in self.matches.iter(data.decode("latin-1")):
            end += 1
            if last[end] >= 0:
                continue
            start = end - size
            near = pairs.get(last[start] << PAIR_BITS | token)
            if near if near is not None else self._adjacent(last[start], token):
                counts[end], last[end] = counts[start] + 1, token
        if len(data) > len(word):
            counts = [n for i, n in enumerate(counts) if i in (0, len(data)) or data[i] & 0xC0 != 0x80]
        if word in ("'re", "'ve", "'ll"):
            counts[2] = 2  # the quote and the letter are words of their own until the third character
        return array("h", map(sub, counts[1:], counts)).tobytes()

    def _adjacent(self, left: int, right: int) -> bool:
        """Whether the two tokens' joined text encodes to just these two (left -1: no first token)."""
        text = self.spelled.get(left, b"") + self.spelled[right]
        try:
            ids = self.joined.encode_ordinary(text.decode())
        except UnicodeDecodeError:
            ids = self.vocab.merge([self.single[b] for b in text])
        if len(self.pairs) >= CACHED_PAIRS:
            self.pairs.clear()
        self.pairs[left << PAIR_BITS | right] = near = ids == [t for t in (left, right) if t >= 0]
        return near


def _keep(known: dict[str, bytes], key: str, value: bytes, most: int) -> bytes:
    """Remember a short text's steps; a full memory starts anew."""
    if len(key) <= CACHED_LENGTH:
        if len(known) >= most:
            known.clear()
        known[key] = value
    return value


@functools.lru_cache(maxsize=2)
def prefix_counter(path: str) -> PrefixCounter:
    """The counter for the vocabulary at ``path``, kept by each process with the words it knows."""
    return PrefixCounter(vocabulary(path))


def prefix_counts(
    docs: DataFrame, limit: int = TOKEN_LIMIT, folder: str | None = None, name: str = BYTE_TOKENIZER
) -> DataFrame:
    """Store the token count of every prefix of each text.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``, ``cut_chars`` (code
    points of the longest prefix of at most ``limit`` tokens) and ``steps``, the
    store that ``tokens_before`` and ``longest_prefix`` read. A null or empty text counts as
    empty: zeros and an empty store. Repeated rows each give a row; other
    columns are not carried.
    """

    def make():
        counter = prefix_counter(tokenizer_path(folder, name))

        def apply(cols):
            texts = [t or "" for t in cols["text"].to_pylist()]
            counts = [counter.counts(t) for t in texts]
            return {
                "doc_id": cols["doc_id"],
                "n_bytes": [len(t.encode("utf-8", "replace")) for t in texts],
                "n_tokens": [int(c[-1]) if len(c) else 0 for c in counts],
                "cut_chars": [_longest(c, limit) for c in counts],
                "steps": pa.array([np.diff(c, prepend=0).astype(STEP).tobytes() for c in counts], pa.binary()),
            }

        return apply

    schema = "doc_id long, n_bytes long, n_tokens long, cut_chars long, steps binary"
    return map_slices(docs.select("doc_id", "text"), make, schema)


def _longest(counts: np.ndarray, limit: int) -> int:
    fits = np.flatnonzero(counts <= limit)
    return int(fits[-1]) + 1 if len(fits) else 0


def tokens_before(steps: Column, chars: int) -> Column:
    """Tokens of the first ``chars`` code points, from the store."""

    @F.pandas_udf("long")
    def answer(values):
        return values.map(lambda s: int(np.frombuffer(s, STEP)[:chars].sum(dtype=np.int64)))

    return answer(steps)


def longest_prefix(steps: Column, limit: int) -> Column:
    """Code points of the longest prefix of at most ``limit`` tokens, from the store."""

    @F.pandas_udf("long")
    def answer(values):
        return values.map(lambda s: _longest(np.frombuffer(s, STEP).cumsum(dtype=np.int64), limit))

    return answer(steps)


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    counts = prefix_counts(read_input(spark, base, "documents"), TOKEN_LIMIT)
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"), "cut_chars"
    )
