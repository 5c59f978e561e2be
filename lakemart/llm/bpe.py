"""Byte-pair encoding and decoding of whole texts.

A word's symbols form a doubly linked list. A priority queue holds the merge
rank of every adjacent pair; the lowest rank is merged first, the leftmost of
equal ranks before the others. A merge changes its neighbours' pairs, so queue
entries can go stale: an entry whose pair no longer stands at its place with
that rank is skipped. Decoding concatenates the vocabulary's strings.

Results equal those of the ``tokenizers`` library for the same file, without
added begin or end tokens. Words repeat, so each task keeps the encodings of
the words it has met, up to a fixed number of them.
"""

from __future__ import annotations

import functools
import json
import os
import unicodedata
from heapq import heapify, heappop, heappush

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.llm.batches import map_slices
from lakemart.sources.tables import read_input

WORD_TOKENIZER = "word_bpe_49k.json"
CACHED_WORDS = 1_000_000
CACHED_LENGTH = 64

# A pair of symbols, and a rank with its place in the text, each packed into one integer.
ID_BITS = 24
PLACE_BITS = 40
PLACES = (1 << PLACE_BITS) - 1
NONE = (1 << ID_BITS) - 1

# Separators that Python counts as white space and Unicode does not.
ASCII_SEPARATORS = "\x1c\x1d\x1e\x1f"
NOT_SPACE = regex.compile(r"[^\t-\r \x85\p{Z}]+")


def tokenizer_path(folder: str | None, name: str) -> str:
    """Path of a tokenizer file; the folder defaults to the process's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_characters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class Vocabulary:
    """Strings, merges and special tokens of a BPE tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.ids: dict[str, int] = dict(model["vocab"])
        self.word_end: str = model.get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.strings = {i: s for s, i in (self.ids | self.special).items()}
        self.merges: dict[int, int] = {}
        self.merged: list[int] = []
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[self.ids[left] << ID_BITS | self.ids[right]] = rank
            self.merged.append(self.ids[left + right])

    def merge(self, symbols: list[int]) -> list[int]:
        """The symbols after all merges, lowest rank first and from left to right."""
        ids, n, rank_of = symbols + [NONE], len(symbols), self.merges.get
        before, after = list(range(-1, n)), list(range(1, n + 2))
        queue = []
        for i in range(n - 1):
            rank = rank_of(ids[i] << ID_BITS | ids[i + 1])
            if rank is not None:
                queue.append(rank << PLACE_BITS | i)
        heapify(queue)
        while queue:
            entry = heappop(queue)
            i = entry & PLACES
            j = after[i]
            if ids[i] == NONE or rank_of(ids[i] << ID_BITS | ids[j]) != entry >> PLACE_BITS:
                continue  # stale: one of the two symbols has been merged since
            ids[i], ids[j] = self.merged[entry >> PLACE_BITS], NONE
            after[i] = k = after[j]
            before[k] = i
            rank = rank_of(ids[i] << ID_BITS | ids[k])
            if rank is not None:
                heappush(queue, rank << PLACE_BITS | i)
            h = before[i]
            if h >= 0:
                rank = rank_of(ids[h] << ID_BITS | ids[i])
                if rank is not None:
                    heappush(queue, rank << PLACE_BITS | h)
        return [s for s in ids if s != NONE]


@functools.lru_cache(maxsize=4)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary at ``path``, read once per process."""
    return Vocabulary(path)


class WordEncoder:
    """Encodes text by lower-cased words, as vocabularies with word ends do."""

    WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")

    def __init__(self, vocab: Vocabulary):
        self.vocab = vocab
        self.bytes = byte_characters()
        self.known: dict[str, list[int]] = {}
        self.words: dict[str, list[int]] = {}
        self.special = regex.compile("|".join(map(regex.escape, vocab.special)) or r"(?!)")

    def encode(self, text: str) -> list[int]:
        """Token ids of the whole text; special strings in it become their own ids."""
        ids: list[int] = []
        start = 0
        if "<|" in text or not all(s.startswith("<|") for s in self.vocab.special):
            for found in self.special.finditer(text):
                self._extend(ids, text[start : found.start()])
                ids.append(self.vocab.special[found[0]])
                start = found.end()
        self._extend(ids, text[start:] if start else text)
        return ids

    def decode(self, ids: list[int]) -> str:
        """The vocabulary's strings in order, a space between them."""
        return " ".join(map(self.vocab.strings.__getitem__, ids))

    def _extend(self, ids: list[int], text: str) -> None:
        plain = not any(c in text for c in ASCII_SEPARATORS)
        known = self.known
        for chunk in text.split() if plain else NOT_SPACE.findall(text):
            found = known.get(chunk)
            if found is None:
                found = self._chunk(chunk)
                if len(chunk) <= CACHED_LENGTH:
                    if len(known) >= CACHED_WORDS:
                        known.clear()
                    known[chunk] = found
            ids += found

    def _chunk(self, chunk: str) -> list[int]:
        """Ids of a run without white space: normalized, lower-cased, cut into words."""
        # One character at a time: a final sigma stays an ordinary one.
        text = unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower()
        ids: list[int] = []
        for word in self.WORDS.findall(text):
            found = self.words.get(word)
            if found is None:
                symbols = [self.bytes[b] for b in word.encode("utf-8", "replace")]
                symbols[-1] += self.vocab.word_end
                known = [self.vocab.ids[s] for s in symbols if s in self.vocab.ids]
                found = self.vocab.merge(known)
                if len(word) <= CACHED_LENGTH:
                    if len(self.words) >= CACHED_WORDS:
                        self.words.clear()
                    self.words[word] = found
            ids += found
        return ids


@functools.lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder for the vocabulary at ``path``, kept by each process with the words it knows."""
    return WordEncoder(vocabulary(path))


def encode_documents(docs: DataFrame, folder: str | None = None, name: str = WORD_TOKENIZER) -> DataFrame:
    """Encode every text and decode it again.

    Returns ``doc_id``, ``ids`` (array of token ids) and ``decoded``. A null
    or empty text has no ids and decodes to the empty string. Repeated rows
    each give a row; other columns are not carried.
    """

    def make():
        encoder = word_encoder(tokenizer_path(folder, name))

        def apply(cols):
            ids = [encoder.encode(t or "") for t in cols["text"].to_pylist()]
            return {"doc_id": cols["doc_id"], "ids": ids, "decoded": [encoder.decode(i) for i in ids]}

        return apply

    return map_slices(docs.select("doc_id", "text"), make, "doc_id long, ids array<int>, decoded string")


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Digest of each document's token ids and of the text decoded from them."""
    coded = encode_documents(read_input(spark, base, "documents"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )
