"""Allow and block rules for URLs, matched by a bit-parallel wildcard automaton.

Rules are globs over ``.host/path``: ``*`` stands for any characters but a slash
and ``**`` for any at all. All rules together form one row of bits, a bit per
position in a rule, packed into 64-bit words. Each character of a URL moves
every rule one step with a shift, an AND and an OR; wildcards keep their
position's bit. A slice of URLs is simulated at once, character by character.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.llm.batches import map_slices
from lakemart.sources.tables import read_input

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """A host with its subdomains and the start of a path, and what to do with such URLs."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> str:
        return f"*.{self.host}{self.path}**"


SITE_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)
# Hosts blocked where no site rule applies, with or without a path; all other URLs are allowed.
BLOCKED_GLOBS = ("*spam**", "*pills**", "*casino**")


# 64-bit words of simulated states held at once.
STATE_WORDS = 1 << 20
# Every task holds all rules, so their number is checked.
MOST_RULES = 1_000_000


def site_rules(table: DataFrame) -> tuple[Rule, ...]:
    """Rules from a table with ``verdict`` (allow or block), ``host`` and ``path``.

    The host is compared in lower case; a null path is ``/``, which covers the whole host. Rows without a
    host or with another verdict, and repeated rows, are left out. Raises ``ValueError`` beyond ``MOST_RULES``.
    """
    host = F.translate("host", UPPER, LOWER).alias("host")
    usable = table.where(F.col("verdict").isin("allow", "block") & (F.col("host") != ""))
    rows = usable.select("verdict", host, F.coalesce("path", F.lit("/")).alias("path")).distinct().limit(MOST_RULES + 1).collect()
    if len(rows) > MOST_RULES:
        raise ValueError(f"more than {MOST_RULES} URL rules")
    return tuple(sorted(Rule(r.verdict, r.host, r.path) for r in rows))


class GlobAutomaton:
    """Matches byte strings against all globs at once."""

    def __init__(self, globs: list[str]):
        steps: list[int] = []  # per state the byte that leads to the next state, or -1
        loops: list[str] = []  # per state the wildcard that keeps it
        self.first, self.last = [], []
        for glob in globs:
            self.first.append(len(steps))
            parts = glob.replace("**", "\0").encode()
            loops.append("")
            for byte in parts:
                if byte in b"*\0":
                    loops[-1] = "**" if byte == 0 or loops[-1] == "**" else "*"
                else:
                    steps.append(byte)
                    loops.append("")
            steps.append(-1)
            self.last.append(len(steps) - 1)
        self.words = len(steps) // 64 + 1
        self.step, self.loop = np.zeros((2, 256, self.words), np.uint64)
        for state, (byte, loop) in enumerate(zip(steps, loops, strict=True)):
            word, bit = state // 64, np.uint64(1 << state % 64)
            if byte >= 0:
                self.step[byte, word] |= bit
            if loop:
                self.loop[:, word] |= bit
                if loop == "*":
                    self.loop[ord("/"), word] &= ~bit
        self.start = np.zeros(self.words, np.uint64)
        for state in self.first:
            self.start[state // 64] |= np.uint64(1 << state % 64)

    def matches(self, texts: list[bytes]) -> np.ndarray:
        """A row per text and a column per glob.

        The more rules there are, the fewer texts are simulated at once.
        """
        at_once = max(1, STATE_WORDS // (self.words + len(self.last) // 8))
        parts = [self._simulate(texts[i : i + at_once]) for i in range(0, len(texts), at_once)]
        return np.concatenate(parts) if parts else np.empty((0, len(self.last)), bool)

    def _simulate(self, texts: list[bytes]) -> np.ndarray:
        order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
        data = np.frombuffer(b"".join(texts[i] for i in order), np.uint8)
        sizes = np.array([len(texts[i]) for i in order], np.int64)
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64)
        state = np.tile(self.start, (len(texts), 1))
        for at in range(int(sizes[0]) if len(texts) else 0):
            active = int(np.searchsorted(-sizes, -at, "left"))
            byte = data[starts[:active] + at]
            moved = state[:active] & self.step[byte]
            carry = np.zeros_like(moved)
            carry[:, 1:] = moved[:, :-1] >> np.uint64(63)
            state[:active] = (moved << np.uint64(1)) | carry | (state[:active] & self.loop[byte])
        found = np.empty((len(texts), len(self.last)), bool)
        for i, last in enumerate(self.last):
            found[order, i] = (state[:, last // 64] >> np.uint64(last % 64)) & np.uint64(1) != 0
        return found


def canonical(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def judge_urls(
    pages: DataFrame, rules: tuple[Rule, ...] = SITE_RULES, blocked: tuple[str, ...] = BLOCKED_GLOBS
) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``.

    The longest matching rule decides; of equally long ones the first listed.
    Where none matches, ``rule`` is null and the URL is blocked only if it
    matches a glob of ``blocked``. A null or malformed ``url`` has an empty host
    and path and is allowed. Repeated rows each give a row; other columns are
    not carried.
    """
    ranked = sorted(rules, key=lambda r: -len(r.text))

    def make():
        automaton = GlobAutomaton([*[r.glob for r in ranked], *blocked])

        def apply(cols):
            hosts, paths = cols["host"].to_pylist(), cols["path"].to_pylist()
            found = automaton.matches([f".{h}{p}".encode("utf-8", "replace") for h, p in zip(hosts, paths, strict=True)])
            site, bad = found[:, : len(ranked)], found[:, len(ranked) :].any(axis=1)
            chosen = [ranked[i] if hit else None for i, hit in zip(_first(site), site.any(axis=1), strict=True)]
            verdicts = [r.verdict if r else "block" if b else "allow" for r, b in zip(chosen, bad, strict=True)]
            return cols | {"rule": [r.text if r else None for r in chosen], "verdict": verdicts}

        return apply

    host, path = canonical(F.coalesce("url", F.lit("")))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    return map_slices(parts, make, "page_id long, host string, path string, rule string, verdict string", rows=4096)


def _first(hits: np.ndarray) -> np.ndarray:
    return hits.argmax(axis=1) if hits.shape[1] else np.zeros(len(hits), np.int64)


def judged_pages(spark: SparkSession, base: str) -> DataFrame:
    """Host, path, deciding rule and verdict for the URL of every page."""
    return judge_urls(read_input(spark, base, "pages"))
