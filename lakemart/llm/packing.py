"""Packs tokenized documents into sequences of fixed capacity.

Documents become pieces of at most ``capacity`` tokens. Only the histogram of
piece lengths (at most ``capacity`` rows) decides how sequences are composed:

1. A configuration is a multiset of lengths that fits one sequence. The
   configuration linear program asks how often to use each so that all pieces
   are covered by the fewest sequences. Multiplicative weights solve it: every
   length has a price, a knapsack by dynamic programming finds the dearest
   configurations, and the lengths they cover get cheaper. The prices also bound the
   number of sequences from below, which tells when the solution is good enough.
   Lengths are rounded up a little for this, and short ones left out.
2. The solution is rounded down and filled with pieces of their real lengths.
   Each gap takes the largest length that fits, and so do the last sequences.

Pieces then take the places of their length in order. That order comes from
counts per task and length, so no length is ever gathered in one task, however
common it is.
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemart.llm.batches import map_slices
from lakemart.llm.bpe import tokenizer_path, vocabulary
from lakemart.llm.storage import stored
from lakemart.llm.token_counts import BYTE_TOKENIZER, WORDS, byte_tokens
from lakemart.sources.tables import read_input

CAPACITY = 2048
END_ID = 0
# The linear program is solved to within this share of its lower bound.
TOLERANCE = 0.03
# It takes lengths in steps of this share of the capacity, from ``SHORT_STEPS`` steps on.
STEPS = 512
SHORT_STEPS = 32
PRICE_STEP = 0.1
FIRST_ROUNDS = 400
# Configurations this near to the dearest are used along with it.
NEAR = 0.01
RANK_BITS = 44


@functools.lru_cache(maxsize=2)
def text_encoder(path: str) -> tiktoken.Encoding:
    """The byte-level encoder for a tokenizer file; special strings keep their own ids."""
    vocab = vocabulary(path)
    return tiktoken.Encoding(
        "bytes", pat_str=WORDS.pattern, mergeable_ranks=byte_tokens(vocab), special_tokens=vocab.special
    )


def cut_documents(
    docs: DataFrame, capacity: int = CAPACITY, folder: str | None = None, name: str = BYTE_TOKENIZER
) -> DataFrame:
    """Encode each text, end it with ``END_ID`` and cut it into pieces.

    Returns per piece: ``doc_id``, ``piece`` (from 0), ``start`` (the document's
    ids before it), ``length``, ``ids`` (little-endian unsigned 32-bit ids), and
    ``task`` and ``place``, which number the pieces of one length within one
    task. Only documents over ``capacity`` are cut; all their pieces but the
    first are full. A null or empty text is a single piece holding the end id.
    Repeated rows each give their pieces; other columns are not carried.
    """

    def make():
        encoder = text_encoder(tokenizer_path(folder, name))
        task = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)

        def apply(cols):
            out = {c: [] for c in ("doc_id", "piece", "start", "length", "ids", "task", "place")}
            for doc, text in zip(cols["doc_id"].to_pylist(), cols["text"].to_pylist(), strict=True):
                ids = encoder.encode_to_numpy(text or "", allowed_special="all", disallowed_special=())
                ids = np.append(ids.astype("<u4"), np.array([END_ID], "<u4"))
                start, end = 0, (len(ids) - 1) % capacity + 1
                for piece in range(-(-len(ids) // capacity)):
                    row = (doc, piece, start, end - start, ids[start:end].tobytes(), task, int(seen[end - start]))
                    for column, value in zip(out.values(), row, strict=True):
                        column.append(value)
                    seen[end - start] += 1
                    start, end = end, end + capacity
            return out

        return apply

    schema = "doc_id long, piece int, start long, length long, ids binary, task int, place long"
    return map_slices(docs.select("doc_id", "text"), make, schema)


Fill = dict[int, int]


def dearest_fills(price: np.ndarray, held: np.ndarray, capacity: int) -> tuple[float, list[tuple[int, Fill]]]:
    """The highest total price that fits ``capacity``, and the fills near to it.

    ``held`` are the lengths there are, in ascending order. A fill is given with the length it was
    built around: the dearest one for every length, if it is near enough.
    """
    best, last, prices = np.zeros(capacity + 1), [0] * (capacity + 1), price[held]
    fitting = np.searchsorted(held, np.arange(capacity + 1), "right").tolist()
    for room in range(int(held[0]), capacity + 1):
        worth = prices[: fitting[room]] + best[room - held[: fitting[room]]]
        at = int(worth.argmax())
        if worth[at] > best[room - 1]:
            best[room], last[room] = worth[at], int(held[at])
        else:
            best[room] = best[room - 1]
    fills = []
    for size in held[prices + best[capacity - held] >= (1 - NEAR) * best[capacity]].tolist():
        fill, room = {size: 1}, capacity - size
        while room:
            if last[room]:
                fill[last[room]] = fill.get(last[room], 0) + 1
            room -= last[room] or 1
        fills.append((size, fill))
    return float(best[capacity]), fills


def fractional_plan(demand: np.ndarray, capacity: int, tolerance: float = TOLERANCE) -> dict[tuple[tuple[int, int], ...], float]:
    """How often to use which fill so that ``demand`` is covered by few sequences.

    Their number is within ``tolerance`` of the least possible one, give or take a sequence
    per length, which rounding to whole sequences would lose anyway.
    """
    held = np.flatnonzero(demand)
    wanted = demand[held].astype(float)
    price, weight = np.zeros(capacity + 1), np.log(held / capacity)
    bound, step, rounds = 0.0, PRICE_STEP, FIRST_ROUNDS
    while True:
        # Each pass starts from the prices of the one before, with smaller steps and more time.
        use: dict[tuple[tuple[int, int], ...], float] = {}
        covered, total = np.zeros(capacity + 1), 0.0
        for _ in range(rounds):
            price[held] = np.exp(weight - weight.max())
            most, fills = dearest_fills(price, held, capacity)
            bound = max(bound, float(price[held] @ wanted) / most)
            added = np.zeros(capacity + 1)
            for size, fill in fills:
                for s, copies in fill.items():
                    added[s] += copies * demand[size]
            share = added[held] / wanted
            times = 1 / share.max()
            for size, fill in fills:
                key = tuple(sorted(fill.items()))
                use[key] = use.get(key, 0.0) + demand[size] * times
                total += demand[size] * times
            covered[held] += share * times
            weight -= step * (share - share.mean()) * times
            least = covered[held].min()
            if least and total / least <= (1 + tolerance) * bound + len(held):
                return {key: n / least for key, n in use.items()}
        step, rounds = step / 2, rounds * 2


def configurations(demand: np.ndarray, capacity: int, tolerance: float = TOLERANCE) -> list[tuple[int, Fill]]:
    """How often to use which configuration so that ``demand[length]`` pieces are all placed.

    Returns (sequences, {length: copies}); the copies add up to the demand exactly.
    """
    left = demand.astype(np.int64)
    grain = max(1, capacity // STEPS)
    steps = np.minimum(-(-np.arange(capacity + 1) // grain), capacity // grain)
    rounded = np.bincount(steps, left, capacity // grain + 1).astype(np.int64)
    if grain > 1:
        rounded[:SHORT_STEPS] = 0
    rounded[0] = 0
    plan: list[tuple[int, Fill]] = []
    use = fractional_plan(rounded, capacity // grain, tolerance) if rounded.any() else {}
    for key, times in sorted(use.items(), key=lambda entry: -entry[1]):
        n, fill = int(times), dict(key)
        while n and fill:
            whole = min(n, *(int(rounded[s]) // copies for s, copies in fill.items()))
            if whole:
                for s, copies in fill.items():
                    rounded[s] -= whole * copies
                plan += _real_lengths(whole, fill, left, steps)
            n -= whole
            fill = {s: min(copies, int(rounded[s])) for s, copies in fill.items() if rounded[s]}
    done = []
    while plan:
        n, fill = plan.pop()
        room = capacity - sum(size * copies for size, copies in fill.items())
        size = _largest(left, room)
        if not size:
            done.append((n, fill))
            continue
        # As many copies as fit in every sequence, or one in as many as there are pieces.
        copies = max(1, min(room // size, int(left[size]) // n))
        with_it = min(n, int(left[size]) // copies)
        left[size] -= with_it * copies
        plan.append((with_it, fill | {size: fill.get(size, 0) + copies}))
        if with_it < n:
            plan.append((n - with_it, fill))
    while left.any():
        fill, room = {}, capacity
        while size := _largest(left, room, fill):
            copies = min(room // size, int(left[size]) - fill.get(size, 0))
            fill[size] = fill.get(size, 0) + copies
            room -= size * copies
        n = min(int(left[s]) // copies for s, copies in fill.items())
        done.append((n, fill))
        for size, copies in fill.items():
            left[size] -= n * copies
    return done


def _largest(left: np.ndarray, room: int, used: Fill | None = None) -> int:
    """The largest length of at most ``room`` that is left beyond the ``used`` ones, or 0."""
    for size in np.flatnonzero(left[: room + 1])[::-1].tolist():
        if not used or left[size] > used.get(size, 0):
            return size
    return 0


def _real_lengths(n: int, fill: Fill, left: np.ndarray, steps: np.ndarray) -> list[tuple[int, Fill]]:
    """``n`` sequences of rounded lengths as runs of sequences with equal real lengths, taken from ``left``."""
    slots = [step for step, copies in fill.items() for _ in range(copies)]
    ends, sizes = [], []
    for step in slots:
        need, runs = n, []
        for size in np.flatnonzero((steps == step) & (left > 0))[::-1].tolist():
            taken = min(need, int(left[size]))
            left[size] -= taken
            need -= taken
            runs.append((n - need, size))
            if not need:
                break
        ends.append([end for end, _ in runs])
        sizes.append([size for _, size in runs])
    result, start = [], 0
    for end in sorted({e for own in ends for e in own}):
        real: Fill = {}
        for own, size in zip(ends, sizes, strict=True):
            chosen = size[int(np.searchsorted(own, start, "right"))]
            real[chosen] = real.get(chosen, 0) + 1
        result.append((end - start, real))
        start = end
    return result


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there, gapless from 0.

    ``pieces`` is a stored table with ``length`` (1 to ``capacity``), ``task``
    and ``place`` as ``cut_documents`` numbers them; its other columns are
    carried along. An empty table gives an empty result.
    """
    counts = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    counts = stored(counts, "piece-counts")
    demand = np.zeros(capacity + 1, np.int64)
    # One row per length: at most ``capacity``.
    for length, n in counts.groupBy("length").agg(F.sum("n")).collect():
        demand[length] = n
    starts, first, copies, sequence, offset = _places(configurations(demand, capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def place_of(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        size, rank = length.to_numpy(), rank.to_numpy()
        at = np.searchsorted(starts, size << RANK_BITS | rank, "right") - 1
        k = rank - first[at]
        return pd.DataFrame(
            {"sequence_id": sequence[at] + k // copies[at], "offset": offset[at] + k % copies[at] * size}
        )

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "task"])
    placed = ranked.withColumn("_at", place_of("length", F.col("before") + F.col("place")))
    kept = [c for c in pieces.columns if c not in ("task", "place")]
    return placed.select(*kept, "_at.sequence_id", "_at.offset")


def _places(plan: list[tuple[int, dict[int, int]]]) -> tuple[np.ndarray, ...]:
    """The plan as runs of places per length: (key, first rank, copies per sequence, first sequence, offset)."""
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for n, fill in plan:
        offset = 0
        for size, copies in fill.items():
            first = taken.get(size, 0)
            rows.append((size << RANK_BITS | first, first, copies, sequence, offset))
            taken[size] = first + n * copies
            offset += size * copies
        sequence += n
    return tuple(np.array(sorted(rows), np.int64).reshape(-1, 5).T)


def packed_documents(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Training sequences: every piece of every document with its ids and its place."""
    return pack(stored(cut_documents(docs, capacity), "pieces"), capacity)


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its ids."""
    packed = packed_documents(read_input(spark, base, "documents"))
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )
