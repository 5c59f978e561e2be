"""Phrases whose words keep company more often than chance, per language.

Every word starts one window: itself and the words after it, five at most,
padded where its piece of text ends. Only these windows are counted. Spark's
ROLLUP then sums them over successively shorter beginnings, which gives the
count of every shorter phrase as well, since each occurrence of a phrase is
the beginning of exactly one window.

Most windows hold a run of up to three words that is too rare for any wanted
phrase. So such runs are first counted in a fixed number of buckets, and a window
ends before the first one whose bucket is below the wanted count. A
bucket counts at least what each of its members does, so no wanted phrase is ever cut.
Nearly all runs of three words are rare, and most of them hold a rare pair. They are
counted after the pairs, and only where both of their pairs are common.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemart.llm.batches import map_slices
from lakemart.llm.storage import stored
from lakemart.sources.tables import read_input

LONGEST = 5
MIN_COUNT = 100
# A phrase gives way to a longer one that has this share of its occurrences.
COVERED_PERCENT = 100
TOP_PHRASES = 2000
NO_LANGUAGE = "und"

# Runs of up to three words are counted in 2**27 buckets; one bit for each makes 16 MB.
COUNTED_RUN = 3
BUCKET_BITS = 27
# What Spark's bitmap functions hold in one value.
BITMAP_BITS = 32_768
CACHED_WORDS = 1_000_000
# Odd multipliers that spread hashes over the buckets.
FACTORS = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)

WORDS = [f"w{i}" for i in range(1, LONGEST + 1)]
BREAK = b"."
# A-Z in lower case, everything that ends a piece as a full stop.
FOLDED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz.........")


class _Hashes(dict):
    """Word to 64-bit hash; a full memory starts anew."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def _words(cols: dict[str, pa.Array]) -> tuple[list[bytes], np.ndarray]:
    """The words of a slice's texts in order, with a break after every piece, and each word's text."""
    words, sizes = [], []
    for text in cols["text"].cast(pa.binary()).to_pylist():
        found = (text or b"").translate(FOLDED).replace(BREAK, b" . ").split()
        words += found
        words.append(BREAK)
        sizes.append(len(found) + 1)
    return words, np.repeat(np.arange(len(sizes)), sizes)


def _later(values: np.ndarray, places: int) -> np.ndarray:
    """The values that stand ``places`` further on, and nothing beyond the end."""
    return np.concatenate([values[places:], np.zeros(min(places, len(values)), values.dtype)])


def _runs(hashes: _Hashes, words: list[bytes], salt: np.ndarray, longest: int = COUNTED_RUN) -> list[tuple[np.ndarray, np.ndarray]]:
    """For runs of one word, two and so on: each start's bucket, and whether no break is in the run."""
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    word = h != np.uint64(hashes[BREAK])
    run, whole = h, word
    found = [(_bucket(run + salt), whole)]
    for i in range(1, longest):
        run, whole = run * FACTORS[0] + _later(h, i), whole & _later(word, i)
        found.append((_bucket(run + salt), whole))
    return found


def _bucket(h: np.ndarray) -> np.ndarray:
    h = h * FACTORS[1]
    return ((h ^ (h >> np.uint64(32))) * FACTORS[2]) >> np.uint64(64 - BUCKET_BITS)


def _salts(langs: list[str]) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(lang) for lang in langs], np.uint64)


def run_counts(texts: DataFrame, common: bytes | None = None) -> DataFrame:
    """How often (``n``) the runs of a ``bucket`` occur, in one row or several.

    Counts the runs of one and two words or, given their ``common`` buckets, the runs
    of three words that hold no rare pair.
    """

    def make():
        hashes = _Hashes()
        known = None if common is None else np.frombuffer(common, np.uint8)

        def apply(cols):
            words, text = _words(cols)
            salt = _salts(cols["lang"].to_pylist())[text]
            if known is None:
                found = np.concatenate([bucket[whole] for bucket, whole in _runs(hashes, words, salt, COUNTED_RUN - 1)])
            else:
                *_, (pair, both), (bucket, whole) = _runs(hashes, words, salt)
                both = both & _is_set(known, pair)
                found = bucket[whole & both & _later(both, 1)]
            buckets, counts = np.unique(found, return_counts=True)
            return {"bucket": buckets.astype(np.int64), "n": counts}

        return apply

    return map_slices(texts, make, "bucket long, n long")


def often_counted(counts: DataFrame, min_count: int) -> np.ndarray:
    """A bit per bucket: whether it is counted ``min_count`` times in all."""
    often = counts.groupBy("bucket").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    # 4,096 values of 4 kB at most.
    parts = often.groupBy((F.col("bucket") / BITMAP_BITS).cast("long").alias("part")).agg(
        F.bitmap_construct_agg(F.col("bucket") % BITMAP_BITS).alias("bits")
    )
    bits = np.zeros((1 << BUCKET_BITS) // 8, np.uint8)
    for part, value in parts.collect():
        at = part * BITMAP_BITS // 8
        bits[at : at + len(value)] = np.frombuffer(value, np.uint8)
    return bits


def common_buckets(texts: DataFrame, min_count: int) -> bytes:
    """A bit per bucket: whether it may hold a run of words that occurs ``min_count`` times.

    The size is fixed by ``BUCKET_BITS``, however large the input.
    """
    short = often_counted(run_counts(texts), min_count)
    return (short | often_counted(run_counts(texts, short.tobytes()), min_count)).tobytes()


def _is_set(bits: np.ndarray, at: np.ndarray) -> np.ndarray:
    return bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 == 1


def phrase_windows(texts: DataFrame, buckets: bytes) -> DataFrame:
    """Counts ``n`` of the windows ``w1`` to ``w5`` per ``lang``; missing and rare words are null.

    A slice's equal windows are one row; equal windows of different slices are still apart.
    """

    def make():
        hashes, common = _Hashes(), np.frombuffer(buckets, np.uint8)

        def apply(cols):
            words, text = _words(cols)
            langs = cols["lang"].to_pylist()
            runs = _runs(hashes, words, _salts(langs)[text])
            reach = []
            for i in range(LONGEST):
                # A run may be common only if the two runs within it are.
                far = reach[-1] & _later(reach[-1], 1) if i else runs[0][1]
                if i < COUNTED_RUN:
                    far = far & runs[i][1] & _is_set(common, runs[i][0])
                reach.append(far)
            all_words = np.array([*words, *[None] * LONGEST], object)
            lang = np.array(langs, object)[text]
            # Most windows hold one word at most; only the others need all columns.
            alone, at = np.flatnonzero(runs[0][1] & ~reach[1]), np.flatnonzero(reach[1])
            short = Counter(zip(lang[alone].tolist(), np.where(reach[0][alone], all_words[alone], None).tolist(), strict=True))
            columns = [np.where(far[at], all_words[at + i], None).tolist() for i, far in enumerate(reach)]
            long = Counter(zip(lang[at].tolist(), *columns, strict=True))
            counts = {(*key, *[None] * (LONGEST - 1)): n for key, n in short.items()} | long
            parts = list(zip(*counts, strict=True)) or [[]] * (LONGEST + 1)
            found = {name: pa.array(part, pa.string()) for name, part in zip(["lang", *WORDS], parts, strict=True)}
            return found | {"n": list(counts.values())}

        return apply

    return map_slices(texts, make, f"lang string, {', '.join(f'{w} string' for w in WORDS)}, n long")


def phrase_counts(texts: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Every phrase of one to five words found at least ``min_count`` times in a language.

    ``texts`` has ``text`` and ``lang``. Returns ``lang``, ``words`` (an array),
    ``phrase`` (joined by spaces), ``f`` and, as the row without words, the number
    of all words of the language.
    """
    windows = phrase_windows(texts, common_buckets(texts, min_count))
    counted = windows.groupBy("lang", *WORDS).agg(F.sum("n").alias("n"))
    sums = counted.rollup("lang", *WORDS).agg(F.sum("n").alias("f"), F.bit_count(F.grouping_id()).alias("summed"))
    words = F.array_compact(F.array(*WORDS))
    # Beginnings that reach into the padding repeat a shorter phrase's windows.
    whole = F.size(words) == LONGEST - F.col("summed")
    wanted = whole & ((F.col("f") >= min_count) | (F.size(words) == 0))
    return sums.where(wanted).select("lang", words.alias("words"), F.array_join(words, " ").alias("phrase"), "f")


def collocations(
    docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP_PHRASES, covered_percent: int = COVERED_PERCENT
) -> DataFrame:
    """The ``top`` phrases of two to five words of each language by association.

    A phrase found ``a`` times is cut in two at every place; with ``l`` and ``r``
    occurrences of the parts and ``n`` words in all, the cut scores
    ``1000 * a * n / (l * r)``, rounded down, and the lowest cut counts (of equal ones
    the first). A phrase is left out if a longer one holds it and has
    ``covered_percent`` of its occurrences.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``; ties go to the larger
    ``a``, then to the smaller phrase. A null ``lang`` is ``und``; null or empty
    texts hold no words. Repeated rows count each time, other columns are
    ignored, and an empty table gives an empty result.
    """
    texts = docs.select("text", F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"))
    found = stored(phrase_counts(texts, min_count), "phrase-counts")
    known = found.select("lang", "phrase", "f")
    totals = found.where(F.size("words") == 0).select("lang", F.col("f").alias("n"))
    phrases = found.where(F.size("words") >= 2).withColumnRenamed("f", "a")

    def part(name: str, count: str) -> DataFrame:
        return known.select("lang", F.col("phrase").alias(name), F.col("f").alias(count))

    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k",
        F.array_join(F.slice("words", 1, F.col("k")), " ").alias("first"),
        F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("rest"),
    )
    exact = {c: F.col(c).cast("decimal(19,0)") for c in "alrn"}
    scored = (
        cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]).join(totals, "lang")
        .select("lang", "phrase", "a", "k", "l", "r", "n", (exact["a"] * exact["n"] * 1000).alias("_above"), (exact["l"] * exact["r"]).alias("_below"))
        .withColumn("score", F.expr("_above div _below"))
    )
    lowest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut"))

    starts = F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("start")
    inner = (
        phrases.where(F.size("words") > 2).select("lang", "words", "a", starts)
        .select("*", F.explode(F.sequence(F.lit(2), F.least(F.size("words") - 1, F.size("words") - F.col("start") + 1))).alias("length"))
        .select("lang", F.array_join(F.slice("words", F.col("start"), F.col("length")), " ").alias("phrase"), "a")
    )
    holders = inner.groupBy("lang", "phrase").agg(F.max("a").alias("held"))
    covered = F.coalesce(F.col("held"), F.lit(0)) * 100 >= F.col("cut.a") * covered_percent
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return (
        lowest.join(holders, ["lang", "phrase"], "left").where(~covered).select("lang", "phrase", "cut.*")
        .select("lang", rank.alias("rank"), "phrase", "a", "l", "r", "n", "score")
        .where(F.col("rank") <= top)
    )


def document_collocations(spark: SparkSession, base: str) -> DataFrame:
    """The 2,000 strongest collocations of every language in the documents."""
    return collocations(read_input(spark, base, "documents"))
