"""Near-duplicate documents by SetSketch registers over word shingles.

1. Each document's shingle set is sketched: every register holds the least of
   the set's hashes under its own hash function, on an exponentially spaced,
   truncated scale. Sketches of the same set are equal and sketches merge by
   taking the greater register.
2. Documents with the same set form a class; one sketch stands for it.
3. Classes that agree in a band of registers become candidates: each member of
   such a bucket is paired with two others, so a bucket of n classes gives at most 2n pairs.
   Most buckets hold a single class; only the others are kept for this and the later steps.
4. Both registers and both set sizes give the likelihood of every similarity;
   pairs whose most likely similarity is far below the threshold are dropped.
5. The rest are confirmed on their full shingle sets. Confirmed links form
   components. Steps 3 to 5 are repeated with other pairs in the buckets whose
   members are still in different components.
6. Where a bucket of more than three classes still holds several components, not
   all its pairs were compared. A prefix-filter join over the shingles of these
   classes finds every link between their components that is left.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemart.llm.batches import map_slices
from lakemart.llm.components import components
from lakemart.llm.shingles import intersection, shingle_sets
from lakemart.llm.storage import stored
from lakemart.sources.tables import read_input

BANDS = 64
BAND_REGISTERS = 8
# Spacing of the register scale, and the register of a hash value of 1.
SCALE = 1.12
ZERO = 28
# How far the likeliest similarity may lie below the threshold: over four standard deviations.
MARGIN = 0.09
THRESHOLD = 80

FACTORS = np.random.default_rng(3).integers(0, 2**31, BANDS * BAND_REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def registers(hashes: np.ndarray) -> np.ndarray:
    """The sketch of a non-empty set of 64-bit hashes, one byte per register."""
    least = np.full(len(FACTORS), 2**32 - 1, np.uint32)
    keys = (hashes >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(keys), 1024):
        block = keys[start : start + 1024]
        for i in range(0, len(FACTORS), 32):
            products = np.multiply.outer(FACTORS[i : i + 32], block)
            np.minimum(least[i : i + 32], products.min(axis=1), out=least[i : i + 32])
    exponential = -np.log1p(-(least.astype(np.float64) + 0.5) / 2**32)
    return np.clip(ZERO + np.floor(1 - np.log(exponential) / np.log(SCALE)), 0, 255).astype(np.uint8)


def likeliest_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of pairs of sketches (rows) with known set sizes."""
    greater, less = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    u = (size_a / (size_a + size_b))[:, None]
    v = 1 - u
    grid = np.linspace(0, 1, 101)[None, :] * np.minimum(u / v, v / u)

    def chance(x):
        return np.clip(-np.log1p(-x * (SCALE - 1) / SCALE) / np.log(SCALE), 1e-12, 1)

    up, down = chance(u - v * grid), chance(v - u * grid)
    same = np.clip(1 - up - down, 1e-12, 1)
    likelihood = greater * np.log(up) + less * np.log(down) + (a.shape[1] - greater - less) * np.log(same)
    return np.take_along_axis(grid, likelihood.argmax(axis=1)[:, None], 1)[:, 0]


def sketch(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_key`` (equal for equal sets) and ``bands`` of every text."""

    def make():
        def apply(cols):
            sets = shingle_sets(cols["text"].to_pylist(), shingle)
            return {
                "doc_id": cols["doc_id"],
                "n_shingles": [len(s) for s in sets],
                "set_key": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                "bands": [registers(s).view(np.int64) if len(s) else None for s in sets],
            }

        return apply

    schema = "doc_id long, n_shingles long, set_key binary, bands array<long>"
    return map_slices(docs.select("doc_id", "text"), make, schema)


def bucket_members(classes: DataFrame) -> DataFrame:
    """``id`` and ``key`` of the classes in each bucket that holds several; a class is in one bucket per band."""
    keys = classes.select("id", F.posexplode("bands").alias("band", "value")).select("id", F.xxhash64("band", "value").alias("key"))
    shared = keys.groupBy("key").agg(F.min("id").alias("least"), F.max("id").alias("greatest")).where("least < greatest")
    return keys.join(stored(shared.select("key"), "shared-buckets"), "key", "left_semi").select("id", "key")


def candidate_pairs(members: DataFrame, again: bool = False) -> DataFrame:
    """Pairs of classes (``a`` > ``b``) that share a bucket but no ``component`` yet.

    Each member is paired with two others: the bucket's first and last or, ``again``, two
    that differ from bucket to bucket. Buckets of a single component have nothing to add.
    """
    order = F.xxhash64("id", "key") if again else F.col("id")
    member = F.struct("id", "component")
    hubs = members.groupBy("key").agg(
        F.min_by(member, order).alias("first"),
        F.max_by(member, order).alias("last"),
        F.min("component").alias("least"),
        F.max("component").alias("greatest"),
    )
    hubs = stored(hubs.where("least < greatest").select("key", F.array("first", "last").alias("hubs")), "buckets")
    met = members.join(hubs, "key").select("id", "component", F.explode("hubs").alias("hub")).where("component <> hub.component")
    return met.select(F.greatest("id", "hub.id").alias("a"), F.least("id", "hub.id").alias("b")).distinct()


def overlapping_pairs(members: DataFrame, docs: DataFrame, shingle: int, threshold: int) -> DataFrame:
    """All pairs (``a`` > ``b``) of different components that may reach ``threshold``, from buckets not fully compared.

    Shingles are put in one order, rarest first. The first one that two sets share leaves
    each set a rest, and the shorter rest bounds what they have in common. Only shingles
    found in several components count, since no other can be shared by such a pair.
    """
    mixed = members.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("component").alias("least"), F.max("component").alias("greatest"))
    mixed = stored(mixed.where("n > 3 AND least < greatest").select("key"), "mixed-buckets")
    members = stored(members.join(mixed, "key", "left_semi").select("id", "component").distinct(), "mixed-members")

    def make():
        def apply(cols):
            return {"id": cols["id"], "component": cols["component"], "shingles": [s.view(np.int64) for s in shingle_sets(cols["text"].to_pylist(), shingle)]}

        return apply

    texts = members.join(docs.select(F.col("doc_id").alias("id"), "text"), "id")
    sets = stored(map_slices(texts, make, "id long, component long, shingles array<long>"), "mixed-sets")
    each = sets.select("id", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    shared = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("found"), F.min("component").alias("least"), F.max("component").alias("greatest"))
    shared = stored(shared.where("least < greatest").select("shingle", "found"), "shared-shingles")
    rest = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("found"), F.desc("shingle")))
    # The largest set that this one can still be similar to if they share nothing before this shingle.
    reach = F.expr(f"({100 + threshold}L * rest - {threshold}L * n) / {threshold}")
    prefixes = each.join(shared, "shingle").withColumn("rest", rest).where(f"100L * rest >= {threshold}L * n")
    prefixes = stored(prefixes.select("id", "component", "n", "shingle", reach.alias("reach")), "prefixes")
    # The smaller set of a pair reaches beyond its own size; a larger one must reach the least of these.
    smaller = prefixes.where("reach >= n")
    least = stored(smaller.groupBy("shingle").agg(F.min("n").alias("least")), "least-sizes")
    larger = prefixes.join(least, "shingle").where("reach >= least")
    x, y = larger.alias("x"), smaller.alias("y")
    fits = "x.shingle = y.shingle AND x.component <> y.component AND x.n >= y.n AND x.reach >= y.n AND y.reach >= x.n"
    met = x.join(y, F.expr(fits))
    return met.select(F.greatest("x.id", "y.id").alias("a"), F.least("x.id", "y.id").alias("b")).distinct()


def _side(df: DataFrame, key: str, **columns: str) -> DataFrame:
    return df.select(F.col("id").alias(key), *[F.col(c).alias(n) for n, c in columns.items()])


def likely_pairs(pairs: DataFrame, classes: DataFrame, threshold: int) -> DataFrame:
    """The pairs whose sketches and set sizes allow a similarity of ``threshold`` per cent."""

    def compare():
        def apply(cols):
            a, b = (
                np.array(cols[c].flatten().to_numpy(zero_copy_only=False), np.int64).view(np.uint8).reshape(-1, len(FACTORS))
                for c in ("bands_a", "bands_b")
            )
            near = likeliest_similarity(a, b, cols["n_a"].to_numpy().astype(float), cols["n_b"].to_numpy().astype(float))
            keep = np.flatnonzero(near >= threshold / 100 - MARGIN)
            return {"a": cols["a"].take(keep), "b": cols["b"].take(keep)}

        return apply

    size = f"100 * least(n_a, n_b) >= {int(threshold)} * greatest(n_a, n_b)"
    sketched = pairs.join(_side(classes, "a", bands_a="bands", n_a="n_shingles"), "a").join(
        _side(classes, "b", bands_b="bands", n_b="n_shingles"), "b"
    )
    return map_slices(sketched.where(size), compare, "a long, b long")


def confirmed_links(pairs: DataFrame, docs: DataFrame, shingle: int, threshold: int) -> DataFrame:
    """The pairs whose shingle sets have a similarity of at least ``threshold`` per cent."""

    def confirm():
        known: dict[int, np.ndarray] = {}

        def apply(cols):
            a, b = cols["a"].to_pylist(), cols["b"].to_pylist()
            sets = shingle_sets(cols["text_a"].to_pylist(), shingle)
            # Rows of one hub come together, so its set is made once.
            hubs = {i: n for n, i in enumerate(b) if i not in known}
            fresh = shingle_sets(cols["text_b"].take(pa.array(list(hubs.values()), pa.int64())).to_pylist(), shingle)
            all_hubs = known | dict(zip(hubs, fresh, strict=True))
            keep = []
            for n, (s, i) in enumerate(zip(sets, b, strict=True)):
                both = intersection(all_hubs[i], s)
                if 100 * both >= threshold * (len(s) + len(all_hubs[i]) - both):
                    keep.append(n)
            known.clear()
            if b:
                known[b[-1]] = all_hubs[b[-1]]
            return {"a": [a[n] for n in keep], "b": [b[n] for n in keep]}

        return apply

    pairs = stored(pairs, "pairs")
    # Stored, so that its size is known before the texts are moved: they stay where they are if it is small.
    paired = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "paired")
    texts = docs.select(F.col("doc_id").alias("id"), "text").join(paired, "id", "left_semi")
    read = pairs.join(_side(texts, "a", text_a="text"), "a").join(_side(texts, "b", text_b="text"), "b")
    return map_slices(read, confirm, "a long, b long", rows=128)


def near_duplicates(docs: DataFrame, shingle: int = 5, threshold: int = THRESHOLD) -> DataFrame:
    """Group documents whose word-shingle sets overlap by ``threshold`` per cent or more.

    Returns per row of ``docs``: ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id`` (the smallest ``doc_id`` reachable over links) and
    ``kept`` (whether it is that document). Null, empty and blank texts have an
    empty set and are linked with nothing. ``doc_id`` is expected to be unique;
    a row without one is dropped. Other columns are not carried.
    """
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    sketched = stored(sketch(docs, shingle), "sketches")
    classes = stored(
        sketched.where("set_key IS NOT NULL")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")),
        "classes",
    )
    members = stored(bucket_members(classes), "bucket-members")
    alone = members.withColumn("component", F.col("id"))
    links = stored(confirmed_links(likely_pairs(candidate_pairs(alone), classes, threshold), docs, shingle, threshold), "links")
    groups = stored(components(links), "groups")

    def grouped_members():
        return members.join(groups, F.col("id") == F.col("node"), "left").withColumn("component", F.coalesce("component", "id"))

    # Two members may have met only beside a third that is like neither: look again where groups still differ.
    again = likely_pairs(candidate_pairs(grouped_members(), again=True), classes, threshold)
    more = stored(confirmed_links(again, docs, shingle, threshold), "links")
    if not more.isEmpty():
        groups = stored(components(groups.unionAll(more).toDF("a", "b")), "groups")
    left = overlapping_pairs(grouped_members(), docs, shingle, threshold)
    more = stored(confirmed_links(left, docs, shingle, threshold), "links")
    if not more.isEmpty():
        groups = components(groups.unionAll(more).toDF("a", "b"))
    roots = classes.select("set_key", "id").join(groups, F.col("id") == F.col("node"), "left")
    roots = roots.select("set_key", F.coalesce("component", "id").alias("component_id"))
    grouped = sketched.select("doc_id", "n_shingles", "set_key").join(stored(roots, "roots"), "set_key", "left")
    component = F.coalesce("component_id", "doc_id")
    return grouped.select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )


def without_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, that are the first of their near-duplicate group (five-word shingles)."""
    repeats = near_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.join(repeats, "doc_id", "left_anti").select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, similarity of 0.8 or more."""
    return near_duplicates(read_input(spark, base, "documents"), shingle=4, threshold=THRESHOLD)
