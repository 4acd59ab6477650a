"""Near-duplicate documents by min-max hashing.

A document is the set of its word shingles. Each permutation of the shingle hashes yields two
signature values, the smallest and the largest, so a signature costs half the hash evaluations of
plain MinHash. Bands of four values put similar documents into shared buckets; at a similarity
of 0.8 a pair misses every bucket with a chance of 5e-8.

Buckets only propose pairs. Every link is confirmed on the full shingle sets, and copies are
handled without listing the pairs of a group:

1. Documents with the same set form one class, which is compared once.
2. A shingle that no other proposed class holds cannot be shared, so counting the shared ones
   bounds the similarity of a class with any other. This settles most members of a large group of
   edited copies.
3. Each bucket first compares its members with one leader, the class with the largest share of
   shared shingles.
4. Only members that are still in different components are then compared with each other, and
   only when their bitmaps, which hold one bit per hash, leave room for enough shared shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.words import limit_batches, mix, shingles, slices, word_hashes
from tallyloom.operators.graph import component_labels
from tallyloom.operators.lookups import broadcast_if_small
from tallyloom.session import stored

# Permutations of the shingle hashes; each gives a minimum and a maximum.
PERMUTATIONS = 64
# Permutations in a band, which therefore holds twice as many values.
BAND = 2
# Bits of a set's bitmap, a power of two. More bits rule out more pairs of long texts.
BITMAP = 4096
# Most classes (a 16-byte key and an id each, under 50 MB) sent to every executor.
MAX_BROADCAST_CLASSES = 500_000

_KEYS = mix(np.arange(1, 2 * PERMUTATIONS + 1))


def signatures(runs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each group of hashes from ``starts``, minimum and maximum under every permutation."""
    out = np.empty((len(starts), 2 * PERMUTATIONS), np.uint64)
    for k in range(PERMUTATIONS):
        permuted = (runs ^ _KEYS[2 * k]) * (_KEYS[2 * k + 1] | np.uint64(1))
        out[:, 2 * k] = np.minimum.reduceat(permuted, starts)
        out[:, 2 * k + 1] = np.maximum.reduceat(permuted, starts)
    return out


def _buckets(signature: np.ndarray) -> np.ndarray:
    """One bucket per band: a hash of the band's number and values."""
    bands = signature.reshape(len(signature), -1, 2 * BAND)
    weights = _KEYS[:2 * BAND] | np.uint64(1)
    return mix((bands * weights).sum(axis=2, dtype=np.uint64)
               + np.arange(bands.shape[1], dtype=np.uint64))


def _distinct(runs: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    return [np.unique(runs[a:b]) for a, b in zip(first[:-1], first[1:])]


def _set_keys(sets: list[np.ndarray]) -> pa.Array:
    """A 128-bit digest of each set."""
    return pa.array([np.array([mix(s).sum(dtype=np.uint64), mix(~s).sum(dtype=np.uint64)])
                     .tobytes() for s in sets], pa.binary())


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.view(np.int64)))


def _sketch(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            runs, first = shingles(*word_hashes(batch.column("text")), size)
            sets = _distinct(runs, first)
            filled = np.flatnonzero(np.diff(first) > 0)
            lengths = np.zeros(len(sets), np.int64)
            bands = np.zeros(0, np.uint64)
            if len(filled):
                buckets = _buckets(signatures(runs, first[filled]))
                lengths[filled], bands = buckets.shape[1], buckets.ravel()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 _set_keys(sets), _lists(bands, np.r_[0, np.cumsum(lengths)])],
                ["doc_id", "n", "key", "buckets"])
    return run


def _bitmap(hashes: np.ndarray) -> np.ndarray:
    """A bitmap with the bit of every hash set, as 64-bit words."""
    bits = np.zeros(BITMAP, bool)
    bits[hashes % np.uint64(BITMAP)] = True
    return np.packbits(bits).view(np.uint64)


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = _distinct(*shingles(*word_hashes(batch.column("text")), size))
            yield pa.RecordBatch.from_arrays(
                [_set_keys(sets), batch.column("expected"),
                 _lists(np.concatenate(sets), np.r_[0, np.cumsum([len(s) for s in sets])]),
                 _lists(np.concatenate([_bitmap(s) for s in sets]),
                        np.arange(len(sets) + 1) * (BITMAP // 64))],
                ["key", "expected", "runs", "bitmap"])
    return run


def _similar(shared: Column, n: Column, m: Column, percent: int) -> Column:
    """Whether sets of ``n`` and ``m`` members that share ``shared`` are similar enough."""
    return 100 * shared >= percent * (n + m - shared)


def _alike(bits_n: Column, bits_m: Column, n: Column, m: Column, percent: int) -> Column:
    """Whether sets of ``n`` and ``m`` members with these bitmaps can be similar enough.

    Each bit that only one bitmap has stands for a member that only one set has. The bits are
    counted in one place, since Spark computes repeated parts of a condition for every pair, even
    for those that a cheaper part rules out.
    """
    unlike = F.aggregate(F.zip_with(bits_n, bits_m, lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                         F.lit(0), lambda total, count: total + count)
    return (100 + percent) * unlike <= (100 - percent) * (n + m)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` of classes whose full sets are similar enough."""
    left = sets.select(F.col("key").alias("a"), F.col("runs").alias("runs_a"))
    right = sets.select(F.col("key").alias("b"), F.col("runs").alias("runs_b"))
    both = pairs.join(left, "a").join(right, "b").select(
        "a", "b", F.size("runs_a").alias("n"), F.size("runs_b").alias("m"),
        F.size(F.array_intersect("runs_a", "runs_b")).alias("shared"))
    return both.where(_similar(F.col("shared"), F.col("n"), F.col("m"), percent)).select("a", "b")


def _links(texts: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """Confirmed links ``a, b`` between classes, enough of them to connect every component."""
    spread = classes.select("key", F.posexplode("buckets").alias("band", "bucket"))
    shared_buckets = spread.groupBy("bucket").count().where("count > 1").select("bucket")
    members = stored(spread.join(shared_buckets, "bucket"), "buckets")
    wanted = stored(members.select("key").distinct().join(classes, "key")
                    .select("doc_id", F.col("key").alias("expected")), "classes")
    sets = stored(
        texts.join(broadcast_if_small(wanted, MAX_BROADCAST_CLASSES), "doc_id")
        .select("text", "expected")
        .mapInArrow(_sets(size), "key binary, expected binary, runs array<long>, bitmap array<long>")
        .where("key = expected").dropDuplicates(["key"]).drop("expected"), "sets")

    held = sets.select("key", F.explode("runs").alias("run"))
    common = held.groupBy("run").count().where("count > 1").select("run")
    bounds = stored(
        held.join(common, "run").groupBy("key").agg(F.count(F.lit(1)).alias("common"))
        .join(sets.select("key", F.size("runs").alias("n")), "key")
        .where(_similar(F.col("common"), F.col("n"), F.col("common"), percent)), "bounds")
    members = stored(members.join(bounds, "key"), "members")

    leaders = stored(members.groupBy("bucket").agg(
        F.max(F.struct(F.col("common") / F.col("n"), "key", "n", "common")).alias("leader"))
        .select("bucket", F.col("leader.key").alias("b"), F.col("leader.n").alias("m"),
                F.col("leader.common").alias("common_b")), "leaders")
    possible = _similar(F.least("common", "common_b"), F.col("n"), F.col("m"), percent)
    to_leader = (members.join(leaders, "bucket").where((F.col("key") != F.col("b")) & possible)
                 .select(F.col("key").alias("a"), "b").distinct())
    links = stored(_confirmed(to_leader, sets, percent), "links")

    parts = component_labels(links, "a", "b").withColumnRenamed("node", "key")
    members = members.join(parts, "key", "left").select(
        "bucket", "band", "key", "n", "common", F.coalesce("component", "key").alias("part"))
    split = (members.groupBy("bucket").agg(F.min("part").alias("low"), F.max("part").alias("high"))
             .where("low < high").select("bucket"))
    open_members = stored(
        members.join(split, "bucket").join(classes.select("key", "buckets"), "key")
        .join(sets.select("key", "bitmap"), "key"), "open")
    other = open_members.select("bucket", F.col("key").alias("b"), F.col("n").alias("m"),
                                F.col("common").alias("common_b"), F.col("part").alias("part_b"),
                                F.col("buckets").alias("buckets_b"),
                                F.col("bitmap").alias("bitmap_b"))
    alike = _alike(F.col("bitmap"), F.col("bitmap_b"), F.col("n"), F.col("m"), percent)
    # A pair that meets in several buckets is compared in the first of them only.
    meets = F.zip_with("buckets", "buckets_b", lambda x, y: x == y)
    between = (open_members.join(other, "bucket")
               .where((F.col("key") < F.col("b")) & (F.col("part") != F.col("part_b")) & possible
                      & (F.array_position(meets, True) == F.col("band") + 1) & alike)
               .select(F.col("key").alias("a"), "b"))
    return links.unionByName(_confirmed(between, sets, percent))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs (doc_id, text, ...)``.

    Documents are linked when their distinct shingles of ``shingle_words`` words have a Jaccard
    similarity of at least ``percent`` / 100. ``component_id`` is the smallest id reachable
    through links, and ``kept`` marks the document that has it. A text with fewer words than a
    shingle counts as one shingle. Null texts and texts without words have no shingles and are
    linked with nothing. Rows that repeat an id share its component when their texts are equal,
    and a row without an id keeps a null ``component_id`` and is kept. Other columns are ignored.
    """
    limit_batches(docs.sparkSession)
    texts = docs.select("doc_id", "text")
    id_type = texts.schema["doc_id"].dataType.simpleString()
    sketch = stored(texts.mapInArrow(
        _sketch(shingle_words),
        f"doc_id {id_type}, n long, key binary, buckets array<long>"), "sketch")
    classes = stored(sketch.where("n > 0 AND doc_id IS NOT NULL").groupBy("key").agg(
        F.min("doc_id").alias("doc_id"), F.any_value("buckets").alias("buckets")), "classes")
    links = stored(_links(texts, classes, shingle_words, percent), "links")
    parts = stored(classes.select("key", "doc_id").join(
        component_labels(links, "a", "b").withColumnRenamed("node", "key"), "key", "left")
        .select("key", "doc_id", F.coalesce("component", "key").alias("part")), "parts")
    heads = stored(parts.groupBy("part").agg(F.min("doc_id").alias("component_id")), "heads")
    component = parts.join(heads, "part").select("key", "component_id")
    linked = (sketch.where("n > 0 AND doc_id IS NOT NULL").select("doc_id", "n", "key")
              .join(stored(component, "components"), "key"))
    alone = sketch.where("n = 0 OR doc_id IS NULL").select(
        "doc_id", "n", "key", F.col("doc_id").alias("component_id"))
    return linked.unionByName(alone).select(
        "doc_id", F.col("n").alias("n_shingles"), "component_id",
        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def one_of_each_group(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` kept by :func:`near_duplicates`, with all their columns.

    Rows that repeat an id stay or go together; they stay if one of them is kept.
    """
    verdicts = near_duplicates(docs, shingle_words, percent).groupBy("doc_id").agg(
        F.bool_or("kept").alias("kept"))
    dropped = stored(verdicts.where("NOT kept").select(F.col("doc_id").alias("_dropped")),
                     "dropped")
    return docs.join(broadcast_if_small(dropped, MAX_BROADCAST_CLASSES),
                     F.col("doc_id") == F.col("_dropped"), "left_anti")
