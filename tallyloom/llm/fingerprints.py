"""Near-duplicate documents by the distance of their SimHash fingerprints.

Each bit of a fingerprint is the majority of that bit in the hashes of the document's word shingles,
so similar texts differ in few bits. Fingerprints of up to :data:`MOST_BITS` different bits are
linked. They are cut into two segments only: one of the segments then differs by at most one bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.words import limit_batches, slices
from tallyloom.operators.graph import component_labels
from tallyloom.session import stored

# Bits in which linked fingerprints may differ.
MOST_BITS = 3
# Members of an index key above which they are told apart by finer keys.
CROWDED = 256
# Shingles whose bits are counted at a time: 64 bytes each.
PIECE = 1 << 16
SEED = 42

_hash = partial(xxhash.xxh64_intdigest, seed=SEED)


def simhash(text: bytes, shingle_words: int) -> int:
    """The fingerprint of a UTF-8 text, as a signed 64-bit integer; 0 without words.

    A-Z count as a-z. Repeated shingles count each time, and a text with fewer words than a shingle
    is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, PIECE):
        piece = words[at:min(n, at + PIECE) + shingle_words - 1]
        runs = zip(*[piece[k:] for k in range(shingle_words)]) if n > 1 or len(words) == shingle_words \
            else [words]
        hashes = np.fromiter(map(_hash, map(b" ".join, runs)), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > n, bitorder="little")
    return int(bits.view("<i8")[0])


def _fingerprints(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text").cast(pa.large_binary())
            prints = [simhash(t.as_py() or b"", shingle_words) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints, pa.int64())],
                                             ["doc_id", "fingerprint"])
    return run


def _segments(value: Column, bits: int) -> list[Column]:
    """The lower and upper segments, of ``bits`` bits each, of a number of twice as many."""
    low = F.lit((1 << bits) - 1).cast("long")
    return [value.bitwiseAND(low), F.shiftrightunsigned(value, bits).bitwiseAND(low)]


def _open_variants(value: Column, bits: int) -> Column:
    """Index keys of a number of ``2 * bits`` bits: each of its segments with one bit left open.

    A key holds the segment without the bit, the bit's place, and which segment it is. Two numbers
    share a key if they are equal in a segment or differ in one bit of it.
    """
    width = bits + bits.bit_length() - 1
    return F.array(*[part.bitwiseAND(F.lit((1 << bits) - 1 - (1 << i)).cast("long"))
                     .bitwiseOR(F.lit((side << width) + (i << bits)).cast("long"))
                     for side, part in enumerate(_segments(value, bits)) for i in range(bits)])


def fingerprint_links(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """``a, b``: every two different fingerprints of ``prints (fingerprint)`` with few unlike bits.

    Each fingerprint is indexed under the 64 variants of its two segments. The members of a variant
    that many share are indexed again by the variants of the two halves of their other segment,
    which also differ by at most one bit in one of them, so that no large group is compared whole.
    """
    if most_bits > 3:
        raise ValueError("two segments only catch up to 3 different bits")
    distinct = prints.select("fingerprint").distinct()
    index = distinct.select("fingerprint", F.explode(_open_variants(F.col("fingerprint"), 32)).alias("key"))
    shared = stored(index.groupBy("key").agg(F.count(F.lit(1)).alias("members"))
                    .where("members > 1"), "shared-variants")
    members = stored(index.join(shared, "key"), "variants")
    # Keys have 38 bits, the last of which names the indexed segment; finer ones get 21 bits more.
    other = F.element_at(F.array(*_segments(F.col("fingerprint"), 32)[::-1]),
                         F.shiftrightunsigned("key", 37).cast("int") + 1)
    crowded = members.where(F.col("members") > CROWDED).select(
        "fingerprint", F.explode(F.transform(_open_variants(other, 16), lambda fine: F.shiftleft("key", 21)
                                             .bitwiseOR(fine).bitwiseOR(F.lit(1 << 62)))).alias("key"))
    groups = members.where(F.col("members") <= CROWDED).select("fingerprint", "key").unionByName(crowded)
    left, right = [groups.select("key", F.col("fingerprint").alias(side)) for side in "ab"]
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= most_bits
    return left.join(right, "key").where((F.col("a") < F.col("b")) & close).select("a", "b").distinct()


def fingerprint_groups(docs: DataFrame, shingle_words: int = 5,
                       most_bits: int = MOST_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs (doc_id, text, ...)``.

    ``component_id`` is the smallest id reachable over links of at most ``most_bits`` different
    bits. Null and empty texts and texts without words have the fingerprint 0, which is linked like
    any other. Repeated rows each give a row. A row without an id takes part in the links, but is
    never the id of a group; a group without any id has a null ``component_id``. Other columns are
    ignored.
    """
    limit_batches(docs.sparkSession)
    texts = docs.select("doc_id", "text")
    id_type = texts.schema["doc_id"].dataType.simpleString()
    prints = stored(texts.mapInArrow(_fingerprints(shingle_words),
                                     f"doc_id {id_type}, fingerprint long"), "fingerprints")
    links = stored(fingerprint_links(prints, most_bits), "links")
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    parts = stored(classes.join(
        component_labels(links, "a", "b").withColumnRenamed("node", "fingerprint"), "fingerprint",
        "left").select("fingerprint", "first_id",
                       F.coalesce("component", "fingerprint").alias("part")), "parts")
    heads = stored(parts.groupBy("part").agg(F.min("first_id").alias("component_id")), "heads")
    component = stored(parts.join(heads, "part").select("fingerprint", "component_id"), "components")
    return prints.join(component, "fingerprint").select("doc_id", "fingerprint", "component_id")
