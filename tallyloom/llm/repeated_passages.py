"""Passages that repeat across documents, found by content-defined chunking.

A gear rolling hash runs over the bytes of a text, and a chunk ends wherever the hash is smaller
than at all places near it. The cuts depend on the nearby bytes only, so text inserted before a
passage leaves its chunks as they are. Chunks held by several documents are found by their
digests.

Common phrases of many documents can make up a row of shared chunks without any of them holding it
whole. So runs of words there are looked up in the other documents, and only runs that one of them
holds in full make a passage. One run for each shared chunk covers the inside of a passage. A
passage can only begin or end near a chunk whose neighbours differ between the documents that hold
it; all runs there are looked up, which gives the exact words. Whole copies need no such runs.

Chunks are about 65 bytes long, and a passage is found when it holds one of them whole, which
those of 50 words do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.words import (
    BYTE_CODES,
    hash_spans,
    limit_batches,
    mix,
    shingles,
    slices,
    text_bytes,
    word_spans,
)
from tallyloom.session import stored

# Doublings of the rolling window: the hash covers 2^4 bytes.
DOUBLINGS = 4
# A cut needs the smallest hash among this many places on either side.
REACH = 32
# Bytes before a place that decide whether it is a cut.
BEFORE = REACH + (1 << DOUBLINGS)
# Most chunk numbers (4 bytes each, grouped by document) sent to every executor.
MAX_BROADCAST_CHUNKS = 10_000_000


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash of the last 16 bytes at every place, each byte shifted by its age."""
    out = (BYTE_CODES[data] >> np.uint64(32)).astype(np.uint32)
    for k in range(DOUBLINGS):
        older = out[:-(1 << k)] << np.uint32(1 << k)
        out[1 << k:] += older
    return out


def chunk_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where each chunk ends; every text that is not empty ends its last one.

    Places so near to either end of a text that other texts would decide about them are no cuts.
    """
    hashes = np.concatenate([np.zeros(REACH, np.uint32), gear_hashes(data),
                             np.zeros(REACH, np.uint32)])
    lowest, width = hashes, 1
    while width < REACH:  # the minimum over REACH places, by doubling
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    n = len(data)
    cuts = np.flatnonzero((hashes[REACH:REACH + n] < lowest[:n])
                          & (hashes[REACH:REACH + n] < lowest[REACH + 1:REACH + 1 + n]))
    text = np.searchsorted(offsets, cuts, "right") - 1
    inside = (cuts - offsets[text] >= BEFORE) & (offsets[text + 1] - cuts > REACH)
    return np.union1d(cuts[inside] + 1, offsets[1:][np.diff(offsets) > 0])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every chunk's digest and number in its text, and a hash of the chunks on either side."""
    for batch in slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        ends = chunk_ends(data, offsets)
        starts = np.r_[offsets[:1], ends][:len(ends)]
        digests = hash_spans(data, starts, ends)
        owner = np.searchsorted(offsets, starts, "right") - 1
        before, after = np.zeros_like(digests), np.zeros_like(digests)
        same = owner[1:] == owner[:-1]
        before[1:][same], after[:-1][same] = digests[:-1][same], digests[1:][same]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(owner)), pa.array(digests.view(np.int64)),
             pa.array((np.arange(len(ends)) - np.searchsorted(starts, offsets)[owner])
                      .astype(np.int32)),
             pa.array((mix(before + mix(after)) >> np.uint64(32)).astype(np.uint32).view(np.int32))],
            ["doc_id", "digest", "number", "around"])


def _marked(size: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie in any of the ranges from ``low`` up to ``high``, excluded."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, low, 1)
    np.add.at(change, np.maximum(low, high), -1)
    return np.cumsum(change[:-1]) > 0


def _runs_to_check(size: int, data: np.ndarray, offsets: np.ndarray, words: tuple,
                   text: np.ndarray, number: np.ndarray, is_edge: np.ndarray) -> np.ndarray:
    """For every word, whether the run of ``size`` words that it begins is to be looked up.

    ``text``, ``number`` and ``is_edge`` describe the shared chunks. A shared passage goes on from
    its last shared chunk at most to the end of the next one and the bytes that decide that cut,
    and likewise at its beginning.
    """
    starts, ends, first = words
    closes = chunk_ends(data, offsets)
    opens = np.r_[offsets[:1], closes][:len(closes)]
    first_chunk = np.searchsorted(opens, offsets)
    chunk = first_chunk[text] + number
    known = chunk < first_chunk[text + 1]  # rows that repeat an id may hold different texts
    text, chunk, is_edge = text[known], chunk[known], is_edge[known]

    shared = np.zeros(len(closes), bool)
    shared[chunk] = True
    of_word = np.searchsorted(closes, starts, "right")
    place = np.arange(len(starts)) - np.searchsorted(starts, opens)[of_word]
    picked = np.flatnonzero(shared[of_word] & (place % size == 0))
    of_text = np.searchsorted(first, picked, "right") - 1
    checked = np.zeros(len(starts), bool)
    checked[np.maximum(np.minimum(picked, first[of_text + 1] - size), first[of_text])] = True

    text, chunk = text[is_edge], chunk[is_edge]
    low = np.maximum(opens[np.maximum(chunk - 1, 0)] - BEFORE, offsets[text])
    high = np.minimum(closes[np.minimum(chunk + 1, len(closes) - 1)] + REACH, offsets[text + 1])
    checked |= _marked(len(starts), np.searchsorted(starts, low),
                       np.searchsorted(starts, opens[chunk], "right"))
    return checked | _marked(
        len(starts), np.maximum(np.searchsorted(ends, closes[chunk]) - size, first[text]),
        np.maximum(np.searchsorted(ends, high, "right") - size + 1, first[text]))


def _word_runs(size: int):
    """The runs of ``size`` words to look up for the shared chunks given with each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            chunks = batch.column("chunks")
            values = chunks.flatten().to_numpy()
            owner = np.repeat(np.arange(batch.num_rows), pc.list_value_length(chunks).to_numpy())
            starts, ends, first = words = word_spans(data, offsets)
            checked = _runs_to_check(size, data, offsets, words, owner, values >> 1, values % 2 == 1)

            digests, first_run = shingles(hash_spans(data, starts, ends), first, size)
            text = np.repeat(np.arange(batch.num_rows), np.diff(first_run))
            number = np.arange(len(digests)) - first_run[text]
            at = first[text] + number
            kept = checked[at] & (at + size <= first[text + 1])
            text, at = text[kept], at[kept]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(text)),
                 batch.column("text_key").take(pa.array(text)),
                 pa.array(digests[kept].view(np.int64)), pa.array(number[kept].astype(np.int32)),
                 pa.array((starts[at] - offsets[text]).astype(np.int32)),
                 pa.array((ends[at + size - 1] - offsets[text]).astype(np.int32))],
                ["doc_id", "text_key", "digest", "number", "start", "end"])
    return run


def _shared(held: DataFrame, purpose: str, *more: Column) -> DataFrame:
    """``digest, first_doc_id`` and ``more`` aggregates for the digests that several ids hold.

    The table grows with the documents, so it is always joined by sorting, never by broadcast.
    """
    return stored(held.groupBy("digest").agg(F.min("doc_id").alias("first_doc_id"),
                                             F.max("doc_id").alias("last"), *more)
                  .where("first_doc_id < last").drop("last"), purpose).hint("merge")


def repeated_passages(docs: DataFrame, least_words: int = 20) -> DataFrame:
    """``doc_id, start, end, n_words, first_doc_id`` for every passage held by several documents.

    Every word of a passage in a row of ``docs (doc_id, text, ...)`` lies in a run of
    ``least_words`` words that another id holds too. ``start`` and ``end`` are byte offsets in
    UTF-8, the end excluded; A-Z and a-z are taken as equal, and so are all gaps between words.
    ``first_doc_id`` is the smallest id that holds these runs: removing the passages of all other
    documents leaves one copy. Passages with different first ids may overlap. Null and empty texts
    have no passages, rows without an id are left out, and other columns are ignored.
    """
    limit_batches(docs.sparkSession)
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text")
    id_type = texts.schema["doc_id"].dataType.simpleString()
    chunks = texts.mapInArrow(_chunks, f"doc_id {id_type}, digest long, number int, around int")
    is_edge = (F.min("around") != F.max("around")).cast("int").alias("is_edge")
    shared = _shared(chunks, "shared-chunks", is_edge).drop("first_doc_id")
    # A set, since rows that repeat an id and its text would repeat their chunks.
    held = stored(chunks.drop("around").join(shared, "digest").groupBy("doc_id").agg(
        F.collect_set(F.col("number") * 2 + F.col("is_edge")).alias("chunks")), "held-chunks")
    n_held = held.agg(F.sum(F.size("chunks"))).first()[0] or 0
    runs = (texts.join(F.broadcast(held) if n_held <= MAX_BROADCAST_CHUNKS else held, "doc_id")
            .withColumn("text_key", F.xxhash64("text"))
            .mapInArrow(_word_runs(least_words), f"doc_id {id_type}, text_key long, digest long, "
                                                 "number int, start int, end int"))
    repeated = runs.join(_shared(runs, "shared-runs"), "digest")
    along = Window.partitionBy("doc_id", "text_key", "first_doc_id").orderBy("number")
    apart = F.col("number") - F.lag("number").over(along) > least_words
    return (repeated.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
            .withColumn("passage", F.sum("apart").over(along))
            .groupBy("doc_id", "text_key", "first_doc_id", "passage")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"),
                 (F.max("number") - F.min("number") + least_words).alias("n_words"))
            .select("doc_id", "start", "end", F.col("n_words").cast("long"), "first_doc_id")
            .distinct())
