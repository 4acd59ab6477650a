"""Align the tokens that two tokenizers give for the same text.

Both tokenizers cover the same bytes. Where a token of each ends at the same byte, a group closes;
tokens of the two tokenizers are linked if they share a group.

Neither tokenizer joins a character before a single space with the space, so such a space is a safe
cut: texts are cut there into words, and each different word is tokenized and aligned once.

A very long text is cut into pieces that different tasks handle. A piece gives a fragment: an open
head up to its first safe cut, the closed groups after it, and an open tail from its last safe cut.
Joining two neighbouring fragments closes what lies between them. Since joining is associative, the
fragments of a text are joined in a tree, eight at a time.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyloom.llm.words import limit_batches, slices
from tallyloom.operators.lookups import broadcast_if_small
from tallyloom.session import stored

# Characters of a piece of a long text.
PIECE_CHARS = 1 << 20
# Neighbouring fragments joined at a time.
FAN_IN = 8
# Words whose alignment a task remembers.
REMEMBERED = 700_000
# Words tokenized in one call.
PER_CALL = 200
# Most token pairs (two ids, a count and a mark each, about 50 bytes) sent to every executor.
MAX_BROADCAST_PAIRS = 4_000_000

# A space between two characters that are surely not white space.
SAFE_CUT = re.compile(r"(?<=[!-~\w]) (?=[!-~\w])")
SAFE_ENDS = re.compile(r"[!-~\w](?:.*[!-~\w])?", re.DOTALL)


def _unmapped_bytes() -> dict[str, int]:
    """The characters that byte-level vocabularies write for bytes: printable ones stand for
    themselves, the others follow U+0100 in order."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


def _piece_bytes(piece: str) -> bytes:
    byte = re.fullmatch(r"<0x([0-9A-F]{2})>", piece)
    return bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()


@dataclass
class Alignment:
    """Aligned texts: counts per text (all -1 where the tokens don't give the text back), the groups
    as text, and the token pairs ``a * 2**32 + b`` with their number, text after text."""

    counts: np.ndarray
    groups: list[str]
    pairs: np.ndarray
    times: np.ndarray
    first: np.ndarray


class Aligner:
    """Aligns words of a byte-level BPE tokenizer and a SentencePiece model, given as file contents."""

    def __init__(self, byte_bpe: str, piece_model: bytes):
        self.a, self.b = Tokenizer.from_str(byte_bpe), SentencePieceProcessor(model_proto=piece_model)
        self.a.encode_special_tokens = True
        bytes_of = _unmapped_bytes()
        vocabulary = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.a_bytes = [bytes(bytes_of.get(c, 0x3F) for c in token) for token in vocabulary]
        self.b_bytes = [_piece_bytes(self.b.id_to_piece(i)) for i in range(self.b.vocab_size())]
        self.a_sizes = np.array([len(t) for t in self.a_bytes])
        self.b_sizes = np.array([len(t) for t in self.b_bytes])
        self.numbers = [str(i) for i in range(max(len(self.a_bytes), len(self.b_bytes)))]
        self._forget()

    def _forget(self) -> None:
        self.place: dict[str, int] = {}
        self.groups: list[str] = []
        self.counts = np.zeros((0, 4), np.int64)
        self.pairs, self.first = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def _tokens(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        encoded = self.a.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)
        return [e.ids for e in encoded], self.b.encode(texts, num_threads=1)

    def _gives_back(self, text: str, a: list[int], b: list[int]) -> bool:
        wanted = (" " + text).encode()
        return (b"".join([self.a_bytes[i] for i in a]) == wanted
                and b"".join([self.b_bytes[i] for i in b]) == wanted)

    def _learn(self, words: list[str]) -> None:
        """Align words not met before and remember them."""
        safe, alone = [], []
        for w in words:
            (safe if SAFE_ENDS.fullmatch(w) else alone).append(w)
        calls = [safe[i:i + PER_CALL] for i in range(0, len(safe), PER_CALL)] + [[w] for w in alone]
        good, bad, ids_a, ids_b = [], [], [], []
        while calls:
            texts = [" ".join(call) for call in calls]
            again = []
            for call, text, a, b in zip(calls, texts, *self._tokens(texts)):
                if self._gives_back(text, a, b):
                    good += call
                    ids_a.append(a)
                    ids_b.append(b)
                elif len(call) > 1:
                    again += [[w] for w in call]
                else:
                    bad += call
            calls = again
        self._remember(good, *[np.array([i for ids in all_ids for i in ids], np.int64)
                               for all_ids in (ids_a, ids_b)])
        self.place.update((w, len(self.groups) + i) for i, w in enumerate(bad))
        self.groups += [""] * len(bad)
        self.counts = np.r_[self.counts, np.full((len(bad), 4), -1)]
        self.first = np.r_[self.first, np.full(len(bad), self.first[-1])]

    def _remember(self, words: list[str], a: np.ndarray, b: np.ndarray) -> None:
        """``a`` and ``b`` are the tokens of all the words in turn, each with a space before it."""
        if not words:
            return
        ends_a, ends_b = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        word_ends = np.cumsum([1 + len(w.encode()) for w in words])
        closes = np.intersect1d(ends_a, ends_b)
        group_a, group_b = np.searchsorted(closes, ends_a), np.searchsorted(closes, ends_b)
        n_a, n_b = np.bincount(group_a, minlength=len(closes)), np.bincount(group_b, minlength=len(closes))
        # Every token of a group with every token of the other tokenizer in it.
        repeats = n_b[group_a]
        starts = np.cumsum(repeats) - repeats
        partner = (np.cumsum(n_b) - n_b)[group_a]
        which = np.repeat(partner - starts, repeats) + np.arange(repeats.sum())
        pairs = (np.repeat(a, repeats) << 32) | b[which]
        of_word = np.searchsorted(word_ends, closes)
        counts = np.stack([np.bincount(of_word, w, len(words)) for w in
                           (n_a, n_b, np.ones(len(closes)), n_a * n_b)], axis=1).astype(np.int64)
        texts_a, texts_b = [[self.numbers[i] for i in ids.tolist()] for ids in (a, b)]
        groups, at_a, at_b = [], 0, 0
        for i, j in zip(np.cumsum(n_a).tolist(), np.cumsum(n_b).tolist()):
            groups.append(f"{','.join(texts_a[at_a:i])}|{','.join(texts_b[at_b:j])}")
            at_a, at_b = i, j
        ends = np.cumsum(counts[:, 2]).tolist()
        self.place.update((w, len(self.groups) + i) for i, w in enumerate(words))
        self.groups += [";".join(groups[i:j]) for i, j in zip([0, *ends], ends)]
        self.counts = np.r_[self.counts, counts]
        self.pairs = np.r_[self.pairs, pairs]
        self.first = np.r_[self.first, self.first[-1] + np.cumsum(counts[:, 3])]

    def align(self, texts: list[list[str]]) -> Alignment:
        """The alignment of each text, given as its words."""
        if len(self.place) > REMEMBERED:
            self._forget()
        words = [w for text in texts for w in text]
        unknown = list(dict.fromkeys([w for w in words if w not in self.place]))
        if unknown:
            self._learn(unknown)
        places = np.array([self.place[w] for w in words], np.int64)
        sizes = np.array([len(text) for text in texts], np.int64)
        owner = np.repeat(np.arange(len(texts)), sizes)
        spoilt = np.bincount(owner, self.counts[places, 0] < 0, len(texts)) > 0
        counts = np.stack([np.bincount(owner, self.counts[places, k], len(texts)) for k in range(4)],
                          axis=1).astype(np.int64)
        counts[spoilt] = -1
        ends = np.cumsum(sizes).tolist()
        groups = ["" if bad else ";".join([self.groups[p] for p in places[i:j].tolist()])
                  for bad, i, j in zip(spoilt, [0, *ends], ends)]
        # A text's different words first, then the different pairs of those.
        kept = ~spoilt[owner]
        keys, times = np.unique((owner[kept] << 32) | places[kept], return_counts=True)
        owner, place = keys >> 32, keys & 0xFFFFFFFF
        size = self.first[place + 1] - self.first[place]
        which = np.repeat(self.first[place] - (np.cumsum(size) - size), size) + np.arange(size.sum())
        return _summed(counts, groups, np.repeat(owner, size), self.pairs[which], np.repeat(times, size))


def _summed(counts: np.ndarray, groups: list[str], owner: np.ndarray, pairs: np.ndarray,
            times: np.ndarray) -> Alignment:
    """An alignment in which every text lists each of its pairs once."""
    order = np.lexsort((pairs, owner))
    owner, pairs, times = owner[order], pairs[order], times[order]
    new = np.ones(len(pairs), bool)
    new[1:] = (pairs[1:] != pairs[:-1]) | (owner[1:] != owner[:-1])
    starts = np.flatnonzero(new)
    times = np.add.reduceat(times, starts) if len(starts) else times
    return Alignment(counts, groups, pairs[starts], times,
                     np.searchsorted(owner[starts], np.arange(len(groups) + 1)))


@dataclass
class Fragment:
    """Part of a long text. Without a safe cut it is all ``head``, and ``closed`` is null."""

    head: str
    closed: Alignment | None = None
    tail: str = ""

    @classmethod
    def of(cls, text: str, aligner: Aligner) -> Fragment:
        head, *rest = SAFE_CUT.split(text)
        return cls(head, aligner.align([rest[:-1]]), rest[-1]) if rest else cls(head)

    def joined(self, other: Fragment, aligner: Aligner) -> Fragment:
        """The fragment of both texts together, where ``other`` follows this one."""
        between = SAFE_CUT.split((self.head if self.closed is None else self.tail) + other.head)
        head, tail = self.head, other.tail
        if self.closed is None:
            head = between.pop(0)
            if not between and other.closed is None:
                return Fragment(head)
        if other.closed is None:
            tail = between.pop()
        middle = aligner.align([between])
        return Fragment(head, _chained([c for c in (self.closed, middle, other.closed) if c]), tail)

    def finished(self, aligner: Aligner) -> Alignment:
        """The alignment of the whole text, once nothing can follow on either side."""
        if self.closed is None:
            return aligner.align([[self.head]])
        return _chained([aligner.align([[self.head]]), self.closed, aligner.align([[self.tail]])])


def _chained(parts: list[Alignment]) -> Alignment:
    """One text's alignment from those of its successive parts."""
    counts = np.stack([p.counts[0] for p in parts])
    bad = (counts < 0).any()
    total = np.full((1, 4), -1) if bad else counts.sum(axis=0, keepdims=True)
    groups = "" if bad else ";".join([p.groups[0] for p in parts if p.groups[0]])
    pairs, times = [np.concatenate([getattr(p, name) for p in parts])[:0 if bad else None]
                    for name in ("pairs", "times")]
    return _summed(total, [groups], np.zeros(len(pairs), np.int64), pairs, times)


COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
COUNTED = ", ".join(f"{c} long" for c in COUNTS) + ", groups string, pairs array<long>, times array<int>"


def _digest(groups: str) -> str:
    return hashlib.sha256(groups.encode()).hexdigest() if groups else ""


def _columns(found: Alignment, render: Callable[[str], str]) -> list[pa.Array]:
    """Columns of :data:`COUNTED`; texts without tokens have zeros and no groups."""
    first = pa.array(found.first, pa.int32())
    return [*[pa.array(np.maximum(c, 0)) for c in found.counts.T], pa.array(map(render, found.groups)),
            pa.ListArray.from_arrays(first, pa.array(found.pairs)),
            pa.ListArray.from_arrays(first, pa.array(found.times, pa.int32()))]


_ALIGNERS: dict[int, Aligner] = {}


def _aligner(files: tuple[str, bytes]) -> Aligner:
    """This Python worker's aligner; loading the vocabularies takes a second."""
    key = hash(files)
    if key not in _ALIGNERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _ALIGNERS.clear()
        _ALIGNERS[key] = Aligner(*files)
    return _ALIGNERS[key]


def _align_batches(files, render):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [SAFE_CUT.split(t) if t else [] for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *_columns(_aligner(files).align(texts), render)],
                ["doc_id", *COUNTS, "groups", "pairs", "times"])
    return run


def _fragment_row(row: int, doc_id, part: int, fragment: Fragment) -> dict:
    closed = fragment.closed
    return {"row": row, "doc_id": doc_id, "part": part, "head": fragment.head, "tail": fragment.tail,
            "counts": None if closed is None else closed.counts[0],
            "groups": None if closed is None else closed.groups[0],
            "pairs": None if closed is None else closed.pairs,
            "times": None if closed is None else closed.times}


def _fragment_of(row) -> Fragment:
    if row.counts is None:
        return Fragment(row.head)
    first = np.array([0, len(row.pairs)])
    return Fragment(row.head, Alignment(np.array([row.counts]), [row.groups], np.asarray(row.pairs),
                                        np.asarray(row.times), first), row.tail)


def _long_texts(texts: DataFrame, id_type: str, files, render, piece_chars: int) -> DataFrame:
    """Alignments of the texts of more than ``piece_chars`` characters, from their fragments."""
    places = F.sequence(F.lit(0), F.floor((F.length("text") - 1) / piece_chars).cast("int"))
    pieces = stored(
        texts.where(F.length("text") > piece_chars)
        .withColumn("row", F.monotonically_increasing_id())
        .select("row", "doc_id", "text", F.explode(places).alias("part"))
        .select("row", "doc_id", "part",
                F.expr(f"substring(text, part * {piece_chars} + 1, {piece_chars})").alias("piece")),
        "pieces").repartition("row", "part")
    schema = (f"row long, doc_id {id_type}, part int, head string, tail string, counts array<long>, "
              "groups string, pairs array<long>, times array<long>")

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for r in frame.itertuples():
                yield pd.DataFrame([_fragment_row(r.row, r.doc_id, r.part,
                                                  Fragment.of(r.piece, _aligner(files)))])

    def join(frame: pd.DataFrame) -> pd.DataFrame:
        first, *rest = frame.sort_values("part").itertuples()
        whole = _fragment_of(first)
        for r in rest:
            whole = whole.joined(_fragment_of(r), _aligner(files))
        return pd.DataFrame([_fragment_row(first.row, first.doc_id, first.part // FAN_IN, whole)])

    def finish(frames: Iterator[pd.DataFrame]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            for r in frame.itertuples():
                found = _fragment_of(r).finished(_aligner(files))
                counts = dict(zip(COUNTS, np.maximum(found.counts[0], 0)))
                yield pd.DataFrame([{"doc_id": r.doc_id, **counts, "groups": render(found.groups[0]),
                                     "pairs": found.pairs, "times": found.times}])

    fragments = stored(pieces.mapInPandas(cut, schema), "fragments")
    while (fragments.agg(F.max("part")).first()[0] or 0) > 0:
        fragments = stored(fragments.groupBy("row", F.floor(F.col("part") / FAN_IN))
                           .applyInPandas(join, schema), "fragments")
    return fragments.mapInPandas(finish, f"doc_id {id_type}, {COUNTED}")


def aligned_texts(docs: DataFrame, byte_bpe: str, piece_model: str, digest: bool = False,
                  piece_chars: int = PIECE_CHARS) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, groups, pairs, times`` for every row of ``docs``.

    ``byte_bpe`` is the path of a byte-level BPE tokenizer's JSON file and ``piece_model`` that of a
    SentencePiece model, which puts a space before every text; the former gets one too. ``groups``
    lists the token ids of each group in order, as in ``a1,a2|b1;a3|b2,b3``, or with ``digest``
    the SHA-256 of that text in hexadecimal. ``pairs`` holds the different linked pairs of ids, as
    ``a * 2**32 + b``, and ``times`` how often each is linked.

    Null and empty texts, and texts that either tokenizer's tokens don't give back byte for byte,
    have zeros, empty lists and '' as groups. Repeated rows each give a row; ids are only carried
    along. Other columns of ``docs (doc_id, text, ...)`` are ignored.
    """
    limit_batches(docs.sparkSession)
    with open(byte_bpe, encoding="utf-8") as bpe, open(piece_model, "rb") as model:
        files = (json.dumps(json.load(bpe)), model.read())
    render = _digest if digest else str
    texts = docs.select("doc_id", "text")
    id_type = texts.schema["doc_id"].dataType.simpleString()
    short = texts.where(F.coalesce(F.length("text") <= piece_chars, F.lit(True))).mapInArrow(
        _align_batches(files, render), f"doc_id {id_type}, {COUNTED}")
    return short.unionByName(_long_texts(texts, id_type, files, render, piece_chars))


def alignment_scores(docs: DataFrame, byte_bpe: str, piece_model: str,
                     piece_chars: int = PIECE_CHARS) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups`` for every row of ``docs``.

    A pair of ids counts once for every document in which it is linked. ``count_sum`` adds up the
    counts of all the document's links. ``n_best`` counts the links whose pair has the highest count
    of all pairs of its first id, ties included. ``groups`` is a digest; see :func:`aligned_texts`,
    also for null, empty and repeated rows.
    """
    aligned = stored(aligned_texts(docs, byte_bpe, piece_model, digest=True, piece_chars=piece_chars)
                     .withColumn("row", F.monotonically_increasing_id()), "aligned")
    links = aligned.select("row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    counts = stored(links.groupBy("pair").agg(F.count(F.lit(1)).alias("count"))
                    .withColumn("first_id", F.shiftright("pair", 32)), "pair-counts")
    highest = counts.groupBy("first_id").agg(F.max("count").alias("highest"))
    scored = stored(counts.join(highest, "first_id").select(
        "pair", "count", (F.col("count") == F.col("highest")).alias("best")), "pair-scores")
    sums = stored(
        links.join(broadcast_if_small(scored, MAX_BROADCAST_PAIRS), "pair").groupBy("row").agg(
            F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("times") * F.col("count")).alias("count_sum")), "sums")
    return aligned.join(sums, "row", "left").select(
        "doc_id", *COUNTS, F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups")
