"""Toxic texts, judged by a bidirectional gated recurrent network with attention pooling.

A word enters the network as an embedding of the word itself next to the mean embedding of its
runs of four characters, so unseen forms of a known word are recognised. The network, written in
numpy, reads overlapping windows of the whole text. A text is as toxic as its worst window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.sampling import smallest_hashes
from tallyloom.llm.words import (
    BYTE_CODES,
    hash_spans,
    limit_batches,
    mix,
    slices,
    text_bytes,
    word_spans,
)
from tallyloom.session import stored

WINDOW, STEP = 32, 24
SIZE, HIDDEN = 8, 8
BUCKETS = 1 << 13
# Labelled texts used for training: at most this many of each label, chosen by a hash.
MOST_LABELLED = 1200
# Longest text used for training, in characters.
LONGEST_LABELLED = 20_000
STEPS, BATCH, RATE = 400, 48, 0.01
# Words and runs of characters enter as zeros unless the shares of toxic and of other texts that
# hold them differ by this many standard errors. The rest would only tell the training texts apart.
LEAST_ERRORS = 5
TOXIC_FROM = 0.3

Weights = dict[str, np.ndarray]


class Texts:
    """The windows of some texts, as numbers of their distinct words."""

    def __init__(self, column: pa.Array):
        data, offsets = text_bytes(column)
        starts, ends, first = word_spans(data, offsets)
        hashes = hash_spans(data, starts, ends)
        distinct, place, number = np.unique(hashes, return_index=True, return_inverse=True)
        self.buckets = (distinct % np.uint64(BUCKETS)).astype(np.int64)
        self._characters(data, starts[place], ends[place])
        n = np.diff(first)
        rows = np.maximum(1, -(-(n - (WINDOW - STEP)) // STEP))
        #: The first window of each text, with an end.
        self.first = np.r_[0, np.cumsum(rows)]
        within = np.arange(self.first[-1]) - np.repeat(self.first[:-1], rows)
        at = (np.repeat(first[:-1], rows) + within * STEP)[:, None] + np.arange(WINDOW)
        self.real = at < np.repeat(first[1:], rows)[:, None]
        last = max(len(number) - 1, 0)
        self.words = np.where(self.real, np.r_[number, 0][np.minimum(at, last)], len(distinct))

    def _characters(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Buckets of every word's runs of four bytes, its edges counting as a byte."""
        n = ends - starts
        self.word_of = np.repeat(np.arange(len(n)), n)
        at = np.arange(n.sum()) + np.repeat(starts - np.r_[0, np.cumsum(n)][:-1], n)
        code = np.zeros(len(at), np.uint64)
        for k in range(-1, 3):
            near = at + k
            inside = (near >= starts[self.word_of]) & (near < ends[self.word_of])
            byte = BYTE_CODES[data[np.where(inside, near, at)]]
            code = code * np.uint64(0x9E3779B97F4A7C15) + np.where(inside, byte, np.uint64(7))
        self.runs = (mix(code) % np.uint64(BUCKETS)).astype(np.int64)
        self.n_runs = n

    def inputs(self, w: Weights) -> np.ndarray:
        """The input of every distinct word, and zeros for the padding."""
        runs = np.zeros((len(self.n_runs), SIZE), np.float32)
        if len(runs):
            edges = np.r_[0, np.cumsum(self.n_runs)][:-1]
            runs = np.add.reduceat(w["runs"][self.runs], edges, axis=0) / self.n_runs[:, None]
        words = np.hstack([w["words"][self.buckets], runs])
        return np.vstack([words, np.zeros((1, 2 * SIZE))]).astype(np.float32)

    def spread_back(self, to_inputs: np.ndarray) -> Weights:
        """Gradients of both embeddings from those of the distinct words' inputs."""
        def summed(place: np.ndarray, values: np.ndarray) -> np.ndarray:
            return np.stack([np.bincount(place, values[:, k], BUCKETS) for k in range(SIZE)], 1)
        runs = (to_inputs[:-1, SIZE:] / self.n_runs[:, None])[self.word_of]
        return {"words": summed(self.buckets, to_inputs[:-1, :SIZE]),
                "runs": summed(self.runs, runs)}


def new_weights(seed: int = 0) -> Weights:
    rng = np.random.default_rng(seed)
    w = {"words": rng.normal(0, 0.1, (BUCKETS, SIZE)), "runs": rng.normal(0, 0.3, (BUCKETS, SIZE)),
         "focus": rng.normal(0, 0.1, 2 * HIDDEN), "out": rng.normal(0, 0.3, 2 * HIDDEN),
         "out_bias": np.zeros(1)}
    for side in ("ahead", "back"):
        w[f"{side}_in"] = rng.normal(0, 0.4, (2 * SIZE, 3 * HIDDEN))
        w[f"{side}_state"] = rng.normal(0, 0.3, (HIDDEN, 3 * HIDDEN))
        w[f"{side}_bias"] = np.zeros(3 * HIDDEN)
    return {k: v.astype(np.float32) for k, v in w.items()}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _read(entered: np.ndarray, words: np.ndarray, state_weights: np.ndarray, order: range,
          trace: list | None) -> np.ndarray:
    """Run the gated recurrence over the windows' words in ``order``; all its states."""
    state = np.zeros((len(words), HIDDEN), np.float32)
    out = np.empty((len(words), WINDOW, HIDDEN), np.float32)
    for t in order:
        given, held = entered[words[:, t]], state @ state_weights
        gates = _sigmoid(given[:, :2 * HIDDEN] + held[:, :2 * HIDDEN])
        update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        fresh = np.tanh(given[:, 2 * HIDDEN:] + reset * held[:, 2 * HIDDEN:])
        if trace is not None:
            trace.append((t, state, update, reset, fresh, held[:, 2 * HIDDEN:]))
        state = fresh + update * (state - fresh)
        out[:, t] = state
    return out


SIDES = {"ahead": range(WINDOW), "back": range(WINDOW - 1, -1, -1)}


def _forward(w: Weights, texts: Texts, traces: dict[str, list] | None = None):
    inputs = texts.inputs(w)
    states = np.concatenate([
        _read(inputs @ w[f"{side}_in"] + w[f"{side}_bias"], texts.words, w[f"{side}_state"], order,
              None if traces is None else traces.setdefault(side, []))
        for side, order in SIDES.items()], axis=2)
    focus = np.where(texts.real, states @ w["focus"], -1e9)
    focus = np.exp(focus - focus.max(axis=1, keepdims=True)) * texts.real
    focus /= np.maximum(focus.sum(axis=1, keepdims=True), 1e-9)
    pooled = np.einsum("nt,nth->nh", focus, states)
    return inputs, states, focus, pooled, pooled @ w["out"] + w["out_bias"]


def scores(w: Weights, texts: Texts) -> np.ndarray:
    """The probability of each text's most toxic window."""
    return _sigmoid(np.maximum.reduceat(_forward(w, texts)[-1], texts.first[:-1]))


def gradients(w: Weights, texts: Texts, to_logits) -> Weights:
    """Gradients of all weights; ``to_logits`` maps the windows' logits to their gradients."""
    traces: dict[str, list] = {}
    inputs, states, focus, pooled, logits = _forward(w, texts, traces)
    error = to_logits(logits).astype(np.float32)
    to_pooled = error[:, None] * w["out"]
    to_focus = np.einsum("nth,nh->nt", states, to_pooled)
    to_focus = focus * (to_focus - (focus * to_focus).sum(axis=1, keepdims=True))
    to_states = focus[:, :, None] * to_pooled[:, None] + to_focus[:, :, None] * w["focus"]
    out = {"out": error @ pooled, "out_bias": error.sum(keepdims=True),
           "focus": np.einsum("nt,nth->h", to_focus, states)}
    to_inputs = np.zeros_like(inputs)
    for i, side in enumerate(SIDES):
        onward = np.zeros((len(error), HIDDEN), np.float32)
        kernel, given = np.zeros_like(w[f"{side}_state"]), []
        own = to_states[:, :, i * HIDDEN:(i + 1) * HIDDEN]
        for t, state, update, reset, fresh, held in reversed(traces[side]):
            total = own[:, t] + onward
            to_fresh = total * (1 - update) * (1 - fresh * fresh)
            to_gates = [total * (state - fresh) * update * (1 - update),
                        to_fresh * held * reset * (1 - reset)]
            to_held = np.hstack([*to_gates, to_fresh * reset])
            onward = total * update + to_held @ w[f"{side}_state"].T
            kernel += state.T @ to_held
            given.append((t, np.hstack([*to_gates, to_fresh])))
        places = np.concatenate([texts.words[:, t] for t, _ in given])
        entered = np.concatenate([g for _, g in given])
        by_word = np.stack([np.bincount(places, entered[:, k], len(inputs))
                            for k in range(3 * HIDDEN)], axis=1)
        out |= {f"{side}_state": kernel, f"{side}_in": inputs.T @ by_word,
                f"{side}_bias": by_word.sum(axis=0)}
        to_inputs = to_inputs + by_word @ w[f"{side}_in"].T
    return out | texts.spread_back(to_inputs)


def _telling_buckets(texts: list[str], labels: np.ndarray) -> Weights:
    """1 for every bucket of words and of runs that is telling, else 0."""
    held = {"words": np.zeros((2, BUCKETS)), "runs": np.zeros((2, BUCKETS))}
    for text, label in zip(texts, labels):
        own = Texts(pa.array([text]))
        held["words"][int(label), np.unique(own.buckets)] += 1
        held["runs"][int(label), np.unique(own.runs)] += 1
    n = np.array([[(labels == 0).sum()], [(labels == 1).sum()]])
    out = {}
    for k, texts_with in held.items():
        share = texts_with.sum(axis=0) / n.sum()
        error = np.sqrt(np.maximum(share * (1 - share), 1e-9) * (1 / n).sum())
        apart = np.abs(np.subtract(*(texts_with / n))) / error
        out[k] = (apart >= LEAST_ERRORS).astype(np.float32)[:, None]
    return out


def train(texts: list[str], labels: np.ndarray, seed: int = 0) -> Weights:
    """Weights fitted with Adam to texts with labels 0 and 1.

    Only whole texts are labelled. A text's error reaches its windows in proportion to how toxic
    they look, evenly at first and mostly the worst one later.
    """
    w, rng = new_weights(seed), np.random.default_rng(seed)
    telling = _telling_buckets(texts, labels)
    for k, seen in telling.items():
        w[k] *= seen
    mean = {k: np.zeros_like(v) for k, v in w.items()}
    square = {k: np.zeros_like(v) for k, v in w.items()}
    step = 0
    for _ in range(-(-STEPS * BATCH // len(texts))):
        order = rng.permutation(len(texts))
        for i in range(0, len(order), BATCH):
            rows = order[i:i + BATCH]
            batch = Texts(pa.array([texts[r] for r in rows]))

            def to_logits(logits: np.ndarray, rows=rows, batch=batch) -> np.ndarray:
                first, n = batch.first[:-1], np.diff(batch.first)
                worst = np.maximum.reduceat(logits, first)
                share = np.exp(logits - np.repeat(worst, n))
                share /= np.repeat(np.add.reduceat(share, first), n)
                return share * np.repeat((_sigmoid(worst) - labels[rows]) / len(rows), n)

            step += 1
            for k, g in gradients(w, batch, to_logits).items():
                g = g * telling[k] if k in telling else g
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.001 * (g * g - square[k])
                w[k] -= (RATE * (mean[k] / (1 - 0.9 ** step))
                         / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
    return w


def training_texts(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED,
                   longest: int = LONGEST_LABELLED) -> list[list[str]]:
    """Texts of ``docs (doc_id, text)`` labelled 0 and 1 in ``labels (doc_id, toxic)``.

    At most ``most`` distinct texts of each label and of up to ``longest`` characters are taken,
    chosen by a hash. Only hashes are joined to the labels; the chosen ones, few enough for every
    task, then pick their texts where those lie.
    """
    texts = docs.where(F.length("text") <= longest).select("doc_id", "text",
                                                           F.xxhash64("text").alias("hash"))
    labelled = stored(texts.select("doc_id", "hash").join(labels, "doc_id").select("hash", "toxic"),
                      "labelled")
    chosen = [[r.hash for r in smallest_hashes(labelled.where(F.col("toxic") == label), "hash",
                                               most).collect()] for label in (0, 1)]
    wanted = docs.sparkSession.createDataFrame([(h,) for h in {*chosen[0], *chosen[1]}], "hash long")
    found = dict(texts.join(F.broadcast(wanted), "hash").groupBy("hash").agg(F.min("text")).collect())
    return [[found[h] for h in hashes] for hashes in chosen]


def train_on(docs: DataFrame, labels: DataFrame) -> Weights | None:
    """Weights learnt from :func:`training_texts`, or None when there are none of a label."""
    chosen = training_texts(docs, labels)
    if not all(chosen):
        return None
    return train(chosen[0] + chosen[1], np.repeat([0.0, 1.0], [len(texts) for texts in chosen]))


def toxicity(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs (doc_id, text, ...)``.

    The network learns from ``labels (doc_id, toxic)``, except for documents whose CRC-32 of the
    id as text leaves the remainder ``held_out`` when divided by ``folds``. ``score`` runs from 0
    to 1, and ``predicted`` is 1 from 0.3 on. Null and empty texts get the score of no words.
    Without labels of both kinds every score is 0. Repeated rows are scored each time; other
    columns are ignored.
    """
    limit_batches(docs.sparkSession)
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds
    rows = docs.select("doc_id", (fold == held_out).alias("held_out"), "text")
    known = labels.where("toxic IS NOT NULL").select("doc_id", "toxic").distinct()
    weights = train_on(rows.where("NOT held_out"), known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=1 << 20):
            score = np.zeros(batch.num_rows) if weights is None else \
                scores(weights, Texts(batch.column("text"))).astype(float)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(score),
                 pa.array((score >= TOXIC_FROM).astype(np.int32))],
                ["doc_id", "held_out", "score", "predicted"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {id_type}, held_out boolean, score double, predicted int")
