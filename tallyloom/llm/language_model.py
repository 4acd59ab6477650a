"""Hidden Markov language model over words: exact probabilities of whole texts.

Words are counted over all training texts. Their hashes also sort them into a fixed number of word
classes, and hidden states, which settle on languages and kinds of text, emit classes. A text's
probability is that of its classes under the hidden Markov model times that of each word within
its class, so the model stays small however many words there are.

The states start from how often each two classes stand close together in all training texts, a table
of fixed size. Baum-Welch then goes over all training texts until their likelihood settles: each task
adds up expected counts, and Spark adds up those of the tasks. Scoring uses the scaled forward
recursion over the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.words import limit_batches, mix, slices, word_hashes
from tallyloom.session import stored

STATES = 8
CLASSES = 1024
# Expected counts are taken over windows of this many tokens.
WINDOW = 32
# Tokens up to this far apart count as close, and rounds that fit the first states to such pairs.
CLOSE, PAIR_ROUNDS = 2, 300
# The likelihood has settled when a round raises its logarithm by less than this per token.
SETTLED = 0.01
# Counts of at most this many frequent words (16 bytes each) go to every task; the others are
# joined.
HEAD = 1 << 17

END = mix(np.array([0]))[0]


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's words followed by its end, and each text's first token."""
    words, first = word_hashes(column)
    n = np.diff(first)
    out = np.full(len(words) + len(n), END)
    out[np.arange(len(words)) + np.repeat(np.arange(len(n)), n)] = words
    return out, first + np.arange(len(first))


def classes(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(CLASSES)).astype(np.int64)


@dataclass
class HiddenMarkov:
    """Start, transition and emission probabilities; emissions are one row per class.

    ``share`` is how common each state is overall, from which windows inside a text start.
    """

    start: np.ndarray
    share: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> HiddenMarkov:
        """The most likely model for expected counts, each smoothed by a little."""
        start, move, emit = np.split(counts, [STATES, STATES + STATES * STATES])
        move = move.reshape(STATES, STATES) + 0.1
        emit = emit.reshape(CLASSES, STATES)
        emit = emit + 0.1 * (emit.sum(axis=1, keepdims=True) + 1) / (emit.sum() + CLASSES) * 100
        start, share = start + 0.1, emit.sum(axis=0)
        return cls(start / start.sum(), share / share.sum(), move / move.sum(axis=1, keepdims=True),
                   emit / emit.sum(axis=0))

    @classmethod
    def from_pairs(cls, pairs: np.ndarray) -> HiddenMarkov:
        """A model of how often a class (row) is closely followed by another (column)."""
        seen = pairs.sum(axis=0) + pairs.sum(axis=1) + 1
        emit = seen[:, None] * np.random.default_rng(0).uniform(0.5, 1.5, (CLASSES, STATES))
        emit /= emit.sum(axis=0)
        # States that tend to stay let each settle on one kind of text.
        joint = (np.full((STATES, STATES), 0.1 / STATES) + 0.9 * np.eye(STATES)) / STATES
        for _ in range(PAIR_ROUNDS if pairs.any() else 0):
            ratio = pairs / (emit @ joint @ emit.T)
            after, before = ratio @ emit, ratio.T @ emit
            emit, joint = emit * (after @ joint.T + before @ joint), joint * (emit.T @ after)
            emit += 0.001 * seen[:, None] / seen.sum()
            emit, joint = emit / emit.sum(axis=0), joint / joint.sum() + 1e-9
        share = joint.sum(axis=1)
        return cls(share / share.sum(), share / share.sum(), joint / share[:, None], emit)

    def expected_counts(self, windows: np.ndarray, opening: np.ndarray) -> np.ndarray:
        """Baum-Welch counts of starts, moves and emissions, flattened, and the log likelihood.

        ``windows`` holds classes; ``CLASSES`` pads the end of a window. ``opening`` tells which
        windows begin a text.
        """
        emit = np.vstack([self.emit, np.ones(STATES)])[windows]
        real = windows < CLASSES
        ahead, scale = np.empty_like(emit), np.empty(windows.shape)
        first = np.where(opening[:, None], self.start, self.share)
        for t in range(windows.shape[1]):
            now = (ahead[:, t - 1] @ self.move if t else first) * emit[:, t]
            scale[:, t] = now.sum(axis=1)
            ahead[:, t] = now / scale[:, t, None]
        back, moves = np.ones((len(windows), STATES)), np.zeros((STATES, STATES))
        for t in range(windows.shape[1] - 1, 0, -1):
            onward = emit[:, t] * back / scale[:, t, None]
            moves += ahead[:, t - 1].T @ (onward * real[:, t, None])
            back = onward @ self.move.T
            ahead[:, t - 1] *= back
        occupied = ahead[real]
        seen = windows[real]
        emitted = np.stack([np.bincount(seen, occupied[:, k], CLASSES) for k in range(STATES)], 1)
        return np.concatenate([ahead[opening, 0].sum(axis=0), (moves * self.move).ravel(),
                               emitted.ravel(), [np.log(scale[real]).sum()]])

    def log_probabilities(self, sequence: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Natural log probability of each whole sequence of classes, by scaled recursion."""
        n = np.diff(first)
        order = np.argsort(-n, kind="stable")
        at, n = first[:-1][order], n[order]
        state = np.tile(self.start, (len(n), 1))
        total = np.zeros(len(n))
        left = len(n)
        for t in range(n[0] if len(n) else 0):
            while n[left - 1] <= t:
                left -= 1
            now = (state[:left] @ self.move if t else state) * self.emit[sequence[at[:left] + t]]
            scale = now.sum(axis=1)
            total[:left] += np.log(scale)
            state[:left] = now / scale[:, None]
        out = np.empty(len(n))
        out[order] = total
        return out


def _windows(sequence: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each sequence cut into windows, the last one padded, and which windows begin a sequence."""
    n = np.diff(first)
    rows = -(-n // WINDOW)
    out = np.full(rows.sum() * WINDOW, CLASSES)
    at = np.r_[0, np.cumsum(rows)][:-1]
    out[np.arange(len(sequence)) + np.repeat(at * WINDOW - first[:-1], n)] = sequence
    opening = np.zeros(rows.sum(), bool)
    opening[at] = True
    return out.reshape(-1, WINDOW), opening


def count_pairs(training: DataFrame) -> np.ndarray:
    """How often a token of one class (row) is closely followed by one of another (column)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in slices(batches):
            hashes, first = tokens(batch.column("text"))
            sequence, text = classes(hashes), np.repeat(np.arange(len(first) - 1), np.diff(first))
            for apart in range(1, CLOSE + 1):
                same = text[apart:] == text[:-apart]
                pairs = sequence[:-apart][same] * CLASSES + sequence[apart:][same]
                total += np.bincount(pairs, minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["place", "n"])
    sums = (training.select("text").mapInArrow(run, "place long, n long")
            .groupBy("place").agg(F.sum("n").alias("n")).toArrow())
    pairs = np.zeros(CLASSES * CLASSES)
    pairs[sums["place"].to_numpy()] = sums["n"].to_numpy()
    return pairs.reshape(CLASSES, CLASSES)


def train_model(training: DataFrame, n_tokens: int) -> HiddenMarkov:
    """Baum-Welch over every text of ``training (text)``, which hold ``n_tokens`` tokens."""
    model = HiddenMarkov.from_pairs(count_pairs(training))
    size, likelihood, gain = STATES + STATES * STATES + CLASSES * STATES + 1, -np.inf, np.inf
    while n_tokens and gain >= SETTLED * n_tokens:
        def run(batches: Iterator[pa.RecordBatch], model=model) -> Iterator[pa.RecordBatch]:
            total = np.zeros(size)
            for batch in slices(batches):
                hashes, first = tokens(batch.column("text"))
                total += model.expected_counts(*_windows(classes(hashes), first))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(size)), pa.array(total)], ["place", "expected"])
        sums = (training.select("text").mapInArrow(run, "place long, expected double")
                .groupBy("place").agg(F.sum("expected").alias("expected")).collect())
        counts = np.zeros(size)
        for row in sums:
            counts[row.place] = row.expected
        model = HiddenMarkov.from_counts(counts[:-1])
        gain, likelihood = counts[-1] - likelihood, counts[-1]
    return model


def count_words(training: DataFrame) -> DataFrame:
    """``token, n``: how often each token occurs in the texts, tokens given by their hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            token, n = np.unique(tokens(batch.column("text"))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(token.view(np.int64)), pa.array(n)],
                                             ["token", "n"])
    return (training.select("text").mapInArrow(run, "token long, n long")
            .groupBy("token").agg(F.sum("n").alias("n")))


def _frequent(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Tokens in order and log10(n + 1) of the most frequent ones, down to a power of two."""
    power = F.floor(F.log2("n"))
    sizes = {r.power: r.tokens for r in counts.groupBy(power.alias("power"))
             .agg(F.count(F.lit(1)).alias("tokens")).collect()}
    least, total = 64, 0
    for p in range(63, -1, -1):
        total += sizes.get(p, 0)
        if total > HEAD:
            break
        least = p
    head = counts.where(power >= least).toPandas().sort_values("token")
    return head["token"].to_numpy(np.int64), np.log10(head["n"].to_numpy(np.int64) + 1.0)


def language_scores(docs: DataFrame, folds: int = 7, held_out: int = 2) -> DataFrame:
    """Word statistics and log10 probabilities of every row of ``docs (doc_id, text, ...)``.

    The model learns from rows whose CRC-32 of the id as text leaves another remainder than
    ``held_out`` when divided by ``folds``. Returns ``doc_id, held_out, n_tokens`` (words and one
    end), ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (single words
    with add-one smoothing) and ``score`` (the hidden Markov model). A null text counts as an
    empty one, which is only an end, and a null id as an empty one. Other columns are ignored.
    """
    limit_batches(docs.sparkSession)
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds
    rows = docs.select("doc_id", "text", (fold == held_out).alias("held_out"))
    training = rows.where("NOT held_out").select("text")
    counts = stored(count_words(training), "counts")
    n_train, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    denominator = n_train + distinct + 1
    mass = np.full(CLASSES, 1 / CLASSES)  # one unseen word, shared by the classes
    place = F.col("token").bitwiseAND(F.lit(CLASSES - 1))
    for row in counts.groupBy(place.alias("c")).agg(F.sum(F.col("n") + 1).alias("n")).collect():
        mass[row.c] += row.n
    log_mass = np.log10(mass / denominator)
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent(counts))
    model = train_model(training, n_train)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, logs = frequent.value
        row = TaskContext.get().partitionId() << 36
        for batch in slices(batches):
            hashes, first = tokens(batch.column("text"))
            sequence = classes(hashes)
            signed = hashes.view(np.int64)
            at = np.minimum(np.searchsorted(known, signed), max(len(known) - 1, 0))
            hit = known[at] == signed if len(known) else np.zeros(len(signed), bool)
            part = np.add.reduceat(np.where(hit, logs[at], 0) if len(known) else 0.0 * hit,
                                   first[:-1])
            states = (model.log_probabilities(sequence, first) / np.log(10)
                      - np.add.reduceat(log_mass[sequence], first[:-1]))
            rare = np.r_[0, np.cumsum(~hit)][first].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"),
                 pa.array(np.arange(row, row + batch.num_rows)), pa.array(np.diff(first)),
                 pa.array(np.add.reduceat(hit.astype(np.int64), first[:-1])), pa.array(part),
                 pa.array(states), pa.ListArray.from_arrays(rare, pa.array(signed[~hit]))],
                ["doc_id", "held_out", "row", "n_tokens", "n_head", "head_log", "states", "rare"])
            row += batch.num_rows

    id_type = rows.schema["doc_id"].dataType.simpleString()
    scored = stored(rows.mapInArrow(run, f"""doc_id {id_type}, held_out boolean, row long,
        n_tokens long, n_head long, head_log double, states double, rare array<long>"""), "scored")
    rare = (scored.select("row", F.explode("rare").alias("token")).join(counts, "token")
            .groupBy("row").agg(F.count("n").alias("n_rare"),
                                F.sum(F.log10(F.col("n") + 1)).alias("rare_log")))
    base = (F.col("head_log") + F.coalesce("rare_log", F.lit(0.0))
            - F.col("n_tokens") * F.log10(F.lit(float(denominator))))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_head") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"), base.alias("base_score"),
        (base + F.col("states")).alias("score"))
