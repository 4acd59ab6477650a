"""Secrets in texts: fixed patterns, and a character convolutional network for the rest.

Three patterns find assigned passwords and tokens, cloud access keys and long hexadecimal strings.
Every other run of characters that looks like a key is a candidate, and so is a longer run around a
pattern match. A small convolutional network, written in numpy, judges each candidate with the text
around it. It learns secrets from the patterns' matches and from generated keys, and harmless runs
from those made of plain words and numbers; what is neither is not used for training. Its scores are
calibrated on findings held out from training, and the threshold is one half, or lower where that is
needed to find the required share of the held-out secrets.
"""

from __future__ import annotations

import bisect
import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.words import limit_batches
from tallyloom.session import stored

ASSIGN = re.compile(r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
                    r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{8,}")
# Digits, or capitals after small letters, set a key apart from a word; so does its length.
KEY_LIKE = re.compile(r"[0-9]|[a-z].*[A-Z]|.{20}")
# Words and numbers of usual length, joined by other characters.
PLAIN = re.compile(r"[+/_.=-]*(?:(?:(?:[A-Z]?[a-z]{1,15}|[A-Z]{1,15})[0-9]{0,4}|[0-9]{1,10})"
                   r"(?:[+/_.=-]+|$))+")
# A text without any of these words has no assignment, which spares it the slower search.
ASSIGNED = ("password", "passwd", "secret", "token", "apikey", "api_key")
KINDS = ["assign", "access", "hex", "model"]

# The network sees this many characters before, within and after the start of a candidate; longer
# candidates are judged piece by piece and count as their likeliest piece.
BEFORE, PIECE, AFTER = 16, 32, 16
WIDTH = BEFORE + PIECE + AFTER
# Labelled findings that one network learns from at a time; the networks of more are averaged.
GROUP = 4096
EPOCHS = 12
# Logits are counted in steps of 1 / STEPS for the calibration, up to LARGEST either way.
STEPS, LARGEST = 128, 100
# Share of held-out secrets that the threshold must find.
RECALL = 0.98

Span = tuple[str, int, int]


def base_spans(text: str) -> list[Span]:
    """``(kind, start, end)`` of every pattern match, leftmost and not overlapping per kind."""
    lowered = text.lower()
    found = []
    if any(word in lowered for word in ASSIGNED):
        found = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text)
                 if len(m[1]) >= 8]
    if "AKIA" in text:
        found += [("access", m.start(), m.end()) for m in ACCESS.finditer(text)]
    return found + [("hex", m.start(), m.end()) for m in HEX.finditer(text)]


def _values(text: str, spans: list[Span]) -> list[tuple[int, int]]:
    """The secret itself within each span: for an assignment, what is assigned."""
    return [ASSIGN.match(text, a, b).span(1) if kind == "assign" else (a, b)
            for kind, a, b in spans]


def candidates(text: str, taken: list[Span]) -> list[tuple[int, int]]:
    """Runs of characters that look like a key and are not just a span in ``taken``.

    An assignment ends a run. A run that goes on around another match is judged as a whole.
    """
    # Spans of a kind are in order and apart, so only the last one to begin by a place can hold it.
    spans = {kind: [(a, b) for k, a, b in taken if k == kind] for kind in KINDS}
    assigned = spans["assign"]
    out, nearest = [], 0
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        while nearest < len(assigned) and assigned[nearest][1] <= start:
            nearest += 1
        near = nearest
        while near < len(assigned) and assigned[near][0] < end:
            a, b = assigned[near]
            start, end = (start, a) if start < a else (b, end)
            near += 1
        if end - start >= 8 and KEY_LIKE.search(text, start, end) and not any(
                _held(start, end, of_kind) for of_kind in spans.values()):
            out.append((start, end))
    return out


def _held(start: int, end: int, spans: list[tuple[int, int]]) -> bool:
    """Whether one of the spans, in order and apart, holds all from ``start`` to ``end``."""
    at = bisect.bisect_right(spans, start, key=lambda span: span[0]) - 1
    return at >= 0 and end <= spans[at][1]


def windows(text: str, start: int, end: int) -> list[str]:
    """The pieces of a candidate, each with its surroundings. U+0001 marks the candidate's ends."""
    out = []
    for at in range(start, end, PIECE):
        before = text[max(0, at - BEFORE + 1):at].rjust(BEFORE - 1, "\0")
        piece = text[at:min(end, at + PIECE)]
        after = text[at + len(piece):at + len(piece) + AFTER - 1]
        out.append(f"{before}\1{piece}\1{after}".ljust(WIDTH, "\0"))
    return out


def _codes(texts: list[str]) -> np.ndarray:
    """Characters as 0 to 127; all beyond ASCII share the last code."""
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.minimum(points, 127).astype(np.int64).reshape(len(texts), WIDTH)


@dataclass
class CharNetwork:
    """Character embedding, one convolution, maximum over positions and a logistic output."""

    weights: dict[str, np.ndarray]
    slope: float = 1.0
    shift: float = 0.0
    threshold: float = 0.5

    SPAN = 5

    @classmethod
    def new(cls, seed: int = 0, embedding: int = 8, filters: int = 24) -> CharNetwork:
        rng = np.random.default_rng(seed)
        return cls({"embed": rng.normal(0, 0.5, (128, embedding)),
                    "conv": rng.normal(0, 0.2, (cls.SPAN * embedding, filters)),
                    "bias": np.zeros(filters), "out": rng.normal(0, 0.2, filters),
                    "out_bias": np.zeros(1)})

    def _forward(self, codes: np.ndarray) -> tuple[np.ndarray, ...]:
        w = self.weights
        steps = np.arange(WIDTH - self.SPAN + 1)[:, None] + np.arange(self.SPAN)
        patches = w["embed"][codes[:, steps]].reshape(len(codes), len(steps), -1)
        hidden = patches @ w["conv"] + w["bias"]
        best = hidden.argmax(axis=1)
        peak = np.maximum(np.take_along_axis(hidden, best[:, None], 1)[:, 0], 0)
        return steps, patches, best, peak, peak @ w["out"] + w["out_bias"]

    def logits(self, texts: list[str], batch: int = 512) -> np.ndarray:
        parts = [self._forward(_codes(texts[i:i + batch]))[-1]
                 for i in range(0, len(texts), batch)]
        return np.concatenate(parts) if parts else np.zeros(0)

    def scores(self, texts: list[str]) -> np.ndarray:
        """Calibrated probabilities that the windows hold a secret."""
        return self._calibrated(self.logits(texts))

    def _calibrated(self, logit: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * logit + self.shift, -30, 30)))

    def _gradients(self, codes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        steps, patches, best, peak, logit = self._forward(codes)
        error = (1 / (1 + np.exp(-logit)) - labels) / len(labels)
        rows = np.arange(len(codes))[:, None]
        back = error[:, None] * w["out"] * (peak > 0)
        to_patch = back[:, :, None] * w["conv"].T
        chars, size = codes[rows[:, :, None], steps[best]], w["embed"].shape[1]
        embed = np.bincount((chars[..., None] * size + np.arange(size)).ravel(), to_patch.ravel(),
                            w["embed"].size).reshape(w["embed"].shape)
        return {"embed": embed, "conv": np.einsum("nfp,nf->pf", patches[rows, best], back),
                "bias": back.sum(axis=0), "out": peak.T @ error, "out_bias": error.sum(keepdims=True)}

    def fit(self, texts: list[str], labels: np.ndarray, epochs: int = EPOCHS, batch: int = 64,
            rate: float = 0.01, seed: int = 0) -> None:
        """Minimise the logistic loss with Adam."""
        codes, rng = _codes(texts), np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(codes))
            for i in range(0, len(order), batch):
                step += 1
                rows = order[i:i + batch]
                for k, g in self._gradients(codes[rows], labels[rows]).items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.999 * square[k] + 0.001 * g * g
                    self.weights[k] -= rate * (mean[k] / (1 - 0.9 ** step)) / (
                        np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)

    def calibrate(self, texts: list[str], labels: np.ndarray, recall: float = RECALL) -> None:
        """Fit slope and shift of the logits, then set the recall-constrained threshold."""
        self.calibrate_counts(self.logits(texts), labels, np.ones(len(labels)), recall)

    def calibrate_counts(self, logit: np.ndarray, labels: np.ndarray, times: np.ndarray,
                         recall: float = RECALL) -> None:
        """:meth:`calibrate` with logits that occur ``times`` times each."""
        # Targets short of 0 and 1 keep the slope finite when the labels are separable.
        yes, no = times @ labels, times @ (1 - labels)
        target, share = np.where(labels == 1, (yes + 1) / (yes + 2), 1 / (no + 2)), times / times.sum()
        for _ in range(500):
            error = share * (self._calibrated(logit) - target)
            self.slope -= 0.05 * float(error @ logit / (1 + share @ logit ** 2) * 4)
            self.shift -= 0.05 * float(error.sum() * 4)
        found = self._calibrated(logit)[labels == 1]
        order = np.argsort(found)
        missed = np.searchsorted(np.cumsum(times[labels == 1][order]), int((1 - recall) * yes), "right")
        self.threshold = min(0.5, float(found[order][missed]))


def labelled_findings(docs: DataFrame) -> DataFrame:
    """``window, label``: matches of the patterns as secrets, plain words and numbers as harmless."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                text = text or ""
                spans = base_spans(text)
                rows += [(w, 1) for span in _values(text, spans) for w in windows(text, *span)]
                rows += [(w, 0) for span in candidates(text, spans)
                         if PLAIN.fullmatch(text, *span) for w in windows(text, *span)]
            yield pd.DataFrame(rows, columns=["window", "label"])
    return docs.select("text").mapInPandas(run, "window string, label int")


def generated_keys(surroundings: list[str], seed: int = 0) -> list[str]:
    """The windows again, each with a random key of a usual format in place of its candidate."""
    rng, out = np.random.default_rng(seed), []
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    formats = [("", letters + "0123456789"), ("", letters), ("", letters + "0123456789+/"),
               ("", "abcdefghijklmnopqrstuvwxyz0123456789"), ("", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
               ("ghp_", letters + "0123456789"), ("sk_live_", letters + "0123456789"),
               ("AIza", letters + "0123456789_-"), ("xoxb-", "0123456789" + letters)]
    for i, window in enumerate(surroundings):
        prefix, alphabet = formats[i % len(formats)]
        key = prefix + "".join(rng.choice(list(alphabet), rng.integers(16, 41)))
        after = window[window.index("\1", BEFORE) + 1:].rstrip("\0")
        out.append(f"{window[:BEFORE]}{key[:PIECE]}\1{after}"[:WIDTH].ljust(WIDTH, "\0"))
    return out


def _finding_groups(findings: DataFrame, n_groups: int) -> DataFrame:
    """``part, harmless, secret``: all windows of ``findings (window, label)``, grouped by a hash."""
    hashed = F.xxhash64("window")
    listed = [F.transform(F.array_sort(F.collect_list(F.when(
        F.col("label") == label, F.struct(hashed.alias("hash"), "window")))), lambda x: x["window"])
        .alias(name) for label, name in enumerate(["harmless", "secret"])]
    return findings.groupBy(F.pmod(hashed, F.lit(n_groups)).alias("part")).agg(*listed)


def _examples(group: pd.Series, held_out: bool) -> tuple[list[str], np.ndarray]:
    """Windows and labels of a group, with a generated key for each harmless window.

    Every fourth is held out for calibration.
    """
    chosen = [(w, y) for windows_of, y in (
        (group.harmless, 0), (group.secret, 1), (generated_keys(group.harmless, group.part), 1))
        for i, w in enumerate(windows_of) if (i % 4 == 0) == held_out]
    return [w for w, _ in chosen], np.array([y for _, y in chosen], float)


def _next_weights(groups: DataFrame, network: CharNetwork, epochs: int, seed: int) -> dict[str, np.ndarray]:
    """Weights averaged over the groups, after each went on from ``network`` with its own findings."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in (row for batch in batches for row in batch.itertuples()):
            texts, labels = _examples(group, held_out=False)
            if not texts:
                continue
            # Each finding is also shown without its surroundings, so that the secret's own characters
            # count and not only the words before it.
            bare = ["\0" * (BEFORE - 1) + w[BEFORE - 1:w.index("\1", BEFORE) + 1].ljust(
                WIDTH - BEFORE + 1, "\0") for w in texts]
            own = CharNetwork({k: w.copy() for k, w in network.weights.items()})
            own.fit(texts + bare, np.r_[labels, labels], epochs, seed=seed)
            flat = np.concatenate([w.ravel() for w in own.weights.values()])
            yield pd.DataFrame({"place": np.arange(len(flat)), "weight": flat, "n": len(texts)})
    # Decimals add up to the same sum in any order, so that reruns agree.
    total = F.sum(F.col("weight").cast("decimal(22,16)") * F.col("n")).cast("double")
    mean = groups.mapInPandas(run, "place int, weight double, n int").groupBy("place").agg(
        (total / F.sum("n")).alias("weight")).toPandas().sort_values("place")["weight"].to_numpy()
    ends = np.cumsum([w.size for w in network.weights.values()])
    return {k: part.reshape(w.shape) for (k, w), part in zip(
        network.weights.items(), np.split(mean, ends[:-1]))}


def _held_out_logits(groups: DataFrame, network: CharNetwork) -> pd.DataFrame:
    """``step, label, n``: how often the held-out findings have each logit, rounded down."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in (row for batch in batches for row in batch.itertuples()):
            texts, labels = _examples(group, held_out=True)
            steps = np.floor(np.clip(network.logits(texts), -LARGEST, LARGEST) * STEPS)
            yield pd.DataFrame({"step": steps.astype(int), "label": labels.astype(int)})
    return groups.mapInPandas(run, "step int, label int").groupBy("step", "label").agg(
        F.count(F.lit(1)).alias("n")).toPandas().sort_values(["step", "label"])


def train_network(findings: DataFrame, group: int = GROUP) -> CharNetwork | None:
    """A calibrated network from all ``findings (window, label)``, or None without harmless ones.

    More findings than fit a group are learned from in parallel: in every epoch each group of about
    ``group`` findings goes on from the same weights, and the results are averaged.
    """
    findings = stored(findings.select("window", "label").distinct(), "findings")
    n, harmless = findings.agg(F.count(F.lit(1)), F.count_if(F.col("label") == 0)).first()
    if harmless < 8:
        return None
    n_groups = -(-n // group)
    groups = stored(_finding_groups(findings, n_groups).repartition(n_groups, "part"), "finding-groups")
    network = CharNetwork.new()
    rounds, epochs = (1, EPOCHS) if n_groups == 1 else (EPOCHS, 1)
    for seed in range(rounds):
        network.weights = _next_weights(groups, network, epochs, seed)
    counts = _held_out_logits(groups, network)
    network.calibrate_counts(counts["step"].to_numpy() / STEPS, counts["label"].to_numpy(float),
                             counts["n"].to_numpy(float))
    return network


def _all_spans(texts: list[str], network: CharNetwork | None) -> list[list[Span]]:
    """Pattern matches and the candidates that the network takes for secrets, in order."""
    found = [base_spans(text) for text in texts]
    if network:
        where, pieces = [], []
        for i, text in enumerate(texts):
            for a, b in candidates(text, found[i]):
                for window in windows(text, a, b):
                    where.append((i, a, b))
                    pieces.append(window)
        for i, a, b in dict.fromkeys(
                w for w, score in zip(where, network.scores(pieces)) if score >= network.threshold):
            found[i].append(("model", a, b))
    return [sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]))) for spans in found]


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def _scanner(network: CharNetwork | None) -> Callable:
    @F.pandas_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for spans in _all_spans([t or "" for t in texts], network):
            base = [s for s in spans if s[0] != "model"]
            counts = [sum(s[0] == kind for s in base) for kind in KINDS[:3]]
            rows.append((*counts, hashlib.sha256(_listed(base).encode()).hexdigest(),
                         _listed(spans)))
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])
    return scan


def secret_spans(docs: DataFrame, network: CharNetwork | None = None) -> DataFrame:
    """``doc_id, n_assign, n_access, n_hex, base_sha256, spans`` for every row of ``docs``.

    ``spans`` lists ``kind:start:end`` of all findings in order, in characters with the end
    excluded; ``base_sha256`` is the digest of the same list without the network's findings. The
    network is trained on the documents themselves unless one is given. A null text counts as an
    empty one, repeated rows are each scanned, and other columns are ignored.
    """
    limit_batches(docs.sparkSession)
    network = network or train_network(labelled_findings(docs))
    return docs.select("doc_id", _scanner(network)("text").alias("found")).select(
        "doc_id", "found.*")


def mask_secrets(docs: DataFrame, network: CharNetwork | None = None) -> DataFrame:
    """``docs`` with every character of a found secret replaced by ``*``; all rows stay."""
    limit_batches(docs.sparkSession)
    network = network or train_network(labelled_findings(docs))

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        out = []
        for text, spans in zip(texts, _all_spans([t or "" for t in texts], network)):
            pieces, at = [], 0
            for start, end in sorted(_values(text, spans)) if spans else []:
                if end > at:
                    pieces += [text[at:start], "*" * (end - max(start, at))]
                    at = end
            out.append("".join([*pieces, text[at:]]) if pieces else text)
        return pd.Series(out, dtype=object)
    return docs.withColumn("text", masked("text"))
