"""Compress vectors to short codes by product quantization.

Vectors are cut into parts. Each part is replaced by the number of the nearest entry in a small
codebook of its position, which is learnt from all vectors: every round assigns all parts and moves
each entry to the mean of its parts. Components are integers, so results are exact and do not
depend on how the rows are partitioned.

The nearest entry is found in a GNAT, a tree of split points over the entries. For every subtree it
keeps the range of distances from each split point. A query's own distances to the split points then
rule out whole subtrees, unless an entry there could be as near as the best one so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.session import stored

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
# Larger components would lose digits in the squared distances, which are whole numbers in doubles.
MOST = 2 ** 21
# Split points of a tree node; a node with no more entries than twice this has no subtrees.
SPLITS = 6
# Far above the rounding error of a distance, far below the gap between two different ones.
ROUNDING = 1e-6
# Vectors compared at a time.
BLOCK = 8192


@dataclass
class Gnat:
    """A search tree over ``points``, the rows ``splits`` of which are this node's split points.

    ``subtrees`` holds the rest, each with its least and largest distance from every split point.
    """

    points: np.ndarray
    splits: np.ndarray
    subtrees: list[tuple[Gnat, np.ndarray, np.ndarray]] = field(default_factory=list)

    @classmethod
    def build(cls, points: np.ndarray, members: np.ndarray | None = None) -> Gnat:
        members = np.arange(len(points)) if members is None else members
        if len(members) <= 2 * SPLITS:
            return cls(points, members)
        # Split points lie far apart: each is the member farthest from those before it.
        chosen, nearest = [0], _squares(points[members], points[members[:1]])[:, 0]
        while len(chosen) < SPLITS:
            chosen.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, _squares(points[members], points[members[chosen[-1:]]])[:, 0])
        splits = np.sort(members[np.unique(chosen)])
        rest = np.setdiff1d(members, splits)
        distances = np.sqrt(_squares(points[rest], points[splits]))
        home = distances.argmin(axis=1)
        return cls(points, splits, [
            (cls.build(points, rest[home == k]), distances[home == k].min(axis=0),
             distances[home == k].max(axis=0)) for k in np.unique(home)])

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each query the nearest point, the first of equally near ones, and its squared distance."""
        best = np.full(len(queries), np.inf)
        place = np.full(len(queries), len(self.points))
        self._search(queries, np.arange(len(queries)), best, place)
        return place, best

    def _search(self, queries: np.ndarray, rows: np.ndarray, best: np.ndarray, place: np.ndarray) -> None:
        squares = _squares(queries[rows], self.points[self.splits])
        k = squares.argmin(axis=1)
        found, at = squares[np.arange(len(rows)), k], self.splits[k]
        better = (found < best[rows]) | ((found == best[rows]) & (at < place[rows]))
        best[rows[better]], place[rows[better]] = found[better], at[better]
        distances = np.sqrt(squares) if self.subtrees else None
        for subtree, least, most in self.subtrees:
            reach = np.sqrt(best[rows])[:, None] + ROUNDING
            near = ((distances - reach <= most) & (distances + reach >= least)).all(axis=1)
            if near.any():
                subtree._search(queries, rows[near], best, place)


def _squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``x`` from those of ``y``."""
    total = np.zeros((len(x), len(y)))
    for a, b in zip(x.T, y.T):
        total += (a[:, None] - b) ** 2
    return total


def _cuts(size: int, parts: int) -> np.ndarray:
    """Where the parts of a vector begin and end; equal if ``parts`` divides its size."""
    return np.arange(parts + 1) * size // parts


def _blocks(batches: Iterator[pa.RecordBatch], vector: str, size: int
            ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The batches in blocks, with their vectors as whole numbers in a matrix."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            block = batch.slice(at, BLOCK)
            values = block.column(vector).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            yield block, np.floor(values * SCALE).reshape(-1, size)


def _sums(codebooks: list[np.ndarray], vector: str, size: int):
    """Per entry the number of nearest parts and the sums of their components, as numbered slots."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cuts, trees = _cuts(size, len(codebooks)), [Gnat.build(book) for book in codebooks]
        totals = [np.zeros((len(b), 1 + b.shape[1]), np.int64) for b in codebooks]
        for _, values in _blocks(batches, vector, size):
            for part, tree in enumerate(trees):
                piece = values[:, cuts[part]:cuts[part + 1]]
                place, _ = tree.nearest(piece)
                for k, column in enumerate([np.ones(len(piece)), *piece.T]):
                    totals[part][:, k] += np.bincount(place, column, len(totals[part])).astype(np.int64)
        flat = np.concatenate([t.ravel() for t in totals])
        used = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(flat[used])], ["slot", "total"])
    return run


def _codes(codebooks: list[np.ndarray], vector: str, size: int, kept: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cuts, trees = _cuts(size, len(codebooks)), [Gnat.build(book) for book in codebooks]
        for block, values in _blocks(batches, vector, size):
            found = [tree.nearest(values[:, a:b]) for tree, a, b in zip(trees, cuts, cuts[1:])]
            codes = np.stack([place for place, _ in found], axis=1).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(codes) + 1) * len(trees), pa.int32()),
                                             pa.array(codes.ravel()))
            error = sum(best for _, best in found).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*[block.column(c) for c in kept], lists, pa.array(error)],
                                             [*kept, "codes", "error"])
    return run


def usable_vectors(df: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector can be coded: not null or empty, and all components numbers below 8192."""
    fine = F.forall(vector, lambda x: F.coalesce(F.abs(x) < MOST // SCALE, F.lit(False)))
    return df.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & fine)


def vector_codes(df: DataFrame, key: str, vector: str, parts: int = PARTS, entries: int = ENTRIES,
                 rounds: int = ROUNDS) -> tuple[DataFrame, list[np.ndarray]]:
    """The rows of ``df`` with ``codes`` and ``error`` in place of ``vector``, and the codebooks.

    ``codes`` numbers each part's entry and ``error`` is the squared distance of the vector, times
    256 and rounded down, from those entries. The codebooks, one matrix per part, start as the
    vectors of the smallest keys; equal keys are taken in the order of their vectors, null keys last.

    Left out are null and empty vectors and those with null, NaN or infinite components, or ones of
    8192 and more; also vectors of another length than the first. Repeated rows count each time.
    Without any vector the result is empty, and so is the list of codebooks. With fewer vectors than
    ``entries`` there are as many entries as vectors. Only codebooks and their sums reach the driver.
    """
    vectors = usable_vectors(df, vector)
    kept = [c for c in df.columns if c not in (vector, "codes", "error")]
    schema = ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in kept)
    schema += ", codes array<int>, error long"
    order = [F.col(key).asc_nulls_last(), F.col(vector)]
    first = vectors.select(key, vector).orderBy(*order).limit(1).collect()
    if not first:
        return df.sparkSession.createDataFrame([], schema), []
    size = len(first[0][1])
    vectors = vectors.where(F.size(vector) == size)
    starts = [r[1] for r in vectors.select(key, vector).orderBy(*order).limit(entries).collect()]
    values, cuts = np.floor(np.array(starts, np.float64) * SCALE), _cuts(size, parts)
    codebooks = [values[:, a:b] for a, b in zip(cuts, cuts[1:])]
    for _ in range(rounds):
        sums = vectors.select(vector).mapInArrow(_sums(codebooks, vector, size), "slot long, total long")
        found = sums.groupBy("slot").agg(F.sum("total")).collect()
        flat = np.zeros(sum(b.shape[0] * (1 + b.shape[1]) for b in codebooks), np.int64)
        flat[[r[0] for r in found]] = [r[1] for r in found]
        at = 0
        for part, book in enumerate(codebooks):
            total = flat[at:at + len(book) * (1 + book.shape[1])].reshape(len(book), -1)
            at += total.size
            used = total[:, 0] > 0
            moved = book.copy()
            moved[used] = total[used, 1:] // total[used, :1]
            codebooks[part] = moved
    coded = vectors.select(*kept, vector).mapInArrow(_codes(codebooks, vector, size, kept), schema)
    return coded, codebooks


def with_group_error(coded: DataFrame, group: str) -> DataFrame:
    """The rows of ``coded`` plus ``group_error``, the summed error of the rows with an equal ``group``.

    Null groups count as equal.
    """
    coded = stored(coded, "codes")
    totals = stored(coded.groupBy(F.col(group).alias("_group")).agg(F.sum("error").alias("group_error")),
                    "group-errors")
    return coded.join(totals, F.col(group).eqNullSafe(F.col("_group"))).drop("_group")
