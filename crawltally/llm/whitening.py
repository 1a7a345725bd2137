"""Whitening of embeddings: rotated, scaled columns that vary by one and not together.

Entries become whole numbers first, so sums over any number of rows are exact
and equal vectors are found by grouping; each different vector counts once.
Spark adds up the covariance per task. Its leading eigenvalues are found by
slicing the spectrum: the signs of the pivots of LDL' of the covariance less a
shift count the eigenvalues above that shift. Halving leaves one eigenvalue in
an interval, Rayleigh quotient iteration finds it with its vector, and the
counts at the ends of the interval prove its number.

Rows without a usable vector (null, or with a null or non-finite entry) are
left out, as are vectors of another length than most. Repeated rows get equal
results. Directions without variance are no components: an empty table, a
single vector or copies of one give no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawltally.llm.storage import stored

COMPONENTS = 16
#: An entry's whole number is ``floor(STEPS * entry) + SHIFT``.
STEPS, SHIFT = 64, 1_000_000
#: Larger entries have no exact whole number and count as infinite.
LARGEST = 2.0**46
#: Share of the largest eigenvalue below which variance is rounding error.
NOISE = 1e-12


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are above ``shift``: as many as
    LDL' of the shifted matrix has positive pivots. A pivot is the largest entry
    left; one beside the diagonal brings a block with one sign of each."""
    rest, above = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        size = np.abs(rest)
        p, q = np.unravel_index(size.argmax(), size.shape)
        i = int(size.diagonal().argmax())
        if size[p, q] == 0:
            break
        pivots = [i] if size[i, i] >= 0.64 * size[p, q] else [int(p), int(q)]
        above += 1 if len(pivots) == 2 else int(rest[i, i] > 0)
        others = np.delete(np.arange(len(rest)), pivots)
        side = rest[np.ix_(others, pivots)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(rest[np.ix_(pivots, pivots)], side.T)
    return above


def _iterate(matrix: np.ndarray, shift: float, found: np.ndarray) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``shift`` and its vector, which is orthogonal to ``found``."""
    eye, least = np.eye(len(matrix)), np.inf
    vector = np.random.default_rng(len(found)).normal(size=len(matrix))
    best = (shift, vector)
    for step in range(60):
        try:
            vector = np.linalg.solve(matrix - shift * eye, vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            vector = np.linalg.solve(matrix - (shift + NOISE * np.abs(matrix).max()) * eye, vector)
        vector = vector / np.abs(vector).max()
        for _ in range(2):
            vector = vector - found.T @ (found @ vector)
        vector = vector / np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        off = float(np.linalg.norm(matrix @ vector - value * vector))
        if step > 3 and off >= least:
            break
        if off < least:
            least, best = off, (value, vector)
        if step > 1:  # near enough: from here each step triples the digits
            shift = value
    return best


def leading_components(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues of a covariance, falling, and their unit
    vectors as rows; fewer where the rest has no variance. Equal eigenvalues
    share a space, in which any orthogonal vectors are right."""
    limit = float(np.abs(matrix).sum(axis=1).max(initial=0))
    values, vectors = [], np.zeros((0, len(matrix)))
    if limit == 0:
        return np.zeros(0), vectors
    least, limit = limit * NOISE, limit * 1.001
    counts = {least: eigenvalues_above(matrix, least), limit: 0}
    for k in range(min(most, counts[least])):
        while True:
            low = max(s for s, above in counts.items() if above > k)
            high = min(s for s, above in counts.items() if above <= k)
            narrow = high - low <= NOISE * limit
            if narrow or (counts[low] == k + 1 and counts[high] == k):
                value, vector = _iterate(matrix, (low + high) / 2, vectors)
                if narrow or low <= value <= high:
                    break
            middle = (low + high) / 2
            counts[middle] = eigenvalues_above(matrix, middle)
        values.append(value)
        vectors = np.vstack((vectors, vector))
    return np.array(values), vectors


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _total(rows: DataFrame, kind: str, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows of what ``of`` gives for a matrix of some of them.
    Tasks add up their own rows and Spark the tasks' sums, entry by entry."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = of(_matrix(batch.column(0))).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "value"])

    sums = rows.mapInArrow(run, f"at long, value {kind}").groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    return sums.sort_by("at")["value"].to_numpy()


@dataclass
class Whitening:
    """``n`` different vectors with ``sums`` per dimension; the ``components`` have
    ``variances``, shares ``explained`` of all variance."""

    n: int
    sums: list[int]
    variances: np.ndarray
    components: np.ndarray
    explained: np.ndarray

    def away(self, rows: np.ndarray) -> np.ndarray:
        """``n`` times each row less ``sums``, exactly: as Python's numbers where 64 bits are too few."""
        if np.abs(self.n * rows.astype(float) - np.array(self.sums, float)).max(initial=0) < 2.0**62:
            return self.n * rows - np.array([(s + 2**63) % 2**64 - 2**63 for s in self.sums], np.int64)
        return self.n * rows.astype(object) - np.array(self.sums, object)

    def whiten(self, rows: np.ndarray) -> np.ndarray:
        return (self.away(rows) / self.n).astype(float) @ self.components.T / np.sqrt(self.variances)


def whole_numbers(vector: Column) -> Column:
    """A vector's entries as whole numbers; null if it is not usable."""
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) >= LARGEST))
    return F.when(~bad, F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS) + SHIFT))


def fit_whitening(fit: DataFrame, most: int = COMPONENTS) -> Whitening:
    """Learn from ``fit (x)``: different vectors of one length."""
    n = fit.count()
    if not n:
        return Whitening(0, [], np.zeros(0), np.zeros((0, 0)), np.zeros(0))
    # Sums of the upper and lower bits: neither overflows.
    high, low = _total(fit, "long", lambda m: np.stack([(m >> 26).sum(axis=0), (m & (2**26 - 1)).sum(axis=0)])).reshape(2, -1)
    sums = [(int(h) << 26) + int(l) for h, l in zip(high, low, strict=True)]
    centre = Whitening(n, sums, np.ones(len(sums)), np.eye(len(sums)), np.zeros(0))
    covariance = covariance_of(fit, centre)
    variances, components = leading_components(covariance, most)
    return Whitening(n, sums, variances, components, variances / max(np.trace(covariance), np.finfo(float).tiny))


def covariance_of(fit: DataFrame, model: Whitening) -> np.ndarray:
    """The covariance of the vectors as ``model`` turns them; they are centred before multiplying."""

    def squares(rows: np.ndarray) -> np.ndarray:
        rows = model.whiten(rows)
        return rows.T @ rows

    size = len(model.variances)
    return _total(fit, "double", squares).reshape(size, size) / model.n if size else np.zeros((0, 0))


def whiten(rows: DataFrame, vector: str = "embedding", most: int = COMPONENTS) -> DataFrame:
    """``row, component, whitened, explained, n, deviation, identity_error`` for every row
    of ``rows`` with a usable vector and each component, numbered from 1.

    ``deviation`` is the squared distance from the mean in units of
    ``1 / n``, exact; ``identity_error`` says how far the covariance of the
    whitened vectors is from the identity at most.
    """
    used = rows.select(F.struct("*").alias("row"), whole_numbers(F.col(f"`{vector}`")).alias("x")).where("size(x) > 0")
    fit = stored(used.select("x").distinct(), "vectors")
    usual = fit.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    dimensions = usual["d"] if usual else 0
    fit = fit.where(F.size("x") == dimensions)
    model = fit_whitening(fit, most)
    error = float(np.abs(covariance_of(fit, model) - np.eye(len(model.variances))).max(initial=0))

    @F.arrow_udf("struct<deviation: decimal(38,0), whitened: array<double>>")
    def of(vectors: pa.Array) -> pa.Array:
        if not len(vectors):
            return pa.array([], pa.struct([("deviation", pa.decimal128(38, 0)), ("whitened", pa.list_(pa.float64()))]))
        x = _matrix(vectors)
        away = model.away(x)
        if np.abs(away.astype(float)).max() * len(away.T) ** 0.5 >= 2.0**31:
            away = away.astype(object)
        far = pa.array((away**2).sum(axis=1).tolist(), pa.decimal128(38, 0))
        white = model.whiten(x)
        ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * white.shape[1])
        return pa.StructArray.from_arrays([far, pa.ListArray.from_arrays(ends, pa.array(white.ravel()))], ["deviation", "whitened"])

    done = used.where(F.size("x") == dimensions).select("row", of("x").alias("of"))
    return done.select("row", "of.deviation", F.posexplode("of.whitened").alias("at", "whitened")).select(
        "row", (F.col("at") + 1).alias("component"), "whitened",
        F.get(F.lit([float(e) for e in model.explained] or [0.0]), F.col("at")).alias("explained"),
        F.lit(model.n).cast("long").alias("n"), "deviation", F.lit(error).alias("identity_error"))
