"""Whitening of embeddings by the leading components of their covariance.

The covariance is never built.  A block of directions is improved by passes
over the distributed vectors, each of which multiplies the centred matrix and
its transpose with the block.  A Chebyshev polynomial of these products damps
the unwanted part of the spectrum; QR and Rayleigh-Ritz follow, until every
component's residual shows that it is an eigenvector to double precision.

Vectors are put on a grid of whole numbers first, so that sums, centring and
distances are exact and don't depend on the order of the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aularisk.session import stored

#: Grid steps per unit, and the whole number that stands for zero.
STEPS, ZERO = 64, 1_000_000
_BLOCK = 4 << 20
_SHARES = 16


def _grid(column: pa.Array, size: int) -> np.ndarray:
    """Whole-number vectors, one row each, of a list column without nulls."""
    values = np.floor(STEPS * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    if len(values) and np.abs(values).max() >= 2.0 ** 52:
        raise ValueError("an embedding holds an entry too large for the grid")
    return values.astype(np.int64).reshape(-1, size)


def _usable(vectors: DataFrame, vector_col: str, keep: list[str]) -> tuple[DataFrame, int]:
    """Rows with finite vectors of the most common length, and that length."""
    v = F.col(vector_col)
    whole = vectors.where(v.isNotNull() & (F.size(v) > 0) & F.forall(
        v, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))))
    lengths = whole.groupBy(F.size(v).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = lengths["size"] if lengths else 0
    return whole.where(F.size(v) == size).select(*keep, v.cast("array<double>").alias("vector")), size


def _distinct_blocks(usable: DataFrame, size: int) -> DataFrame:
    """The distinct grid vectors, packed into blocks of rows."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _grid(batch.column(0), size)
            wide = np.abs(x).max(axis=1) >= 1 << 31
            yield pa.RecordBatch.from_arrays(
                [pa.array([r.astype("<i8" if w else "<i4").tobytes() for r, w in zip(x, wide, strict=True)], pa.binary())],
                ["key"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, _BLOCK // (8 * size))
        for batch in batches:
            for a in range(0, batch.num_rows, step):
                rows = batch.column(0)[a: a + step].to_pylist()
                for width in (4, 8):
                    data = b"".join(r for r in rows if len(r) == width * size)
                    if data:
                        yield pa.RecordBatch.from_arrays([pa.array([width]), pa.array([data])], ["width", "data"])

    found = usable.select("vector").mapInArrow(keys, "key binary").distinct()
    return stored(found.mapInArrow(pack, "width long, data binary"), "distinct-vectors")


def _total(blocks: DataFrame, size: int, one: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``one`` over all blocks, added up within tasks, then within a few shares."""

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for width, data in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                x = np.frombuffer(data.as_buffer(), f"<i{width}").astype(np.int64).reshape(-1, size)
                total = one(x) if total is None else total + one(x)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["sum"])

    kind = one(np.zeros((0, size), np.int64))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for data in batch.column(0).to_pylist():
                total = np.frombuffer(data, kind.dtype) + (0 if total is None else total)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["sum"])

    sums = blocks.mapInArrow(part, "sum binary").repartition(_SHARES).mapInArrow(merge, "sum binary").collect()
    return sum((np.frombuffer(r["sum"], kind.dtype).reshape(kind.shape) for r in sums), kind)


class _LowerEnd:
    """A lower bound of the spectrum from a few Lanczos steps, taken along with other products."""

    def __init__(self, size: int, rng: np.random.Generator, steps: int = 12):
        v = rng.standard_normal(size)
        self.basis, self.left = [v / np.linalg.norm(v)], min(steps, size)
        self.alpha, self.beta = [], []

    def step(self, product: np.ndarray) -> None:
        v = self.basis[-1]
        self.alpha.append(float(v @ product))
        basis = np.array(self.basis)
        for _ in range(2):
            product = product - basis.T @ (basis @ product)
        self.beta.append(float(np.linalg.norm(product)))
        self.left -= 1
        if self.beta[-1] <= 1e-12 * max(map(abs, self.alpha)):
            self.left = 0
        else:
            self.basis.append(product / self.beta[-1])

    def bound(self) -> float:
        t = np.diag(self.alpha) + np.diag(self.beta[:-1], 1) + np.diag(self.beta[:-1], -1)
        e, w = np.linalg.eigh(t)
        return max(0.0, float(e[0] - self.beta[-1] * abs(w[-1, 0])))


def leading_components(multiply: Callable[[np.ndarray], np.ndarray], size: int, count: int,
                       tolerance: float = 2e-14, rounds: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and unit eigenvectors (columns) of a covariance.

    ``multiply`` returns the covariance times a block of columns.  A component
    counts as certified when its residual is at most ``tolerance`` of the
    largest eigenvalue, or has stopped falling within a hundred times that.
    """
    rng = np.random.default_rng(11)
    width = min(size, 3 * count)
    low = _LowerEnd(size, rng)

    def product(block: np.ndarray) -> np.ndarray:
        if not low.left:
            return multiply(block)
        both = multiply(np.column_stack((block, low.basis[-1])))
        low.step(both[:, -1])
        return both[:, :-1]

    q = np.linalg.qr(rng.standard_normal((size, width)))[0]
    aq, last = product(q), np.inf
    for _ in range(rounds):
        small = q.T @ aq
        e, w = np.linalg.eigh((small + small.T) / 2)
        e, w = e[::-1], w[:, ::-1]
        q, aq = q @ w, aq @ w
        residual = np.linalg.norm(aq - q * e, axis=0)[:count].max() / max(e[0], 1e-300)
        if e[0] <= 0 or residual <= tolerance or (residual <= 100 * tolerance and residual > last / 2):
            return np.maximum(e[:count], 0), q[:, :count]
        last = residual
        a, b = min(low.bound(), e[-1]), e[-1]
        middle, half = (a + b) / 2, max((b - a) / 2, 1e-9 * e[0])

        def growth(x: float, middle: float = middle, half: float = half) -> float:
            z = max((x - middle) / half, 1.0)
            return z + np.sqrt(z * z - 1)

        # So far that the strongest component doesn't drown the weakest wanted one.
        spread = np.log10(growth(e[0]) / growth(e[min(count, width) - 1]))
        degree = int(np.clip(8 / max(spread, 1e-9), 1, 10))
        before, block = q, (aq - middle * q) / half
        for _ in range(degree - 1):
            before, block = block, 2 * (product(block) - middle * block) / half - before
        q = np.linalg.qr(block / np.maximum(np.linalg.norm(block, axis=0), 1e-300))[0]
        aq = product(q)
    raise ArithmeticError(f"no certified components after {rounds} rounds; last residual {last:.1e}")


def whiten(vectors: DataFrame, count: int = 16, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Every row's coordinates on the ``count`` leading components, scaled to unit variance.

    Rows whose vector is null or empty, holds a null or non-finite entry, or
    hasn't the most common length are left out.  An entry ``c`` becomes the whole
    number ``floor(64 c) + 1000000``.  The components are fitted to the distinct
    vectors, so repeated rows don't weigh more; all rows get coordinates, those
    with a null id too.  Components without variance have none, so equal vectors
    and an empty table give no rows.

    Returns per row and component: ``id_col``, ``component`` (from 1), ``n``
    (distinct vectors), ``deviation`` (the exact squared distance between ``n``
    times the vector and the sum of all; null beyond 64 bits), ``whitened``,
    ``explained`` (share of the variance) and ``identity_error`` (how far the
    whitened covariance is from the identity, at most).
    """
    id_type = vectors.schema[id_col].dataType.simpleString()
    usable, size = _usable(vectors, vector_col, [F.col(id_col).alias("id")])
    schema = (f"id {id_type}, component int, n long, deviation long, whitened double, explained double,"
              " identity_error double")
    if not size:
        return vectors.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_col)
    blocks = _distinct_blocks(usable, size)
    sums = _total(blocks, size, lambda x: np.append(x.sum(axis=0), len(x)))
    total, n = sums[:-1], int(sums[-1])  # the zero of the grid cancels out

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - total) / n

    def multiply(block: np.ndarray) -> np.ndarray:
        return _total(blocks, size, lambda x: centred(x).T @ (centred(x) @ block)) / n

    trace = float(_total(blocks, size, lambda x: np.array([(centred(x) ** 2).sum()]))[0]) / n
    e, q = leading_components(multiply, size, min(count, size)) if trace else (np.zeros(0), np.zeros((size, 0)))
    kept = e > 1e-12 * trace
    e, q = e[kept], q[:, kept]
    scaled = q / np.sqrt(e)
    spread = _total(blocks, size, lambda x: (centred(x) @ scaled).T @ (centred(x) @ scaled)) / n if len(e) else np.zeros((0, 0))
    error = float(np.abs(spread - np.eye(len(e))).max(initial=0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(e)
        for batch in batches:
            x = _grid(batch.column(1), size)
            apart = n * x - total
            fits = (apart.astype(np.float64) ** 2).sum(axis=1) < 9.2e18
            deviation = np.where(fits[:, None], apart, 0)
            deviation = pa.array((deviation * deviation).sum(axis=1), mask=~fits)
            rows = pa.array(np.repeat(np.arange(len(x)), k))
            many = len(x) * k
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(many, n)), deviation.take(rows), pa.array((apart / n @ scaled).ravel()),
                 pa.array(np.tile(e / trace, len(x)) if k else np.empty(0)), pa.array(np.full(many, error))],
                ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return usable.mapInArrow(project, schema).withColumnRenamed("id", id_col)
