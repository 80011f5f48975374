"""Whitening of vectors: projection on the leading components of their covariance, each
scaled to unit variance.

Sums and the centred covariance are computed over the distinct vectors in parallel. The
covariance, whose size depends on the number of dimensions alone, is then brought to
tridiagonal form by Householder reflections; bisection on Sturm counts finds its leading
eigenvalues, and inverse iteration their vectors, which are made orthogonal again among
eigenvalues that lie close together. The projection is sent to the workers.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagesmith.llm.batches import lists
from pagesmith.session import ship_package, work_path

ROWS = 4096
#: Share of the whole variance under which a component counts as having none.
NO_VARIANCE = 1e-12
WHITENED = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"


def tridiagonal(matrix):
    """``(diagonal, off, q)`` with ``matrix = q @ T @ q.T`` for a symmetric matrix."""
    import numpy as np

    a, q = np.array(matrix, dtype=float), np.eye(len(matrix))
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        edge = -np.copysign(np.linalg.norm(v), v[0])
        v[0] -= edge
        if not (length := np.linalg.norm(v)):
            continue
        v /= length
        rest = a[k + 1 :, k + 1 :]
        w = rest @ v
        w -= (v @ w) * v
        rest -= 2 * (np.outer(v, w) + np.outer(w, v))
        q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ v, v)
        a[k + 1 :, k] = a[k, k + 1 :] = 0
        a[k + 1, k] = a[k, k + 1] = edge
    return np.diag(a).copy(), np.diag(a, 1).copy(), q


def leading_values(diagonal, off, count: int):
    """The ``count`` largest eigenvalues of a tridiagonal matrix, falling, to the last bit
    that halving an interval can settle."""
    import numpy as np

    reach = np.abs(np.concatenate([[0], off])) + np.abs(np.concatenate([off, [0]]))
    low, high = np.full(count, (diagonal - reach).min()), np.full(count, (diagonal + reach).max())
    tiny = np.finfo(float).tiny ** 0.5 + np.finfo(float).eps ** 2 * np.abs(diagonal).max()
    above = np.arange(count)  # each value has so many larger ones
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        pivot, below = diagonal[0] - middle, np.zeros(count, dtype=int)
        for d, e in zip([*diagonal[1:], None], [*off, None]):
            below += pivot < 0
            if d is not None:
                pivot = d - middle - e * e / np.where(np.abs(pivot) < tiny, -tiny, pivot)
        reached = len(diagonal) - below > above
        low, high = np.where(reached, middle, low), np.where(reached, high, middle)


def leading_components(matrix, count: int):
    """The largest eigenvalues of a symmetric matrix, falling, and their unit vectors as columns."""
    import numpy as np

    diagonal, off, q = tridiagonal(matrix)
    values = leading_values(diagonal, off, min(count, len(diagonal)))
    whole = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    size, start = np.abs(whole).sum(axis=1).max() or 1.0, np.random.default_rng(0)
    found, shift = np.zeros((len(diagonal), len(values))), np.inf
    for j, value in enumerate(values):
        shift = min(value, shift - 4 * np.finfo(float).eps * size)  # equal values need different equations
        cluster = found[:, :j][:, values[:j] - value < 1e-3 * size]
        v = start.normal(size=len(diagonal))
        for _ in range(5):
            try:
                v = np.linalg.solve(whole - shift * np.eye(len(diagonal)), v)
            except np.linalg.LinAlgError:
                shift -= np.finfo(float).eps * size
                continue
            for _ in range(2):
                v -= cluster @ (cluster.T @ v)
            v /= np.linalg.norm(v)
        found[:, j] = v
    return values, q @ found


def _differences(batch: pa.RecordBatch, n: int, sums):
    """``n * x - sums`` of a batch's vectors, in whole numbers."""
    import numpy as np

    return batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, len(sums)) * n - sums


def _products(vectors: DataFrame, n: int, sums, projection=None):
    """The covariance of centred vectors, or of their projections, as a matrix."""
    import numpy as np

    size = len(sums) if projection is None else projection.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for whole in batches:
            for first in range(0, whole.num_rows, ROWS):
                x = _differences(whole.slice(first, ROWS), n, sums) / n
                x = x if projection is None else x @ projection
                total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), lists(total.ravel(), [size] * size, pa.float64())], names=["i", "row"])

    parts = vectors.mapInArrow(run, "i int, row array<double>").select("i", F.posexplode("row").alias("j", "v"))
    cells = parts.groupBy("i", "j").agg(F.sum("v").alias("v")).toArrow()
    matrix = np.zeros((size, size))
    matrix[cells["i"].to_numpy(), cells["j"].to_numpy()] = cells["v"].to_numpy() / n
    return matrix


def whitened(vectors: DataFrame, components: int = 16) -> DataFrame:
    """One row per vector and component, numbered from 1 by falling variance: ``whitened`` is
    the centred vector's projection, over the component's standard deviation.

    ``vectors`` needs ``vec_id`` and ``vector`` (``array<bigint>``, no null in it); other columns are left
    out. Null and empty vectors take no part, nor do those of another length than most.
    The components are fitted to each distinct vector once: ``n`` of them, with sums S.
    Repeated rows are all returned. Components without variance are left out, so a table
    of equal vectors gives no rows.

    ``deviation`` is the sum of ``(n * x - S)^2``, exact, or null past 63 bits; ``explained``
    the component's share of the variance; ``identity_error`` how far the covariance of
    the whitened vectors is from the identity at most, as measured over all of them."""
    import numpy as np

    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "vector").where(F.size("vector") > 0)
    path = work_path(spark, "distinct_vectors", fresh=True)
    rows.select("vector").distinct().write.parquet(path)
    distinct = spark.read.schema(rows.select("vector").schema).parquet(path)
    lengths = distinct.groupBy(F.size("vector").alias("length")).agg(F.count(F.lit(1)).alias("n"))
    most = lengths.orderBy(F.desc("n"), F.desc("length")).first()
    if most is None:
        return spark.createDataFrame([], WHITENED)
    length, n = most
    distinct = distinct.where(F.size("vector") == length)
    totals = distinct.select(F.posexplode("vector").alias("i", "x")).groupBy("i").agg(F.sum("x").alias("s")).orderBy("i").collect()
    sums = np.array([r.s for r in totals], dtype=np.int64)  # a row per dimension
    covariance = _products(distinct, n, sums)
    variance = np.trace(covariance)
    values, found = leading_components(covariance, components)
    varied = values > NO_VARIANCE * variance
    values, found = values[varied], found[:, varied]
    projection = found / np.sqrt(values)
    error = float(np.abs(_products(distinct, n, sums, projection) - np.eye(len(values))).max(initial=0.0))
    shared = spark.sparkContext.broadcast((projection, values / (variance or 1.0)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        projection, explained = shared.value
        k = len(explained)
        for whole in batches:
            for first in range(0, whole.num_rows, ROWS):
                batch = whole.slice(first, ROWS)
                x = _differences(batch, n, sums)
                fits = (x.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
                deviation = pa.array(np.where(fits, (x * x).sum(axis=1), 0), mask=~fits)
                row = pa.array(np.repeat(np.arange(len(x)), k))
                each = [np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)), np.full(len(row), n)], [((x / n) @ projection).ravel(), np.tile(explained, len(x)), np.full(len(row), error)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id").take(row), *map(pa.array, each[0]), deviation.take(row), *map(pa.array, each[1])],
                    names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return rows.where(F.size("vector") == length).mapInArrow(run, WHITENED)
