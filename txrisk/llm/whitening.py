"""Whitening of embeddings on their principal components, found by a Jacobi-Davidson iteration."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.session import cut_lineage

COMPONENTS = 16
STEPS_PER_UNIT = 64
SHIFT = 1_000_000
#: Extra directions that the search starts with, and inner steps for each correction.
SPARE, INNER_STEPS = 8, 4
#: The search space is condensed when it would outgrow so many times the wanted components.
WIDEST = 8
MOST_ROUNDS = 200
EPS = float(np.finfo(float).eps)


def grid_points(vector: Column) -> Column:
    """A vector's entries in whole steps, shifted to be positive; NULL where an entry is NULL or not finite."""
    entry = lambda c: F.floor(c.cast("double") * STEPS_PER_UNIT) + SHIFT
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))  # NaN is above infinity
    return F.when(finite, F.transform(vector, entry))


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _by_entry(found: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.arange(found.size)), pa.array(found.ravel())], ["entry", "value"])


def _total(partial: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """The sum of arrays of one shape that tasks return entry by entry."""
    rows = partial.groupBy("entry").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(int(np.prod(shape)), rows["value"].to_numpy().dtype)
    total[rows["entry"].to_numpy()] = rows["value"].to_numpy()
    return total.reshape(shape)


def minres(product: Callable[[np.ndarray], np.ndarray], wanted: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of ``product(x) = wanted`` for a symmetric product, each column on its own: after every
    step the residual is the least that the directions so far allow."""
    over = lambda a, b: (a * b).sum(axis=0) / np.maximum((b * b).sum(axis=0), np.finfo(float).tiny)
    x, left = np.zeros_like(wanted), wanted.copy()
    way, image = [wanted], [product(wanted)]
    for step in range(steps):
        length = over(left, image[-1])
        x += length * way[-1]
        left -= length * image[-1]
        if step + 1 == steps:
            break
        new, new_image = image[-1], product(image[-1])
        for old, old_image in list(zip(way, image))[:-3:-1]:
            share = over(new_image, old_image)
            new, new_image = new - share * old, new_image - share * old_image
        way, image = [way[-1], new], [image[-1], new_image]
    return x


def _fresh(columns: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Unit vectors for what the columns add to an orthonormal basis."""
    for _ in range(2):
        columns = columns - basis @ (basis.T @ columns)
        size = np.linalg.norm(columns, axis=0)
        columns = columns[:, size > 0] / size[size > 0]
    left, kept, _ = np.linalg.svd(columns, full_matrices=False)
    left = left[:, kept > 1e-8]
    left -= basis @ (basis.T @ left)
    return np.linalg.qr(left)[0]


def leading_pairs(product: Callable[[np.ndarray], np.ndarray], size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and unit eigenvectors of a symmetric matrix without negative ones.

    The matrix is known only by its products with a few columns at a time. A Rayleigh-Ritz step on the search space
    gives the current pairs. Those whose residual is down to rounding are locked; the others get corrections
    from the equation projected away from all current vectors, which widen the search space.
    """
    basis = np.linalg.qr(np.random.default_rng(7).standard_normal((size, min(size, count + SPARE))))[0]
    images = product(basis)
    for _ in range(MOST_ROUNDS):
        small = basis.T @ images
        values, turns = np.linalg.eigh((small + small.T) / 2)
        values, turns = values[::-1], turns[:, ::-1]
        found, found_images = basis @ turns[:, :count], images @ turns[:, :count]
        residuals = found_images - found * values[:count]
        open_ = np.linalg.norm(residuals, axis=0) > 4 * np.sqrt(size) * EPS * values[0]
        if not open_.any() or basis.shape[1] == size:
            return values[:count], found
        away = lambda z: z - found @ (found.T @ z)
        shifts = values[:count][open_]
        fixes = minres(lambda z: away(product(away(z)) - shifts * away(z)), -away(residuals[:, open_]), INNER_STEPS)
        if basis.shape[1] + fixes.shape[1] > max(WIDEST * count, count + SPARE):
            basis, images = basis @ turns[:, :2 * count], images @ turns[:, :2 * count]
        new = _fresh(fixes, basis)
        if not new.shape[1]:
            return values[:count], found
        basis, images = np.hstack([basis, new]), np.hstack([images, product(new)])
    raise ArithmeticError("the principal components did not settle")


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Every vector on the leading principal components, scaled to unit variance.

    Entries are taken in whole steps of 1/64. The components and all statistics belong to the distinct vectors,
    so copies have no weight. Returns one row for each vector and component: the key, component (from 1, by falling
    variance), n (distinct vectors), deviation (sum over dimensions of (n x - sum)^2, exact), whitened, explained (the
    component's share of the total variance) and identity_error (the largest entry by which the covariance of
    the whitened vectors differs from the identity; the same in all rows).

    Rows whose vector is NULL, empty, or has NULL or non-finite entries are left out, and so are vectors of another length
    than most have. There are as many components as have variance: none for an empty table
    or for copies of one vector, which gives no rows. Repeated rows stay repeated. Other columns are left out.

    Each product with the covariance is one pass over the centred vectors, which stay where they are; Spark's driver
    sees sums of at most dimensions x search space numbers.
    """
    points = vectors.select(F.col(key).alias("_key"), grid_points(F.col(vector)).alias("x")).where(F.size("x") > 0)
    most = points.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = most["size"] if most else 1
    points = points.where(F.size("x") == F.lit(size))
    distinct = cut_lineage(points.select("x").distinct())
    n = distinct.count()

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _by_entry(sum((_matrix(b["x"]).sum(axis=0) for b in batches), np.zeros(size, np.int64)))

    shape = f"_key {dict(points.dtypes)['_key']}, component int, n long, deviation decimal(38,0), whitened double, " \
            "explained double, identity_error double"
    if n < 2:
        return vectors.sparkSession.createDataFrame([], shape).withColumnRenamed("_key", key)
    total = _total(distinct.mapInArrow(sums, "entry long, value long"), (size,))

    def centre(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            off = (n * _matrix(b["x"]) - total) / n
            yield pa.RecordBatch.from_arrays([pa.array([off.tobytes()], pa.binary())], ["block"])

    blocks = distinct.mapInArrow(centre, "block binary").persist(StorageLevel.MEMORY_AND_DISK)

    def over_blocks(part: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = np.zeros(shape)
            for b in batches:
                for block in b["block"]:
                    found += part(np.frombuffer(block.as_buffer()).reshape(-1, size))
            yield _by_entry(found)
        return _total(blocks.mapInArrow(run, "entry long, value double"), shape) / n

    def product(columns: np.ndarray) -> np.ndarray:
        return over_blocks(lambda block: block.T @ (block @ columns), columns.shape)

    try:
        variance = float(over_blocks(lambda block: (block * block).sum(keepdims=True), (1, 1))[0, 0])
        values, found = leading_pairs(product, size, min(components, size))
        real = values > size * EPS * values[0]
        values, scaled = values[real], found[:, real] / np.sqrt(values[real])
        error = float(np.abs(scaled.T @ product(scaled) - np.eye(len(values))).max())
    finally:
        blocks.unpersist()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            off = n * _matrix(b["x"]) - total
            exact = [sum(v * v for v in row) for row in off.tolist()]
            rows, each = len(off), len(values)
            one = lambda value, kind: pa.array(np.full(rows * each, value), kind)
            yield pa.RecordBatch.from_arrays([
                b["_key"].take(pa.array(np.repeat(np.arange(rows), each))),
                pa.array(np.tile(np.arange(1, each + 1), rows), pa.int32()), one(n, pa.int64()),
                pa.array(exact, pa.decimal128(38, 0)).take(pa.array(np.repeat(np.arange(rows), each))),
                pa.array(((off / n) @ scaled).ravel()), pa.array(np.tile(values / variance, rows)),
                one(error, pa.float64())], ["_key", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return points.mapInArrow(project, shape).withColumnRenamed("_key", key)
